"""Approximate nearest neighbour search with RaBitQ one-bit codes (Gao and Long, SIGMOD 2024).

Each vector is centred, normalized and randomly rotated, then quantized to its sign bits plus two
scalars: its distance from the centroid and its cosine similarity to the sign vector. These and a
few popcounts give an unbiased inner product estimate with an error bound. Exact distances are
computed only for vectors whose lower bound could still place them in the top k.

A search pairs every query block with every index block. Neither side has to be small, and each
block pair returns only its local top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.shuffles import materialize
from txrisk.llm.tasks import map_batches
from txrisk.sources.tables import create_empty_df

CENTROID_SAMPLE_SIZE = 2_048
# The width of the error bound, in standard deviations of the estimate.
CONFIDENCE = 2.5
QUERY_BITS = 4
BLOCK_VALUES = 2**20
MIN_INDEX_BLOCKS = 8

_CODES_SCHEMA = "code binary, radius double, alignment double"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class Quantizer:
    """A binary quantizer: the data centroid and a random rotation to one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, seed: int) -> "Quantizer":
        """Create a quantizer with one bit per dimension, padded to two or more 64-bit words."""
        n_bits = 64 * max(2, math.ceil(len(centroid) / 64))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centroid)))
        )
        return cls(centroid, (q * np.sign(r.diagonal())).T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed sign bits, centroid distances, and cosines between signs and vectors."""
        directions, radii = self._directions(vectors)
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        return _pack_bits(directions > 0), radii, np.where(radii > 0, alignments, 1.0)

    def squared_distances(
        self,
        query: np.ndarray,
        codes: np.ndarray,
        radii: np.ndarray,
        alignments: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances from ``query`` and their standard deviations."""
        (direction,), (radius,) = self._directions(query[None])
        n_bits = len(direction)
        min_value = direction.min()
        step = (direction.max() - min_value) / (2**QUERY_BITS - 1)
        levels = np.rint((direction - min_value) / (step or 1)).astype(np.uint8)

        # The query is quantized as ``min_value + step * levels``, so each bit plane needs one popcount.
        masked_sums = np.zeros(len(codes))
        bit_planes = _pack_bits(levels >> np.arange(QUERY_BITS)[:, None] & 1)
        for word, plane_words in zip(codes.T, bit_planes.T):
            popcounts = (
                np.bitwise_count(word & plane).astype(np.uint16)
                for plane in plane_words
            )
            level_sums = sum(count << bit for bit, count in enumerate(popcounts))
            masked_sums += min_value * np.bitwise_count(word) + step * level_sums
        query_sum = min_value * n_bits + step * levels.sum()
        cosines = (2 * masked_sums - query_sum) / (math.sqrt(n_bits) * alignments)
        variances = np.maximum(1 - alignments**2, 0) / (n_bits - 1) + step**2 / 12
        scale = 2 * radius * radii
        return (
            radius**2 + radii**2 - scale * cosines,
            scale * np.sqrt(variances) / alignments,
        )

    def _directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = vectors - self.centre
        radii = np.linalg.norm(centred, axis=1)
        return centred / np.where(radii > 0, radii, 1)[:, None] @ self.rotation, radii


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id``, ``embedding`` and codes. An empty index has no quantizer."""

    rows: DataFrame
    quantizer: Quantizer | None

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = CONFIDENCE,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

        ``score`` is the exact Euclidean distance, and ties go to the smaller id. Matches on a
        query's own id are excluded. ``queries`` are ``(vec_id, embedding)`` rows, validated and
        deduplicated in the same way as indexed rows.
        """
        if k < 1:
            raise ValueError("A search must ask for at least one neighbour")
        if (quantizer := self.quantizer) is None:
            return create_empty_df(queries.sparkSession, _RESULT_SCHEMA)
        queries = materialize(
            _deduplicate_vectors(_filter_valid_vectors(queries), len(quantizer.centre)),
            "queries",
        )
        rows_per_block = math.ceil(block_values / len(quantizer.centre))
        n_query_blocks = max(math.ceil(queries.count() / rows_per_block), 1)
        n_index_blocks = max(
            math.ceil(self.rows.count() / rows_per_block), MIN_INDEX_BLOCKS
        )

        def group_by_block_pair(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            other_col: str,
            n_other_blocks: int,
        ):
            block_id = F.pmod(F.hash("vec_id"), F.lit(n_blocks))
            other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
            replicated = df.withColumn(block_col, block_id).withColumn(
                other_col, other_block_ids
            )
            return replicated.groupBy("query_block", "index_block")

        def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _search_top_k(quantizer, query_block, index_block, k, confidence)

        query_groups = group_by_block_pair(
            queries, "query_block", n_query_blocks, "index_block", n_index_blocks
        )
        index_groups = group_by_block_pair(
            self.rows, "index_block", n_index_blocks, "query_block", n_query_blocks
        )
        matches = query_groups.cogroup(index_groups).applyInArrow(
            search_block_pair, _MATCHES_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            f"rank <= {k}"
        )


def build_index(
    vectors: DataFrame, seed: int = 0, centroid_sample_size: int = CENTROID_SAMPLE_SIZE
) -> VectorIndex:
    """Encode ``(vec_id, embedding)`` rows, centred on the mean of ``centroid_sample_size`` vectors.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common length. Duplicate ids keep the
    lexicographically smallest vector.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    if not (most_common := length_counts.orderBy(F.desc("count"), "length").first()):
        return VectorIndex(valid_vectors, None)
    deduplicated = _deduplicate_vectors(valid_vectors, most_common.length)
    sample = (
        deduplicated.orderBy(F.xxhash64("vec_id", F.lit(seed)))
        .limit(centroid_sample_size)
        .toArrow()
    )
    quantizer = Quantizer.around(_to_embedding_matrix(sample).mean(axis=0), seed)

    def encode_batches(batches):
        for batch in batches:
            codes, radii, alignments = quantizer.encode(
                _to_embedding_matrix(pa.table(batch))
            )
            yield *batch.columns, [code.tobytes() for code in codes], radii, alignments

    encoded = map_batches(
        deduplicated,
        encode_batches,
        f"vec_id long, embedding array<double>, {_CODES_SCHEMA}",
    )
    return VectorIndex(materialize(encoded, "vector-index"), quantizer)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(
        df.vec_id.isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, length: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("embedding") == length)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _search_top_k(
    quantizer: Quantizer,
    query_block: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(index_block):
        ids, radii, alignments = (
            index_block[name].to_numpy() for name in ("vec_id", "radius", "alignment")
        )
        codes = np.frombuffer(b"".join(index_block["code"].to_numpy()), np.uint64)
        codes = np.asfortranarray(codes.reshape(len(ids), -1))
        vectors = _to_embedding_matrix(index_block)
        for query_id, query in zip(
            query_block["vec_id"].to_numpy(), _to_embedding_matrix(query_block)
        ):
            estimates, std_devs = quantizer.squared_distances(
                query, codes, radii, alignments
            )
            candidates = np.flatnonzero(ids != query_id)
            if len(candidates) > k:
                # Prune candidates whose lower bound exceeds the shortlist's k-th exact distance.
                shortlist_size = min(3 * k, len(candidates) - 1)
                shortlist = candidates[
                    np.argpartition(estimates[candidates], shortlist_size)[
                        :shortlist_size
                    ]
                ]
                threshold = np.sort(_squared_distances(vectors[shortlist], query))[
                    k - 1
                ]
                is_pruned = estimates - confidence * std_devs > threshold
                is_pruned[shortlist] = False
                candidates = candidates[~is_pruned[candidates]]
            scores = np.sqrt(_squared_distances(vectors[candidates], query))
            top_k = np.lexsort((ids[candidates], scores))[:k]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _squared_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.square(vectors - query).sum(axis=1)
