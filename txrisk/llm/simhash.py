"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints within a Hamming radius of each other share a *variant*: a value within half the
radius of both. Each distinct fingerprint emits all its variants, the variants are shuffled, and
colliding fingerprints are verified and connected by an edge.

At radius 4 a fingerprint has 2,081 variants, most of which differ only in their low bits. They are
shuffled in *bundles*: one row for all variants with the same bit prefix, which is the shuffle key.
The receiving task expands each bundle. Skewed keys are repartitioned by longer prefixes, up to the
full variant, which only a bounded number of fingerprints can share.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.planning import constant_array
from txrisk.llm.arrays import iter_batch_slices, concat_ranges, find_runs
from txrisk.llm.columns import document_key, pack_columns, text_bytes, unpack_columns
from txrisk.llm.components import connected_components, find_local_roots
from txrisk.llm.shuffles import lookup, split_skewed_groups, materialize
from txrisk.llm.tasks import map_batches, make_row_udf, rebatch_by_key
from txrisk.session import shuffle_partitions
from txrisk.sources.tables import union_all

SHINGLE_WORDS = 4
RADIUS = 4
MAX_RADIUS = 8
HASH_SEED = 42
VARIANTS_PER_BUCKET = 2**20

_FINGERPRINT_BITS = 64
_BITS_PER_SPLIT = 12
_SHINGLE_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LINK_SCHEMA = "node long, root long"


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of over half the shingles, including duplicates. ASCII
    letters are lowercased first. A text with fewer than ``shingle_words`` words forms one shingle,
    and a text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return make_row_udf(
        lambda: functools.partial(_compute_simhash, size=shingle_words), "long"
    )(text_bytes())


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. Texts with no words and rows with null ids are
    clustered normally. ``component_id`` is null if every id in the component is null.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    clusters_df = _cluster_fingerprints(fingerprints_df, F.col("doc_id"), radius)
    component_ids_df = clusters_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    assignments_df = lookup(clusters_df, component_ids_df, "root").select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints_df, assignments_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id.

    Null ids sort last, and ties between equal ids are broken by content hash.
    """
    key_cols = list(document_key())
    keyed_df = pack_columns(docs, "doc_id", "text").withColumns(document_key())
    fingerprints_df = keyed_df.select(
        *key_cols, fingerprint(shingle_words).alias("fingerprint")
    )
    clusters_df = _cluster_fingerprints(fingerprints_df, F.struct(*key_cols), radius)
    canonical_keys_df = (
        clusters_df.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )

    dedup_window = Window.partitionBy(*key_cols).orderBy(
        F.xxhash64("text", F.col("rest").cast("string"))
    )
    deduped_df = keyed_df.withColumn("copy", F.row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return unpack_columns(
        deduped_df.join(canonical_keys_df, key_cols, "left_semi"), docs.columns
    )


def link_fingerprints(
    distinct_df: DataFrame,
    radius: int = RADIUS,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all pairs within ``radius``.

    ``distinct_df`` is a materialized table with one row per ``fingerprint``. Matching pairs are
    reduced to star graphs within each task. ``variants_per_bucket`` only affects partitioning.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be between 0 and {MAX_RADIUS} bits")
    max_flips = math.ceil(radius / 2)
    num_variants = distinct_df.count() * _hamming_ball_size(
        _FINGERPRINT_BITS, max_flips
    )
    num_partitions = shuffle_partitions(distinct_df.sparkSession)
    num_buckets = 4 * max(num_variants // variants_per_bucket, num_partitions)

    # Each fingerprint explodes into many bundles, so file-based partitions would be too coarse.
    fingerprints_df = distinct_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    bundles_df = fingerprints_df.withColumn("variant", F.col("fingerprint"))
    prefix_bits = 0
    target_bits = num_buckets.bit_length()
    edge_dfs = []
    while bundles_df is not None:
        bundles_df = _split_bundles(bundles_df, prefix_bits, target_bits, max_flips)
        prefix_bits = target_bits
        target_bits = min(target_bits + _BITS_PER_SPLIT, _FINGERPRINT_BITS)
        skewed_df = None
        if prefix_bits < _FINGERPRINT_BITS:
            bundle_size = constant_array(_bundle_sizes(prefix_bits, max_flips), "long")[
                _count_flipped_bits()
            ]
            bundles_df, skewed_df = split_skewed_groups(
                bundles_df, "bucket", bundle_size, variants_per_bucket
            )
        partitioned_df = bundles_df.select("bucket", "fingerprint").repartition(
            "bucket"
        )
        link_collisions = functools.partial(
            _link_bucket_collisions, fixed=prefix_bits, radius=radius
        )
        edge_dfs.append(
            map_batches(
                partitioned_df.sortWithinPartitions("bucket"),
                link_collisions,
                _LINK_SCHEMA,
            )
        )
        bundles_df = (
            None
            if skewed_df is None
            else materialize(skewed_df.drop("bucket"), "crowded-variants")
        )
    return union_all(edge_dfs)


def _cluster_fingerprints(
    fingerprints_df: DataFrame, doc_key: Column, radius: int
) -> DataFrame:
    """Return one row per fingerprint with its smallest key (``first``) and component ``root``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(doc_key).alias("first")),
        "distinct",
    )
    components_df = connected_components(link_fingerprints(distinct_df, radius))
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(
        joined_df.withColumn("root", F.coalesce("root", "fingerprint")), "classes"
    )


def _compute_simhash(text: bytes, size: int) -> int:
    words = text.lower().split()
    size = min(size, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(size))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _hamming_ball_size(num_bits: int, max_flips: int) -> int:
    return sum(math.comb(num_bits, flips) for flips in range(max_flips + 1))


def _bundle_sizes(fixed: int, max_flips: int) -> list[int]:
    """Return variant counts per bundle, indexed by the number of flips in the ``fixed``-bit prefix."""
    return [
        _hamming_ball_size(_FINGERPRINT_BITS - fixed, max_flips - flips)
        for flips in range(max_flips + 1)
    ]


def _flip_masks(bit_positions: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``max_flips`` of the given bits, fewest flips first."""
    combinations = (
        itertools.combinations(bit_positions, flips) for flips in range(max_flips + 1)
    )
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for flipped_bits in itertools.chain(*combinations)
    ]
    return np.array(masks, np.uint64)


def _count_flipped_bits() -> Column:
    return F.bit_count(F.col("variant").bitwiseXOR(F.col("fingerprint")))


def _split_bundles(
    bundles_df: DataFrame, fixed: int, target_bits: int, max_flips: int
) -> DataFrame:
    """Split bundles by extending their prefix length from ``fixed`` to ``target_bits``."""
    masks = _flip_masks(
        range(_FINGERPRINT_BITS - target_bits, _FINGERPRINT_BITS - fixed), max_flips
    ).view(np.int64)
    exploded_df = bundles_df.withColumn(
        "mask", F.explode(constant_array(masks.tolist(), "long"))
    )
    variants_df = exploded_df.selectExpr("fingerprint", "variant ^ mask AS variant")
    bucket = F.shiftrightunsigned("variant", _FINGERPRINT_BITS - target_bits)
    return variants_df.filter(_count_flipped_bits() <= max_flips).withColumn(
        "bucket", bucket
    )


def _link_bucket_collisions(
    batches: Iterable[pa.RecordBatch], fixed: int, radius: int
) -> Iterator[tuple]:
    """Yield ``(node, root)`` edges for matching fingerprints. Input must be sorted by bucket."""
    max_flips = math.ceil(radius / 2)
    suffix_bits = _FINGERPRINT_BITS - fixed
    masks = _flip_masks(range(suffix_bits), max_flips)
    bundle_sizes = np.array(_bundle_sizes(fixed, max_flips))
    for table in rebatch_by_key(batches, "bucket", 2**20):
        buckets, fingerprints = (
            table[name].to_numpy().view(np.uint64) for name in table.column_names
        )
        base_variants = buckets << suffix_bits | fingerprints & (2**suffix_bits - 1)
        sizes = bundle_sizes[np.bitwise_count(base_variants ^ fingerprints)]
        nodes, node_idx = np.unique(fingerprints.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))

        bucket_starts, bucket_counts = find_runs(buckets)
        for batch_slice in iter_batch_slices(
            np.add.reduceat(sizes, bucket_starts), VARIANTS_PER_BUCKET // 8
        ):
            row_idx = concat_ranges(
                bucket_starts[batch_slice], bucket_counts[batch_slice]
            )
            variants = (
                np.repeat(base_variants[row_idx], sizes[row_idx])
                ^ masks[concat_ranges(0, sizes[row_idx])]
            )
            candidate_idx = _find_candidate_duplicates(variants)
            source_rows = row_idx[
                np.searchsorted(np.cumsum(sizes[row_idx]), candidate_idx, "right")
            ]
            member_idx, nearest_idx = _find_verified_pairs(
                variants[candidate_idx], fingerprints[source_rows], radius
            )
            candidate_roots = roots[node_idx[source_rows]]
            roots = find_local_roots(
                candidate_roots[member_idx], candidate_roots[nearest_idx], len(nodes)
            )[roots]

        is_non_root = roots != np.arange(len(nodes))
        yield nodes[is_non_root], nodes[roots[is_non_root]]


def _find_candidate_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate values, plus any false positives from hash collisions."""
    sorted_values = np.sort(values)
    duplicate_bitmap = np.zeros(2**16, bool)
    duplicate_bitmap[
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]] * _HASH_MULTIPLIER
        >> 48
    ] = True
    return np.flatnonzero(
        duplicate_bitmap[(values * _HASH_MULTIPLIER >> 48).view(np.int64)]
    )


def _find_verified_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple:
    """Pair each fingerprint with the one nearest to its variant, if the two are within ``radius``.

    This preserves connectivity: any two fingerprints within the radius share a variant at most
    ``radius // 2`` bits from one of them, so both are within the radius of its nearest fingerprint.
    """
    member_idx = np.lexsort((np.bitwise_count(variants ^ fingerprints), variants))
    nearest_idx = member_idx[np.repeat(*find_runs(variants[member_idx]))]
    is_match = (member_idx != nearest_idx) & (
        np.bitwise_count(fingerprints[member_idx] ^ fingerprints[nearest_idx]) <= radius
    )
    return member_idx[is_match], nearest_idx[is_match]
