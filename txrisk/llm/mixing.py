"""Mix data sources to target weights using Sainte-Laguë apportionment.

The mix is a sequence of fixed-size word blocks, split evenly into shards. Each block is allocated
to the source with the highest quotient ``target / (2 * allocated_blocks + 1)``. A source's
allocation never decreases as the total grows (house monotonicity), so evaluating it at each shard
boundary gives integer quotas, and every shard approximates the overall proportions.

Each source's documents are ordered by a seeded hash and concatenated. Its quotas are filled with
full passes over that sequence, then with one seeded contiguous range of blocks for the remainder.
No document is repeated until all have been used, and at most two per source are truncated.
"""

import heapq
import itertools
import math
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.planning import evaluate_once
from txrisk.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    pack_columns,
    update_char_count,
    text_or_empty,
    unpack_columns,
)
from txrisk.llm.shuffles import materialize
from txrisk.operators.ordered import preceding_rows_window
from txrisk.session import collect_at_most, shuffle_partitions
from txrisk.sources.tables import create_literal_df

# Limit on sources times shards, to bound the broadcast plan. Exceeding it raises an error.
MAX_QUOTAS = 2**20

_PLAN_SCHEMA = """planned string, source_size long, target double,
    quotas array<struct<copy: int, shard: int, begin: long, end: long>>"""

# Intersects a document's word range, starting at offset ``place``, with its source's quotas.
_EXCERPTS_SQL = """
    transform(
        filter(quotas, quota -> greatest(quota.begin, place) < least(quota.end, place + size)),
        quota -> struct(
            quota.copy AS copy,
            quota.shard AS shard,
            greatest(quota.begin, place) - place AS first_word,
            least(quota.end, place + size) - greatest(quota.begin, place) AS words))
"""


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a
    sequence assigned round-robin to sources in code point order, nulls last. The total budget is
    ``volume`` times the corpus word count, but no document is used more than ``max_repeats`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 1
    block_words: int = 32
    shards: int = 16
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0:
            raise ValueError(
                "A recipe needs weights; they and its volume cannot be negative"
            )
        if min(self.max_repeats, self.block_words, self.shards) < 1:
            raise ValueError("max_repeats, block_words and shards must be positive")

    def weights_of(self, sources: Sequence[str | None]) -> list[Fraction]:
        """Return the weight of each source, in the order of ``sources``."""
        if isinstance(self.weights, Mapping):
            return [Fraction(self.weights.get(source, 0)) for source in sources]
        return [
            Fraction(weight)
            for weight, _ in zip(itertools.cycle(self.weights), sources)
        ]


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list:
    """Allocate ``total`` by weight, redistributing any excess over a cap to entries below theirs."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def allocate_sainte_lague(
    weights: Sequence[Fraction], total: int, caps: Sequence[int]
) -> list[int]:
    """Allocate ``total`` units by highest quotient ``weight / (2 * count + 1)``.

    Ties go to the lower index, and no count exceeds its cap. All quotients above a safe divisor are
    allocated in bulk, so the running time depends on the number of weights rather than ``total``.
    """
    scale = max(total - Fraction(len(weights), 2), 0) / (sum(weights) or Fraction(1))
    counts = [
        min(math.floor(w * scale + Fraction(1, 2)), cap)
        for w, cap in zip(weights, caps)
    ]
    heap = []

    def push_if_eligible(index: int) -> None:
        if weights[index] and counts[index] < caps[index]:
            heapq.heappush(
                heap, (-Fraction(weights[index], 2 * counts[index] + 1), index)
            )

    for index in range(len(weights)):
        push_if_eligible(index)
    for _ in range(total - sum(counts)):
        if not heap:
            break
        _, best_index = heapq.heappop(heap)
        counts[best_index] += 1
        push_if_eligible(best_index)
    return counts


def mix_sources(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Annotate each ``(doc_id, source, text)`` row with its contribution to the mix.

    Adds the row's ``size`` in words, its source's ``source_size`` and ``target``, the number of
    words ``taken`` including repeats, and the matching ``excerpts`` as
    ``(copy, shard, first_word, words)``. Each source is within about one block of its target. Null
    is treated as a regular source, duplicate rows count separately, and the result is independent
    of input partitioning.
    """
    spark = docs.sparkSession
    # Bucket by the leading bits of the sort key so even the largest source splits into small sections.
    section_bits = (4 * shuffle_partitions(spark)).bit_length()
    sort_key = F.xxhash64(F.lit(recipe.seed), "doc_id", "text")
    section = F.struct(
        F.col("source").cast("string").alias("source"),
        F.shiftright(sort_key, 64 - section_bits).alias("number"),
    )
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    packed_docs = pack_columns(docs, "doc_id", "source", "text")
    packed_docs = packed_docs.withColumns(
        {"order": sort_key, "section": section, "size": size}
    )

    section_sizes = materialize(
        packed_docs.groupBy("section").agg(F.sum("size").alias("words")), "sections"
    )
    source_totals = section_sizes.groupBy("section.source").agg(F.sum("words"))
    source_sizes = dict(
        collect_at_most(source_totals, MAX_QUOTAS // recipe.shards, "sources to mix")
    )
    plan = F.broadcast(
        create_literal_df(spark, _build_mix_plan(source_sizes, recipe), _PLAN_SCHEMA)
    )

    preceding_words = F.sum("words").over(
        preceding_rows_window(["section.source"], ["section.number"])
    )
    section_offsets = section_sizes.select(
        "section", F.coalesce(preceding_words, F.lit(0)).alias("start")
    )
    section_window = Window.partitionBy("section").orderBy(
        "order", F.col("rest").cast("string")
    )
    running_total = F.sum("size").over(
        section_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    mixed = (
        packed_docs.withColumn("before", running_total - F.col("size"))
        .join(section_offsets.hint("merge"), "section")
        .join(plan, F.col("section.source").eqNullSafe(F.col("planned")))
        .withColumn("place", F.col("start") + F.col("before"))
        .withColumn("excerpts", evaluate_once(F.expr(_EXCERPTS_SQL)))
        .withColumn(
            "taken", F.expr("aggregate(excerpts, 0L, (sum, part) -> sum + part.words)")
        )
    )
    new_cols = ("size", "source_size", "target", "taken", "excerpts")
    return unpack_columns(
        mixed, docs.columns, **{name: F.col(name) for name in new_cols}
    )


def build_mixed_documents(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Build the mixed dataset, with one row per document copy selected by ``mix_sources``.

    Only documents at either end of a source's block range are truncated to the selected words.
    Documents with no words are always excluded.
    """
    mixed = mix_sources(pack_columns(docs, "doc_id", "source", "text"), recipe)
    copies = mixed.withColumn("copy", F.explode(F.array_distinct("excerpts.copy")))
    copies = copies.withColumn(
        "parts", F.expr("filter(excerpts, part -> part.copy = copy)")
    )
    excerpt_size = F.expr("aggregate(parts, 0L, (sum, part) -> sum + part.words)")
    words = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    excerpt = F.slice(
        words, F.expr("int(parts[0].first_word) + 1"), excerpt_size.cast("int")
    )
    text = F.when(excerpt_size == F.col("size"), F.col("text")).otherwise(
        F.array_join(excerpt, "")
    )
    return update_char_count(unpack_columns(copies, docs.columns, text=text))


def _build_mix_plan(
    source_sizes: Mapping[str | None, int], recipe: Recipe
) -> list[tuple]:
    """Return each source's size, target and per-shard word ranges."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    word_limits = [recipe.max_repeats * source_sizes[source] for source in sources]
    word_budget = Fraction(recipe.volume) * sum(source_sizes.values())
    targets = allocate_capped_shares(
        word_budget, recipe.weights_of(sources), word_limits
    )

    # For a source at its word limit, round the weight up to include its final partial block.
    block_size = recipe.block_words
    caps = [math.ceil(Fraction(limit, block_size)) for limit in word_limits]
    weights = [
        c if t == limit else t / block_size
        for t, limit, c in zip(targets, word_limits, caps)
    ]
    total_blocks = round(sum(weights))
    shard_bounds = (
        total_blocks * shard // recipe.shards for shard in range(recipe.shards + 1)
    )
    allocations = zip(
        *(allocate_sainte_lague(weights, n_blocks, caps) for n_blocks in shard_bounds)
    )

    plan = []
    for source, target, limit, cumulative_blocks in zip(
        sources, targets, word_limits, allocations
    ):
        bounds = [min(count * block_size, limit) for count in cumulative_blocks]
        quotas = _select_blocks(
            bounds, source_sizes[source], block_size, f"{recipe.seed}:{source}"
        )
        plan.append((source, source_sizes[source], float(target), list(quotas)))
    return plan


def _select_blocks(
    bounds: Sequence[int], size: int, block_size: int, seed: str
) -> Iterator[tuple]:
    """Yield a source's ``(copy, shard, begin, end)`` word ranges that fill shards up to ``bounds``."""
    full_passes, remainder = divmod(bounds[-1], size or 1)
    remainder_offset = block_size * random.Random(seed).randint(
        0, (size - remainder) // block_size
    )
    for shard, (begin, end) in enumerate(itertools.pairwise(bounds)):
        while begin < end:
            copy_index, offset = divmod(begin, size)
            n_words = min(end - begin, size - offset)
            offset += remainder_offset if copy_index == full_passes else 0
            yield copy_index, shard, offset, offset + n_words
            begin += n_words
