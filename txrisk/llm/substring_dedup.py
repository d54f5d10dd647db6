"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is ``length`` consecutive bytes of one document. A byte is removed if any window covering
it also occurs earlier: in a document with a smaller id, or at a lower offset in the same document.

A corpus-wide suffix array does not fit on one machine, so the corpus is partitioned into buckets
that co-locate identical windows. A window's *anchor* is its minimizer (the substring with the
smallest hash), and consecutive windows sharing an anchor form a *piece*. Hashes are only used for
partitioning; duplicates are detected by comparing bytes.

1. Count anchors without shuffling their text. Pieces with a unique anchor skip suffix sorting.
2. Shuffle the remaining pieces by anchor and build a suffix array over each bucket's distinct
   pieces, which makes identical windows adjacent. Skewed buckets are repartitioned by longer
   anchors, and finally by whole windows, so buckets stay small regardless of duplication.
3. Both steps emit *first occurrences*, whose count is bounded by the number of distinct windows.
   All other windows in a document are treated as duplicates.
"""

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.planning import evaluate_once
from txrisk.llm.arrays import (
    compute_offsets,
    iter_batch_slices,
    concat_ranges,
    find_runs,
)
from txrisk.llm.columns import (
    document_key,
    pack_columns,
    update_char_count,
    text_bytes,
    unpack_columns,
)
from txrisk.llm.shuffles import split_skewed_groups, materialize
from txrisk.llm.suffix_sort import build_suffix_arrays
from txrisk.llm.tasks import map_batches, make_row_udf, rows_of, rebatch_by_key
from txrisk.sources.tables import union_all

WINDOW_BYTES = 100
PIECES_PER_BUCKET = 32

# Per-task byte budgets for hashing, buffering pending buckets, and suffix sorting.
_HASH_BATCH_BYTES = 2**17
_MAX_BUFFER_BYTES = 2**24
_SORT_BATCH_BYTES = 2**19

_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DOCUMENT_KEY_COLUMNS = ["rank", "variant"]
_RUN_SCHEMA = "rank long, variant long, start int, windows int"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


class _PieceBatch(NamedTuple):
    """A columnar batch of pieces. ``at`` holds each piece's byte offset in ``data``."""

    rank: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    at: np.ndarray
    data: bytes


def find_duplicate_substrings(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    pieces_per_bucket: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Add ``removed`` (maximal duplicate byte ranges ``[start, end)``) and ``kept`` (other bytes).

    Windows, including overlapping ones, are compared against the original input. Rows with a null
    id sort last, and texts sharing an id are ordered by hash. Duplicate rows count as one document
    and get the same result. ``pieces_per_bucket`` only controls partitioning granularity.
    """

    def compute_dedup_result(text: bytes, first_runs: list | None) -> tuple:
        removed_spans = _compute_removed_spans(text, first_runs, length)
        return removed_spans, b"".join(_iter_retained_bytes(text, removed_spans))

    dedup_udf = make_row_udf(
        lambda: compute_dedup_result, f"struct<removed: {_SPANS_TYPE}, kept: binary>"
    )
    annotated_df = _with_first_occurrences(docs, length, pieces_per_bucket)
    annotated_df = annotated_df.withColumn(
        "verdict", evaluate_once(dedup_udf(text_bytes(), "firsts"))
    )
    return unpack_columns(
        annotated_df,
        docs.columns,
        **{n: F.col("verdict")[n] for n in ("removed", "kept")},
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    pieces_per_bucket: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove the ranges reported by ``find_duplicate_substrings`` from each document's ``text``.

    Partially removed multi-byte characters are dropped entirely, as are documents with no
    characters left. Null and empty input texts pass through unchanged.
    """

    def deduplicate_text(text: bytes, first_runs: list | None) -> str | None:
        if removed_spans := _compute_removed_spans(text, first_runs, length):
            return "".join(
                part.decode(errors="ignore")
                for part in _iter_retained_bytes(text, removed_spans)
            )
        return None

    deduped_text = evaluate_once(
        make_row_udf(lambda: deduplicate_text, "string")(text_bytes(), "firsts")
    )
    annotated_df = _with_first_occurrences(docs, length, pieces_per_bucket).withColumn(
        "shorter", deduped_text
    )
    retained_df = annotated_df.filter("shorter IS DISTINCT FROM ''")
    return update_char_count(
        unpack_columns(retained_df, docs.columns, text=F.coalesce("shorter", "text"))
    )


def _with_first_occurrences(
    docs: DataFrame, length: int, pieces_per_bucket: int
) -> DataFrame:
    """Pack the documents and add ``firsts``, their runs of first-occurrence windows."""
    if not 8 <= length <= _HASH_BATCH_BYTES:
        raise ValueError(
            f"The window length must be between 8 and {_HASH_BATCH_BYTES} bytes"
        )
    keyed_df = pack_columns(docs, "doc_id", "text").withColumns(document_key())
    texts = keyed_df.select(*_DOCUMENT_KEY_COLUMNS, text_bytes().alias("data")).filter(
        F.length("data") >= length
    )
    min_anchor_length, *longer_anchor_lengths = _choose_anchor_lengths(length)

    unique_runs = materialize(
        _find_unique_anchor_runs(texts, length, min_anchor_length), "unshared-windows"
    )

    def iter_candidate_segments(batches):
        for rank, variant, text, known_runs in rows_of(batches):
            for start, end in _iter_uncovered_ranges(text, known_runs, length):
                yield rank, variant, start, text[start : end + length - 1]

    pieces = _materialize_pieces(
        _with_runs(texts, unique_runs),
        iter_candidate_segments,
        length,
        min_anchor_length,
    )
    bucket_dfs = []
    for anchor_length in longer_anchor_lengths:
        pieces, skewed_df = split_skewed_groups(
            pieces, "anchor", F.lit(1), pieces_per_bucket
        )
        if skewed_df is None:
            break
        bucket_dfs.append(pieces)
        pieces = _materialize_pieces(
            _deduplicate_pieces(skewed_df).drop("anchor"),
            rows_of,
            length,
            anchor_length,
        )
    else:
        pieces = _deduplicate_pieces(pieces)

    partitioned_df = union_all([*bucket_dfs, pieces]).repartition("anchor")
    partitioned_df = partitioned_df.sortWithinPartitions(
        "anchor", *_DOCUMENT_KEY_COLUMNS, "start"
    )
    first_runs = map_batches(
        partitioned_df,
        functools.partial(_iter_first_occurrence_runs, length=length),
        _RUN_SCHEMA,
    )
    return _with_runs(
        keyed_df, unique_runs.unionByName(materialize(first_runs, "first-windows"))
    )


def _choose_anchor_lengths(length: int) -> list[int]:
    """Return ascending anchor lengths. Short ones give fewer pieces; long ones are more selective."""
    return sorted({max(8, length * percent // 100) for percent in (32, 64, 88, 100)})


def _find_unique_anchor_runs(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the runs of windows whose anchor occurs exactly once in the corpus."""

    def extract_anchors(batches):
        segments = (
            (rank, variant, 0, text) for rank, variant, text in rows_of(batches)
        )
        for pieces in _iter_piece_batches(segments, length, anchor_length):
            yield pieces.rank, pieces.variant, pieces.start, pieces.windows, pieces.anchor

    def merge_runs(batches):
        for batch in batches:
            yield _merge_adjacent_runs(*(column.to_numpy() for column in batch.columns))

    run_columns = [*_DOCUMENT_KEY_COLUMNS, "start", "windows"]
    unique_df = (
        map_batches(texts, extract_anchors, f"{_RUN_SCHEMA}, anchor long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("pieces"),
            *(F.min(name).alias(name) for name in run_columns),
        )
        .filter("pieces = 1")
    )
    sorted_df = (
        unique_df.select(*run_columns)
        .repartition(*_DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*run_columns)
    )
    return map_batches(sorted_df, merge_runs, _RUN_SCHEMA)


def _materialize_pieces(
    rows: DataFrame, extract_segments, length: int, anchor_length: int
) -> DataFrame:
    """Split the text from ``extract_segments`` into pieces and materialize them with their bytes."""

    def extract_pieces(batches):
        for pieces in _iter_piece_batches(
            extract_segments(batches), length, anchor_length
        ):
            bounds = zip(
                pieces.at.tolist(), (pieces.at + pieces.windows + length - 1).tolist()
            )
            data = [pieces.data[start:end] for start, end in bounds]
            yield pieces.anchor, pieces.rank, pieces.variant, pieces.start, data

    schema = "anchor long, rank long, variant long, start int, data binary"
    return materialize(map_batches(rows, extract_pieces, schema), "pieces")


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the earliest of each set of identical pieces, aggregating map-side before the shuffle."""
    first_location = F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "start")).alias("first")
    return (
        pieces.groupBy("anchor", "data")
        .agg(first_location)
        .select("anchor", "first.*", "data")
    )


def _with_runs(documents: DataFrame, window_runs: DataFrame) -> DataFrame:
    """Add each document's runs as the sorted array ``firsts``, with starts in the upper 32 bits."""
    packed_run = F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")
    runs_df = window_runs.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(packed_run)).alias("firsts")
    )
    return documents.join(runs_df.hint("merge"), _DOCUMENT_KEY_COLUMNS, "left")


def _iter_piece_batches(
    segments: Iterable[tuple], length: int, anchor_length: int
) -> Iterator[_PieceBatch]:
    """Split ``(rank, variant, start, bytes)`` segments into size-bounded batches of pieces."""
    buffer, size = [], 0
    for rank, variant, start, text in segments:
        for offset in range(0, len(text) - length + 1, _HASH_BATCH_BYTES):
            chunk = text[offset : offset + _HASH_BATCH_BYTES + length - 1]
            buffer.append((rank, variant, start + offset, chunk))
            size += len(chunk)
            if size >= _HASH_BATCH_BYTES:
                yield _build_piece_batch(buffer, length, anchor_length)
                buffer, size = [], 0
    if buffer:
        yield _build_piece_batch(buffer, length, anchor_length)


def _build_piece_batch(
    segments: list[tuple], length: int, anchor_length: int
) -> _PieceBatch:
    *location_columns, texts = zip(*segments)
    data = b"".join(texts)
    hashes = _hash_substrings(data, anchor_length)

    # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes))
    width = 1
    num_candidates = length - anchor_length + 1
    while step := min(width, num_candidates - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    sizes = np.array([len(text) for text in texts])
    segment_offsets = compute_offsets(sizes)
    window_starts = concat_ranges(segment_offsets, sizes - length + 1)
    run_starts, window_counts = find_runs(minimizers[window_starts])
    offsets = window_starts[run_starts]
    segment_ids = np.searchsorted(segment_offsets, offsets, "right") - 1
    rank, variant, start = (
        np.array(column)[segment_ids] for column in location_columns
    )
    anchor = hashes[minimizers[offsets] % 2**_POSITION_BITS]
    return _PieceBatch(
        rank,
        variant,
        start + offsets - segment_offsets[segment_ids],
        window_counts,
        anchor,
        offsets,
        data,
    )


def _hash_substrings(data: bytes, size: int) -> np.ndarray:
    """Return a 64-bit hash of the ``size``-byte substring at each position."""
    words = _sliding_byte_view(data, np.dtype("<u8")).copy()
    hashes = np.full(len(data) - size + 1, size, np.uint64)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def _sliding_byte_view(data: bytes, dtype: np.dtype) -> np.ndarray:
    return np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=(1,))


def _iter_first_occurrence_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple]:
    """Yield first-occurrence runs from pieces sorted by anchor, then by corpus position."""
    for table in rebatch_by_key(batches, "anchor", _MAX_BUFFER_BYTES):
        # Drop duplicate pieces: they have no first occurrences and only enlarge the suffix arrays.
        content_ids = pc.dictionary_encode(
            table["data"].combine_chunks()
        ).indices.to_numpy()
        pieces = table.take(
            np.unique(content_ids, return_index=True)[1]
        ).combine_chunks()
        bucket_starts, counts = find_runs(pieces["anchor"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(pieces["data"]).to_numpy(), bucket_starts, dtype=np.intp
        )
        is_singleton = counts == 1
        yield *_get_piece_locations(pieces, bucket_starts[is_singleton]), sizes[
            is_singleton
        ] - length + 1

        # Batch buckets of similar size, since a batch takes as many steps as its largest bucket.
        size_order = np.flatnonzero(~is_singleton)[np.argsort(sizes[~is_singleton])]
        for batch_slice in iter_batch_slices(sizes[size_order], _SORT_BATCH_BYTES):
            bucket_ids = size_order[batch_slice]
            buckets = pieces.take(
                concat_ranges(bucket_starts[bucket_ids], counts[bucket_ids])
            )
            yield _find_first_occurrences(buckets, sizes[bucket_ids], length)


def _get_piece_locations(pieces: pa.Table, rows: np.ndarray) -> list[np.ndarray]:
    return [pieces[name].to_numpy()[rows] for name in (*_DOCUMENT_KEY_COLUMNS, "start")]


def _find_first_occurrences(
    pieces: pa.Table, bucket_sizes: np.ndarray, length: int
) -> tuple:
    data = b"".join(pieces["data"].to_numpy())
    sizes = pc.binary_length(pieces["data"]).to_numpy()
    offsets = compute_offsets(sizes)
    window_counts = sizes - length + 1
    piece_by_offset = np.full(len(data), -1, np.int32)
    piece_by_offset[concat_ranges(offsets, window_counts)] = np.repeat(
        np.arange(len(sizes)), window_counts
    )

    suffixes = build_suffix_arrays(np.frombuffer(data, np.uint8), bucket_sizes)
    suffixes = suffixes[piece_by_offset[suffixes] >= 0]
    run_starts, _ = find_runs(
        _sliding_byte_view(data, np.dtype(f"S{length}"))[suffixes]
    )
    first_offsets = np.sort(np.minimum.reduceat(suffixes, run_starts))

    piece_ids = piece_by_offset[first_offsets]
    rank, variant, start = _get_piece_locations(pieces, piece_ids)
    return _merge_adjacent_runs(
        rank,
        variant,
        start + first_offsets - offsets[piece_ids],
        np.ones_like(first_offsets),
    )


def _merge_adjacent_runs(
    rank: np.ndarray, variant: np.ndarray, start: np.ndarray, window_counts: np.ndarray
):
    """Merge consecutive window runs that are contiguous within the same document."""
    same_document = (rank[1:] == rank[:-1]) & (variant[1:] == variant[:-1])
    is_contiguous = same_document & (start[1:] == start[:-1] + window_counts[:-1])
    run_starts = np.flatnonzero(np.append(True, ~is_contiguous))
    return (
        rank[run_starts],
        variant[run_starts],
        start[run_starts],
        np.add.reduceat(window_counts, run_starts),
    )


def _iter_uncovered_ranges(
    text: bytes, known_runs: list[int] | None, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges of window start offsets not covered by ``known_runs``."""
    cursor = 0
    for packed_run in known_runs or ():
        start, window_count = divmod(packed_run, 2**32)
        if start > cursor:
            yield cursor, start
        cursor = max(cursor, start + window_count)
    if len(text) - length >= cursor:
        yield cursor, len(text) - length + 1


def _compute_removed_spans(
    text: bytes, first_runs: list[int] | None, length: int
) -> list[tuple[int, int]]:
    spans = []
    for start, end in _iter_uncovered_ranges(text, first_runs, length):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + length - 1))
    return spans


def _iter_retained_bytes(
    text: bytes, removed_spans: list[tuple[int, int]]
) -> Iterator[bytes]:
    cursor = 0
    for start, end in removed_spans:
        yield text[cursor:start]
        cursor = end
    yield text[cursor:]
