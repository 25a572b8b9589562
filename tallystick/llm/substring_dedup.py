"""Substring deduplication: remove passages that occur in an earlier document, using prefix doubling.

A window of words can only be repeated if both of its halves are (Karp, Miller and Rosenberg, 1972). Short
windows are therefore counted first, and a window of twice the length is counted only where two repeated
windows are adjacent. This continues until no candidates remain or the target length is reached. Longer
windows are unnecessary, because any longer repeat is covered by its windows of the target length.

Documents are hash-partitioned into chunks and window hashes into buckets, both of bounded size. At each
level, a chunk sends each bucket one packed row of candidates, with at most two occurrences of each, and gets
back the repeated ones. Positions are never shuffled: each chunk recovers them from the window hashes.
"""

import re
import string
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallystick.llm.frames import (
    get_shuffle_partitions,
    materialize_to_storage,
    select_doc_texts,
)
from tallystick.llm.hashing import (
    MISSING,
    HashTable,
    lengths_to_offsets,
    mix64,
    combine_hashes,
    hash_words,
)
from tallystick.settings import Setting

WINDOW_WORDS = 13

# Target bytes of text per Python UDF call. Each bucket holds several chunks' worth of windows.
CHUNK_BYTES = Setting("spark.tallystick.chunkBytes", 3 << 20)
_CHUNKS_PER_BUCKET = 3

# Nearly all shorter windows are repeated somewhere, so counting them would not prune any candidates.
_FIRST_LEVEL_WORDS = 4

_LAST_ID = np.iinfo(np.int64).max
_WORD_WITH_SPACE = re.compile(rb"\S+\s*")


class _Level(NamedTuple):
    """A level of ``length``-word windows, each built from two ``half``-word windows (0 at the first level)."""

    length: int
    half: int
    is_last: bool
    buckets: int

    def schema(self) -> str:
        return (
            "chunk bigint, bucket bigint, key binary"
            + ", check binary, doc_id binary" * self.is_last
        )


def get_level_lengths(window_words: int) -> list[int]:
    """Return the window length of each level. The two halves may overlap at the last level."""
    lengths = [min(_FIRST_LEVEL_WORDS, window_words)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))
    return lengths


def _hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word window starting at each position. Windows at the end wrap around."""
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        hashed_length = hashed_length + step
    return hashes


class _Chunk:
    """The word hashes of a chunk's documents, concatenated in ``doc_id`` order."""

    def __init__(self, docs: pa.Table, n_buckets: int):
        self.docs = docs.sort_by("doc_id")
        self.buckets = n_buckets
        self.texts = self.docs["text"].to_pylist()
        self.words, self.lengths = hash_words(self.texts, string.whitespace.encode())
        self.offsets = lengths_to_offsets(self.lengths)
        self.doc_ids = np.repeat(
            self.docs["doc_id"].fill_null(_LAST_ID).to_numpy(), self.lengths
        )
        self.words_left = np.repeat(self.offsets[1:], self.lengths) - np.arange(
            len(self.words)
        )

    def keys(self, length: int) -> np.ndarray:
        """Return each window's key: its bucket id, then 32 hash bits. More data means more buckets and wider keys."""
        hashes = _hash_windows(self.words, length)
        return (((hashes >> 32) * self.buckets) >> 32 << 32) | (hashes & 0xFFFFFFFF)

    def checks(self, length: int) -> np.ndarray:
        """Return a second 64-bit hash to resolve key collisions, which only affect correctness at the last level."""
        return _hash_windows(mix64(self.words), length)


def _pack_entries(
    chunks: np.ndarray, keys: np.ndarray, extra_columns: Mapping[str, np.ndarray]
) -> pa.Table:
    """Pack each run of entries with the same chunk and bucket into one row, storing the values as raw bytes."""
    buckets = (keys >> 32).astype(np.int64)
    starts = np.flatnonzero(_run_start_mask(chunks, buckets))
    columns = {"chunk": chunks[starts], "bucket": buckets[starts]}
    for name, values in {"key": keys.astype(np.uint32), **extra_columns}.items():
        offsets = (np.append(starts, len(keys)) * values.itemsize).astype(np.int32)
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, (offsets, values))]
        )
    return pa.table(columns)


def _unpack_column(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def _repeat_per_entry(rows: pa.Table, name: str) -> np.ndarray:
    return np.repeat(
        rows[name].to_numpy(), pc.binary_length(rows["key"]).to_numpy() // 4
    )


def _unpack_keys(rows: pa.Table) -> np.ndarray:
    return (_repeat_per_entry(rows, "bucket").astype(np.uint64) << 32) | _unpack_column(
        rows, "key", np.uint32
    )


def _run_start_mask(*columns: np.ndarray, distance: int = 1) -> np.ndarray:
    """Return a mask of the first ``distance`` entries of each run of equal values in the sorted columns."""
    mask = np.ones(len(columns[0]), bool)
    mask[distance:] = np.any(
        [column[distance:] != column[:-distance] for column in columns], axis=0
    )
    return mask


def _find_candidate_windows(
    level: _Level, docs: pa.Table, repeated_halves: pa.Table | None
) -> pa.Table:
    """Return a chunk's windows whose halves are both repeated, keeping at most two occurrences of each.

    At the last level, these come from the first two documents that contain the window.
    """
    chunk = _Chunk(docs, level.buckets)
    is_candidate = chunk.words_left >= level.length
    if level.half:
        repeated_keys = _unpack_keys(repeated_halves)
        is_repeated = (
            HashTable.of(repeated_keys, np.zeros(len(repeated_keys))).get(
                chunk.keys(level.half)
            )
            != MISSING
        )
        is_candidate &= is_repeated & np.roll(is_repeated, level.half - level.length)
    keys = chunk.keys(level.length)[is_candidate]
    extra_columns = {}
    if level.is_last:
        check_hashes = chunk.checks(level.length)[is_candidate]
        doc_ids = chunk.doc_ids[is_candidate]
        order = np.lexsort((check_hashes, keys))
        order = order[_run_start_mask(keys[order], check_hashes[order], doc_ids[order])]
        order = order[_run_start_mask(keys[order], check_hashes[order], distance=2)]
        keys = keys[order]
        extra_columns = {"check": check_hashes[order], "doc_id": doc_ids[order]}
    else:
        keys.sort()
        keys = keys[_run_start_mask(keys, distance=2)]
    return _pack_entries(
        np.full(len(keys), docs["chunk"][0].as_py()), keys, extra_columns
    )


def _find_repeated_windows(level: _Level, candidates: pa.Table) -> pa.Table:
    """Return each chunk's candidates that occur at least twice in this bucket.

    At the last level, also return the smallest ``doc_id`` that contains each window.
    """
    candidates = candidates.sort_by("chunk")
    chunks = _repeat_per_entry(candidates, "chunk")
    keys = _unpack_keys(candidates)
    key_columns = (
        [_unpack_column(candidates, "check", np.uint64), keys]
        if level.is_last
        else [keys]
    )
    order = np.lexsort(key_columns) if level.is_last else np.argsort(keys)
    is_run_start = _run_start_mask(*(column[order] for column in key_columns))
    window_ids = np.empty(len(keys), np.int64)
    window_ids[order] = np.cumsum(is_run_start) - 1
    output_mask = (np.bincount(window_ids)[window_ids] > 1) & _run_start_mask(
        chunks, window_ids
    )
    extra_columns = {}
    if level.is_last:
        min_doc_ids = np.minimum.reduceat(
            _unpack_column(candidates, "doc_id", np.int64)[order],
            np.flatnonzero(is_run_start),
        )
        extra_columns = {
            "check": key_columns[0][output_mask],
            "doc_id": min_doc_ids[window_ids[output_mask]],
        }
    return _pack_entries(chunks[output_mask], keys[output_mask], extra_columns)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""
    words = _WORD_WITH_SPACE.findall(text)
    bounds = [0, *(bound for span in spans for bound in span), len(words)]
    return b"".join(
        b"".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    ).rstrip()


def _remove_repeated_windows(
    level: _Level, docs: pa.Table, repeated_windows: pa.Table
) -> pa.Table:
    """Remove from a chunk's documents every word in a window that also occurs in an earlier document."""
    chunk = _Chunk(docs, level.buckets)
    check_hashes = _unpack_column(repeated_windows, "check", np.uint64)
    match_indices = HashTable.of(check_hashes, np.arange(len(check_hashes))).get(
        chunk.checks(level.length)
    )
    starts = np.flatnonzero(
        (match_indices != MISSING) & (chunk.words_left >= level.length)
    )
    match_indices = match_indices[starts]
    is_same_window = (
        _unpack_keys(repeated_windows)[match_indices]
        == chunk.keys(level.length)[starts]
    )
    starts = starts[
        is_same_window
        & (
            _unpack_column(repeated_windows, "doc_id", np.int64)[match_indices]
            < chunk.doc_ids[starts]
        )
    ]

    rows = np.searchsorted(chunk.offsets, starts, "right") - 1
    is_span_start = _run_start_mask(rows) | (np.diff(starts, prepend=0) > level.length)
    positions = starts - chunk.offsets[rows]
    spans = [[] for _ in chunk.texts]
    for row, first, last in zip(
        rows[is_span_start],
        positions[is_span_start].tolist(),
        positions[np.roll(is_span_start, -1)].tolist(),
    ):
        spans[row].append((first, last + level.length))
    return pa.table(
        {
            "doc_id": chunk.docs["doc_id"],
            "n_words": chunk.lengths,
            "text": pa.array(
                [
                    _remove_spans(text, doc_spans) if doc_spans else text
                    for text, doc_spans in zip(chunk.texts, spans)
                ]
            ),
            "removed_spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
            ),
        }
    )


def _count_level(
    chunks: DataFrame, level: _Level, repeated_halves: DataFrame | None
) -> DataFrame:
    """Find the repeated windows at one level and return them as packed rows for each chunk."""
    by_chunk = chunks.groupBy("chunk")
    if repeated_halves is None:
        candidates_df = by_chunk.applyInArrow(
            lambda docs: _find_candidate_windows(level, docs, None), level.schema()
        )
    else:
        cogrouped = by_chunk.cogroup(repeated_halves.groupBy("chunk"))
        candidates_df = cogrouped.applyInArrow(
            lambda docs, halves: _find_candidate_windows(level, docs, halves),
            level.schema(),
        )
    repeated_df = candidates_df.groupBy("bucket").applyInArrow(
        lambda rows: _find_repeated_windows(level, rows), level.schema()
    )
    return materialize_to_storage(repeated_df, f"repeated-windows-{level.length}")


def drop_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, deduplicated ``text`` and ``removed_spans``.

    A word is removed if it is in a window of ``window_words`` words that also occurs in a document with a
    smaller id. Windows are matched against the original input. Repeats within one document, or across rows
    that share an id, are kept. Null ids sort last, and null text is treated as empty. Spans are zero-based
    word ranges ``[start, end)``. Windows are compared by more than 96 hash bits. Other input columns are
    ignored.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    spark = docs.sparkSession
    texts_df = select_doc_texts(docs)
    required_chunks = (
        texts_df.selectExpr("coalesce(sum(octet_length(text) + 64), 0)").first()[0]
        // CHUNK_BYTES.value(spark)
        + 1
    )
    min_partitions = min(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    n_chunks = max(min_partitions, required_chunks)
    n_buckets = max(min_partitions, required_chunks // _CHUNKS_PER_BUCKET)
    chunks_df = texts_df.selectExpr(
        f"pmod(xxhash64(doc_id, text), {n_chunks}) AS chunk",
        "doc_id",
        "CAST(text AS binary) AS text",
    )

    lengths = get_level_lengths(window_words)
    repeated_df = None
    levels = [
        _Level(length, half, length == window_words, n_buckets)
        for half, length in zip([0, *lengths], lengths)
    ]
    for level in levels:
        repeated_df = _count_level(chunks_df, level, repeated_df)
        if repeated_df.isEmpty():
            repeated_df = spark.createDataFrame([], levels[-1].schema())
            break

    deduplicated_df = (
        chunks_df.groupBy("chunk")
        .cogroup(repeated_df.groupBy("chunk"))
        .applyInArrow(
            lambda docs, windows: _remove_repeated_windows(levels[-1], docs, windows),
            "doc_id bigint, n_words bigint, text binary, removed_spans array<struct<start: int, end: int>>",
        )
    )
    n_removed = expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
    )
    return deduplicated_df.select(
        "doc_id", "n_words", n_removed, col("text").cast("string"), "removed_spans"
    )
