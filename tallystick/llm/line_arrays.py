"""The two costliest steps of ``line_dedup`` on whole arrays in Python, for less CPU time.

SQL interprets a lambda function anew for every token, and shuffles every posting as a row of its own.
"""

from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystick.llm.frames import get_shuffle_partitions, limit_arrow_batch_size
from tallystick.llm.hashing import (
    HashTable,
    lengths_to_offsets,
    combine_hashes,
    hash_words,
)
from tallystick.operators.hot_keys import sample_split_points

_NUM_COUNTERS = 1 << 20
_COUNTERS_PER_ROW = 1 << 12
_POSTINGS_PER_BUCKET = 500_000
_PAIRS_PER_STEP = 200_000

_SEPARATORS = b"\t\r\n"

# Tokens are sorted as single numbers: the line in 14 bits, above the commonness in 8 and the hash in 42.
_RANK_BITS, _HASH_BITS = 50, 42
_LINES_PER_SORT = 1 << (64 - _RANK_BITS)

_LINE_FIELDS = {
    "doc_id": "i8",
    "line_no": "i4",
    "size": "i4",
    "bits": "u8",
    "half_bits": "u8",
    "settled": "?",
}
_POSTING_DTYPE = np.dtype(
    [*_LINE_FIELDS.items(), ("token", "u4"), ("rest", "i4"), ("is_guest", "?")]
)


def _ceil_fraction(share: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-share.numerator * sizes.astype(np.int64) // share.denominator)


def _enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs, the number of its run and its place in it."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)


def _estimate_log_frequencies(texts: DataFrame) -> np.ndarray:
    """For each of a fixed number of cells, the logarithm of how often the tokens that hash to it occur."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            hashes, _ = hash_words(np.asarray(batch["text"]), _SEPARATORS)
            np.add.at(counts, _counter_indices(hashes), 1)
        rows = [
            row.tobytes()
            for row in counts.astype(np.float32).reshape(-1, _COUNTERS_PER_ROW)
        ]
        yield pa.record_batch({"row": np.arange(len(rows)), "cells": rows})

    def add_up(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.ones(_COUNTERS_PER_ROW)
        for batch in batches:
            counts += sum(
                np.frombuffer(cells, np.float32) for cells in batch["cells"].to_pylist()
            )
        yield pa.record_batch(
            {
                "row": [key[0].as_py()],
                "cells": [(4 * np.log2(counts)).astype(np.uint8).tobytes()],
            }
        )

    tallies = texts.selectExpr("binary(text) AS text").mapInArrow(
        tally, "row bigint, cells binary"
    )
    levels = np.zeros((_NUM_COUNTERS // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), np.uint8)
    for row, cells in (
        tallies.groupBy("row").applyInArrow(add_up, tallies.schema).collect()
    ):
        levels[row] = np.frombuffer(cells, np.uint8)
    return levels.ravel()


def build_line_signatures(
    texts: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """The ``lines`` of ``texts``, with each ``line`` replaced by its size, its bitmap and its prefix."""
    limit_arrow_batch_size(texts.sparkSession)
    commonness = texts.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(texts)
    )

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = hash_words(np.asarray(batch["line"]), _SEPARATORS)
        ranks = commonness.value[_counter_indices(hashes)].astype(
            np.uint64
        ) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        tokens = np.sort(
            np.repeat(np.arange(len(batch), dtype=np.uint64) << _RANK_BITS, counts)
            | ranks
        )
        tokens = tokens[np.diff(tokens, prepend=~tokens[:1]) != 0]
        sizes = np.bincount((tokens >> _RANK_BITS).view(np.int64), minlength=len(batch))
        offsets = lengths_to_offsets(sizes)
        bit = (tokens >> 32) & 63

        def parities(flips: np.ndarray) -> np.ndarray:
            so_far = np.bitwise_xor.accumulate(np.append(np.uint64(0), flips))[offsets]
            return (so_far[1:] ^ so_far[:-1]).view(np.int64)

        lengths = np.minimum(sizes - _ceil_fraction(threshold, sizes) + 1, sizes)
        line, position = _enumerate_runs(lengths)
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            tokens[offsets[line] + position].astype(np.int32),
        )
        found = [
            sizes.astype(np.int32),
            parities(1 << bit),
            parities((tokens >> 38 & 1) << bit),
            prefixes,
        ]
        return pa.record_batch([*batch.columns[:-1], *found], names)

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                describe(batch.slice(at, _LINES_PER_SORT))
                for at in range(0, len(batch), _LINES_PER_SORT)
            )

    described = lines.drop("line").selectExpr(
        "*", "0 AS size", "0L AS bits", "0L AS half_bits", "array(0) AS prefix"
    )
    names = described.columns
    given = lines.selectExpr("* EXCEPT (line)", "binary(line) AS line")
    return given.mapInArrow(describe_all, described.schema.toNullable())


def _build_postings(lines: pa.RecordBatch, salts_of: HashTable) -> np.ndarray:
    """One posting per line and token of its prefix. Under a hot token, an open line is a guest in all other salts."""
    line, position = _enumerate_runs(lines["prefix"].value_lengths().to_numpy())
    fields = {
        name: np.asarray(lines[name]).astype(kind)
        for name, kind in _LINE_FIELDS.items()
    }
    tokens = lines["prefix"].flatten().to_numpy().view(np.uint32)
    salts = np.maximum(salts_of.get(tokens.astype(np.uint64)), 1)
    homes = (
        combine_hashes(
            *(fields[name].astype(np.uint64) for name in ("doc_id", "line_no"))
        ).view(np.int64)
        >> 1
    )
    source, away = _enumerate_runs(np.where(fields["settled"][line], 1, salts))
    postings = np.empty(len(source), _POSTING_DTYPE)
    line = line[source]
    for name, values in fields.items():
        postings[name] = values[line]
    postings["token"] = tokens[source] + (homes[line] + away) % salts[source]
    postings["rest"], postings["is_guest"] = (
        postings["size"] - position[source],
        away > 0,
    )
    return postings


def _join_postings(
    probes: np.ndarray, index: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Join postings that are sorted by token and size, with the length, positional and bitmap filters."""
    index = index[
        index["rest"] >= _ceil_fraction(2 * threshold / (1 + threshold), index["size"])
    ]
    listed = index["token"].astype(np.int64) << 31 | index["size"]
    under = probes["token"].astype(np.int64) << 31
    firsts = np.searchsorted(listed, under | _ceil_fraction(threshold, probes["size"]))
    lengths = np.searchsorted(listed, under | probes["size"], "right") - firsts
    for step in np.split(
        np.arange(len(probes)),
        np.flatnonzero(np.diff(lengths_to_offsets(lengths) // _PAIRS_PER_STEP)),
    ):
        probe, offset = _enumerate_runs(lengths[step])
        one, other = probes.take(step[probe]), index.take(firsts[step][probe] + offset)
        sizes = one["size"] + other["size"]
        half = one["half_bits"] ^ other["half_bits"]
        differing = np.bitwise_count(half) + np.bitwise_count(
            half ^ one["bits"] ^ other["bits"]
        )
        needed = _ceil_fraction(threshold / (1 + threshold), sizes)
        passes = (np.minimum(one["rest"], other["rest"]) >= needed) & (
            differing <= sizes - 2 * needed
        )
        passes &= (one["doc_id"] != other["doc_id"]) | (
            one["line_no"] != other["line_no"]
        )
        places = (
            side[name][passes]
            for side in (one, other)
            for name in ("doc_id", "line_no")
        )
        yield pa.record_batch(
            list(places), ["doc_id", "line_no", "other_doc_id", "other_line_no"]
        )


def find_candidate_pairs(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """The places of every pair of ``lines``, not both ``settled``, that passes the filters, some several times."""
    tokens = lines.selectExpr("explode(prefix) AS token")
    hot = Counter(
        int(cut.place) % 2**32
        for cut in sample_split_points(tokens, ["token"], "double(token)")
    )
    salts_of = HashTable.of(
        np.array(list(hot), np.uint64), np.array(list(hot.values())) + 1
    )
    buckets = max(
        get_shuffle_partitions(lines.sparkSession),
        tokens.count() // _POSTINGS_PER_BUCKET,
    )

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        postings = _build_postings(batch, salts_of)
        postings = postings.take(np.argsort(postings["token"] % buckets))
        numbers, starts = np.unique(postings["token"] % buckets, return_index=True)
        packed = [part.tobytes() for part in np.split(postings, starts)[1:]]
        return pa.record_batch(
            {
                "bucket": numbers.astype(np.int64),
                "postings": pa.array(packed, pa.binary()),
            }
        )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = np.frombuffer(
            b"".join(part for batch in batches for part in batch["postings"].tolist()),
            _POSTING_DTYPE,
        )
        postings = postings.take(
            np.argsort(postings["token"].astype(np.int64) << 31 | postings["size"])
        )
        settled = postings.compress(postings["settled"])
        still_open = postings.compress(~postings["settled"])
        yield from _join_postings(
            still_open, postings.compress(~postings["is_guest"]), threshold
        )
        yield from _join_postings(settled, still_open, threshold)

    packed = lines.fillna({"settled": False}).mapInArrow(
        lambda rows: map(pack, rows), "bucket bigint, postings binary"
    )
    places = "doc_id bigint, line_no int, other_doc_id bigint, other_line_no int"
    return packed.groupBy("bucket").applyInArrow(join, places)
