"""Detect benchmark contamination in training documents, including passages with word substitutions.

Both sides are hashed with spaced seeds (Ma, Tromp and Li, 2002): fixed masks that select a subset of the
words in a window. Candidates are found by joining on the seed hash, then verified by comparing their context.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystick.llm.frames import (
    materialize_to_storage,
    select_doc_texts,
    limit_arrow_batch_size,
    exclude_docs,
)
from tallystick.llm.hashing import hash_strings, lengths_to_offsets, combine_hashes
from tallystick.operators.keyed import aggregate, adaptive_join

# Kana and Han characters are written without spaces, so each counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_SEED_SCHEMA = "n_words int, start int, span int, seed bigint, context array<int>"
_MAX_BLOOM_BLOCKS = 1 << 22

# Padding for benchmark items. Word hashes are odd and documents are zero-padded, so this matches neither.
_PADDING_HASH = 2


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items too short for that must match in full, and items with fewer than ``min_item_words`` words are
    ignored. In ``masks``, 1 includes a word and 0 skips it. The masks are validated to be lossless: for any
    set of substituted positions, at least one mask fits in the window without including any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111011", "111001111", "11001010111")
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not self.masks or not all(
            re.fullmatch("1([01]*1)?", mask) for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and starts and ends with a one"
            )
        if (
            max(map(len, self.masks)) > self.window
            or min(map(len, self.masks)) > self.min_item_words
        ):
            raise ValueError(
                "every mask must fit into the window, and one into the shortest item"
            )
        mask_placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in mask_placements
            ):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed hit within its window."""
        return self.window - min(map(len, self.masks))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def tokenize_normalized(text: str) -> list[str]:
    """Split text into alphanumeric tokens after NFKC normalization and case folding."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


def _generate_seed_batches(
    batch: pa.RecordBatch,
    rule: OverlapRule,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of an ``(id, text)`` batch that pass ``seed_filter``, with their context word hashes."""
    hashed_texts = [
        hash_strings(tokenize_normalized(text)) for text in batch["text"].to_pylist()
    ]
    lengths = np.array([len(text) for text in hashed_texts], np.int32)
    # Pack all texts into one array, separated by zeros. Setting the lowest bit keeps word hashes nonzero.
    starts = lengths_to_offsets(lengths + rule.window) + rule.window
    word_hashes = np.zeros(starts[-1], np.uint64)
    for start, text in zip(starts, hashed_texts):
        word_hashes[start : start + len(text)] = text | 1
    context_offsets = np.arange(-rule.lead, rule.window)
    for mask in rule.masks:
        shifted = [
            word_hashes[offset : offset + len(word_hashes) - len(mask)]
            for offset in _mask_offsets(mask)
        ]
        seeds = combine_hashes(shifted[0] + np.uint64(int(mask, 2)), *shifted[1:])
        positions = np.flatnonzero(
            (shifted[0] != 0) & (shifted[-1] != 0) & seed_filter(seeds)
        )
        row_indices = np.searchsorted(starts, positions, "right") - 1
        contexts = (
            word_hashes[positions[:, None] + context_offsets].astype(np.int32).ravel()
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices),
                "n_words": lengths[row_indices],
                "start": (positions - starts[row_indices]).astype(np.int32),
                "span": np.full(len(positions), len(mask), np.int32),
                "seed": seeds[positions].view(np.int64),
                "context": pa.ListArray.from_arrays(
                    np.arange(len(positions) + 1) * len(context_offsets), contexts
                ),
            }
        )


def _extract_seeds(
    df: DataFrame,
    id_col: str,
    rule: OverlapRule,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_seed_batches(batch, rule, seed_filter)

    texts = df.selectExpr(
        f"{id_col} AS id", "make_valid_utf8(CAST(text AS string)) AS text"
    ).filter("text IS NOT NULL")
    return texts.mapInArrow(generate_seeds, f"id {texts.dtypes[0][1]}, {_SEED_SCHEMA}")


def _build_bloom_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build and broadcast a Bloom filter over the materialized ``seeds``, and return its membership test.

    Each seed sets two bits in one 64-bit block. The filter is capped at 32 MB regardless of benchmark size.
    """
    num_blocks = min(_MAX_BLOOM_BLOCKS, 4 << seeds.count().bit_length())
    seed_bits = seeds.selectExpr(
        f"(seed >> 12) & {num_blocks - 1} AS cell",
        "shiftleft(1L, seed & 63) | shiftleft(1L, (seed >> 6) & 63) AS bits",
    )
    nonempty_blocks = aggregate(seed_bits, ["cell"], bits="bit_or(bits)").toArrow()
    blocks = np.zeros(num_blocks, np.uint64)
    blocks[nonempty_blocks["cell"].to_numpy()] = (
        nonempty_blocks["bits"].to_numpy().view(np.uint64)
    )
    broadcast_blocks = seeds.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bits = (1 << (hashes & 63)) | (1 << ((hashes >> 6) & 63))
        return (
            broadcast_blocks.value[((hashes >> 12) & (num_blocks - 1)).view(np.int64)]
            & bits
            == bits
        )

    return might_contain


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find all overlaps between documents and ``benchmark`` items (columns ``item_id`` and ``text``).

    Returns ``doc_id``, ``item_id``, the range ``start_word`` to ``end_word`` (exclusive) that the verified
    hits span in the document's normalized words, and ``item_start_word``. Null and empty texts never match.
    Items with identical text are reported under their smallest id, and duplicate rows are reported once.

    Document text is never shuffled: the scan only emits seeds that pass a broadcast Bloom filter.
    """
    limit_arrow_batch_size(docs.sparkSession)
    items = aggregate(benchmark, ["text"], item_id="min(item_id)")
    item_seeds = _extract_seeds(
        items, "item_id", rule, lambda seeds: np.ones(len(seeds), bool)
    )
    item_seeds = materialize_to_storage(
        item_seeds.filter(f"n_words >= {rule.min_item_words}").selectExpr(
            "seed",
            "id AS item_id",
            "start AS item_start",
            f"transform(context, word -> if(word = 0, {_PADDING_HASH}, word)) AS item_context",
            f"least(n_words, {rule.window - rule.substitutions}) AS needed",
        ),
        "benchmark-seeds",
    )
    candidates = _extract_seeds(
        select_doc_texts(docs), "doc_id", rule, _build_bloom_filter(item_seeds)
    )
    candidates = materialize_to_storage(
        candidates.selectExpr("id AS doc_id", "start", "span", "seed", "context"),
        "suspect-seeds",
    )
    context_width = rule.lead + rule.window
    hits = adaptive_join(
        candidates,
        item_seeds,
        ["seed"],
        "inner",
        row_bytes=f"{64 + 4 * context_width}",
        salt_by="doc_id",
    )

    match_exprs = [
        f"int(context[{i}] = item_context[{i}])" for i in range(context_width)
    ]
    window_sums = (
        " + ".join(match_exprs[start : start + rule.window])
        for start in range(rule.lead + 1)
    )
    verified = hits.filter(
        " OR ".join(f"{match_count} >= needed" for match_count in window_sums)
    )
    return aggregate(
        verified.selectExpr("*", "start - item_start AS alignment"),
        ["doc_id", "item_id", "alignment"],
        start_word="min(start)",
        end_word="max(start + span)",
        item_start_word="min(item_start)",
    ).drop("alignment")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the overlapping item count and the longest overlap for each row.

    Rows with the same id get the same result. Rows with a null id are never flagged.
    """
    overlap_stats = aggregate(
        find_benchmark_overlaps(docs, benchmark, rule),
        ["doc_id"],
        n_items="count(DISTINCT struct(item_id))",
        overlap_words="CAST(max(end_word - start_word) AS bigint)",
    )
    doc_ids = select_doc_texts(docs).select("doc_id")
    joined = adaptive_join(
        doc_ids,
        materialize_to_storage(overlap_stats, "contaminated"),
        ["doc_id"],
        salt_by="doc_id",
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(overlap_words, 0) AS overlap_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_docs(docs, find_benchmark_overlaps(docs, benchmark, rule))
