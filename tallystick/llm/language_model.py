"""Language identification using naive Bayes over hashed trigrams of a text's lowercased UTF-8 bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tallystick.llm.frames import draw, limit_arrow_batch_size, map_lookup
from tallystick.llm.hashing import lengths_to_offsets
from tallystick.llm.text import readable
from tallystick.operators.keyed import top_n_per_key

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 900
MAX_LANGUAGES = 256

_HASH_BITS = 16
_NUM_BUCKETS = 1 << _HASH_BITS

# Fraction of each language's probability mass spread uniformly to cover trigrams unseen in training.
_SMOOTHING_WEIGHT = 0.01

# Each byte appears in three trigrams, so scale the scores to avoid counting it three times.
_EVIDENCE_PER_TRIGRAM = 1 / 3

_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


class TrigramModel(NamedTuple):
    """Trigram log probabilities, one row per language. The last row, ``und``, is a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every trigram centered on a letter, and each text's offset into that array."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *lowercased, b" "]).translate(_LETTERS_ONLY_TABLE), np.uint8
    ).astype(np.uint32)
    is_letter = data[1:-1] != _SPACE
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[is_letter]
    offsets = lengths_to_offsets(is_letter)[
        lengths_to_offsets([len(text) + 1 for text in lowercased])
    ]
    return ((trigrams * np.uint32(0x9E3779B1)) >> (32 - _HASH_BITS)).astype(
        np.intp
    ), offsets


def train_trigram_model(
    labeled_df: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> TrigramModel:
    """Train on up to ``texts_per_language`` distinct, untruncated texts per language, sampled by hash.

    ``labeled_df`` must have ``text`` and ``lang`` columns. Rows missing either value are ignored. If no rows
    remain, the model contains only ``und``.
    """
    valid_df = labeled_df.select(
        readable("text").alias("text"), col("lang").cast("string")
    )
    valid_df = valid_df.filter(f"lang NOT IN ('', '{UNDETERMINED}')")
    text_counts = dict(
        valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    sample_rate = map_lookup(
        col("lang"),
        {lang: 4 * texts_per_language / count for lang, count in text_counts.items()},
        "double",
    )
    downsampled_df = valid_df.filter((col("text") != "") & (draw("text") < sample_rate))
    sample_df = top_n_per_key(
        downsampled_df.distinct(), ["lang"], [draw("text")], texts_per_language, "place"
    )

    def count_trigrams(group: pa.Table) -> pa.Table:
        batches = group.to_batches(max_chunksize=64)
        counts = sum(
            np.bincount(_hash_trigrams(batch["text"])[0], minlength=_NUM_BUCKETS)
            for batch in batches
        )
        return pa.table({"lang": group["lang"][:1], "counts": [counts]})

    count_rows = (
        sample_df.groupBy("lang")
        .applyInArrow(count_trigrams, "lang string, counts array<bigint>")
        .collect()
    )
    counts_by_lang = {
        lang: np.array(counts) for lang, counts in sorted(count_rows) if any(counts)
    }
    probabilities = [
        (1 - _SMOOTHING_WEIGHT) * counts / counts.sum()
        + _SMOOTHING_WEIGHT / _NUM_BUCKETS
        for counts in counts_by_lang.values()
    ]
    return TrigramModel(
        (*counts_by_lang, UNDETERMINED),
        np.log([*probabilities, np.full(_NUM_BUCKETS, 1 / _NUM_BUCKETS)]).astype(
            np.float32
        ),
    )


def log_likelihoods(
    spark: SparkSession, model: TrigramModel, text: Column | str
) -> Column:
    """Return the full text's log likelihood per language minus the maximum, or null if it has no letters."""
    limit_arrow_batch_size(spark)
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_probabilities)

    def score(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(broadcast_log_probs.value)))
        for lang_idx, log_probs in enumerate(broadcast_log_probs.value):
            scores[has_letters, lang_idx] = np.add.reduceat(
                log_probs[buckets], offsets[:-1][has_letters], dtype=np.float64
            )
        scores = (scores - scores.max(axis=1, keepdims=True)) * _EVIDENCE_PER_TRIGRAM
        row_offsets = np.arange(len(texts) + 1) * scores.shape[1]
        return pa.ListArray.from_arrays(
            row_offsets, scores.ravel(), mask=pa.array(~has_letters)
        )

    return arrow_udf(score, "array<double>")(readable(text))
