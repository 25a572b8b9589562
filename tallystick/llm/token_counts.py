"""Map-side BPE token counting, using a two-tier lookup of each pre-token's token count.

The first tier is a broadcast hash table of the corpus's frequent pre-tokens. The second is a bounded cache
in each Python worker. Only pre-tokens that miss both are encoded. No step shuffles: even the frequent
pre-tokens are found by merging one fixed-size summary per task through shared storage.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from tallystick.llm.frames import (
    cache_per_worker,
    materialize_to_storage,
    limit_arrow_batch_size,
)
from tallystick.llm.hashing import MISSING, HashTable, hash_strings, lengths_to_offsets
from tallystick.llm.text import readable
from tallystick.llm.vocabulary import Vocabulary, read_tokenizer
from tallystick.settings import Setting

TABLE_ENTRIES = 100_000
CACHE_ENTRIES = 200_000

# Merge fan-in: the number of summaries that each task merges.
SUMMARIES_PER_MERGE = Setting("spark.tallystick.summariesPerMerge", 16)

# Longer pre-tokens fall through to the worker cache, so summaries are bounded in bytes as well as entries.
_MAX_PRE_TOKEN_BYTES = 128

_SUMMARY_SCHEMA = "pre_token string, occurrences bigint"


def _merge_top_k(
    count_batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts in bounded memory and keep the ``k`` most frequent pre-tokens."""

    def aggregate_top_k(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_pre_token = pa.Table.from_batches(batches).group_by(
            "pre_token", use_threads=False
        )
        totals = by_pre_token.aggregate([("occurrences", "sum")])
        top_indices = np.argsort(-totals["occurrences_sum"].to_numpy())[:k]
        return (
            totals.take(top_indices)
            .rename_columns({"occurrences_sum": "occurrences"})
            .cast(batches[0].schema)
            .to_batches()
        )

    buffer = []
    for batch in count_batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > 6 * k:
            buffer = aggregate_top_k(buffer)
    yield from aggregate_top_k(buffer) if buffer else ()


def find_frequent_pre_tokens(
    texts_df: DataFrame, get_vocabulary: Callable[[], Vocabulary], k: int
) -> list[str]:
    """Return up to ``k`` frequent pre-tokens from across the ``text`` column.

    Summaries evict their least frequent entries, so the ranking is approximate. Token counts are unaffected.
    """

    def count_pre_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens = chain.from_iterable(
            map(get_vocabulary().pre_tokens, batch["text"].to_pylist())
        )
        counts = pa.array(list(pre_tokens), pa.string()).value_counts()
        is_short = pc.less_equal(
            pc.binary_length(counts.field("values")), _MAX_PRE_TOKEN_BYTES
        )
        return pa.record_batch(
            counts.filter(is_short).flatten(), names=["pre_token", "occurrences"]
        )

    summaries_df = materialize_to_storage(
        texts_df.mapInArrow(
            lambda batches: _merge_top_k(map(count_pre_tokens, batches), k),
            _SUMMARY_SCHEMA,
        ),
        "tallies",
    )
    n_tasks = len(summaries_df.inputFiles())
    while n_tasks > 1:
        n_tasks = math.ceil(
            n_tasks / max(2, SUMMARIES_PER_MERGE.value(texts_df.sparkSession))
        )
        merged_df = summaries_df.coalesce(n_tasks).mapInArrow(
            lambda batches: _merge_top_k(batches, k), _SUMMARY_SCHEMA
        )
        summaries_df = materialize_to_storage(merged_df, "tallies")
    return summaries_df.select("pre_token").toArrow()["pre_token"].to_pylist()


class TokenCounter:
    """Per-worker two-tier token counter. The cache has two generations, so recently used entries survive eviction."""

    def __init__(
        self, source: str, keys: np.ndarray, lengths: np.ndarray, cache_entries: int
    ):
        self._vocabulary = Vocabulary(source)
        self._frequent = HashTable(keys, lengths)
        self._cache_entries = cache_entries
        self._recent: dict[int, int] = {}
        self._older: dict[int, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens_by_text = [self._vocabulary.pre_tokens(text) for text in texts]
        pre_tokens = list(chain.from_iterable(pre_tokens_by_text))
        keys = hash_strings(pre_tokens)
        lengths = self._frequent.get(keys)
        misses = np.flatnonzero(lengths == MISSING)
        missed_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        lengths[misses] = self._through_cache(
            missed_keys.tolist(), [pre_tokens[i] for i in misses[first_indices]]
        )[inverse]
        return np.diff(
            lengths_to_offsets(lengths)[
                lengths_to_offsets(
                    [len(text_pre_tokens) for text_pre_tokens in pre_tokens_by_text]
                )
            ]
        )

    def _through_cache(self, keys: list[int], pre_tokens: list[str]) -> np.ndarray:
        lengths = np.array(
            [self._recent.get(key) or self._older.get(key, MISSING) for key in keys],
            np.int32,
        )
        misses = np.flatnonzero(lengths == MISSING)
        lengths[misses] = self._vocabulary.encode([pre_tokens[i] for i in misses])[1]
        if len(self._recent) >= self._cache_entries:
            self._recent, self._older = {}, self._recent
        self._recent.update(zip(keys, lengths.tolist()))
        return lengths


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    table_entries: int = TABLE_ENTRIES,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each row's full ``text``, without BOS or EOS tokens.

    Null and empty texts count as zero, and a special token's string counts as one token. Rows are processed
    independently, so duplicate rows and null ids need no special handling. Existing columns with either name
    are overwritten. ``table_entries`` and ``cache_entries`` only affect performance. Pre-tokens are keyed by
    a 64-bit hash, so each table slot takes 12 bytes.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    limit_arrow_batch_size(spark)
    text = readable("text").alias("text")
    frequent_pre_tokens = find_frequent_pre_tokens(
        docs.select(text),
        cache_per_worker(spark, Vocabulary, tokenizer_json),
        table_entries,
    )
    lookup_table = HashTable.of(
        hash_strings(frequent_pre_tokens),
        Vocabulary(tokenizer_json).encode(frequent_pre_tokens)[1],
    )
    get_counter = cache_per_worker(
        spark, TokenCounter, tokenizer_json, *lookup_table, cache_entries
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts.to_pylist()), pa.int64())

    n_bytes = octet_length(coalesce("text", lit(""))).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": arrow_udf(count_batch_tokens, "bigint")(text)}
    )
