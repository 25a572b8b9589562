"""BPE encoding and decoding of full texts, with token ids matching the ``tokenizers`` library."""

from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size

from tallystick.llm.frames import cache_per_worker, limit_arrow_batch_size
from tallystick.llm.hashing import lengths_to_offsets
from tallystick.llm.text import readable
from tallystick.llm.vocabulary import Vocabulary, read_tokenizer

# Encoding uses about 40x the input size in memory, and a worker retains its peak allocation.
_SLICE_BYTES = 1 << 19


def _convert_in_slices(
    convert_fn: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply ``convert_fn`` to a batch in small slices of whole texts, then release unused memory to the OS."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // _SLICE_BYTES
    )
    boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    converted = pa.concat_arrays(
        [convert_fn(texts[start:end]) for start, end in pairwise(boundaries)]
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return converted


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text as token ids. BPE merges run once per distinct pre-token in the batch."""
    pre_tokens = [vocabulary.pre_tokens(text) for text in texts.to_pylist()]
    dict_encoded = pa.array(
        list(chain.from_iterable(pre_tokens)), pa.large_string()
    ).dictionary_encode()
    ids, lengths = vocabulary.encode(np.asarray(dict_encoded.dictionary).tolist())
    ids_per_pre_token = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        dict_encoded.indices
    )
    text_offsets = ids_per_pre_token.offsets.take(
        lengths_to_offsets([len(text) for text in pre_tokens])
    )
    return pa.ListArray.from_arrays(text_offsets, ids_per_pre_token.values)


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text. Null lists are treated as empty; null or unknown ids are skipped."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    tokens = pa.array(vocabulary.spellings, pa.binary()).take(masked_ids)
    valid_prefix_counts = lengths_to_offsets(np.asarray(tokens.is_valid()))
    offsets = valid_prefix_counts[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()), vocabulary.separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = encode_texts(vocabulary, texts)
    return pa.StructArray.from_arrays(
        [ids, decode_ids(vocabulary, ids)], ["token_ids", "decoded_text"]
    )


class BpeCodec:
    """Shuffle-free encode and decode column functions. The tokenizer file is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        limit_arrow_batch_size(spark)
        self._vocabulary = cache_per_worker(
            spark, Vocabulary, read_tokenizer(tokenizer_path)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids, without adding BOS or EOS. Special-token strings map to their ids."""
        vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return _convert_in_slices(partial(encode_texts, vocabulary()), texts)

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression using the ids.
        return arrow_udf(encode, "array<int>").asNondeterministic()(readable(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens."""
        vocabulary = self._vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            return decode_ids(vocabulary(), id_lists)

        return arrow_udf(decode, "string")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``decoded_text``. Uses one Python worker; separate calls need two."""
        vocabulary = self._vocabulary

        def round_trip(texts: pa.Array) -> pa.Array:
            return _convert_in_slices(partial(_encode_and_decode, vocabulary()), texts)

        return arrow_udf(
            round_trip, "token_ids array<int>, decoded_text string"
        ).asNondeterministic()(readable(text))


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each full ``text`` and add ``token_ids``, ``n_tokens`` and ``decoded_text`` to ``docs``.

    Null and empty texts have no tokens and decode to the empty string. Rows are processed independently, so
    duplicate rows and null ids need no special handling. Input columns with these three names are overwritten.
    """
    encoded_df = docs.withColumn(
        "token_ids", BpeCodec(docs.sparkSession, tokenizer_path).round_trip("text")
    )
    ids = col("token_ids.token_ids")
    text = col("token_ids.decoded_text")
    return encoded_df.withColumns(
        {"token_ids": ids, "n_tokens": size(ids).cast("bigint"), "decoded_text": text}
    )
