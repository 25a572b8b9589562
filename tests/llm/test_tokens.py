"""Test BPE encoding, decoding and token counting against the ``tokenizers`` library."""

import hashlib
import json
import os
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystick.llm import bpe, queries, token_counts
from tallystick.llm.frames import cache_per_worker
from tallystick.llm.merge_tree import MergeRules
from tallystick.llm.vocabulary import STABLE_CHARACTERS, Vocabulary, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_rows,
    capture_plans,
    generate_text,
    table,
)
from tests.support import get_physical_plan

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    "'",
    " ",
    "  ",
    "\n",
    "the",
    "aaa",
]
TEXTS = [*EDGE_CASE_TEXTS, "it's <|endoftext|>x<|startoftext|> 123 e\u0301"]
TEXTS += ["ab" * 30_000, "=" * 20_001, generate_text("long", 100_000)]


@pytest.fixture(
    scope="module", params=[WORD_BPE_PATH, BYTE_BPE_PATH], ids=os.path.basename
)
def both(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(read_tokenizer(request.param)), Tokenizer.from_file(request.param)


def reference_round_trip(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[tuple[list[int], str]]:
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [(ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded]


def assert_matches_reference(tokenizer_pair, texts: list[str]) -> None:
    ids = bpe.encode_texts(tokenizer_pair[0], pa.array(texts, pa.string()))
    assert list(
        zip(ids.to_pylist(), bpe.decode_ids(tokenizer_pair[0], ids).to_pylist())
    ) == reference_round_trip(tokenizer_pair[1], texts)


@given(
    st.lists(
        st.lists(
            st.text() | st.text(STABLE_CHARACTERS) | st.sampled_from(FRAGMENTS)
        ).map("".join)
    )
)
@settings(max_examples=150, deadline=None)
def test_arbitrary_text_matches_reference(both, texts):
    assert_matches_reference(both, texts)


def test_characters_pre_tokenized_in_python_match_reference(both):
    assert_matches_reference(
        both, [f"{c}a{c}{c} {c}1{c}.{c}  {c}'{c}" for c in STABLE_CHARACTERS]
    )


def test_decodes_arbitrary_and_invalid_token_ids(both):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([300, 52_000])) for _ in range(n % 9)]
        for n in range(500)
    ]
    decoded = bpe.decode_ids(
        both[0], pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        both[1].decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", ""]


@pytest.mark.parametrize("n_words", [0, 10, 2000])
def test_merges_leftmost_lowest_rank_pair_first(n_words):
    rng = random.Random(n_words)
    pairs = rng.sample([(left, right) for left in range(8) for right in range(8)], 30)
    rules = {pair: (rank, rng.randrange(8)) for rank, pair in enumerate(pairs)}
    words = [rng.choices(range(3), k=rng.randint(1, 40)) for _ in range(n_words)]
    symbols, lengths = MergeRules(
        [(*pair, merged) for pair, (_, merged) in rules.items()]
    ).apply(
        np.array([symbol for word in words for symbol in word], int),
        np.array([len(word) for word in words], int),
    )
    for word in words:
        while candidates := [
            (*rules[pair], index)
            for index, pair in enumerate(zip(word, word[1:]))
            if pair in rules
        ]:
            _, merged, index = min(candidates)
            word[index : index + 2] = [merged]
    assert (symbols.tolist(), lengths.tolist()) == (
        [s for word in words for s in word],
        [len(w) for w in words],
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    path = tmp_path / "other.json"
    path.write_text(
        json.dumps(
            json.loads(read_tokenizer(WORD_BPE_PATH)) | {"normalizer": {"type": "NFKC"}}
        )
    )
    with pytest.raises(ValueError, match="supported layouts"):
        read_tokenizer(str(path))


def test_sample_documents(spark, sample_dir, sample_docs):
    expected_digests = Counter()
    expected_counts = Counter()
    round_trips = reference_round_trip(
        Tokenizer.from_file(WORD_BPE_PATH), [text for _, text in sample_docs]
    )
    for (doc_id, text), (ids, decoded) in zip(sample_docs, round_trips):
        hashes = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        )
        expected_digests[doc_id, len(ids), *hashes] += 1
        expected_counts[
            doc_id, len((text or "").encode()), len(ids), len(ids) > 2048
        ] += 1
    assert count_rows(queries.bpe_round_trip(spark, sample_dir)) == expected_digests
    assert (
        count_rows(queries.document_token_counts(spark, sample_dir)) == expected_counts
    )


@pytest.mark.parametrize("path", [WORD_BPE_PATH, BYTE_BPE_PATH], ids=os.path.basename)
def test_edge_case_rows_with_undersized_lookup_table_and_cache(crowded, path):
    docs_df = table(crowded, [*enumerate(TEXTS), (3, "one"), (None, "no id")])
    encoded_rows = bpe.encode_and_decode(docs_df, path).collect()
    round_trips = reference_round_trip(
        Tokenizer.from_file(path), [row.text for row in encoded_rows]
    )
    assert [(row.token_ids, row.decoded_text) for row in encoded_rows] == round_trips
    counts_df = token_counts.count_tokens(
        docs_df, path, table_entries=5, cache_entries=3
    )
    expected = Counter(
        (row.doc_id, len((row.text or "").encode()), len(row.token_ids), "word")
        for row in encoded_rows
    )
    assert (
        len(encoded_rows) == docs_df.count()
        and count_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "word") == expected
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_tables_without_text(spark, docs):
    for operator in (bpe.encode_and_decode, token_counts.count_tokens):
        assert count_rows(
            operator(table(spark, docs)), "doc_id", "n_tokens"
        ) == Counter((1, 0) for _ in docs)


def test_finds_frequent_pre_tokens_across_all_partitions(crowded):
    texts_df = table(
        crowded,
        [
            (n, f"{'early' if n < 30 else 'late'} always {chr(0x4E00 + n)}")
            for n in range(90)
        ],
    )
    vocabulary = cache_per_worker(crowded, Vocabulary, read_tokenizer())
    assert token_counts.find_frequent_pre_tokens(texts_df, vocabulary, 2) == [
        "always",
        "late",
    ]


def test_token_counting_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in capture_plans(
        spark, lambda: queries.document_token_counts(spark, sample_dir).collect()
    )


def test_encodes_text_once_when_token_ids_are_reused(spark, sample_dir):
    plan = get_physical_plan(queries.bpe_round_trip(spark, sample_dir))
    assert plan.count("round_trip(") == 1 and "Exchange" not in plan

    codec = bpe.BpeCodec(spark, BYTE_BPE_PATH)
    encoded_df = table(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "ids", codec.encode("text")
    )
    decoded_df = encoded_df.select("ids", codec.decode("ids").alias("text"))
    assert get_physical_plan(decoded_df).count("encode(") == 1
    assert [row.text for row in decoded_df.collect()] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
