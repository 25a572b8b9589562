"""Test vectorized hashing against plain Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystick.llm.hashing import MISSING, HashTable, hash_words


@given(
    st.dictionaries(st.integers(0, 2**64 - 1), st.integers(0, 2**31 - 1)),
    st.lists(st.integers(0, 2**64 - 1)),
)
@settings(deadline=None)
def test_hash_table_lookup_matches_dict(entries, extra_keys):
    hash_table = HashTable.of(
        np.array(list(entries), np.uint64), np.array(list(entries.values()))
    )
    lookup_keys = [*entries, *extra_keys, 0]
    assert hash_table.get(np.array(lookup_keys, np.uint64)).tolist() == [
        entries.get(key, MISSING) for key in lookup_keys
    ]


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [b" ", b"\t", b"a", b"b", b"\0", b"\xff", b"a" * 7, b"a" * 31]
            )
        ).map(b"".join)
    )
)
@settings(max_examples=300, deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(texts, b"\t")
    words = b" ".join(texts).split()
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
