from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm.batches import iter_groups, split_batches
from filmstrata.llm.words import hash_spans, hash_words
from tests.llm.texts import lowercase_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "b" * 7,
    "c" * 45,
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(texts, pa.string()))
    assert [len(text_hashes) for text_hashes in hashed.per_text()] == [
        len(lowercase_words(t)) for t in texts
    ]
    words = [word for text in texts for word in lowercase_words(text)]
    assert (
        len(set(zip(words, hashed.values)))
        == len(set(words))
        == len(set(hashed.values))
    )


def test_span_hash_is_position_independent():
    word_hashes = hash_words(pa.array(["a b c x a b c b a c"])).values
    span_hashes = hash_spans(
        word_hashes, np.array([0, 4, 7, 0]), np.array([3, 7, 10, 2])
    )
    assert span_hashes[0] == span_hashes[1] and len(set(span_hashes)) == 3


def test_split_batches_preserves_all_rows_including_oversized():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 50, "", "d"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch.slice(0, 0)], size=4)
    ]
    assert chunks == [["aa", "bb"], ["c" * 50], ["", "d"]]


def test_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    sizes = [
        (key, sum(map(len, chunks))) for key, chunks in iter_groups(batches, ["key"])
    ]
    assert sizes == [((1,), 2), ((2,), 3), ((3,), 1)]
