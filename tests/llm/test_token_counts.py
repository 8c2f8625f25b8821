from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from filmstrata.llm.token_counts import (
    SPACE_MARK,
    PieceCounter,
    Vocabulary,
    count_tokens,
)
from tests.llm.texts import (
    documents,
    read_table_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import rows

# Integer scores from a small range often produce ties between paths of different lengths.
SCORES = st.dictionaries(
    st.text(f"abé{SPACE_MARK}", min_size=1, max_size=4),
    st.integers(-4, -1).map(float),
    min_size=1,
)


def make_reference_counter(vocabulary: Vocabulary):
    min_score = min(vocabulary.scores.values())
    special_pieces = [
        "<unk>",
        *[f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback],
    ]
    pieces = [
        *[(piece, min_score) for piece in special_pieces],
        *vocabulary.scores.items(),
    ]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return lambda text: (
        len(model.tokenize(f" {text}".replace(" ", SPACE_MARK))) if text else 0
    )


@settings(deadline=None, max_examples=500)
@given(SCORES, st.booleans(), st.text("abé x", max_size=20))
def test_counts_match_reference_with_ties_and_unknown_characters(
    scores, byte_fallback, text
):
    vocabulary = Vocabulary(scores, byte_fallback)
    assert PieceCounter(vocabulary).count(text) == make_reference_counter(vocabulary)(
        text
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {
        SPACE_MARK: -1,
        "a": -1,
        "b": -9,
        "c": -1,
        "bc": -1,
        f"{SPACE_MARK}ab": -2,
    }
    assert PieceCounter(Vocabulary(scores)).count("abc") == 3


def test_counts_match_reference_on_sample_and_edge_case_rows(spark):
    vocabulary = Vocabulary.from_sentencepiece("piece_bpe_32k.model").with_zipf_scores()
    records = [
        (row["doc_id"], row["text"]) for row in read_table_rows(scale="sf0.001")
    ] + edge_case_rows()
    reference_counter = make_reference_counter(vocabulary)
    texts = [(doc_id, text or "") for doc_id, text, *_ in records]
    expected = [
        (doc_id, len(text), len(text.encode()), reference_counter(text))
        for doc_id, text in texts
    ]
    assert (
        rows(
            count_tokens(
                with_conflicting_columns(documents(spark, records)), vocabulary
            )
        )
        == expected
    )
