"""Compute token counts for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a text, and the Viterbi recursion tracks
only the best score and its token count, so no lattice or backtracking is needed.
The counts match the ``Unigram`` model of the ``tokenizers`` library: scores are summed in double
precision, and ties are broken in favour of the path with the longest final piece.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from filmstrata.llm.byte_bpe import resolve_tokenizer_path
from filmstrata.llm.corpus import build_keyed_texts

# Represents a space in vocabulary pieces, and is prepended to every text.
SPACE_MARK = "\u2581"
# Subtracted from the lowest piece score to score an unknown character.
UNKNOWN_PENALTY = 10.0

# Size limit of each task's token count cache, in total characters of the cached words.
_MAX_CACHED_CHARS = 8_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their log probabilities.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise,
    consecutive unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model: str) -> Vocabulary:
        """Load the non-special pieces of a SentencePiece model. Its normaliser is not applied."""
        processor = sentencepiece.SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(model))
        )
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = dict(
            zip(processor.id_to_piece(normal_ids), processor.get_score(normal_ids))
        )
        return cls(scores, byte_fallback=any(map(processor.is_byte, piece_ids)))

    def with_zipf_scores(self) -> Vocabulary:
        """Convert rank scores, as used by BPE models, to log probabilities using Zipf's law.

        Scores are rounded to multiples of 1/1024 so that their sums are exact.
        """
        ranked_pieces = sorted(self.scores, key=self.scores.get, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
        scores = {
            piece: round(-1024 * math.log(rank * harmonic_sum)) / 1024
            for rank, piece in enumerate(ranked_pieces, start=1)
        }
        return replace(self, scores=scores)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, n_chars, n_bytes, n_tokens`` per row; counts are 0 for null or empty text.

    Texts are never truncated, duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (dict(vocabulary.scores), vocabulary.byte_fallback)
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(Vocabulary(*broadcast_vocab.value))
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return build_keyed_texts(docs).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        octet_length("text").cast("long").alias("n_bytes"),
        count_tokens_udf("text").alias("n_tokens"),
    )


class PieceCounter(dict):
    """Token counter that caches the count for each word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        scores = vocabulary.scores
        if not scores:
            raise ValueError("the vocabulary has no pieces")
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

        # Words can be segmented independently if no piece spans a word and the spaces after it.
        crosses_word_boundary = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        )
        can_split_words = SPACE_MARK in scores and not crosses_word_boundary
        word_pattern = f"{SPACE_MARK}+[^{SPACE_MARK}]*" if can_split_words else ".+"
        self._words = re.compile(word_pattern, re.DOTALL).findall
        self._n_chars = 0

    def count(self, text: str) -> int:
        """Return the total number of tokens in the text."""
        escaped_text = text and SPACE_MARK + text.replace(" ", SPACE_MARK)
        return sum(map(self.__getitem__, self._words(escaped_text)))

    def __missing__(self, word: str) -> int:
        if self._n_chars > _MAX_CACHED_CHARS:
            self.clear()
            self._n_chars = 0
        self._n_chars += len(word)
        self[word] = n_pieces = self._viterbi(word)
        return n_pieces

    def _viterbi(self, word: str) -> int:
        """Return the token count of the best segmentation.

        Matches are ordered by end position, then longest first, so only a strictly higher score
        may replace the current best.
        """
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_run_end = -1
        for last_idx, (length, score, n_tokens) in self._matches(word):
            end = last_idx + 1
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                if not n_tokens:
                    n_tokens = int(unknown_run_end != last_idx)
                    unknown_run_end = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + n_tokens,
                )
        return counts[-1]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Return matches as ``last index, (length, score, tokens)``.

        A token count of 0 marks a character in a run of unknown characters.
        """
        vocab_matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return vocab_matches
        unknown_matches = [
            (idx, (1, self._unknown_score, len(char.encode()) * self._byte_fallback))
            for idx, char in enumerate(word)
            if char not in self._alphabet
        ]
        return iter(
            sorted([*vocab_matches, *unknown_matches], key=lambda match: match[0])
        )
