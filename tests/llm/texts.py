"""Synthetic test documents and reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Mapping, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, plus a dotted name that requires quoting.
CONFLICTING_COLUMNS = (
    "row_key original size key host n_words findings spans start words node a.b".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def random_words(seed: object, n_words: int) -> list[str]:
    """Generate seeded random words with a low probability of duplicates."""
    rng = random.Random(str(seed))
    alphabet = "ghjklmnpqrsuvwé"
    return [
        "".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(n_words)
    ]


def apply_random_edits(text: Sequence[str], seed: object, n_edits: int) -> list[str]:
    """Return a copy of ``text`` with random word substitutions, insertions and deletions."""
    rng, text = random.Random(str(seed)), list(text)
    for new_word in random_words(f"edits {seed}", n_edits):
        i = rng.randrange(len(text))
        text[i : i + 1] = rng.choice([[new_word], [new_word, text[i]], []])
    return text


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (row[0], row[1], "en", (*row, "web")[2], len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def edge_case_rows() -> list[tuple]:
    """Return null and duplicate IDs, a duplicate row, and null, empty, blank, non-ASCII and long texts."""
    duplicate_text = " ".join(random_words("twice", 70))
    return [
        (901, None, None),
        (902, "", "web"),
        (903, " \t\n\x0b\x0c\r ", ""),
        (904, "Ünï 漢字 🎬 a\u00a0b \0 İ ẞ", "web"),
        (905, duplicate_text, "web"),
        (905, duplicate_text, "web"),
        (906, " ".join(random_words("one", 60)), "web"),
        (906, " ".join(random_words("other", 65)), None),
        (None, " ".join(random_words("nameless", 60)), "web"),
        (-(2**63), " ".join(random_words("long", 40_000)) + " " + "z" * 30_000, "web"),
    ]


def read_table_rows(table: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def shingles(text: str | None) -> set[tuple]:
    tokens = lowercase_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_components(sets: Mapping[int, set], min_percent: int) -> dict[int, int]:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    labels = {key: key for key in sets}
    for left, right in combinations([key for key in sets if sets[key]], 2):
        overlap = len(sets[left] & sets[right])
        is_similar = 100 * overlap >= min_percent * (
            len(sets[left]) + len(sets[right]) - overlap
        )
        if is_similar and labels[left] != labels[right]:
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
