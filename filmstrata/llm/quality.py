"""Quality filters: remove per-host boilerplate lines and reject documents with too little content
left. Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from filmstrata.llm.corpus import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    build_keyed_texts,
    evaluate_once,
    restore_original_rows,
    original_text,
    split_words,
)
from filmstrata.operators.skew import join_group_table
from filmstrata.workspace import materialize


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate and rejecting documents.

    A line is boilerplate for a host if it appears in more than ``rare_documents`` of the host's
    documents and their share exceeds ``host_share``, or if it appears in more than
    ``many_documents``. Exact duplicates count once, so duplication alone never removes lines.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. It is flagged ``depleted`` if lines are
    removed and fewer than ``min_words_left`` words, or under ``min_percent_left`` of them, remain.
    """

    rare_documents: int = 4
    host_share: float = 0.01
    many_documents: int = 1_000
    min_words: int = 50
    max_repeat_percent: int = 50
    min_words_left: int = 25
    min_percent_left: int = 50


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality flags, metrics and boilerplate-free text for each input row.

    The output has ``doc_id``, the fields of :func:`text_metrics`, ``base_failed, kept, depleted,
    n_removed_lines, n_removed_words`` and ``cleaned_text``. Documents with a null host are grouped
    together. Null and empty texts have no words and so fail; duplicate rows get the same result.
    A value exactly at a threshold passes. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    return _with_quality_flags(docs, host_col, limits).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
        coalesce(_text_without_boilerplate(), original_text()).alias("cleaned_text"),
    )


def filter_by_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with boilerplate lines removed."""
    return restore_original_rows(
        _with_quality_flags(docs, host_col, limits).filter("kept"),
        _text_without_boilerplate(),
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics for a non-null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(lines, _count_duplicates),
            "n_repeat_words": evaluate_once(
                _trigram_hashes(words), _count_words_in_repeated_trigrams
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return evaluate_once(split_words(text), build_metrics)


def _trigram_hashes(words: Column) -> Column:
    """Return the hash of each word trigram."""
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return transform(
        first_words, lambda word, pos: xxhash64(word, words[pos + 1], words[pos + 2])
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_trigrams(windows: Column) -> Column:
    """Count the words in repeated trigrams, sorting by hash to avoid a search per trigram."""
    indexed_trigrams = transform(
        windows, lambda key, pos: struct(key.alias("key"), pos.alias("at"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, idx: Column) -> Column:
            previous = get(sorted_trigrams, idx - 1)
            following = get(sorted_trigrams, idx + 1)
            return (trigram["key"] == previous["key"]) | (
                trigram["key"] == following["key"]
            )

        starts = F.filter(sorted_trigrams, is_repeated)["at"]
        covered_positions = flatten(
            transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
        )
        return size(array_distinct(covered_positions))

    return when(
        _count_duplicates(windows) > 0,
        evaluate_once(sort_array(indexed_trigrams), count_covered_words),
    ).otherwise(0)


def _with_quality_flags(
    docs: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    texts = build_keyed_texts(docs, host=xxhash64(col(host_col).cast("string")))
    lines = materialize(_hash_lines(texts))
    boilerplate = materialize(_find_boilerplate_lines(lines, limits))
    removed_lines = materialize(
        join_group_table(lines, boilerplate, ["host", "line"], "n_occurrences")
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("line_no", "n_words"))).alias("removed"))
    )

    # Use a generator so the metrics are evaluated once, however many conditions reference them.
    with_metrics = texts.select("*", inline(array(text_metrics(col("text")))))
    n_words = col("n_words")
    n_removed = zeroifnull(aggregate("removed.n_words", lit(0), lambda acc, x: acc + x))
    n_remaining = n_words - n_removed
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    is_depleted = (n_removed > 0) & (
        (n_remaining < limits.min_words_left)
        | (100 * n_remaining < limits.min_percent_left * n_words)
    )
    return with_metrics.join(removed_lines, "row_key", "left").withColumns(
        {
            "base_failed": base_failed,
            "depleted": is_depleted,
            "kept": ~base_failed & ~is_depleted,
            "n_removed_lines": zeroifnull(array_size("removed")).cast("long"),
            "n_removed_words": n_removed.cast("long"),
        }
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each non-blank line into a narrow row, normalising case, whitespace and numbers."""
    single_spaced = regexp_replace("raw", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    normalised = regexp_replace(lower(trim(single_spaced)), "[0-9]+", "0")

    def hash_and_count_words(line: Column) -> Column:
        n_words = when(line == "", 0).otherwise(size(split(line, " ")))
        return struct(xxhash64(line).alias("line"), n_words.alias("n_words"))

    raw_lines = texts.withColumn("content", xxhash64("text")).select(
        "row_key",
        "host",
        "content",
        posexplode(split("text", "\n")).alias("line_no", "raw"),
    )
    hashed_lines = raw_lines.select(
        "*", inline(array(evaluate_once(normalised, hash_and_count_words)))
    ).drop("raw")
    return hashed_lines.filter(col("n_words") > 0)


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``host, line`` pairs above the thresholds. Distinct counts are distributed by document."""
    n_documents = col("n_documents")
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(
            count_distinct("content").alias("n_documents"),
            F.count("*").alias("n_occurrences"),
        )
        .filter(n_documents > limits.rare_documents)
    )
    host_counts = lines.groupBy("host").agg(
        count_distinct("content").alias("host_documents"),
        F.count("*").alias("host_lines"),
    )
    with_host_counts = join_group_table(
        materialize(repeated_lines), materialize(host_counts), ["host"], "host_lines"
    )
    threshold = least(
        limits.host_share * col("host_documents"), lit(limits.many_documents)
    )
    return with_host_counts.filter(n_documents > threshold).select(
        "host", "line", "n_occurrences"
    )


def _text_without_boilerplate() -> Column:
    """Return the text without the lines listed in ``removed``, or null if none are listed."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), "removed.line_no"
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return when(
        col("removed").isNotNull(),
        evaluate_once(split(original_text(), "\n"), join_remaining_lines),
    )
