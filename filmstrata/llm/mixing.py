"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit its target. The remainder is sampled using
Efraimidis and Spirakis (2006): each document gets an exponential key divided by its quality, and
documents are selected in key order until their cumulative size reaches the remainder.
Only built-in Spark functions are used, and no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from filmstrata.llm.corpus import (
    SYMBOL_PATTERN,
    null_safe_key,
    build_keyed_texts,
    evaluate_once,
    deduplicate_by_row_key,
    restore_original_rows,
    split_words,
)
from filmstrata.operators.ordering import number_rows, with_running_columns
from filmstrata.operators.skew import hot_keys, join_group_table, salted_join
from filmstrata.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Lower, null and NaN quality scores are clamped to this value so every document can be sampled.
MIN_QUALITY = 0.01


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign ``weights`` by source name, using ``default`` for unlisted sources."""
    _validate_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = when(lit(False), None)
        for name, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(float(default)))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [asc_nulls_last("source")])
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, weights)))[index]).drop(
            "place"
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    source: str = "source",
    size: str | None = None,
    quality: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each input row go into the mix.

    The budget, ``budget_share`` times the corpus size, is split across sources by weight. Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by
    weight. Documents are never split, so a source misses its target by at most half a document.

    ``size`` names a column of token counts and defaults to the word count. ``quality`` names a
    column of sampling weights and defaults to a score that penalizes symbols and repetition.

    Returns ``doc_id, size, source_size, target, taken, source, quality, n_copies, row_key``. Null
    is treated as a regular source. Rows without a positive size, such as null and empty texts, are
    never sampled. Duplicate rows are sampled consecutively. The result is deterministic for the
    same rows and seed, regardless of partitioning; ties are broken by id. Other columns are
    ignored, and empty input returns no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    rows = materialize(
        _select_size_and_quality(_build_keyed_docs(docs, source, size, quality))
    )
    source_sizes = rows.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources = _allocate_targets(
        materialize(weighting(source_sizes)), budget_share, max_epochs
    )

    uniform = (shiftrightunsigned(xxhash64(lit(seed), "row_key"), 12) + 0.5) / 2**52
    keyed = rows.withColumn("key", -log(uniform) / col("quality"))
    cumulative = with_running_columns(
        join_group_table(
            keyed, sources.drop("source"), ["source_key"], "n_rows", hot_key_rows=1
        ),
        ["source_key"],
        ["key", "row_key", "serial"],
        sums=["size"],
    )

    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - full_epochs * col("source_size")
    is_sampled = col("running_size") - col("size") / 2 <= remainder
    n_copies = when(col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return cumulative.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (n_copies * col("size")).alias("taken"),
        "source",
        "quality",
        n_copies.alias("n_copies"),
        "row_key",
    )


def mix_documents(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` specifies for the same options.

    Heavily duplicated input rows are salted so that their copies are generated across all tasks.
    """
    plan = plan_mix(docs, weighting, **options).select("row_key", "n_copies")
    plan = materialize(plan.withColumn("serial", monotonically_increasing_id()))
    columns = {
        name: options[name] for name in ("source", "size", "quality") if name in options
    }
    unique_docs = deduplicate_by_row_key(_build_keyed_docs(docs, **columns), plan)
    sampled = plan.filter(col("n_copies") > 0)
    joined = salted_join(sampled, unique_docs, "row_key", hot_keys(sampled, "row_key"))
    return restore_original_rows(
        joined.withColumn("epoch", explode(sequence(lit(1), "n_copies")))
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and there must be one"
        )


def _build_keyed_docs(
    docs: DataFrame,
    source: str = "source",
    size: str | None = None,
    quality: str | None = None,
) -> DataFrame:
    specs = [
        ("source", source, "string"),
        ("size", size, "long"),
        ("quality", quality, "double"),
    ]
    return build_keyed_texts(
        docs,
        **{alias: col(column).cast(dtype) for alias, column, dtype in specs if column},
    )


def _select_size_and_quality(texts: DataFrame) -> DataFrame:
    """Select the columns needed for sampling, computing size and quality if not provided."""

    def compute_defaults(words: Column) -> Column:
        n_words = F.size(words)
        symbols_per_word = try_divide(
            regexp_count("text", lit(SYMBOL_PATTERN)), n_words
        )
        distinct_ratio = try_divide(F.size(array_distinct(words)), n_words)
        # Prose of any length has a distinct-word ratio above 0.25 and very few symbols.
        weight = least(4 * distinct_ratio, lit(1.0)) / (1 + 10 * symbols_per_word)
        return struct(n_words.cast("long").alias("size"), weight.alias("quality"))

    size, quality = (
        col(name if name in texts.columns else f"default.{name}")
        for name in ("size", "quality")
    )
    return texts.withColumn(
        "default", evaluate_once(split_words(col("text")), compute_defaults)
    ).select(
        "row_key",
        "doc_id",
        "source",
        null_safe_key(col("source")).alias("source_key"),
        greatest(size, lit(0)).alias("size"),
        greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY)).alias("quality"),
        # Only a tiebreaker for duplicate rows, so large groups of them can be split across tasks.
        monotonically_increasing_id().alias("serial"),
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources (water-filling)."""
    weight = col("weight")
    cap = col("source_size") * max_epochs
    fill_level = 0.0
    while True:
        is_capped = cap <= weight * fill_level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_level <= fill_level:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * fill_level)
            )
        fill_level = next_level
