from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from filmstrata.llm.mixing import (
    mix_documents,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.llm.texts import (
    documents,
    read_table_rows,
    edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows, settings


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets: dict[str | None, float] = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_meet_capped_targets_using_full_epochs_first(spark):
    input_rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(scale="sf0.001")
    ]
    input_rows += [
        *edge_case_rows(),
        (300, "a b", "\uffff"),
        (301, "c d e", "🎬"),
        (302, "f", "Zed"),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))
    weighting = round_robin_weights([5, 2, 1])
    plan = plan_mix(docs, weighting).collect()

    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in input_rows:
        sizes[source] += len(words(text))
    for row in plan:
        by_source[row.source].append(row)
    assert len(plan) == len(input_rows)
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (r.target, r.source_size) == (pytest.approx(target), sizes[source])
            for r in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.n_copies * row.size and row.n_copies <= 3
            for row in source_rows
        )
        assert all(
            0 <= row.n_copies - target // sizes[source] <= 1
            for row in source_rows
            if row.size
        )

    mixed = mix_documents(docs.repartition(5), weighting)
    assert mixed.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.n_copies)]
    assert_same_rows(rows(mixed.select("doc_id", "source")), expected)


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"),
        lit(None).cast("string").alias("text"),
        when(col("id") >= 100, "web").alias("source"),
        lit(10).alias("tokens"),
        when(col("id") % 2 == 0, 4.0).otherwise(1.0).alias("grade"),
    )
    weighting = named_weights({"web": 1})
    plan = plan_mix(docs, weighting, budget_share=0.05, size="tokens", quality="grade")
    sample_counts = dict(rows(plan.groupBy("quality").sum("n_copies")))
    assert (
        sample_counts[4.0] + sample_counts[1.0] == 1_000
        and 3.2 < sample_counts[4.0] / sample_counts[1.0] < 4.7
    )
    assert plan.filter("source IS NULL AND (taken > 0 OR target > 0)").isEmpty()


def test_meets_target_with_duplicate_rows(spark):
    docs = documents(spark, [(None, "one two")] * 200)
    assert (
        mix_documents(docs, named_weights({}, default=1), budget_share=1.25).count()
        == 250
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    docs = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "'one two' AS text", "'web' AS source"
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, large_input_conf):
        mixed = mix_documents(docs, named_weights({"web": 1}), budget_share=2)
        partition_sizes = dict(rows(mixed.groupBy(spark_partition_id()).count()))
    assert (
        sum(partition_sizes.values()) == 200_000
        and max(partition_sizes.values()) < 70_000
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        round_robin_weights([1, -1])
