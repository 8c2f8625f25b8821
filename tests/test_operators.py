"""Compare generic operators with plain Python results on data with ties, nulls and a hot key."""

from __future__ import annotations

import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    spark_partition_id,
    upper,
    when,
)

from filmstrata.operators import (
    columns,
    counting,
    dedupe,
    ordering,
    quantiles,
    ranks,
    skew,
    top,
)
from filmstrata.operators.bands import BAND, with_bands
from filmstrata.operators.components import connected_components
from filmstrata.operators.membership import bloom_prefilter
from filmstrata.schemas import DATE, DOUBLE, LONG
from tests.support import assert_same_rows, rows, settings


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with partition coalescing and auto-broadcast off to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _generate_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    records = []
    for row_id in range(3000):
        group = "hot" if rng.random() < 0.4 else f"g{rng.randrange(400)}"
        value = rng.choice([5.0, 5.0, None, float(rng.randint(-3, 3)), rng.gauss(0, 9)])
        records.append((row_id, group, value))
    return records


ROWS = _generate_skewed_rows()
GROUPS = defaultdict(list)
for _row in ROWS:
    GROUPS[_row[1]].append(_row)


@pytest.fixture(scope="module")
def skewed(spread, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("skewed") / "rows")
    spread.createDataFrame(ROWS, "id long, g string, v double").write.parquet(path)
    return spread.read.parquet(path)


def non_null_values_by_group() -> dict[str, list[float]]:
    values = {
        g: sorted(v for _, _, v in group if v is not None)
        for g, group in GROUPS.items()
    }
    return {g: v for g, v in values.items() if v}


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="the report needs .*: a, b$"):
        columns.require_columns(spark.range(1), ["b", "id", "a"], "the report")


def test_select_in_order_warns_about_missing_columns(spark, caplog):
    with caplog.at_level(logging.WARNING):
        selected_df = columns.select_in_order(
            spark.sql("SELECT 1 a, 2 b, 3 c"), ["b", "gone", "a"]
        )
    assert selected_df.columns == ["b", "a"]
    assert "gone" in caplog.text


def test_require_unique_rejects_duplicate_keys(spark):
    assert columns.require_unique(spark.range(3), "id") == 3
    with pytest.raises(ValueError, match="4 rows have 3 distinct"):
        columns.require_unique(spark.range(3).union(spark.range(1)), "id")


def test_enforce_types_casts_invalid_values_to_null(any_mode):
    raw_df = any_mode.sql("SELECT 'abc' a, '7' b, 3 c, '' d")
    typed_df = columns.enforce_types(
        raw_df, {"a": DOUBLE, "b": LONG, "c": DOUBLE, "d": DATE}
    )
    assert_same_rows(rows(typed_df), [(None, 7, 3.0, None)])


def test_latest_per_key_uses_order_columns_with_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", 1, None, 9), ("b", 1, 5, 1), (None, 1, 5, 2), ("d", 2, None, 0)],
        "x string, k int, t int, u int",
    )
    assert_same_rows(
        rows(dedupe.latest_per_key(df, ["k"], ["t", "u"])),
        [(None, 1, 5, 2), ("d", 2, None, 0)],
    )
    assert_same_rows(
        rows(dedupe.latest_per_key(df, ["k"], ["u"])),
        [("a", 1, None, 9), ("d", 2, None, 0)],
    )


def test_ranking_filters_drops_nulls_and_breaks_ties_by_id(spark):
    df = spark.createDataFrame(
        [(4, 1.0), (2, 1.0), (3, None), (1, 9.0), (9, 0.0)], "id int, m double"
    )
    lowest_df = top.rank_by(
        df, "m", 2, ascending=True, filters=[col("id") < 9], columns=["id"]
    )
    assert rows(lowest_df) == [(1, 2), (2, 4)]
    highest_df = top.rank_by(df, "m", 9, filters=["id < 9", "id > 1"], columns=["id"])
    assert rows(highest_df) == [(1, 2), (2, 4)]
    with pytest.raises(ValueError, match="release_date, title"):
        top.rank_by(df, "m")


@pytest.mark.parametrize("length", [2, 1100])
def test_top_rows_per_group(skewed, length):
    result_df = top.top_rows_per_group(skewed, ["g"], [desc("id")], length).select(
        "g", "place", "id"
    )
    expected = [
        (g, rank, row[0])
        for g, group in GROUPS.items()
        for rank, row in enumerate(group[::-1][:length], 1)
    ]
    assert_same_rows(rows(result_df), expected)


def test_top_rows_per_ranking_with_ties_and_few_or_no_candidates(skewed):
    value = col("v")
    specs = {
        "highest": top.RankingSpec(value, 7),
        "lowest": top.RankingSpec(-value, 1),
        "tied": top.RankingSpec(when(value <= 5, value), 4),
        "few": top.RankingSpec(when(col("id") < 6, value), 20),
        "none": top.RankingSpec(when(col("id") < 0, value), 3),
    }
    non_null_rows = [(i, v) for i, _, v in ROWS if v is not None]
    sorted_candidates = {
        "highest": sorted((-v, i) for i, v in non_null_rows),
        "lowest": sorted((v, i) for i, v in non_null_rows),
        "tied": sorted((-v, i) for i, v in non_null_rows if v <= 5),
        "few": sorted((-v, i) for i, v in non_null_rows if i < 6),
    }
    expected = [
        (name, rank, row_id)
        for name, candidates in sorted_candidates.items()
        for rank, (_, row_id) in enumerate(candidates[: specs[name].length], 1)
    ]
    result_df = top.top_rows_per_ranking(skewed, specs, "contest", "id")
    assert_same_rows(rows(result_df.select("contest", "place", "id")), expected)


def test_value_counts_include_nulls_unless_drop_nulls_is_set(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "x string")
    assert_same_rows(
        rows(counting.value_counts(df, ["x"], 2)), [("x", 1, "b", 2), ("x", 2, None, 1)]
    )
    non_null_counts_df = counting.value_counts(df, ["x"], 2, drop_nulls=True)
    assert_same_rows(rows(non_null_counts_df), [("x", 1, "b", 2), ("x", 2, "a", 1)])


@pytest.mark.parametrize("hot_key_rows, max_hot_keys", [(10**6, 10), (100, 10), (2, 3)])
def test_group_totals_are_independent_of_hot_key_settings(
    skewed, monkeypatch, hot_key_rows, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    result_df = skew.with_group_totals(
        skewed, ["g"], {"first": F.min("id")}, min_size=2, hot_key_rows=hot_key_rows
    )
    expected = [
        (i, len(GROUPS[g]), GROUPS[g][0][0]) for i, g, _ in ROWS if len(GROUPS[g]) >= 2
    ]
    assert_same_rows(rows(result_df.select("id", "group_size", "first")), expected)


def test_group_totals_do_not_shuffle_hot_key_to_one_partition(skewed):
    result_df = skew.with_group_totals(skewed, ["g"], hot_key_rows=100)
    rows_per_partition = Counter(
        partition_id
        for g, partition_id in rows(result_df.select("g", spark_partition_id()))
        if g == "hot"
    )
    assert max(rows_per_partition.values()) < len(GROUPS["hot"]) * 0.75


@pytest.mark.parametrize("hot_key_rows", [10**6, 100])
def test_only_hot_keys_are_deduplicated(skewed, hot_key_rows):
    duplicates_df = skewed.select(upper("g").alias("content"), "g")
    output_counts = Counter(
        rows(skew.deduplicate_hot_keys(duplicates_df, ["g"], hot_key_rows))
    )
    input_counts = {(g.upper(), g): len(group) for g, group in GROUPS.items()}
    assert output_counts == {
        row: 1 if count >= hot_key_rows else count
        for row, count in input_counts.items()
    }


def test_tiled_join_returns_all_matches_and_distributes_hot_key(skewed):
    with_sizes_df = skew.with_group_totals(skewed.drop("v"), ["g"])
    left_df = with_sizes_df.filter("id < 40").withColumnRenamed("id", "other")
    joined_df = skew.tiled_join(
        left_df, with_sizes_df, "g", "group_size", "id", tile_rows=20
    )
    actual = rows(joined_df.select("other", "id", spark_partition_id()))
    assert_same_rows(
        [r[:2] for r in actual], [(i, m[0]) for i, g, _ in ROWS[:40] for m in GROUPS[g]]
    )
    assert max(Counter(r[2] for r in actual).values()) < len(actual) / 3


def test_number_rows_sorts_and_numbers_across_partitions(skewed):
    numbered_df = ordering.number_rows(skewed, [desc_nulls_last("v"), asc("id")])
    sorted_rows = sorted(ROWS, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 4


def test_running_columns_continue_across_partitions(skewed):
    expected = []
    for group in GROUPS.values():
        total, previous = 0.0, None
        for row_number, row in enumerate(group, 1):
            total += row[2] or 0
            expected.append((*row, row_number, len(group), total, previous))
            previous = row[2]
    result_df = ordering.with_running_columns(
        skewed, ["g"], ["id"], sums=["v"], lags=["v"]
    )
    assert_same_rows(rows(result_df), expected)


def test_bands_preserve_order_and_isolate_frequent_value(skewed):
    banded_rows = sorted(rows(with_bands(skewed, "v").select("v", BAND)))
    bands = [band for _, band in banded_rows]
    assert bands == sorted(bands)
    (frequent_value_band,) = {band for value, band in banded_rows if value == 5.0}
    assert frequent_value_band % 2 == 1
    assert (
        max(n for band, n in Counter(bands).items() if band % 2 == 0) < len(bands) / 16
    )


def test_lower_median(skewed):
    expected = [
        (g, len(v), v[(len(v) - 1) // 2]) for g, v in non_null_values_by_group().items()
    ]
    assert_same_rows(
        rows(quantiles.lower_median(skewed, "v", ["g"], "median")), expected
    )


def test_interpolated_quantiles(skewed):
    probabilities = {
        "lowest": 0.0,
        "tenth": 0.1,
        "third_quartile": 0.75,
        "highest": 1.0,
    }
    expected = [
        (g, len(v), *map(float, np.quantile(v, list(probabilities.values()))))
        for g, v in non_null_values_by_group().items()
    ]
    assert_same_rows(
        rows(quantiles.interpolated_quantiles(skewed, "v", ["g"], probabilities)),
        expected,
    )


def test_approximate_median_is_an_input_value_within_error_bound(spread):
    n, accuracy = 200_000, 500
    permuted_df = spread.range(n, numPartitions=16).selectExpr(
        "0 g", f"double(id * 7919 % {n}) v"
    )
    ((_, n_values, median),) = rows(
        quantiles.approximate_median(permuted_df, "v", ["g"], "m", accuracy)
    )
    assert n_values == n and median.is_integer()
    assert abs(median + 1 - n / 2) <= n / accuracy


def test_competition_ranks_are_equal_for_ties_and_leave_gaps(skewed):
    values = np.array([v for _, _, v in ROWS if v is not None])
    expected = [
        (i, int((values > v).sum()) + 1, int((values < v).sum()) + 1)
        for i, _, v in ROWS
        if v is not None
    ]
    result_df = ranks.competition_ranks(
        skewed, "id", {"high": col("v"), "low": -col("v")}
    )
    assert_same_rows(rows(result_df), expected)


def test_ranks_of_integers_beyond_double_precision(spread):
    df = spread.range(500).withColumn("big", col("id") + 2**60)
    result_df = ranks.competition_ranks(df, "id", {"rank": col("big")})
    assert_same_rows(rows(result_df), [(i, 500 - i) for i in range(500)])


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(1500)]
    star = [(5000, 5001 + n) for n in range(700)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (9000, 9001), (9500, 9500)], "a int, b int"
    )
    components = defaultdict(set)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        for node, label in rows(connected_components(edges_df)):
            components[label].add(node)
    assert all(label in nodes for label, nodes in components.items())
    assert sorted(components.values(), key=min) == [
        set(range(1501)),
        set(range(5000, 5701)),
        {9000, 9001},
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_on_hot_keys_matches_unsalted_join(spark, how):
    large_df = spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END key"
    )
    small_df = spark.range(0, 60, 2).selectExpr("id DIV 4 AS key", "id AS value")
    assert skew.hot_keys(large_df, "key", hot_key_rows=100) == [0]
    joined_df = skew.salted_join(large_df, small_df, "key", [0, 7, 100], how)
    assert_same_rows(rows(joined_df), rows(large_df.join(small_df, "key", how)))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(id) AS id")
    matched_ids = {
        row.id for row in bloom_prefilter(spark.range(20_000), keys_df, "id").collect()
    }
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2_010
