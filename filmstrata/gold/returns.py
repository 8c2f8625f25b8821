"""Return on investment (ROI) by movie segment, using metrics that are robust to outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, month, when

from filmstrata.functions.measures import is_below_budget_multiple, roi
from filmstrata.operators.columns import require_columns
from filmstrata.operators.counting import summarize
from filmstrata.operators.quantiles import lower_median

# Lower bounds of the budget tiers, in millions of dollars.
BUDGET_TIERS = (0, 1, 10, 50, 100)


def returns_by_budget_tier(
    movies: DataFrame,
    tiers: Sequence[float] = BUDGET_TIERS,
    min_budget_musd: float = 0.0,
) -> DataFrame:
    """Apply :func:`returns_by` to budget tiers, labelled by lower bound ``budget_from_musd``."""
    bounds = sorted(map(float, tiers), reverse=True)
    tier = coalesce(*[when(col("budget_musd") >= bound, bound) for bound in bounds])
    return returns_by(movies, "budget_from_musd", tier, min_budget_musd)


def returns_by_release_month(
    movies: DataFrame, min_budget_musd: float = 0.0
) -> DataFrame:
    """Apply :func:`returns_by` to each ``release_month`` (1 to 12), across all years."""
    require_columns(movies, ["release_date"], "returns by month")
    return returns_by(movies, "release_month", month("release_date"), min_budget_musd)


def returns_by(
    movies: DataFrame, key_name: str, key_expr: Column, min_budget_musd: float = 0.0
) -> DataFrame:
    """Compute pooled ROI, median ROI, and loss and hit rates per non-null ``key_expr``.

    Includes every movie with a non-null revenue and a positive budget. Set ``min_budget_musd`` to
    exclude implausibly small budgets. Pooled ROI is total revenue divided by total budget.
    """
    require_columns(movies, ["budget_musd", "revenue_musd"], "comparing returns")
    has_budget = (col("budget_musd") > 0) & (col("budget_musd") >= min_budget_musd)
    eligible = movies.filter(
        has_budget & col("revenue_musd").isNotNull() & key_expr.isNotNull()
    )
    eligible = eligible.withColumns({key_name: key_expr, "roi": roi()})
    measures = {
        "pooled_roi": F.sum("revenue_musd") / F.sum("budget_musd"),
        "loss_share": avg(is_below_budget_multiple(1).cast("int")),
        "hit_share": avg((~is_below_budget_multiple()).cast("int")),
    }
    medians = lower_median(eligible, "roi", [key_name], "median_roi").drop("n_values")
    return (
        summarize(eligible, [key_name], measures)
        .join(medians, key_name)
        .orderBy(key_name)
    )
