"""Best discounts under a boosted-tree close model.

A tree model's probability changes only where the discount passes a threshold of one
of its trees. So each deal is scored once for every interval between thresholds, not
once for every discount, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pricing import DISCOUNT, RECOMMEND_GRID, grid_values
from .training import score_deals


def split_thresholds(model: PipelineModel, feature: int) -> list[float]:
    """The values at which the trees split on one feature, given by its place in the features."""
    return model.stages[-1].thresholds(feature)


def discount_intervals(thresholds: Sequence[float], grid=RECOMMEND_GRID) -> list[list[float]]:
    """The grid's discounts in groups that no threshold divides."""
    groups: dict[int, list[float]] = {}
    for discount in grid_values(*grid):
        groups.setdefault(sum(t < discount for t in thresholds), []).append(discount)
    return list(groups.values())


def recommend_discount_of_trees(deals: DataFrame, model: PipelineModel, names: Sequence[str], keys: Sequence[str],
                                grid=RECOMMEND_GRID) -> DataFrame:
    """BEST_DISCOUNT, BEST_EXPECTED_REVENUE and P_CLOSED_AT_BEST per deal (ties to the lowest discount).

    ``names`` are the model's features in order. ``keys`` identify a deal; equal ones
    give one row. Deals with a missing feature get nulls.
    """
    intervals = discount_intervals(split_thresholds(model, list(names).index(DISCOUNT)), grid)
    each = F.explode(F.array(*[F.array(*map(F.lit, group)) for group in intervals])).alias("_discounts")
    scored = score_deals(model, deals.select("*", each).withColumn(DISCOUNT, F.col("_discounts")[0]))
    value = F.col("PRICEEACH") * F.col("QUANTITYORDERED")
    points = F.transform("_discounts", lambda d: F.struct(
        (value * (F.lit(1.0) - d / 100.0) * F.col("P_CLOSED")).alias("revenue"), (-d).alias("order"),
        F.col("P_CLOSED").alias("p")))
    # the rows of a deal stand side by side, so they are reduced to one before the shuffle
    best = scored.groupBy(*keys).agg(F.max(F.array_max(points)).alias("_best"))
    known = F.col("_best.revenue").isNotNull()
    return best.select(*keys, F.when(known, -F.col("_best.order")).alias("BEST_DISCOUNT"),
                       F.col("_best.revenue").alias("BEST_EXPECTED_REVENUE"), F.col("_best.p").alias("P_CLOSED_AT_BEST"))
