"""Model-ready feature tables derived from the cleaned sales table.

``model_ready_v1`` and ``model_ready_v2`` add the discount, closed label,
outlier flag, clipped discount and deal-size bucket. The bucket edges are the
exact 33rd and 66th percentiles of deal size, computed by the distributed
quantile operator over a checkpointed stage, then applied as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import (clip, discount_pct, discount_pct_rounded, log_one_plus,
                                 outlier_flag, safe_ratio)
from ..functions.text import is_closed, status_class
from ..session import cut_lineage
from .quantiles import exact_quantiles

KEY = ("ORDERNUMBER", "ORDERLINENUMBER", "LOADED_AT")

# Columns a row needs for the models; QTR_ID is also required by v2.
REQUIRED_V1 = ("PRODUCTLINE", "QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED",
               "MONTH_ID", "YEAR_ID")
# Deal-size bucket edges: quantiles and labels.
BUCKET_PROBS = (0.33, 0.66)
BUCKET_LABELS = ("Small", "Medium", "Large")

V1_COLUMNS = (*KEY, "ORDERDATE", "YEAR_ID", "MONTH_ID", "QTR_ID", "PRODUCTLINE", "QUANTITYORDERED",
              "MSRP", "PRICEEACH", "DISCOUNT_PERCENTAGE", "DISCOUNT_PCT_CLIPPED",
              "DISCOUNT_OUTLIER_FLAG", "STATUS", "IS_CLOSED", "DEAL_SIZE", "DEAL_SIZE_BUCKETS")
V2_COLUMNS = (*KEY, "ORDERDATE", "YEAR_ID", "MONTH_ID", "QTR_ID", "PRODUCTLINE", "QUANTITYORDERED",
              "MSRP", "PRICEEACH", "DISCOUNT_PERCENTAGE", "DISCOUNT_PCT_CLIPPED",
              "DISCOUNT_OUTLIER_FLAG", "STATUS", "IS_CLOSED", "DEAL_SIZE", "LOG_DEAL_SIZE",
              "PRICE_TO_MSRP_RATIO", "IS_Q4", "IS_YEAR_END", "DEAL_SIZE_BUCKETS", "STATUS_CLASS")

# Seasonal feature set of the three-class status model.
SEASONAL_NUMERIC = ("QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED", "LOG_DEAL_SIZE",
                    "PRICE_TO_MSRP_RATIO", "MONTH_SIN", "MONTH_COS")
SEASONAL_CATEGORICAL = ("PRODUCTLINE", "YEAR_CAT", "QTR_CAT")
SEASONAL_COLUMNS = (*KEY, "PRODUCTLINE", "QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED",
                    "LOG_DEAL_SIZE", "PRICE_TO_MSRP_RATIO", "MONTH_SIN", "MONTH_COS", "YEAR_CAT",
                    "QTR_CAT", "STATUS_CLASS")
MONTHS_PER_YEAR = 12


def discount_close_labels(cleaned: DataFrame) -> DataFrame:
    """Rounded discount percentage (0 when undefined) and closed label per cleaned row."""
    return cleaned.select(*KEY,
                          discount_pct_rounded("MSRP", "PRICEEACH").alias("DISCOUNT_PERCENTAGE"),
                          is_closed("STATUS").alias("IS_CLOSED"))


def with_discount_features(cleaned: DataFrame) -> DataFrame:
    """Add DISCOUNT_PERCENTAGE, IS_CLOSED, DISCOUNT_OUTLIER_FLAG and DISCOUNT_PCT_CLIPPED."""
    df = cleaned.withColumn("DISCOUNT_PERCENTAGE", discount_pct("MSRP", "PRICEEACH"))
    return df.withColumns({
        "IS_CLOSED": is_closed("STATUS"),
        "DISCOUNT_OUTLIER_FLAG": outlier_flag("DISCOUNT_PERCENTAGE"),
        "DISCOUNT_PCT_CLIPPED": clip("DISCOUNT_PERCENTAGE"),
    })


def _kept_rows(cleaned: DataFrame, require_quarter: bool) -> DataFrame:
    required = [*REQUIRED_V1, "QTR_ID"] if require_quarter else list(REQUIRED_V1)
    df = with_discount_features(cleaned).dropna(subset=required)
    return df.withColumn("DEAL_SIZE", F.col("PRICEEACH") * F.col("QUANTITYORDERED"))


def deal_size_edges(rows: DataFrame, probs=BUCKET_PROBS) -> tuple[float | None, ...]:
    """Exact interpolated deal-size quantiles (two scalars reach the driver)."""
    got = {r["P"]: r["Q"] for r in exact_quantiles(rows, "DEAL_SIZE", probs).collect()}
    return tuple(got.get(float(p)) for p in probs)


def size_bucket(size: str, q_small: float | None, q_medium: float | None) -> F.Column:
    """'Small' up to the first edge, 'Medium' up to the second, else 'Large'."""
    s = F.col(size)
    lo = F.lit(q_small).cast("double")
    hi = F.lit(q_medium).cast("double")
    return (F.when(s <= lo, F.lit(BUCKET_LABELS[0])).when(s <= hi, F.lit(BUCKET_LABELS[1]))
            .otherwise(F.lit(BUCKET_LABELS[2])))


def model_ready_v1(cleaned: DataFrame, buckets: bool = True) -> DataFrame:
    """The 18-column v1 table (key, core features, deal size and bucket).

    Without ``buckets`` the last column is left out and the result is lazy.
    """
    kept = _kept_rows(cleaned, require_quarter=False)
    if not buckets:
        return kept.select(*[c for c in V1_COLUMNS if c != "DEAL_SIZE_BUCKETS"])
    kept = cut_lineage(kept)
    q33, q66 = deal_size_edges(kept)
    return kept.withColumn("DEAL_SIZE_BUCKETS", size_bucket("DEAL_SIZE", q33, q66)).select(*V1_COLUMNS)


def model_ready_v2(cleaned: DataFrame, carry: tuple[str, ...] = (), buckets: bool = True) -> DataFrame:
    """The v2 deal rows: v1 features plus exposure, price ratio, calendar and status class.

    The bucket edges are taken over the rows kept before the last filter,
    which then keeps only positive MSRP and price. ``carry`` names cleaned
    columns to keep beside the v2 columns (such as the customer). Without
    ``buckets`` that column is left out and the result is lazy.
    """
    kept = _kept_rows(cleaned, require_quarter=True)
    columns = [c for c in V2_COLUMNS if buckets or c != "DEAL_SIZE_BUCKETS"]
    if buckets:
        kept = cut_lineage(kept)
        kept = kept.withColumn("DEAL_SIZE_BUCKETS", size_bucket("DEAL_SIZE", *deal_size_edges(kept)))
    df = kept.withColumns({
        "LOG_DEAL_SIZE": log_one_plus("DEAL_SIZE"),
        "PRICE_TO_MSRP_RATIO": safe_ratio("PRICEEACH", "MSRP"),
        "IS_Q4": (F.col("QTR_ID") == 4).cast("int"),
        "IS_YEAR_END": (F.col("MONTH_ID") == 12).cast("int"),
        "STATUS_CLASS": status_class("STATUS"),
    })
    return df.where((F.col("MSRP") > 0) & (F.col("PRICEEACH") > 0)).select(*columns, *carry)


def seasonal_features(deal_rows: DataFrame) -> DataFrame:
    """Deal rows with a known status class, with cyclical month and year/quarter as text."""
    angle = F.lit(2.0 * math.pi) * F.col("MONTH_ID") / MONTHS_PER_YEAR
    df = deal_rows.where(F.col("STATUS_CLASS").isNotNull()).withColumns({
        "MONTH_SIN": F.sin(angle),
        "MONTH_COS": F.cos(angle),
        "YEAR_CAT": F.col("YEAR_ID").cast("string"),
        "QTR_CAT": F.col("QTR_ID").cast("string"),
    })
    return df.select(*SEASONAL_COLUMNS)
