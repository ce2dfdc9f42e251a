"""Checks of pricing requests against the deals that the models know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Without these a request can't be priced.
NEEDED = ("QUANTITYORDERED", "MSRP", "PRICEEACH", "MONTH_ID", "YEAR_ID")
COLUMNS = ("PRODUCTLINE", "QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED", "MONTH_ID", "YEAR_ID")
#: Values this close to a bound are inside it.
SLACK = 1e-6


def _absent(name: str) -> Column:
    return F.col(name).isNull() | F.isnan(name)


def validate_requests(requests: DataFrame, deals: DataFrame, bounds: DataFrame) -> DataFrame:
    """VERDICT ('incomplete', 'unusual' or 'ok') and PROBLEMS of each request, beside its columns.

    ``bounds`` has LO and HI of each numeric column (``COLUMN``). A request is unusual if
    its product line or month occurs in no deal, a figure is outside its bounds, or its
    year is before all deals. PROBLEMS lists the columns behind the verdict. Repeated rows
    of a request are one. An absent discount is no fault. Without any deal, every complete
    request is unusual.
    """
    limits = {r["COLUMN"]: (r["LO"], r["HI"]) for r in bounds.collect()}
    first_year = deals.agg(F.min("YEAR_ID")).first()[0]

    def known(column: str) -> DataFrame:
        return deals.select(F.col(column).alias(f"_{column}")).distinct().withColumn(f"_has_{column}", F.lit(True))

    rows = requests.dropDuplicates(["REQUEST_ID"]) \
        .join(known("PRODUCTLINE"), F.col("PRODUCTLINE") == F.col("_PRODUCTLINE"), "left") \
        .join(known("MONTH_ID"), F.col("MONTH_ID") == F.col("_MONTH_ID"), "left")

    def outside(column: str) -> Column:
        low, high = limits.get(column, (None, None))
        if low is None:
            return F.col(column).isNotNull()
        return ~_absent(column) & ((F.col(column) < low - SLACK) | (F.col(column) > high + SLACK))

    unusual = {c: outside(c) for c in COLUMNS} | {
        c: F.col(f"_has_{c}").isNull() for c in ("PRODUCTLINE", "MONTH_ID")} | {
        "YEAR_ID": F.lit(True) if first_year is None else F.col("YEAR_ID") < first_year}
    lists = [F.concat_ws(",", *[F.when(test, F.lit(c)) for c, test in tests.items()])
             for tests in ({c: _absent(c) for c in COLUMNS if c in NEEDED}, {c: unusual[c] for c in COLUMNS})]
    verdict = F.when(lists[0] != "", "incomplete").when(lists[1] != "", "unusual").otherwise("ok")
    return rows.withColumns({"VERDICT": verdict, "PROBLEMS": F.when(lists[0] != "", lists[0]).otherwise(lists[1])}) \
        .select(*requests.columns, "VERDICT", "PROBLEMS")
