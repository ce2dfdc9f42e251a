"""Scoring, pricing and what-if jobs with the deployed linear close and status models.

The deployed models are the coefficient tables of ``score_weights``
(``MODEL`` 'close' and 'status'); every job scores whole tables of deals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.randomness import standard_normal, uniform
from ..operators import pricing as PR
from ..operators.profiling import typical_deal
from ..operators.quantiles import exact_quantiles_wide
from ..operators.sampling import DEAL_KEY, bootstrap_rows, dense_index
from ..operators.scoring import (CLOSE_MODEL, INTERCEPT, STATUS_MODEL, STATUS_NAMES, LinearScorer,
                                 close_probability, score_status, softmax)
from ..session import cut_lineage, job_path
from ..sources.parquet_sink import write_table
from .inputs import DEAL_ROWS_SQL, V1_ROWS_SQL, deal_rows, table, v1_rows

KEY = list(DEAL_KEY)
REQUEST_NEEDS = ("QUANTITYORDERED", "MSRP", "PRICEEACH", "MONTH_ID", "YEAR_ID")
SURFACE_STEPS = 80
CLOUD_POINTS = 6000
PERTURB_DRAWS = 200
PERTURB_NOISE = 0.03
SEED = 42


def _scorer(spark: SparkSession, data_dir: str, model: str) -> LinearScorer:
    return LinearScorer.from_table(table(spark, data_dir, "score_weights"), model)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id (rows sharing an id are copies)."""
    return table(spark, data_dir, "deal_requests").dropDuplicates(["REQUEST_ID"])


def score_close_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """P_CLOSED of every pricing request (repeats included) under the close model."""
    scorer = _scorer(spark, data_dir, CLOSE_MODEL)
    return table(spark, data_dir, "deal_requests").select("REQUEST_ID", close_probability(scorer).alias("P_CLOSED"))


def score_status_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost, pending and won probabilities and the predicted class of every deal row."""
    scorer = _scorer(spark, data_dir, STATUS_MODEL)
    return score_status(deal_rows(spark, data_dir), scorer).select(*KEY, *STATUS_NAMES, "PREDICTION")


def recommend_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-maximising whole-percent discount (0 to 40) of every request; writes the full curves."""
    scorer = _scorer(spark, data_dir, CLOSE_MODEL)
    deals = _requests(spark, data_dir).dropna(subset=list(REQUEST_NEEDS))
    priced = cut_lineage(PR.recommend_discount(deals, scorer, keep_curve=True)
                         .select("REQUEST_ID", "BEST_DISCOUNT", "BEST_EXPECTED_REVENUE", "P_CLOSED_AT_BEST", "_curve"))
    write_table(PR.explode_curve(priced, ["REQUEST_ID"]), job_path(spark, "recommend_discount_curves", data_dir))
    return priced.drop("_curve")


def best_discount_per_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product line's typical deal, the discount (0 to 40) with the highest expected revenue."""
    scorer = _scorer(spark, data_dir, CLOSE_MODEL)
    deals = typical_deal(cut_lineage(v1_rows(spark, data_dir)))
    return PR.recommend_discount(deals, scorer).select(
        "PRODUCTLINE", "BEST_DISCOUNT", "BEST_EXPECTED_REVENUE", "P_CLOSED_AT_BEST")


def price_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best discount of every deal row beside the revenue expected at its own discount."""
    scorer = _scorer(spark, data_dir, CLOSE_MODEL)
    priced = PR.recommend_discount(deal_rows(spark, data_dir), scorer)
    current = PR.expected_revenue_at(scorer, F.col(PR.DISCOUNT).cast("double"))
    return priced.select(*KEY, "BEST_DISCOUNT", "BEST_EXPECTED_REVENUE", "P_CLOSED_AT_BEST",
                         current.alias("CURRENT_EXPECTED_REVENUE"))


# Caps on the discount that a pricing policy may set; None keeps each deal's own discount.
DISCOUNT_POLICIES = {"current": None, "cap_10": 10.0, "cap_20": 20.0, "cap_30": 30.0}


def discount_policy_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue of the order book per product line if one discount policy held for all deals.

    Compares today's discounts, the recommended ones and three caps. The sums of
    all policies come from one pass over the deals.
    """
    scorer = _scorer(spark, data_dir, CLOSE_MODEL)
    priced = PR.recommend_discount(deal_rows(spark, data_dir), scorer)
    own = F.col(PR.DISCOUNT).cast("double")
    policies = {"recommended": (F.col("BEST_DISCOUNT"), F.col("BEST_EXPECTED_REVENUE"))}
    for name, cap in DISCOUNT_POLICIES.items():
        discount = own if cap is None else F.least(own, F.lit(cap))
        policies[name] = (discount, PR.expected_revenue_at(scorer, discount))
    sums = priced.groupBy("PRODUCTLINE").agg(F.array(*[F.struct(
        F.lit(name).alias("POLICY"), F.count(F.lit(1)).alias("DEALS"), F.avg(discount).alias("MEAN_DISCOUNT"),
        F.sum(revenue).alias("EXPECTED_REVENUE")) for name, (discount, revenue) in policies.items()]).alias("_p"))
    return sums.select("PRODUCTLINE", F.inline("_p"))


def price_uplift_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue gained per customer by pricing every deal row at its recommended discount.

    DEALS counts the customer's deal rows; CURRENT and BEST sum the expected
    revenue at each row's own discount and at its best discount; UPLIFT is
    their difference and UPLIFT_SHARE the uplift over CURRENT. RANK orders
    customers by UPLIFT (ties by name, a missing name last). The per-customer
    sums are partially aggregated before the shuffle, so a customer holding a
    large share of the rows does not load one task with its rows.
    """
    from ..operators.features import model_ready_v2
    from .inputs import cleaned_lines

    scorer = _scorer(spark, data_dir, CLOSE_MODEL)
    deals = model_ready_v2(cleaned_lines(spark, data_dir), carry=("CUSTOMERNAME",), buckets=False)
    priced = PR.recommend_discount(deals, scorer)
    current = PR.expected_revenue_at(scorer, F.col(PR.DISCOUNT).cast("double"))
    per_customer = priced.groupBy("CUSTOMERNAME").agg(
        F.count(F.lit(1)).alias("DEALS"), F.sum(current).alias("CURRENT_EXPECTED_REVENUE"),
        F.sum("BEST_EXPECTED_REVENUE").alias("BEST_EXPECTED_REVENUE"))
    uplift = F.col("BEST_EXPECTED_REVENUE") - F.col("CURRENT_EXPECTED_REVENUE")
    ranked = per_customer.withColumns({
        "UPLIFT": uplift,
        "UPLIFT_SHARE": F.try_divide(uplift, F.col("CURRENT_EXPECTED_REVENUE")),
        "_neg_uplift": -uplift,
        "_name": F.coalesce(F.col("CUSTOMERNAME"), F.lit("\uffff")),
    })
    # Customers are ranked with the distributed two-level rank, not one global window.
    ranked = dense_index(ranked, ["_neg_uplift", "_name"], name="_pos")
    return ranked.withColumn("RANK", (F.col("_pos") + 1).cast("int")).drop("_neg_uplift", "_name", "_pos")


def discount_elasticity_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the close probability of each product line's typical deal responds to the discount.

    Per product line of the deal rows: the typical deal (median quantity,
    truncated, and prices, modal month and year) at the line's median
    discount; P_CLOSED there; SLOPE_PER_POINT, the change in P_CLOSED per
    discount point (for the two-class linear model, the discount weight times
    P(1 - P)); and the line's 1st and 99th percentile discounts with P_CLOSED
    at both ends of that band.
    """
    scorer = _scorer(spark, data_dir, CLOSE_MODEL)
    rows = cut_lineage(deal_rows(spark, data_dir))
    deals = typical_deal(rows)
    bands = exact_quantiles_wide(rows, (PR.DISCOUNT,), (0.01, 0.5, 0.99), by=["PRODUCTLINE"]).groupBy(
        "PRODUCTLINE").agg(*[F.max(F.when(F.col("P") == p, F.col("Q"))).alias(n)
                             for p, n in ((0.01, "DISCOUNT_LO"), (0.5, "DISCOUNT_MEDIAN"), (0.99, "DISCOUNT_HI"))])
    deals = PR.with_base_scores(deals.join(bands, "PRODUCTLINE"), scorer)
    # Two classes: P = sigmoid(s_1 - s_0), so dP/dd = (w_1 - w_0) * P * (1 - P).
    weight = scorer.weight(1, PR.DISCOUNT) - scorer.weight(0, PR.DISCOUNT)
    p_mid = PR.close_probability_at(scorer, F.col("DISCOUNT_MEDIAN"))
    return deals.select(
        "PRODUCTLINE", "DISCOUNT_MEDIAN", p_mid.alias("P_CLOSED"),
        (F.lit(weight) * p_mid * (F.lit(1.0) - p_mid)).alias("SLOPE_PER_POINT"),
        "DISCOUNT_LO", "DISCOUNT_HI",
        PR.close_probability_at(scorer, F.col("DISCOUNT_LO")).alias("P_CLOSED_AT_LO"),
        PR.close_probability_at(scorer, F.col("DISCOUNT_HI")).alias("P_CLOSED_AT_HI"))


def discount_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status probabilities of every request at discounts -5 to 40 in steps of 5."""
    scorer = _scorer(spark, data_dir, STATUS_MODEL)
    return PR.discount_sweep(_requests(spark, data_dir), scorer, ["REQUEST_ID"])


def revenue_curve_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close probability times undiscounted value of each typical deal at discounts 0 to 40."""
    scorer = _scorer(spark, data_dir, CLOSE_MODEL)
    deals = typical_deal(cut_lineage(v1_rows(spark, data_dir)))
    deals = PR.with_base_scores(deals, scorer)
    curves = deals.withColumn("_curve", PR.revenue_curves(deals, scorer, discount_factor=False))
    return PR.explode_curve(curves, ["PRODUCTLINE"]).withColumnRenamed("EXPECTED_REVENUE", "EXPECTED_PROFIT")


def stress_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and stressed (50% discount, e^2 larger) status scores and profit of every deal row."""
    scorer = _scorer(spark, data_dir, STATUS_MODEL)
    return PR.stress_deals(deal_rows(spark, data_dir), scorer, KEY)


def _typical_context(rows: DataFrame, bound_cols: tuple[str, ...]) -> dict:
    """Medians, modes and 1st/99th percentile bounds of the deal rows (scalars reach the driver)."""
    columns = sorted({"MSRP", "PRICEEACH", "QUANTITYORDERED", *bound_cols})
    q = {}
    for r in exact_quantiles_wide(rows, columns, (0.01, 0.5, 0.99)).collect():
        q.setdefault(r["COLUMN"], {})[r["P"]] = r["Q"]
    med = {c: q[c][0.5] for c in ("MSRP", "PRICEEACH", "QUANTITYORDERED")}
    bounds = {c: q[c] for c in bound_cols}
    modes = rows.agg(F.mode("PRODUCTLINE", deterministic=True).alias("PRODUCTLINE"),
                     F.mode("MONTH_ID", deterministic=True).alias("MONTH_ID"),
                     F.mode("YEAR_ID", deterministic=True).alias("YEAR_ID")).first()
    return {"median": med, "bounds": {c: (b[0.01], b[0.99]) for c, b in bounds.items()}, "mode": modes.asDict()}


def _context_values(ctx: dict) -> dict:
    return {"MSRP": F.lit(ctx["median"]["MSRP"]), "PRICEEACH": F.lit(ctx["median"]["PRICEEACH"]),
            "QUANTITYORDERED": F.lit(ctx["median"]["QUANTITYORDERED"]),
            "PRODUCTLINE": F.lit(ctx["mode"]["PRODUCTLINE"]).cast("string"),
            "MONTH_ID": F.lit(ctx["mode"]["MONTH_ID"]).cast("double"),
            "YEAR_ID": F.lit(ctx["mode"]["YEAR_ID"]).cast("double")}


def probability_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won probability and predicted class on an 80 x 80 grid of discount and quantity."""
    scorer = _scorer(spark, data_dir, STATUS_MODEL)
    ctx = _typical_context(cut_lineage(deal_rows(spark, data_dir)), (PR.DISCOUNT, "QUANTITYORDERED"))
    (x0, x1), (y0, y1) = ctx["bounds"][PR.DISCOUNT], ctx["bounds"]["QUANTITYORDERED"]
    n = SURFACE_STEPS
    grid = spark.range(n * n).select((F.col("id") / n).cast("int").alias("I"), (F.col("id") % n).cast("int").alias("J"))
    grid = grid.withColumns({"X": F.lit(x0) + F.col("I") * (F.lit(x1) - F.lit(x0)) / (n - 1),
                             "Y": F.lit(y0) + F.col("J") * (F.lit(y1) - F.lit(y0)) / (n - 1)})
    values = {**_context_values(ctx), PR.DISCOUNT: F.col("X"), "QUANTITYORDERED": F.col("Y")}
    probs, pred = PR.status_at(scorer, values)
    return grid.select("I", "J", "X", "Y", probs[2].alias("P_WON"), pred.alias("PREDICTION"))


def decision_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted status class at 6,000 seeded uniform points of the discount, quantity and price box."""
    scorer = _scorer(spark, data_dir, STATUS_MODEL)
    dims = (PR.DISCOUNT, "QUANTITYORDERED", "PRICEEACH")
    ctx = _typical_context(cut_lineage(deal_rows(spark, data_dir)), dims)
    pts = spark.range(CLOUD_POINTS).select(F.col("id").cast("int").alias("POINT"))
    for d in dims:
        lo, hi = ctx["bounds"][d]
        pts = pts.withColumn(d, F.lit(lo) + uniform(f"{SEED}:{d}", F.col("POINT")) * (F.lit(hi) - F.lit(lo)))
    values = {**_context_values(ctx), **{d: F.col(d) for d in dims}}
    _, pred = PR.status_at(scorer, values)
    return pts.select("POINT", *dims, pred.alias("PREDICTION"))


def perturb_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 bootstrapped deals with 3% noise on prices and ratios and a redrawn discount, scored."""
    scorer = _scorer(spark, data_dir, STATUS_MODEL)
    rows = cut_lineage(deal_rows(spark, data_dir))
    lo, hi = (r["Q"] for r in sorted(exact_quantiles_wide(rows, (PR.DISCOUNT,), (0.01, 0.99)).collect(),
                                     key=lambda r: r["P"]))
    draws = bootstrap_rows(rows, PERTURB_DRAWS, SEED)
    noisy = {c: F.col(c) * (F.lit(1.0) + F.lit(PERTURB_NOISE) * standard_normal(f"{SEED}:{c}", F.col("DRAW")))
             for c in ("LOG_DEAL_SIZE", "PRICE_TO_MSRP_RATIO", "PRICEEACH", "MSRP")}
    noisy[PR.DISCOUNT] = F.lit(lo) + uniform(f"{SEED}:{PR.DISCOUNT}", F.col("DRAW")) * (F.lit(hi) - F.lit(lo))
    perturbed = draws.withColumns(noisy)
    probs = softmax(scorer.scores())
    return perturbed.select("DRAW", *KEY, "MSRP", "PRICEEACH", "LOG_DEAL_SIZE", "PRICE_TO_MSRP_RATIO", PR.DISCOUNT,
                            "DEAL_SIZE", *[p.alias(n) for p, n in zip(probs, STATUS_NAMES)])


def gradient_at_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of the mean cross-entropy of the status model per class and feature, its norm and the loss."""
    weights = table(spark, data_dir, "score_weights")
    scorer = LinearScorer.from_table(weights, STATUS_MODEL)
    entries = sorted({(int(r["CLASS"]), r["FEATURE"]) for r in
                      weights.where(F.col("MODEL") == STATUS_MODEL).select("CLASS", "FEATURE").distinct().collect()})
    rows = score_status(deal_rows(spark, data_dir), scorer).where(
        F.col("STATUS_CLASS").isin(*scorer.classes) & F.col("P_LOST").isNotNull())
    prob = {c: F.col(n) for c, n in zip(scorer.classes, STATUS_NAMES)}

    def feature_value(feat: str):
        if feat == INTERCEPT:
            return F.lit(1.0)
        if "=" in feat:
            col, value = feat.split("=", 1)
            return F.when(F.col(col) == value, 1.0).otherwise(0.0)
        return F.col(feat).cast("double")

    aggs = [F.avg((prob[c] - (F.col("STATUS_CLASS") == c).cast("double")) * feature_value(f)).alias(f"g{i}")
            for i, (c, f) in enumerate(entries)]
    p_true = F.when(F.col("STATUS_CLASS") == 0, prob[0]).when(F.col("STATUS_CLASS") == 1, prob[1]).otherwise(prob[2])
    aggs.append(F.avg(-F.ln(p_true)).alias("LOSS"))
    g = rows.agg(*aggs)
    norm = F.sqrt(sum((F.col(f"g{i}") * F.col(f"g{i}") for i in range(len(entries))), F.lit(0.0)))
    g = g.withColumn("NORM", norm)
    out = F.explode(F.array(*[F.struct(F.lit(c).alias("CLASS"), F.lit(f).alias("FEATURE"), F.col(f"g{i}").alias("GRADIENT"))
                              for i, (c, f) in enumerate(entries)])).alias("_g")
    return g.select(out, "NORM", "LOSS").select("_g.CLASS", "_g.FEATURE", "_g.GRADIENT", "NORM", "LOSS")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

# Numeric deal columns a coefficient may name.
WEIGHTED_COLUMNS = ("QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED", "MONTH_ID", "YEAR_ID")


def linear_scores_sql(rows: str, model: str, discount: str = "x.DISCOUNT_PCT_CLIPPED",
                      key: str = "x._rid") -> str:
    """Per-row class scores ``s0, s1, s2`` of ``model`` over the rows of CTE ``rows`` (joined to the weights).

    A weighted null value makes the score null; zero weights are left out.
    """
    numeric = "\n".join(f"WHEN '{c}' THEN w.WEIGHT * CAST({discount if c == 'DISCOUNT_PCT_CLIPPED' else 'x.' + c} AS DOUBLE)"
                        for c in WEIGHTED_COLUMNS)
    term = f"""CASE WHEN w.FEATURE = '(intercept)' THEN w.WEIGHT WHEN w.WEIGHT = 0 THEN 0.0
       WHEN w.FEATURE LIKE 'PRODUCTLINE=%'
            THEN CASE WHEN x.PRODUCTLINE = substr(w.FEATURE, 13) THEN w.WEIGHT ELSE 0.0 END
       ELSE CASE w.FEATURE {numeric} END END"""
    return f"""SELECT {key} AS _rid, w.CLASS,
       CASE WHEN count(*) FILTER (WHERE ({term}) IS NULL) > 0 THEN NULL ELSE sum({term}) END AS s
FROM {rows} x CROSS JOIN (SELECT DISTINCT CLASS, FEATURE, WEIGHT FROM score_weights WHERE MODEL = '{model}') w
GROUP BY {key}, w.CLASS"""


def _pivot_scores_sql(scores: str, classes: int) -> str:
    cols = ", ".join(f"max(CASE WHEN CLASS = {c} THEN s END) AS s{c}" for c in range(classes))
    return f"SELECT _rid, {cols} FROM ({scores}) GROUP BY _rid"


def _softmax_sql(classes: int) -> str:
    m = f"greatest({', '.join(f's{c}' for c in range(classes))})"
    total = " + ".join(f"exp(s{c} - {m})" for c in range(classes))
    return ", ".join(f"exp(s{c} - {m}) / ({total}) AS p{c}" for c in range(classes))


def _argmax_sql() -> str:
    return ("CASE WHEN p0 IS NULL OR p1 IS NULL OR p2 IS NULL THEN NULL "
            "WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END")


SCORE_CLOSE_REQUESTS_SQL = f"""
WITH x AS (SELECT row_number() OVER () AS _rid, * FROM deal_requests),
s AS ({_pivot_scores_sql(linear_scores_sql('x', 'close'), 2)}),
p AS (SELECT _rid, {_softmax_sql(2)} FROM s)
SELECT x.REQUEST_ID, p1 AS P_CLOSED FROM x JOIN p USING (_rid)
"""

SCORE_STATUS_DEALS_SQL = f"""
WITH deal_rows AS ({DEAL_ROWS_SQL}),
x AS (SELECT row_number() OVER () AS _rid, * FROM deal_rows),
s AS ({_pivot_scores_sql(linear_scores_sql('x', 'status'), 3)}),
p AS (SELECT _rid, {_softmax_sql(3)} FROM s)
SELECT x.ORDERNUMBER, x.ORDERLINENUMBER, x.LOADED_AT, p0 AS P_LOST, p1 AS P_PENDING, p2 AS P_WON,
       {_argmax_sql()} AS PREDICTION
FROM x JOIN p USING (_rid)
"""


def _best_discount_sql(source: str, keys: str, extra: str = "") -> str:
    """Best discount over 0..40 of each row of ``source`` (a CTE body) under the close model."""
    return f"""
WITH x0 AS ({source}),
x AS (SELECT row_number() OVER () AS _rid, * FROM x0),
g AS (SELECT x.*, CAST(d.d AS DOUBLE) AS _d, CAST(x._rid AS BIGINT) * 100 + d.d AS _gid
      FROM x CROSS JOIN range(0, 41) d(d)),
s AS ({_pivot_scores_sql(linear_scores_sql('g', 'close', discount='x._d', key='x._gid'), 2)}),
r AS (SELECT g._rid, g._d, p1 AS P, g.PRICEEACH * g.QUANTITYORDERED * (1 - g._d / 100) * p1 AS REV
      FROM g JOIN (SELECT _rid AS _gid, {_softmax_sql(2)} FROM s) p ON p._gid = g._gid),
b AS (SELECT _rid, arg_max(_d, (REV, -_d)) AS BEST_DISCOUNT, max(REV) AS BEST_EXPECTED_REVENUE,
             arg_max(P, (REV, -_d)) AS P_CLOSED_AT_BEST FROM r GROUP BY _rid)
SELECT {keys}, BEST_DISCOUNT, BEST_EXPECTED_REVENUE, P_CLOSED_AT_BEST {extra}
FROM x JOIN b USING (_rid)
"""


RECOMMEND_DISCOUNT_SQL = _best_discount_sql(
    """SELECT DISTINCT ON (REQUEST_ID) * FROM deal_requests
       WHERE QUANTITYORDERED IS NOT NULL AND MSRP IS NOT NULL AND PRICEEACH IS NOT NULL
         AND MONTH_ID IS NOT NULL AND YEAR_ID IS NOT NULL""", "x.REQUEST_ID")

_TYPICAL_DEALS_SQL = f"""
WITH v1 AS ({V1_ROWS_SQL})
SELECT PRODUCTLINE, CAST(trunc(quantile_cont(QUANTITYORDERED, 0.5)) AS INTEGER) AS QUANTITYORDERED,
       quantile_cont(MSRP, 0.5) AS MSRP, quantile_cont(PRICEEACH, 0.5) AS PRICEEACH,
       (SELECT MONTH_ID FROM v1 z WHERE z.PRODUCTLINE = v.PRODUCTLINE GROUP BY MONTH_ID
        ORDER BY count(*) DESC, MONTH_ID LIMIT 1) AS MONTH_ID,
       (SELECT YEAR_ID FROM v1 z WHERE z.PRODUCTLINE = v.PRODUCTLINE GROUP BY YEAR_ID
        ORDER BY count(*) DESC, YEAR_ID LIMIT 1) AS YEAR_ID,
       NULL::DOUBLE AS DISCOUNT_PCT_CLIPPED
FROM v1 v GROUP BY PRODUCTLINE
"""

BEST_DISCOUNT_PER_PRODUCT_LINE_SQL = _best_discount_sql(_TYPICAL_DEALS_SQL, "x.PRODUCTLINE")

PRICE_ORDER_BOOK_SQL = f"""
WITH best AS ({_best_discount_sql(DEAL_ROWS_SQL, "x.ORDERNUMBER, x.ORDERLINENUMBER, x.LOADED_AT")}),
deal_rows AS ({DEAL_ROWS_SQL}),
x AS (SELECT row_number() OVER () AS _rid, * FROM deal_rows),
s AS ({_pivot_scores_sql(linear_scores_sql('x', 'close'), 2)}),
c AS (SELECT x.ORDERNUMBER, x.ORDERLINENUMBER, x.LOADED_AT,
             x.PRICEEACH * x.QUANTITYORDERED * (1 - x.DISCOUNT_PCT_CLIPPED / 100) * p1 AS CUR
      FROM x JOIN (SELECT _rid, {_softmax_sql(2)} FROM s) p USING (_rid))
SELECT best.ORDERNUMBER, best.ORDERLINENUMBER, best.LOADED_AT, BEST_DISCOUNT, BEST_EXPECTED_REVENUE,
       P_CLOSED_AT_BEST, c.CUR AS CURRENT_EXPECTED_REVENUE
FROM best JOIN c USING (ORDERNUMBER, ORDERLINENUMBER, LOADED_AT)
"""

DISCOUNT_SWEEP_SQL = f"""
WITH x0 AS (SELECT DISTINCT ON (REQUEST_ID) * FROM deal_requests),
g AS (SELECT x0.*, CAST(d.d AS DOUBLE) AS _d, row_number() OVER () AS _gid
      FROM x0 CROSS JOIN range(-5, 41, 5) d(d)),
s AS ({_pivot_scores_sql(linear_scores_sql('g', 'status', discount='x._d', key='x._gid'), 3)}),
p AS (SELECT _rid AS _gid, {_softmax_sql(3)} FROM s)
SELECT g.REQUEST_ID, g._d AS DISCOUNT, p0 AS P_LOST, p1 AS P_PENDING, p2 AS P_WON
FROM g JOIN p USING (_gid)
"""

REVENUE_CURVE_BY_PRODUCT_LINE_SQL = f"""
WITH x0 AS ({_TYPICAL_DEALS_SQL}),
g AS (SELECT x0.*, CAST(d.d AS DOUBLE) AS _d, row_number() OVER () AS _gid
      FROM x0 CROSS JOIN range(0, 41) d(d)),
s AS ({_pivot_scores_sql(linear_scores_sql('g', 'close', discount='x._d', key='x._gid'), 2)}),
p AS (SELECT _rid AS _gid, {_softmax_sql(2)} FROM s)
SELECT g.PRODUCTLINE, g._d AS DISCOUNT, p1 AS P_CLOSED, p1 * g.PRICEEACH * g.QUANTITYORDERED AS EXPECTED_PROFIT
FROM g JOIN p USING (_gid)
"""

STRESS_DEALS_SQL = f"""
WITH deal_rows AS ({DEAL_ROWS_SQL}),
g AS (SELECT d.*, sc.SCENARIO,
             CASE WHEN sc.SCENARIO = 'stress' THEN 50.0 ELSE d.DISCOUNT_PCT_CLIPPED END AS _d,
             CASE WHEN sc.SCENARIO = 'stress' THEN d.DEAL_SIZE * {math.exp(2.0)!r} ELSE d.DEAL_SIZE END AS _size,
             row_number() OVER () AS _gid
      FROM deal_rows d CROSS JOIN (VALUES ('baseline'), ('stress')) sc(SCENARIO)),
s AS ({_pivot_scores_sql(linear_scores_sql('g', 'status', discount='x._d', key='x._gid'), 3)}),
p AS (SELECT _rid AS _gid, {_softmax_sql(3)} FROM s)
SELECT g.ORDERNUMBER, g.ORDERLINENUMBER, g.LOADED_AT, g.SCENARIO, g._size AS DEAL_SIZE,
       p0 AS P_LOST, p1 AS P_PENDING, p2 AS P_WON, p2 * g._size + p1 * 0.4 * g._size AS EXPECTED_PROFIT,
       CASE WHEN g._size <> 0 THEN (p2 * g._size + p1 * 0.4 * g._size) / g._size * 100 END AS MARGIN_PCT
FROM g JOIN p USING (_gid)
"""

GRADIENT_AT_WEIGHTS_SQL = f"""
WITH deal_rows AS ({DEAL_ROWS_SQL}),
x AS (SELECT row_number() OVER () AS _rid, * FROM deal_rows),
s AS ({_pivot_scores_sql(linear_scores_sql('x', 'status'), 3)}),
p AS (SELECT x.*, {_softmax_sql(3)} FROM x JOIN s USING (_rid)),
lab AS (SELECT * FROM p WHERE STATUS_CLASS IN (0, 1, 2) AND p0 IS NOT NULL),
w AS (SELECT DISTINCT CLASS, FEATURE FROM score_weights WHERE MODEL = 'status'),
g AS (
  SELECT w.CLASS, w.FEATURE,
         avg(((CASE w.CLASS WHEN 0 THEN p0 WHEN 1 THEN p1 ELSE p2 END)
              - CASE WHEN lab.STATUS_CLASS = w.CLASS THEN 1.0 ELSE 0.0 END)
             * CASE WHEN w.FEATURE = '(intercept)' THEN 1.0
                    WHEN w.FEATURE LIKE 'PRODUCTLINE=%'
                         THEN CASE WHEN lab.PRODUCTLINE = substr(w.FEATURE, 13) THEN 1.0 ELSE 0.0 END
                    ELSE CASE w.FEATURE {" ".join(f"WHEN '{c}' THEN CAST(lab.{c} AS DOUBLE)" for c in WEIGHTED_COLUMNS)} END
               END) AS GRADIENT
  FROM lab CROSS JOIN w GROUP BY w.CLASS, w.FEATURE)
SELECT CLASS, FEATURE, GRADIENT, sqrt(sum(GRADIENT * GRADIENT) OVER ()) AS NORM,
       (SELECT avg(-ln(CASE STATUS_CLASS WHEN 0 THEN p0 WHEN 1 THEN p1 ELSE p2 END)) FROM lab) AS LOSS
FROM g
"""

PROBABILITY_SURFACE_SQL = f"""
WITH deal_rows AS ({DEAL_ROWS_SQL}),
c AS (SELECT quantile_cont(MSRP, 0.5) AS MSRP, quantile_cont(PRICEEACH, 0.5) AS PRICEEACH,
             quantile_cont(DISCOUNT_PCT_CLIPPED, 0.01) AS x0, quantile_cont(DISCOUNT_PCT_CLIPPED, 0.99) AS x1,
             quantile_cont(QUANTITYORDERED, 0.01) AS y0, quantile_cont(QUANTITYORDERED, 0.99) AS y1,
             (SELECT PRODUCTLINE FROM deal_rows GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS PRODUCTLINE,
             (SELECT MONTH_ID FROM deal_rows GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS MONTH_ID,
             (SELECT YEAR_ID FROM deal_rows GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS YEAR_ID
      FROM deal_rows),
g AS (SELECT CAST(i.i AS INTEGER) AS I, CAST(j.j AS INTEGER) AS J, c.x0 + i.i * (c.x1 - c.x0) / 79 AS X,
             c.y0 + j.j * (c.y1 - c.y0) / 79 AS Y, c.MSRP, c.PRICEEACH, c.PRODUCTLINE, c.MONTH_ID, c.YEAR_ID,
             i.i * 80 + j.j AS _gid
      FROM c CROSS JOIN range(80) i(i) CROSS JOIN range(80) j(j)),
g2 AS (SELECT *, X AS DISCOUNT_PCT_CLIPPED, Y AS QUANTITYORDERED FROM g),
s AS ({_pivot_scores_sql(linear_scores_sql('g2', 'status', key='x._gid'), 3)}),
p AS (SELECT _rid AS _gid, {_softmax_sql(3)} FROM s)
SELECT I, J, X, Y, p2 AS P_WON, {_argmax_sql()} AS PREDICTION FROM g JOIN p USING (_gid)
"""
