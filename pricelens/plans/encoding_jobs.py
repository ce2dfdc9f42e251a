"""Encoding jobs for the three-class status model's seasonal features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding as EN
from ..operators.features import SEASONAL_CATEGORICAL, SEASONAL_NUMERIC
from ..operators.sampling import DEAL_KEY
from ..session import cut_lineage
from .inputs import DEAL_ROWS_SQL, SEASONAL_ROWS_SQL, deal_rows, seasonal_rows, table, with_stage

KEY = list(DEAL_KEY)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the numeric seasonal features with the population deviation of all seasonal rows."""
    rows = cut_lineage(seasonal_rows(spark, data_dir))
    scaler = EN.Standardizer.fit(rows, SEASONAL_NUMERIC)
    return scaler.transform(rows).select(*KEY, *[f"{c}_Z" for c in SEASONAL_NUMERIC])


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each numeric seasonal feature before and after standardising."""
    rows = cut_lineage(seasonal_rows(spark, data_dir))
    scaler = EN.Standardizer.fit(rows, SEASONAL_NUMERIC)
    z = rows.select(*SEASONAL_NUMERIC, *[scaler.z(c).alias(f"{c}_Z") for c in SEASONAL_NUMERIC])
    aggs = []
    for i, c in enumerate(SEASONAL_NUMERIC):
        aggs += [F.avg(c).alias(f"a{i}"), F.stddev_samp(c).alias(f"b{i}"),
                 F.avg(f"{c}_Z").alias(f"c{i}"), F.stddev_samp(f"{c}_Z").alias(f"d{i}")]
    g = z.agg(*aggs)
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("FEATURE"), F.col(f"a{i}").alias("MEAN_RAW"),
                                           F.col(f"b{i}").alias("STD_RAW"), F.col(f"c{i}").alias("MEAN_SCALED"),
                                           F.col(f"d{i}").alias("STD_SCALED"))
                                  for i, c in enumerate(SEASONAL_NUMERIC)])).alias("_e")
    return g.select(entries).select("_e.*")


def scaling_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population mean and deviation of each standardised feature, and their overall departures from 0 and 1."""
    rows = cut_lineage(seasonal_rows(spark, data_dir))
    scaler = EN.Standardizer.fit(rows, SEASONAL_NUMERIC)
    z = rows.select(*[scaler.z(c).alias(c) for c in SEASONAL_NUMERIC])
    aggs = []
    for i, c in enumerate(SEASONAL_NUMERIC):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    g = z.agg(*aggs)
    n = len(SEASONAL_NUMERIC)
    overall_mean = sum((F.abs(F.col(f"m{i}")) for i in range(n)), F.lit(0.0)) / n
    overall_std = sum((F.abs(F.col(f"s{i}") - 1.0) for i in range(n)), F.lit(0.0)) / n
    entries = [F.struct(F.lit(c).alias("FEATURE"), F.col(f"m{i}").alias("MEAN"), F.col(f"s{i}").alias("STD"))
               for i, c in enumerate(SEASONAL_NUMERIC)]
    entries.append(F.struct(F.lit("(all)").alias("FEATURE"), overall_mean.alias("MEAN"), overall_std.alias("STD")))
    return g.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def scaled_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty-bin histogram of all standardised numeric seasonal values pooled, to check the scaling at a glance."""
    from ..operators.profiling import pooled_histogram

    rows = cut_lineage(seasonal_rows(spark, data_dir))
    scaler = EN.Standardizer.fit(rows, SEASONAL_NUMERIC)
    return pooled_histogram(rows.select(*[scaler.z(c).alias(c) for c in SEASONAL_NUMERIC]), SEASONAL_NUMERIC, 60)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot product line of every pricing request over the product lines of the deal rows."""
    vocab = EN.vocabulary(deal_rows(spark, data_dir), "PRODUCTLINE")
    requests = table(spark, data_dir, "deal_requests")
    return requests.select("REQUEST_ID", "PRODUCTLINE", F.array(*EN.one_hot("PRODUCTLINE", vocab)).alias("ONE_HOT"))


def frequency_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.frequency_vocabulary(deal_rows(spark, data_dir), "PRODUCTLINE")


def _design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, EN.DesignMatrix]:
    rows = cut_lineage(seasonal_rows(spark, data_dir))
    design = EN.DesignMatrix.fit(rows, SEASONAL_NUMERIC, SEASONAL_CATEGORICAL)
    return rows.select(*KEY, design.features().alias("FEATURES"), F.col("STATUS_CLASS").alias("LABEL")), design


def build_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised numerics, then one-hot product line, year and quarter; LABEL is the status class."""
    return _design(spark, data_dir)[0]


def design_matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.density(_design(spark, data_dir)[0])


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.top_categories(seasonal_rows(spark, data_dir), SEASONAL_CATEGORICAL)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every design row projected on the first two principal components, with explained-variance ratios."""
    design = cut_lineage(_design(spark, data_dir)[0])
    mu, comps, ratios = EN.principal_components(design, 2)
    return design.select(*KEY, "LABEL", EN.project("FEATURES", mu, comps[:, 0]).alias("PC1"),
                         EN.project("FEATURES", mu, comps[:, 1]).alias("PC2"),
                         F.lit(float(ratios[0])).alias("EVR1"), F.lit(float(ratios[1])).alias("EVR2"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

def _z_sql(c: str) -> str:
    return (f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
            f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END")


STANDARDIZE_FEATURES_SQL = with_stage("seasonal", SEASONAL_ROWS_SQL, "SELECT ORDERNUMBER, ORDERLINENUMBER, LOADED_AT, "
                                      + ", ".join(f"{_z_sql(c)} AS {c}_Z" for c in SEASONAL_NUMERIC)
                                      + " FROM seasonal")

_Z_TABLE = ("z AS (SELECT " + ", ".join(f"{c}, {_z_sql(c)} AS {c}_Z" for c in SEASONAL_NUMERIC)
            + " FROM seasonal)")

SCALING_COMPARISON_SQL = f"WITH seasonal AS ({SEASONAL_ROWS_SQL}),\n{_Z_TABLE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS FEATURE, avg({c}) AS MEAN_RAW, stddev_samp({c}) AS STD_RAW, avg({c}_Z) AS MEAN_SCALED, "
    f"stddev_samp({c}_Z) AS STD_SCALED FROM z" for c in SEASONAL_NUMERIC)

SCALING_HEALTH_SQL = (f"WITH seasonal AS ({SEASONAL_ROWS_SQL}),\n{_Z_TABLE},\nper AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS FEATURE, avg({c}_Z) AS MEAN, stddev_pop({c}_Z) AS STD FROM z" for c in SEASONAL_NUMERIC)
    + ")\nSELECT FEATURE, MEAN, STD FROM per UNION ALL SELECT '(all)', avg(abs(MEAN)), avg(abs(STD - 1)) FROM per")

FREQUENCY_VOCABULARY_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, """
SELECT PRODUCTLINE, count(*) AS COUNT,
       CAST(row_number() OVER (ORDER BY count(*) DESC, PRODUCTLINE) AS INTEGER) AS INDEX
FROM deal_rows GROUP BY PRODUCTLINE
""")

TOP_CATEGORIES_SQL = with_stage("seasonal", SEASONAL_ROWS_SQL, """
SELECT NAME, COUNT, RANK FROM (
  SELECT NAME, count(*) AS COUNT, CAST(row_number() OVER (ORDER BY count(*) DESC, NAME) AS INTEGER) AS RANK
  FROM (SELECT 'PRODUCTLINE_' || PRODUCTLINE AS NAME FROM seasonal
        UNION ALL SELECT 'YEAR_CAT_' || YEAR_CAT FROM seasonal
        UNION ALL SELECT 'QTR_CAT_' || QTR_CAT FROM seasonal)
  GROUP BY NAME)
WHERE RANK <= 20
""")

ONE_HOT_ENCODE_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, """
SELECT r.REQUEST_ID, r.PRODUCTLINE,
       (SELECT list(CASE WHEN r.PRODUCTLINE = v.PRODUCTLINE THEN 1 ELSE 0 END ORDER BY v.PRODUCTLINE)
        FROM (SELECT DISTINCT PRODUCTLINE FROM deal_rows WHERE PRODUCTLINE IS NOT NULL) v) AS ONE_HOT
FROM deal_requests r
""")

DESIGN_MATRIX_DENSITY_SQL = (f"WITH seasonal AS ({SEASONAL_ROWS_SQL}),\n{_Z_TABLE},\n" + """
k AS (SELECT count(*) AS n, count(DISTINCT PRODUCTLINE) + count(DISTINCT YEAR_CAT) + count(DISTINCT QTR_CAT) + 8
             AS w FROM seasonal),
nz AS (SELECT CAST(sum(""" + " + ".join(f"CASE WHEN {c}_Z <> 0 THEN 1 ELSE 0 END" for c in SEASONAL_NUMERIC)
       + """) + 3 * count(*) AS BIGINT) AS nz FROM z)
SELECT n AS ROWS, CAST(w AS INTEGER) AS COLUMNS, nz AS NONZEROS, nz / (n * w) AS DENSITY,
       1 - nz / (n * w) AS SPARSITY
FROM k, nz
""")

SCALED_VALUE_HISTOGRAM_SQL = (f"WITH seasonal AS ({SEASONAL_ROWS_SQL}),\n{_Z_TABLE},\n"
                              + "v AS (" + "\nUNION ALL\n".join(f"SELECT {c}_Z AS x FROM z" for c in SEASONAL_NUMERIC)
                              + "),\n" + """
r AS (SELECT lo, hi, (hi - lo) / 60 AS w, n FROM (
        SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(x) AS n
        FROM v))
SELECT CAST(b.BIN AS INTEGER) AS BIN, r.lo + b.BIN * r.w AS BIN_LO, r.lo + (b.BIN + 1) * r.w AS BIN_HI,
       count(v.x) AS COUNT, count(v.x) / (r.n * r.w) AS DENSITY
FROM r CROSS JOIN range(60) b(BIN)
LEFT JOIN (SELECT x FROM v WHERE x IS NOT NULL) v
  ON list_sum([CASE WHEN v.x >= r.lo + i * r.w THEN 1 ELSE 0 END FOR i IN range(1, 60)]) = b.BIN
GROUP BY b.BIN, r.lo, r.w, r.n
""")
