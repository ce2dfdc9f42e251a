"""Cleaning of raw order lines into the cleaned sales table.

One lazy plan: project, strip text, correct cities, rewrite phones through
joins with the dialling and area-code tables, look places up in the gazetteer,
parse dates and numbers, fill the North American territory and drop
repeats with one shuffle. No Python runs per row.

The rule, area-code and gazetteer tables are small reference tables; the
planner broadcasts them after checking their size against
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled join for
a table above it, so no join hint is forced here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import phones as P
from ..functions.dates import parse_order_date
from ..functions.numeric import nan_to_null
from ..functions.text import CITY_CORRECTIONS, replace_values, strip_white_space
from .columns import fill_territory

# Address, contact and size columns the cleaned table leaves out.
DROPPED_COLUMNS = ("ADDRESSLINE1", "ADDRESSLINE2", "POSTALCODE", "CONTACTFIRSTNAME",
                   "CONTACTLASTNAME", "DEALSIZE")
# Rows equal in these columns are copies of one load's line.
LINE_KEY = ["ORDERNUMBER", "ORDERLINENUMBER", "LOADED_AT"]
# Text columns whose surrounding white space is removed.
STRIPPED_COLUMNS = ("STATUS", "COUNTRY", "CITY", "STATE", "PRODUCTLINE", "PRODUCTCODE")
# Columns read as numbers (double), NaN turned into null.
NUMERIC_COLUMNS = ("QUANTITYORDERED", "PRICEEACH", "SALES", "MSRP")
# Countries whose missing territory is the text 'NA' (North America).
NORTH_AMERICA = ("USA", "Canada")
TERRITORY_FILL = "NA"

CLEANED_COLUMNS = ("ORDERNUMBER", "QUANTITYORDERED", "PRICEEACH", "ORDERLINENUMBER", "SALES",
                   "ORDERDATE", "STATUS", "QTR_ID", "MONTH_ID", "YEAR_ID", "PRODUCTLINE", "MSRP",
                   "PRODUCTCODE", "CUSTOMERNAME", "PHONE", "CITY", "STATE", "COUNTRY", "TERRITORY",
                   "LATITUDE", "LONGITUDE", "LOADED_AT")


def with_state(df: DataFrame) -> DataFrame:
    """Add a null ``STATE`` to tables exported without one."""
    return df if "STATE" in df.columns else df.withColumn("STATE", F.lit(None).cast("string"))


def tidy_places(df: DataFrame) -> DataFrame:
    """Strip CITY, STATE and COUNTRY and correct the misspelt cities."""
    df = with_state(df).withColumns({c: strip_white_space(c) for c in ("CITY", "STATE", "COUNTRY")})
    return df.withColumn("CITY", replace_values("CITY", CITY_CORRECTIONS))


def _state_key() -> Column:
    """STATE as a text that is never null: a plain equality then matches null with null."""
    return F.coalesce(F.concat(F.lit("="), "STATE"), F.lit(""))


def place_coordinates(gazetteer: DataFrame) -> DataFrame:
    """One coordinate pair per place; a repeated place keeps its smallest latitude, then longitude."""
    best = F.min(F.struct("LATITUDE", "LONGITUDE")).alias("best")
    return (with_state(gazetteer).groupBy("CITY", _state_key().alias("_state"), "COUNTRY").agg(best)
            .select(F.col("CITY").alias("_g_city"), F.col("_state").alias("_g_state"),
                    F.col("COUNTRY").alias("_g_country"),
                    F.col("best.LATITUDE").alias("LATITUDE"), F.col("best.LONGITUDE").alias("LONGITUDE")))


def attach_coordinates(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add LATITUDE and LONGITUDE by exact (CITY, STATE, COUNTRY); null STATE matches null.

    A left join against the de-duplicated gazetteer, so every row stays once
    and a place that is not listed gets nulls.
    """
    places = place_coordinates(gazetteer)
    cond = ((F.col("CITY") == F.col("_g_city")) & (F.col("COUNTRY") == F.col("_g_country"))
            & (_state_key() == F.col("_g_state")))
    return df.join(places, cond, "left").drop("_g_city", "_g_state", "_g_country")


def normalize_phone_column(df: DataFrame, dial_rules: DataFrame, area_codes: DataFrame,
                           phone: str = "PHONE", out: str = "PHONE_E164") -> DataFrame:
    """Add ``out``: the phone as E.164, or '' when it cannot be normalised.

    COUNTRY and CITY must already be stripped and corrected. A number written
    with '+' takes the longest calling code of ``dial_rules`` that prefixes its
    digits; otherwise the country's code and trunk rule apply, and a local
    number of at most 8 digits gets the city's area code.
    """
    # every step is a column of its own, so that no row computes it more than once
    df = df.withColumn("_ph_text", strip_white_space(phone))
    df = df.withColumn("_ph_text", P.given_phone(F.col("_ph_text")))
    df = df.withColumns({"_ph_digits": P.phone_digits(F.col("_ph_text")), "_ph_plus": P.has_plus(F.col("_ph_text"))})

    rules = (dial_rules.select(F.col("COUNTRY").alias("_pr_country"),
                               F.col("CALLING_CODE").alias("_pr_code"),
                               F.col("TRUNK_RULE").alias("_pr_rule"))
             .dropDuplicates(["_pr_country"]))
    df = df.join(rules, F.col("COUNTRY") == F.col("_pr_country"), "left")

    areas = (area_codes.select(F.col("COUNTRY").alias("_pa_country"), F.col("CITY").alias("_pa_city"),
                               F.col("AREA_CODE").alias("_pa_code"))
             .dropDuplicates(["_pa_country", "_pa_city"]))
    df = df.join(areas,
                 (F.col("COUNTRY") == F.col("_pa_country")) & (F.col("CITY") == F.col("_pa_city")), "left")

    # Longest calling code prefixing an international number: one broadcast
    # equi-join per code length present in the rules, longest match first.
    codes = dial_rules.select(F.col("CALLING_CODE").alias("code")).where(F.length("code") > 0).distinct()
    lengths = sorted(r[0] for r in codes.select(F.length("code")).distinct().collect())
    matched = []
    for k in lengths:
        name = f"_pc_{k}"
        codes_k = codes.where(F.length("code") == k).select(F.col("code").alias(name))
        df = df.join(codes_k, F.col("_ph_plus") & (F.substring("_ph_digits", 1, k) == F.col(name)), "left")
        matched.append(F.col(name))
    plus_code = F.coalesce(*reversed(matched)) if matched else F.lit(None).cast("string")

    digits, plus = F.col("_ph_digits"), F.col("_ph_plus")
    df = df.withColumn("_ph_code", F.when(plus, plus_code).otherwise(F.col("_pr_code")))
    df = df.withColumn("_ph_domestic", P.apply_trunk_rule(digits, F.col("_pr_rule")))
    df = df.withColumn("_ph_national", F.when(plus, F.substring(digits, F.length("_ph_code") + 1, 1 << 30))
                       .otherwise(P.add_area_code(F.col("_ph_domestic"), F.col("_pa_code"))))
    df = df.withColumn("_ph_national", P.without_nanp_prefix(F.col("_ph_code"), F.col("_ph_national")))
    e164 = F.when(digits != "", P.format_e164(F.col("_ph_code"), F.col("_ph_national"))).otherwise(F.lit(""))
    helpers = ["_ph_text", "_ph_digits", "_ph_plus", "_ph_code", "_ph_domestic", "_ph_national", "_pr_country",
               "_pr_code", "_pr_rule", "_pa_country", "_pa_city", "_pa_code", *[f"_pc_{k}" for k in lengths]]
    return df.withColumn(out, e164).drop(*helpers)


def clean_order_lines(raw: DataFrame, gazetteer: DataFrame, dial_rules: DataFrame,
                      area_codes: DataFrame, distinct: bool = True) -> DataFrame:
    """The cleaned sales table: each line of a load once.

    Rows equal in ``LINE_KEY`` are copies, so one of them stays; versions of a
    line that differ in LOADED_AT all stay. ``distinct=False`` leaves repeats
    in (streams compare them with what is already written instead).
    """
    df = with_state(raw).drop(*DROPPED_COLUMNS)
    if distinct:
        # copies share their order number, so the repeat removal below needs no shuffle of its own
        df = df.repartition("ORDERNUMBER")
    df = df.withColumns({c: strip_white_space(c) for c in STRIPPED_COLUMNS})
    df = df.withColumn("CITY", replace_values("CITY", CITY_CORRECTIONS))
    df = normalize_phone_column(df, dial_rules, area_codes, out="_phone_e164")
    df = df.withColumn("PHONE", F.col("_phone_e164")).drop("_phone_e164")
    df = attach_coordinates(df, gazetteer)
    df = df.withColumns({
        "ORDERDATE": parse_order_date("ORDERDATE"),
        **{c: nan_to_null(c) for c in NUMERIC_COLUMNS},
    })
    df = fill_territory(df, NORTH_AMERICA, TERRITORY_FILL)
    df = df.select(*CLEANED_COLUMNS)
    # by key, so that a job that reads few columns cleans and shuffles only those
    return df.dropDuplicates(LINE_KEY) if distinct else df


def normalize_phones(raw: DataFrame, dial_rules: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Every distinct (PHONE as given, tidy COUNTRY, tidy CITY) with its E.164 form."""
    places = tidy_places(raw).select("PHONE", "COUNTRY", "CITY").distinct()
    return normalize_phone_column(places, dial_rules, area_codes).select(
        "PHONE", "COUNTRY", "CITY", "PHONE_E164")


def distinct_locations(raw: DataFrame) -> DataFrame:
    """Distinct tidy places with the search text of a place lookup and their line counts."""
    places = tidy_places(raw).groupBy("CITY", "STATE", "COUNTRY").agg(F.count(F.lit(1)).alias("LINES"))
    state = F.when(F.col("STATE") != "", F.col("STATE"))
    return places.select("CITY", "STATE", "COUNTRY",
                         F.concat_ws(", ", F.col("CITY"), state, F.col("COUNTRY")).alias("SEARCH_KEY"),
                         "LINES")


def missing_coordinates(cleaned: DataFrame) -> DataFrame:
    """Per coordinate column, the distinct (CITY, COUNTRY) of rows where it is null."""
    which = F.explode(F.array(
        F.when(F.col("LATITUDE").isNull(), F.lit("LATITUDE")),
        F.when(F.col("LONGITUDE").isNull(), F.lit("LONGITUDE")))).alias("COLUMN")
    return (cleaned.select("CITY", "COUNTRY", which).where(F.col("COLUMN").isNotNull())
            .select("COLUMN", "CITY", "COUNTRY").distinct())
