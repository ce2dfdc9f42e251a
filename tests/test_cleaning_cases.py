"""Cleaning edge cases on small rows built here (names, phones and places are made up for the tests)."""

from __future__ import annotations

import datetime

from pyspark.sql import Row

from pricelens.operators.cleaning import CLEANED_COLUMNS, clean_order_lines, normalize_phone_column
from pricelens.sources.tables import AREA_CODES, DIAL_RULES, GAZETTEER, ORDER_LINES


def _rules(spark):
    rules = [("USA", "1", "none"), ("Canada", "1", "none"), ("France", "33", "france_10digit"),
             ("Norway", "47", "keep_zero"), ("Singapore", "65", "keep_zero"), ("Italy", "39", "drop_zero"),
             ("Switzerland", "41", "drop_zero"), ("UK", "44", "drop_zero"), ("Finland", "358", "drop_zero")]
    areas = [("USA", "NYC", "212"), ("France", "Paris", "1"), ("France", "Reims", "3"),
             ("Norway", "Stavern", "33"), ("Italy", "Torino", "11"), ("Singapore", "Singapore", ""),
             ("Switzerland", "Gensve", "22"), ("Switzerland", "Geneva", "22"), ("UK", "London", "20")]
    return spark.createDataFrame(rules, DIAL_RULES), spark.createDataFrame(areas, AREA_CODES)


PHONE_CASES = [
    ("2125550100", "USA", "NYC", "+12125550100"),
    ("555-0100", "USA", "NYC", "+12125550100"),
    ("1 (212) 555-0100", "USA", None, "+12125550100"),
    ("212-5555", "USA", "NYC", ""),
    ("555-0100", "USA", "Nowhere", ""),
    ("01 46 55 01 00", "France", "Paris", "+33146550100"),
    ("26.55.0100", "France", "Reims", "+33326550100"),
    ("07-55 0100", "Norway", "Stavern", "+473307550100"),
    ("011-5550100", "Italy", "Torino", "+39115550100"),
    ("555 0100", "Singapore", "Singapore", ""),
    ("555 0100", "Switzerland", "Gensve", "+41225550100"),
    ("555 0100", "Switzerland", "Geneva", "+41225550100"),
    ("+358 9 5550 100", None, None, "+35895550100"),
    ("+44 (0)20 7555 0100", "UK", "London", "+4402075550100"),
    ("+55 11 5555 0100", "USA", "NYC", ""),
    ("2125550100", "usa", None, ""),
    (None, "USA", "NYC", ""),
    ("nan", "USA", "NYC", ""),
    ("+", "USA", "NYC", ""),
    ("  \t", "USA", "NYC", ""),
]


def test_phone_vectors(spark):
    rules, areas = _rules(spark)
    df = spark.createDataFrame([c[:3] for c in PHONE_CASES], "PHONE string, COUNTRY string, CITY string")
    got = {(r.PHONE, r.COUNTRY, r.CITY): r.PHONE_E164
           for r in normalize_phone_column(df, rules, areas).collect()}
    for phone, country, city, expected in PHONE_CASES:
        assert got[(phone, country, city)] == expected, (phone, country, city)


def _raw(**values):
    base = {f.name: None for f in ORDER_LINES.fields}
    base.update(ORDERNUMBER=1, ORDERLINENUMBER=1, LOADED_AT=datetime.datetime(2024, 1, 2, 3, 4, 5))
    base.update(values)
    return Row(**base)


def test_cleaning_rules(spark):
    rules, areas = _rules(spark)
    gazetteer = spark.createDataFrame([
        ("Geneva", None, "Switzerland", 46.2, 6.1),
        ("NYC", "NY", "USA", 40.7, -74.0),
        ("NYC", "NY", "USA", 40.6, -74.5),   # listed twice: the smaller latitude wins
        ("Malmö", None, "Sweden", 55.6, 13.0),
    ], GAZETTEER)
    raw = spark.createDataFrame([
        _raw(ORDERLINENUMBER=1, CITY="\tGensve ", COUNTRY=" Switzerland ", STATUS="　Shipped ",
             PHONE="555 0100", ORDERDATE="3/7/2022 0:00", PRICEEACH=float("nan"), QUANTITYORDERED=3,
             TERRITORY="EMEA", ADDRESSLINE2="dropped"),
        _raw(ORDERLINENUMBER=2, CITY="NYC", STATE="NY", COUNTRY="USA", ORDERDATE="2022-03-07", PHONE="n/a"),
        _raw(ORDERLINENUMBER=2, CITY="NYC", STATE="NY", COUNTRY="USA", ORDERDATE="2022-03-07", PHONE="n/a"),
        _raw(ORDERLINENUMBER=3, CITY="Malmö", COUNTRY="Sweden", ORDERDATE="31/31/2022 0:00", TERRITORY=None),
        _raw(ORDERLINENUMBER=4, CITY="Tokyo", COUNTRY="Japan", ORDERDATE="not a date", MSRP=float("nan")),
        _raw(ORDERLINENUMBER=5, CITY="NYC", STATE=None, COUNTRY="USA", ORDERDATE=""),
    ], ORDER_LINES)
    out = {r.ORDERLINENUMBER: r for r in clean_order_lines(raw, gazetteer, rules, areas).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]          # the exact repeat of line 2 appears once
    assert list(clean_order_lines(raw, gazetteer, rules, areas).columns) == list(CLEANED_COLUMNS)
    one = out[1]
    assert (one.CITY, one.COUNTRY, one.STATUS) == ("Geneva", "Switzerland", "Shipped")
    assert one.PHONE == "+41225550100" and one.PRICEEACH is None and one.QUANTITYORDERED == 3.0
    assert one.ORDERDATE == datetime.datetime(2022, 3, 7) and one.TERRITORY == "EMEA"
    assert (one.LATITUDE, one.LONGITUDE) == (46.2, 6.1)
    assert out[2].TERRITORY == "NA" and out[2].PHONE == "" and (out[2].LATITUDE, out[2].LONGITUDE) == (40.6, -74.5)
    assert out[3].ORDERDATE is None and out[3].TERRITORY is None and out[3].LATITUDE == 55.6
    assert out[4].MSRP is None and out[4].LATITUDE is None and out[4].TERRITORY is None
    assert out[5].LATITUDE is None and out[5].ORDERDATE is None   # null state does not match NY


def test_cleaning_plan_stays_on_the_jvm(spark):
    """No Python per row, and the small reference tables are broadcast (the planner checks their size)."""
    from table_checks import data_dir
    from pricelens.plans.inputs import cleaned_lines

    plan = cleaned_lines(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_cleaning_computes_each_step_of_a_phone_once(spark):
    from table_checks import data_dir
    from pricelens.plans.inputs import cleaned_lines

    plan = cleaned_lines(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(PHONE#") == 1 and plan.count("regexp_replace(") == 1
    assert plan.count("length(coalesce(") == 0


def test_deal_rows_clean_only_what_they_read(spark):
    """Phones and places are not looked up for jobs that do not read them."""
    from table_checks import data_dir
    from pricelens.plans.inputs import deal_rows

    plan = deal_rows(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1
