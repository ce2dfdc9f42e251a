"""Repricing of open deals: the search over tree intervals against all discounts, and the choice of model."""

from __future__ import annotations

import pytest
from pricelens.operators.tree_pricing import discount_intervals
from pricelens.plans import model_jobs, outcome_jobs, pricing_jobs
from pricelens.session import job_path
from pricelens.sources.bucketed_tables import write_bucketed
from table_checks import data_dir

KEY = model_jobs.KEY


def test_intervals_end_at_thresholds():
    assert discount_intervals([-3.0, 2.0, 2.5, 39.5, 60.0]) == [
        [0.0, 1.0, 2.0], [float(d) for d in range(3, 40)], [40.0]]
    assert discount_intervals([]) == [[float(d) for d in range(41)]]


def test_open_deals_are_priced_by_the_better_model(spark):
    rows = model_jobs.reprice_open_deals(spark, data_dir("sf0.001")).collect()
    deals = {(r.ORDERNUMBER, r.ORDERLINENUMBER): r for r in
             model_jobs._newest_deals(spark, data_dir("sf0.001")).where("STATUS_CLASS = 1").collect()}
    assert len(rows) == len(deals) > 0 and {(r.ORDERNUMBER, r.ORDERLINENUMBER) for r in rows} == set(deals)
    report = {r.MODEL: r for r in
              spark.read.parquet(job_path(spark, "repriced_open_deals", data_dir("sf0.001")) + "/models").collect()}
    kept = "new" if report["new"].TEST_LOG_LOSS < report["deployed"].TEST_LOG_LOSS else "deployed"
    assert report[kept].KEPT and {r.MODEL for r in rows} == {kept} and report["new"].PATH
    for r in rows:
        deal = deals[r.ORDERNUMBER, r.ORDERLINENUMBER]
        assert r.LOADED_AT == deal.LOADED_AT and r.BEST_DISCOUNT in range(41)
        assert r.BEST_EXPECTED_REVENUE == pytest.approx(
            deal.PRICEEACH * deal.QUANTITYORDERED * (1 - r.BEST_DISCOUNT / 100) * r.P_CLOSED_AT_BEST)


def test_without_settled_deals_the_deployed_model_prices_like_the_order_book(spark, tmp_path, monkeypatch):
    newest = model_jobs._newest_deals
    monkeypatch.setattr(model_jobs, "_newest_deals", lambda *a: newest(*a).where("STATUS_CLASS = 1"))
    rows = model_jobs.reprice_open_deals(spark, data_dir("sf0.001"))
    book = pricing_jobs.price_order_book(spark, data_dir("sf0.001"))
    figures = [*KEY, "BEST_DISCOUNT", "BEST_EXPECTED_REVENUE", "P_CLOSED_AT_BEST"]
    assert rows.where("MODEL = 'deployed'").count() == rows.count() > 0
    assert rows.select(*figures).exceptAll(book.select(*figures)).count() == 0


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path):
    # made-up scores and lines; one line is unknown
    scores = spark.createDataFrame([("close_gbt", "test", 1, 1, 0.9), ("close_gbt", "test", 1, 2, 0.2), ("other", "test", 1, 1, 0.5)],
                                   "MODEL string, SPLIT string, ORDERNUMBER long, ORDERLINENUMBER int, P_CLOSED double")
    lines = spark.createDataFrame([(1, 1, "Shipped", 2.0, 3.0, 2024, None)],
                                  "ORDERNUMBER long, ORDERLINENUMBER int, STATUS string, PRICEEACH double, "
                                  "QUANTITYORDERED double, YEAR_ID int, QTR_ID int")
    a, b = (write_bucketed(df, f"{tmp_path}/{name}", outcome_jobs.KEY, 8) for name, df in (("a", scores), ("b", lines)))
    joined = outcome_jobs.attach_outcomes(a.hint("merge"), b)
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.MODEL, r.ORDERLINENUMBER, r.OUTCOME, r.SIZE) for r in joined.collect()) == [
        ("close_gbt", 1, 1, 6.0), ("close_gbt", 2, None, None), ("other", 1, None, 6.0)]


def test_newest_deals_clean_only_what_they_read(spark):
    plan = model_jobs._newest_deals(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "PHONE" not in plan.split("Relation")[0] and "LATITUDE" not in plan
