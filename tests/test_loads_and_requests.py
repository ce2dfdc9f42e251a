"""Profiles that grow with the loads, exports with differing headers, and exact CSV round trips. Rows are made up."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import load_profiles as L
from pricelens.plans import feature_jobs, pricing_jobs
from pricelens.session import job_path
from pricelens.sources.csv_files import read_mixed_csv, read_typed_csv, write_csv
from table_checks import data_dir


def test_profiles_grow_with_loads_in_any_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [(datetime.date(2024, 1 + i % 3, 1), rng.choice([rng.gauss(1e6, 5), float(rng.randint(0, 9)), None]))
            for i in range(9000)] + [(datetime.date(2024, 5, 1), 7.0)]
    loads = spark.createDataFrame(rows, "LOAD_MONTH date, X double").persist()
    for month in (3, 1, 5, 2, 1):   # the first load comes again at the end
        L.store_loads(L.summarize_loads(loads.where(F.month("LOAD_MONTH") == month), ["X"]), f"{tmp_path}/profiles")
    got = {r.LOAD_MONTH: r for r in L.profile(spark.read.parquet(f"{tmp_path}/profiles")).collect()}
    assert set(got) == {None, *(d for d, _ in rows)}
    for month, r in got.items():
        values = np.sort([x for d, x in rows if x is not None and month in (None, d)])
        assert (r.COUNT, r.MIN, r.MAX) == (len(values), values[0], values[-1]) and r.MEAN == pytest.approx(values.mean())
        assert r.STD is None if len(values) == 1 else r.STD == pytest.approx(values.std(ddof=1))
        for name, q in L.QUANTILES.items():
            low, high = np.searchsorted(values, r[name], "left") + 1, np.searchsorted(values, r[name], "right")
            slack = 0.01 * len(values) + 1
            assert low - slack <= q * len(values) <= high + slack


def test_load_months_add_up(spark):
    rows = feature_jobs.merge_load_profiles(spark, data_dir("sf0.001")).collect()
    plain = {r.COLUMN: r for r in feature_jobs.describe_numeric(spark, data_dir("sf0.001")).collect()}
    overall = {r.COLUMN: r for r in rows if r.LOAD_MONTH is None}
    assert set(overall) == set(plain)
    for column, r in overall.items():
        assert sum(x.COUNT for x in rows if x.COLUMN == column and x.LOAD_MONTH) == r.COUNT == plain[column].COUNT
        assert (r.MEAN, r.STD) == (pytest.approx(plain[column].MEAN), pytest.approx(plain[column].STD))


def test_incomplete_requests_are_those_without_a_recommendation(spark):
    checked = feature_jobs.validate_deal_requests(spark, data_dir("sf0.001"))
    priced = pricing_jobs.recommend_discount(spark, data_dir("sf0.001")).select("REQUEST_ID").distinct()
    complete = checked.where("VERDICT != 'incomplete'").select("REQUEST_ID")
    assert complete.exceptAll(priced).count() == 0 and priced.exceptAll(complete).count() == 0
    quarantine = spark.read.parquet(job_path(spark, "validated_requests", data_dir("sf0.001")) + "/quarantine")
    assert quarantine.count() == checked.count() - complete.count() > 0


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = [("", None, 1.5), (None, "", None), (" ", 'a "b", c\nd', float("inf"))]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    write_csv(df, f"{tmp_path}/out")
    back = read_typed_csv(spark, f"{tmp_path}/out", df.schema, keep_empty=True)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    assert read_typed_csv(spark, f"{tmp_path}/out", df.schema).where("a = '' or b = ''").count() == 0


def test_mixed_headers_are_matched_by_name(spark, tmp_path):
    schema = spark.createDataFrame([], "ID long, CITY string, PRICE double").schema
    folder = tmp_path / "my exports"
    folder.mkdir()
    (folder / "a.csv").write_bytes('ID,CITY,PRICE\n1,"Malmö",2.5\n2,,NaN\n'.encode("latin-1"))
    (folder / "b.csv").write_bytes(b'price, City\t,note,"iD"\n"7.5","two\nlines",x,3\n')
    (folder / "c.csv").write_bytes(b"id,CITY,PRICE\n")
    got = {tuple(r) for r in read_mixed_csv(spark, str(folder), schema, "ISO-8859-1").collect()}
    assert got == {(1, "Malmö", 2.5), (2, None, None), (3, "two\nlines", 7.5)}
    for name, header in (("twice.csv", b"ID,City,CITY ,PRICE\n"), ("short.csv", b"ID,CITY\n")):
        other = tmp_path / name[:-4]
        other.mkdir()
        (other / name).write_bytes(header)
        with pytest.raises(ValueError, match=name):
            read_mixed_csv(spark, str(other), schema)
