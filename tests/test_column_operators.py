"""Column-level operations on small rows built here."""

from __future__ import annotations

import pytest

from pricelens.operators import columns as C


def test_drop_and_rename(spark):
    df = spark.createDataFrame([(1, "a")], ["x", "y"]).toDF(" quantityOrdered", "Status")
    with pytest.raises(ValueError):
        C.drop_columns(df, ["MISSING"])
    assert C.drop_columns(df, ["MISSING", "Status"], if_present=True).columns == [" quantityOrdered"]
    assert C.normalize_column_names(df).columns == ["QUANTITYORDERED", "STATUS"]
    with pytest.raises(ValueError):
        C.normalize_column_names(spark.createDataFrame([(1, 2)], "a int, A int"))


def test_coerce_numeric_and_territory(spark):
    df = spark.createDataFrame([("12.5", None, "USA"), ("1d", None, "Japan"), ("NaN", "EMEA", "France"),
                                (" -3e2 ", None, "Canada"), ("", None, None)], "X string, TERRITORY string, COUNTRY string")
    rows = C.fill_territory(C.coerce_numeric(df, ["X"])).collect()
    assert [r.X for r in rows] == [12.5, None, None, -300.0, None]
    assert [r.TERRITORY for r in rows] == ["NA", None, "EMEA", "NA", None]


def test_lookup_and_preview(spark):
    df = spark.createDataFrame([(3, 1), (1, 2), (2, 1)], "ORDERNUMBER long, ORDERLINENUMBER int")
    src = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "ORDERNUMBER long, TAG string")
    got = {r.ORDERNUMBER: r.TAG for r in C.attach_by_key(df, src, ["ORDERNUMBER"], ["TAG"]).collect()}
    assert got == {1: "x", 2: "y", 3: None}
    assert [r.ORDERNUMBER for r in C.preview(df, 2, ("ORDERNUMBER",)).collect()] == [1, 2]
