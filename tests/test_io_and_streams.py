"""CSV round trips, upserts and restartable streams."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from table_checks import data_dir
from pricelens.operators.cleaning import CLEANED_COLUMNS
from pricelens.operators.upsert import VersionLog
from pricelens.plans.inputs import cleaned_lines, table
from pricelens.sources.csv_files import LATIN_1, read_typed_csv, write_csv
from pricelens.sources.tables import ORDER_LINES
from pricelens.streaming import order_stream as S


def test_latin1_csv_round_trip(spark):
    # Made-up export rows: accents, a quoted comma, quotes, tabs, a line break and missing values.
    rows = [
        (1, 3, 10.5, 1, 31.5, "3/7/2022 0:00", " Shipped\t", 1, 3, 2022, "Trains", 12.0, "K1", "Müller, Söhne",
         "+49 (0)30 1234", "Weg 1", 'Line "two"\nnext', "Malmö", None, "01234", "Sweden", "NA", "Øst", "Zoë",
         "Small", datetime.datetime(2024, 1, 1, 12, 0, 0, 123456)),
        (2, None, float("nan"), 2, None, "", "", None, None, None, "nan", None, "", "", "n/a", None, None, "",
         None, "", None, None, None, None, None, datetime.datetime(2024, 1, 2)),
    ]
    src = spark.createDataFrame(rows, ORDER_LINES)
    path = os.path.join(tempfile.mkdtemp(prefix="pricelens-csv-test-"), "export")
    write_csv(src, path, LATIN_1)
    back = read_typed_csv(spark, path, ORDER_LINES, LATIN_1).orderBy("ORDERNUMBER").collect()
    first, second = back
    assert first.CUSTOMERNAME == "Müller, Söhne" and first.ADDRESSLINE2 == 'Line "two"\nnext'
    assert first.STATUS == " Shipped\t" and first.POSTALCODE == "01234" and first.PHONE == "+49 (0)30 1234"
    assert first.TERRITORY == "NA" and first.LOADED_AT == datetime.datetime(2024, 1, 1, 12, 0, 0, 123456)
    assert second.PRICEEACH is None and second.ORDERDATE is None and second.STATUS is None
    assert second.PRODUCTLINE == "nan" and second.QUANTITYORDERED is None


@pytest.fixture(scope="module")
def landing(spark):
    """The smallest order-line table split by load time into three landing files."""
    src = os.path.join(data_dir("sf0.001"), "order_lines.parquet")
    frame = pq.read_table(src).sort_by("LOADED_AT")
    n = frame.num_rows
    parts = [frame.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3) for i in range(3)]
    folder = tempfile.mkdtemp(prefix="pricelens-landing-")
    return folder, parts


def _land(folder, parts, upto):
    for i, part in enumerate(parts[:upto]):
        path = os.path.join(folder, f"order_lines_{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


def _references(spark):
    d = data_dir("sf0.001")
    return table(spark, d, "gazetteer"), table(spark, d, "dial_rules"), table(spark, d, "area_codes")


def test_stream_cleaning_restarts_without_loss_or_repeats(spark, landing):
    folder, parts = landing
    work = tempfile.mkdtemp(prefix="pricelens-stream-test-")
    expected = cleaned_lines(spark, data_dir("sf0.001")).persist()
    for upto in (1, 2, 3, 3):   # stop after each load; the last run replays nothing
        _land(folder, parts, upto)
        stream = S.clean_stream(S.order_line_stream(spark, folder, files_per_batch=1), *_references(spark))
        S.run_clean_stream(stream, f"{work}/table", f"{work}/checkpoint")
    got = S.written_rows(spark, f"{work}/table").select(*CLEANED_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_takes_loads_out_of_order_and_from_a_folder_of_part_files(spark, landing):
    _, parts = landing
    folder, work = tempfile.mkdtemp(prefix="pricelens-landing-"), tempfile.mkdtemp(prefix="pricelens-stream-test-")
    os.mkdir(os.path.join(folder, "order_lines.parquet"))
    for i, part in enumerate(reversed(parts)):   # the newest load lands first
        pq.write_table(part, os.path.join(folder, "order_lines.parquet", f"part-{i}.parquet"))
        stream = S.clean_stream(S.order_line_stream(spark, folder), *_references(spark))
        S.run_clean_stream(stream, f"{work}/table", f"{work}/checkpoint")
    expected = cleaned_lines(spark, data_dir("sf0.001")).persist()
    got = S.written_rows(spark, f"{work}/table").select(*CLEANED_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_compaction_keeps_the_current_table_in_one_file_per_range(spark):
    cleaned = cleaned_lines(spark, data_dir("sf0.001")).persist()
    log = VersionLog(spark, tempfile.mkdtemp(prefix="pricelens-log-d-") + "/log")
    for part in range(4):
        log.merge(cleaned.where(F.pmod(F.xxhash64("LOADED_AT"), F.lit(4)) == part))
    before = log.current(CLEANED_COLUMNS)
    rows = before.collect()
    log.compact()
    after = log.current(CLEANED_COLUMNS)
    assert sorted(map(str, after.collect())) == sorted(map(str, rows))
    ranges = cleaned.select(log._range()).distinct().count()
    assert len(after.inputFiles()) == ranges < len(before.inputFiles())
    log.merge(cleaned)   # nothing newer
    assert log.current(CLEANED_COLUMNS).count() == len(rows)


def test_upserts_keep_the_latest_version_in_any_grouping(spark, landing):
    folder, parts = landing
    cleaned = cleaned_lines(spark, data_dir("sf0.001"))
    expected = VersionLog(spark, tempfile.mkdtemp(prefix="pricelens-log-a-") + "/log")
    expected.merge(cleaned)
    target = expected.current(CLEANED_COLUMNS)
    # Loads merged in reverse load order, one merged twice.
    log = VersionLog(spark, tempfile.mkdtemp(prefix="pricelens-log-b-") + "/log", range_width=100)
    t = sorted(r[0] for r in cleaned.select("LOADED_AT").collect())
    cut1, cut2 = t[len(t) // 3], t[2 * len(t) // 3]
    pieces = [cleaned.where(F.col("LOADED_AT") >= cut2),
              cleaned.where((F.col("LOADED_AT") >= cut1) & (F.col("LOADED_AT") < cut2)),
              cleaned.where(F.col("LOADED_AT") < cut1)]
    for piece in (*pieces, pieces[1]):
        log.merge(piece)
    got = log.current(CLEANED_COLUMNS)
    assert got.count() == got.select("ORDERNUMBER", "ORDERLINENUMBER").distinct().count()
    assert got.exceptAll(target).count() == 0 and target.exceptAll(got).count() == 0


def test_stream_upsert_and_daily_bookings_restart(spark, landing):
    folder, parts = landing
    work = tempfile.mkdtemp(prefix="pricelens-stream-test-")
    for upto in (2, 3, 3):
        _land(folder, parts, upto)
        stream = S.clean_stream(S.order_line_stream(spark, folder, files_per_batch=1), *_references(spark))
        S.run_upsert_stream(stream, f"{work}/log", f"{work}/ckpt-upsert")
        stream = S.clean_stream(S.order_line_stream(spark, folder, files_per_batch=1), *_references(spark))
        S.run_daily_bookings(stream, f"{work}/bookings", f"{work}/ckpt-bookings")
    batch = VersionLog(spark, tempfile.mkdtemp(prefix="pricelens-log-c-") + "/log")
    batch.merge(cleaned_lines(spark, data_dir("sf0.001")))
    current = VersionLog(spark, f"{work}/log").current(CLEANED_COLUMNS)
    assert current.exceptAll(batch.current(CLEANED_COLUMNS)).count() == 0
    assert batch.current(CLEANED_COLUMNS).exceptAll(current).count() == 0
    totals = S.daily_bookings(spark, f"{work}/bookings")
    cleaned = cleaned_lines(spark, data_dir("sf0.001")).where(F.col("ORDERDATE").isNotNull())
    late = S.late_rows(spark, f"{work}/bookings")
    assert totals.agg(F.sum("LINES")).first()[0] + late.count() == cleaned.count()
    assert totals.select("DAY", "PRODUCTLINE").distinct().count() == totals.count()


def test_bookings_keep_only_late_rows_whole(spark, landing):
    folder, parts = landing
    _land(folder, parts, 3)
    work = tempfile.mkdtemp(prefix="pricelens-stream-test-")
    S.run_daily_bookings(S.clean_stream(S.order_line_stream(spark, folder), *_references(spark)), f"{work}/out", f"{work}/checkpoint")
    late = S.late_rows(spark, f"{work}/out").select(*CLEANED_COLUMNS)
    cleaned = cleaned_lines(spark, data_dir("sf0.001"))
    expected = cleaned.where("ORDERDATE + INTERVAL 35 DAY < CAST(LOADED_AT AS TIMESTAMP_NTZ)")
    assert late.count() and late.exceptAll(expected).count() == 0 and expected.exceptAll(late).count() == 0
    rows = S.written_rows(spark, f"{work}/out/rows")
    assert rows.count() == cleaned.count() and rows.where("CUSTOMERNAME IS NOT NULL").count() == late.count()


def test_merging_reads_only_the_ranges_of_the_load(spark):
    cleaned = cleaned_lines(spark, data_dir("sf0.001")).persist()
    log = VersionLog(spark, tempfile.mkdtemp(prefix="pricelens-log-e-") + "/log", range_width=50)
    log.merge(cleaned)
    load = cleaned.orderBy("ORDERNUMBER").limit(5).withColumn("ORDER_RANGE", log._range())
    ranges = {r[0] for r in load.select("ORDER_RANGE").collect()}
    plan = log._stored_ranges(load)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ORDER_RANGE" in plan or "PartitionFilters: [ORDER_RANGE" in plan
    read = {int(f.split("ORDER_RANGE=")[1].split("/")[0]) for f in
            {r[0] for r in log._stored_ranges(load).select(F.input_file_name()).collect()}}
    assert read == ranges and len(ranges) < cleaned.select(log._range()).distinct().count()


def test_a_batch_never_reads_what_was_written(spark, landing):
    """Repeats are known from state alone: they stay out even if the next rows are written elsewhere."""
    _, parts = landing
    folder, work = tempfile.mkdtemp(prefix="pricelens-landing-"), tempfile.mkdtemp(prefix="pricelens-stream-test-")
    for upto, table in ((1, "first"), (3, "second")):
        _land(folder, parts, upto)
        stream = S.clean_stream(S.order_line_stream(spark, folder), *_references(spark))
        S.run_clean_stream(stream, f"{work}/{table}", f"{work}/checkpoint")
    got = S.written_rows(spark, f"{work}/first").unionByName(S.written_rows(spark, f"{work}/second"))
    expected = cleaned_lines(spark, data_dir("sf0.001"))
    assert got.select(*CLEANED_COLUMNS).exceptAll(expected).count() == 0 and got.count() == expected.count()


def test_large_csv_files_are_divided_unless_a_field_has_a_line_break(spark, tmp_path):
    """The texts are made up; both ways of reading give back what was written."""
    from pricelens.sources.csv_files import read_typed_csv, write_csv

    plain = [(i, f'caf\u00e9 "{i}", x') for i in range(3000)]
    for name, rows, divided in (("plain", plain, True), ("lf", [*plain, (3000, "two\nlines")], False),
                                ("cr", [*plain, (3000, "two\rlines")], False)):
        df = spark.createDataFrame(rows, "id long, text string")
        write_csv(df.coalesce(1), str(tmp_path / name), "ISO-8859-1")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        try:
            back = read_typed_csv(spark, str(tmp_path / name), df.schema, "ISO-8859-1")
            assert sorted(map(tuple, back.collect())) == rows
            assert (back.rdd.getNumPartitions() > 1) == divided
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_first_load_is_written_only_once(spark, tmp_path, monkeypatch):
    """Only a load that is compared with earlier ones is stored beside the log."""
    from pricelens.operators import upsert

    stored = []
    monkeypatch.setattr(upsert, "fresh_path", lambda *parts: stored.append(str(tmp_path / f"load{len(stored)}")) or stored[-1])
    log = upsert.VersionLog(spark, str(tmp_path / "log"))
    load = spark.sql("SELECT id AS ORDERNUMBER, 1 AS ORDERLINENUMBER, timestamp'2024-01-01' AS LOADED_AT, 'a' AS STATUS "
                     "FROM range(5)")
    log.merge(load)
    assert not stored
    log.merge(load.where("ORDERNUMBER > 2").selectExpr("ORDERNUMBER", "ORDERLINENUMBER",
                                                       "LOADED_AT + INTERVAL 1 DAY AS LOADED_AT", "'b' AS STATUS"))
    assert len(stored) == 1
    assert sorted((r.ORDERNUMBER, r.STATUS) for r in log.current().collect()) == [
        (0, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "b")]


def test_current_table_of_a_first_load_needs_no_shuffle(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, 5), (1, 1, 7), (2, 1, 5)], "ORDERNUMBER long, ORDERLINENUMBER int, LOADED_AT int")
    log = VersionLog(spark, str(tmp_path / "log"))
    log.merge(lines)
    current = log.current()
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, current.collect())) == [(1, 1, 7), (2, 1, 5)]
    log.merge(lines.limit(1).replace(5, 9, "LOADED_AT"))
    assert sorted(tuple(r) for r in log.current(["ORDERNUMBER", "LOADED_AT"]).collect()) == [(1, 9), (2, 5)]


def test_typed_csv_reads_each_number_once(spark, tmp_path):
    """Repeated casts make generated code too long for the JVM to compile."""
    (tmp_path / "numbers.csv").write_text("A\n1.5\nNaN\nNA\nnan\n\"\"\nx\nInfinity\n")
    rows = read_typed_csv(spark, str(tmp_path / "numbers.csv"), StructType([StructField("A", DoubleType())]))
    assert [r.A for r in rows.collect()] == [1.5, None, None, None, None, None, float("inf")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().lower().count(" as double)") == 1
