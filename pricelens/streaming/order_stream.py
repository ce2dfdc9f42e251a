"""Structured Streaming jobs over order lines as they land.

* ``run_clean_stream`` cleans each row exactly as the batch job does and appends
  those that no earlier batch had. The keys seen are state in the checkpoint, kept on
  disk, so loads may land in any order and after any delay.
* ``run_upsert_stream`` merges each micro-batch into an append-only version
  log (``operators.upsert``); a replayed batch appends nothing.
* ``run_daily_bookings`` cleans in the same way and adds up each micro-batch's
  on-time rows per day; late rows stay whole in the written rows, beside the totals.

Every batch writes below its own batch id, and one that is complete is skipped
when it is replayed. All queries keep their source offsets in a checkpoint folder
and can be stopped and restarted from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_order_lines
from ..operators.features import with_discount_features
from ..operators.upsert import VersionLog
from ..sources.parquet_sink import finished_parts
from ..sources.tables import ORDER_LINES

# Rows equal in these columns are copies of one load's line.
KEY = ["ORDERNUMBER", "ORDERLINENUMBER", "LOADED_AT"]
# A row is late when it lands more than this many days after its order date.
LATE_AFTER_DAYS = 35
SECONDS_PER_DAY = 86_400
# What daily totals are made of.
BOOKED_COLUMNS = ("ORDERDATE", "PRODUCTLINE", "QUANTITYORDERED", "SALES", "STATUS")


# Landing tables of order-line loads inside a folder: single files or folders of part files.
ORDER_LINE_TABLES = "order_lines*.parquet"
# A backlog is worked off in batches of at most so many files.
FILES_PER_BATCH = 200


def order_line_stream(spark: SparkSession, folder: str, pattern: str = ORDER_LINE_TABLES,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Order lines of the Parquet files and folders in ``folder`` whose names match ``pattern``."""
    return spark.readStream.schema(ORDER_LINES).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(f"{folder}/{pattern}")


def clean_stream(stream: DataFrame, gazetteer: DataFrame, dial_rules: DataFrame,
                 area_codes: DataFrame) -> DataFrame:
    """Cleaned rows of a stream, repeats included."""
    return clean_order_lines(stream, gazetteer, dial_rules, area_codes, distinct=False)


def without_repeats(cleaned: DataFrame) -> DataFrame:
    """Rows of a stream that no earlier row equals. Their keys are kept as state in the checkpoint.

    A batch looks up only its own keys, so its work doesn't grow with the rows already
    written. The state has no time limit, since a load may land after any delay.
    """
    return cleaned.dropDuplicates(KEY)


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the rows of a batch at ``path``, unless they are there already."""
    if batch_id not in finished_parts(batch.sparkSession, path, "batch_id"):
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def written_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the complete batches at ``path``."""
    return spark.read.parquet(*[f"{path}/batch_id={i}" for i in finished_parts(spark, path, "batch_id")])


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_clean_stream(cleaned: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append cleaned rows to the table at ``out_path``, each once, until the source is drained."""
    _run(without_repeats(cleaned).writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, out_path)), checkpoint)


def run_upsert_stream(cleaned: DataFrame, log_path: str, checkpoint: str) -> None:
    """Merge every micro-batch into the version log at ``log_path``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        VersionLog(batch.sparkSession, log_path).merge(batch)

    _run(cleaned.writeStream.foreachBatch(merge), checkpoint)


def loads_late(late_after_days: int = LATE_AFTER_DAYS) -> Column:
    """Whether a row landed more than so many days after its order date, read as UTC."""
    c = F.col("ORDERDATE")
    seconds = F.unix_date(F.to_date(c)).cast("bigint") * SECONDS_PER_DAY + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return F.unix_micros("LOADED_AT") - seconds * 1_000_000 > F.lit(late_after_days * SECONDS_PER_DAY * 1_000_000)


def without_unused_values(cleaned: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows that are not late keep only the values that the totals are made of; the others become null."""
    late = F.col("ORDERDATE").isNotNull() & loads_late(late_after_days)
    return cleaned.withColumn("_late", late).select(
        *[F.col(c) if c in (*KEY, *BOOKED_COLUMNS) else F.when(F.col("_late"), F.col(c)).alias(c) for c in cleaned.columns])


def bookings_batch(out_dir: str, late_after_days: int = LATE_AFTER_DAYS):
    """foreachBatch handler writing one batch's new rows, then the daily totals of those on time."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, batch_id, f"{out_dir}/rows")
        if batch_id in finished_parts(spark, f"{out_dir}/totals", "batch_id"):
            return
        rows = with_discount_features(spark.read.parquet(f"{out_dir}/rows/batch_id={batch_id}"))
        (rows.where(F.col("ORDERDATE").isNotNull() & ~loads_late(late_after_days))
         .groupBy(F.to_date("ORDERDATE").alias("DAY"), "PRODUCTLINE")
         .agg(F.count(F.lit(1)).alias("LINES"), F.sum("QUANTITYORDERED").alias("QUANTITY"),
              F.sum("SALES").alias("SALES"), F.sum(F.when(F.col("IS_CLOSED") == 1, 1).otherwise(0))
              .cast("bigint").alias("CLOSED"))
         .write.mode("overwrite").parquet(f"{out_dir}/totals/batch_id={batch_id}"))
    return handle


def run_daily_bookings(cleaned: DataFrame, out_dir: str, checkpoint: str,
                       late_after_days: int = LATE_AFTER_DAYS) -> None:
    """Write the daily totals of the rows on time, and the late rows, until the source is drained."""
    needed = without_unused_values(cleaned, late_after_days)
    _run(without_repeats(needed).writeStream.foreachBatch(bookings_batch(out_dir, late_after_days)), checkpoint)


def daily_bookings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily totals per order day and product line over all batches written so far."""
    totals = written_rows(spark, f"{out_dir}/totals")
    return totals.groupBy("DAY", "PRODUCTLINE").agg(
        F.sum("LINES").cast("bigint").alias("LINES"), F.sum("QUANTITY").alias("QUANTITY"),
        F.sum("SALES").alias("SALES"), F.sum("CLOSED").cast("bigint").alias("CLOSED"))


def final_daily_bookings(spark: SparkSession, out_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """The days no on-time row can still change: those ending more than the lateness bound before the newest load."""
    newest = written_rows(spark, f"{out_dir}/rows").agg(F.max("LOADED_AT")).first()[0]
    return daily_bookings(spark, out_dir).where(
        F.date_add("DAY", late_after_days + 1) <= F.to_date(F.lit(newest)))


def late_rows(spark: SparkSession, out_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows set aside as late, over all batches. ``late_after_days`` is that of ``run_daily_bookings``."""
    return written_rows(spark, f"{out_dir}/rows").where(F.col("ORDERDATE").isNotNull() & loads_late(late_after_days))
