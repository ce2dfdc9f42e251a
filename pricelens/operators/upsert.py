"""Keeping one current row per order line from repeated loads.

The current table is stored as an append-only log of versions, partitioned by
a range of order numbers. Merging a load appends only the versions that are
newer than what the log holds for their key, so:

* a key not yet present is inserted;
* a key present with an older LOADED_AT gets its newer version;
* a version older than or equal to the stored one changes nothing, so
  merging the same load again (a retried or replayed batch) appends nothing.

The current table is the latest version per key over the log. Nothing is
rewritten or deleted, so a failed merge leaves the earlier table intact.
``compact`` starts a new generation of the log with the latest versions alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.parquet_sink import finished_parts, write_table

KEY = ("ORDERNUMBER", "ORDERLINENUMBER")
VERSION = "LOADED_AT"
RANGE = "ORDER_RANGE"
# Order numbers per log partition; new loads mostly touch the newest ranges.
RANGE_WIDTH = 100_000


def latest_versions(df: DataFrame, key: Sequence[str] = KEY, version: str = VERSION) -> DataFrame:
    """One row per key: the one with the greatest version (rows tied on key and version are copies)."""
    cols = df.columns
    best = F.max_by(F.struct(*cols), F.col(version)).alias("_best")
    return df.groupBy(*key).agg(best).select(*[F.col(f"_best.{c}").alias(c) for c in cols])


class VersionLog:
    """Append-only version log behind a current table."""

    def __init__(self, spark: SparkSession, path: str, range_width: int = RANGE_WIDTH):
        self.spark = spark
        self.path = path
        self.range_width = range_width

    def _range(self) -> F.Column:
        return F.floor(F.col("ORDERNUMBER") / F.lit(self.range_width)).cast("long")

    def exists(self) -> bool:
        return bool(self._generations())

    def merge(self, load: DataFrame) -> None:
        """Append the load's versions that are newer than the stored ones.

        The first load is written as it comes: its rows are brought together by range once,
        both to compare and to write them. A later one is stored beside the log first,
        since it is read twice; of the log, only its ranges of order numbers are read.
        """
        incoming = load.withColumn(RANGE, self._range())
        if not self.exists():
            self._append(latest_versions(incoming.repartition(RANGE), (RANGE, *KEY)), 0)
        else:
            incoming = latest_versions(incoming)
            path = fresh_path(self.spark, "loads", "load")
            write_table(incoming, path)
            incoming = self.spark.read.schema(incoming.schema).parquet(path)
            stored = self._stored_ranges(incoming).groupBy(RANGE, *KEY).agg(F.max(VERSION).alias("_stored"))
            incoming = (incoming.join(stored, [RANGE, *KEY], "left")
                        .where(F.col("_stored").isNull() | (F.col(VERSION) > F.col("_stored")))
                        .drop("_stored"))
            self._write(incoming, self._generations()[-1])

    def _stored_ranges(self, load: DataFrame) -> DataFrame:
        """The log's rows in the ranges of a load, which are few."""
        ranges = [r[0] for r in load.select(RANGE).distinct().collect()]
        return self._log().where(F.col(RANGE).isin(ranges))

    def compact(self) -> None:
        """Write the latest versions anew, one file per range, and go on from there.

        Earlier generations stay until someone deletes them; a compaction that did
        not end is not used.
        """
        self._write(latest_versions(self._log()), self._generations()[-1] + 1)

    def _write(self, rows: DataFrame, generation: int) -> None:
        """Append rows to a generation, each range's in one file."""
        self._append(rows.repartition(RANGE), generation)

    def _append(self, rows: DataFrame, generation: int) -> None:
        """Append rows that are partitioned by range."""
        rows.write.mode("append").partitionBy(RANGE).parquet(f"{self.path}/generation={generation}")

    def _generations(self) -> list[int]:
        """Complete generations, oldest first."""
        return finished_parts(self.spark, self.path, "generation")

    def _log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/generation={self._generations()[-1]}")

    def current(self, columns: Sequence[str] | None = None) -> DataFrame:
        """The current table: the latest stored version of every key.

        Only the keys with several versions are sought and stored, so the log's rows need
        no shuffle while those are few, or none.
        """
        log = self._log().drop(RANGE)
        newest = log.groupBy(*KEY).agg(F.max(VERSION).alias("_newest"), F.count(F.lit(1)).alias("_versions"))
        path = fresh_path(self.spark, "loads", "replaced")
        write_table(newest.where("_versions > 1").drop("_versions"), path)
        replaced = self.spark.read.schema(newest.drop("_versions").schema).parquet(path)
        if not replaced.isEmpty():
            log = log.join(replaced, list(KEY), "left").where(F.col("_newest").isNull() | (F.col(VERSION) == F.col("_newest")))
        return log.select(*(columns or [c for c in log.columns if c != "_newest"]))
