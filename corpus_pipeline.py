"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before it
kept, and the data folder. ``run`` writes what a stage returns as Parquet below
the shared folder and hands the written table to the next one, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontamination import find_benchmark_leaks
from pricelens.llm.line_dedup import remove_repeated_lines
from pricelens.llm.near_duplicates import keep_one_of_each_class
from pricelens.llm.packing import default_tokenizer, pack_documents
from pricelens.llm.toxicity import fit_toxicity, score_toxicity
from pricelens.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as the labelled ones teach."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has too, and documents of which nothing is left."""
    left = remove_repeated_lines(docs).where("removed_words = 0 or trim(text) != ''")
    length = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark, copied or reworded."""
    found = find_benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences: a row per piece."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def _delete(spark: SparkSession, path: str) -> None:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces.

    A stage's table is deleted once the next one is written; the last one stays.
    """
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            _delete(spark, before)
        before = path
    return docs
