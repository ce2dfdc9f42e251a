"""Corpus jobs: each applies one operator to the tables of a data folder.

``data_dir`` holds one Parquet dataset per table (``documents``, ``labels``,
``benchmark``, ``embeddings``), named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.centroid_clusters import cluster_vectors
from pricelens.llm.decontamination import find_benchmark_leaks
from pricelens.llm.exact_copies import mark_exact_copies
from pricelens.llm.languages import fit_languages, identify_languages
from pricelens.llm.license_scan import scan_licenses
from pricelens.llm.line_dedup import remove_repeated_lines
from pricelens.llm.near_duplicates import near_duplicate_classes
from pricelens.llm.packing import default_tokenizer, pack_documents
from pricelens.llm.periodic_runs import find_periodic_runs
from pricelens.llm.secret_scan import scan_secrets
from pricelens.llm.sharding import shard_by_bytes
from pricelens.llm.toxicity import fit_toxicity, score_toxicity
from pricelens.llm.vector_search import largest_products


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: word positions, labels and a score."""
    return scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "detections")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, as counts and spans."""
    return scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "secrets")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document: texts that share 80% of their five-word shingles."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def _held_out() -> Column:
    """A fifth of the documents, by id, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~_held_out()))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that come earlier in the corpus."""
    return remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, copied or reworded: one row for each such pair."""
    leaks = find_benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
                                 keep=["doc_id"])
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; documents of equal text share one."""
    out = shard_by_bytes(_table(spark, data_dir, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 4096 with little padding: a row per piece."""
    return pack_documents(_table(spark, data_dir, "documents"), default_tokenizer())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, fit_languages(docs.where(~_held_out())), keep=["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), F.col("guess.language").alias("lang_pred"),
                        "guess.score")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all runs and of the text without repeats."""
    runs = F.col("repetition.runs")
    longest = F.element_at(F.array_sort(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    listed = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return find_periodic_runs(docs, keep=["doc_id"]) \
        .withColumn("longest", F.when(F.size(runs) > 0, longest)) \
        .select("doc_id", F.size(runs).cast("long").alias("n_runs"), "longest.start",
                (-F.col("longest.order")).alias("length"), "longest.period",
                F.floor(-1000 * F.col("longest.order") / F.col("longest.period")).alias("exponent_milli"),
                F.sha2(F.when(F.size(runs) > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                F.sha2("repetition.collapsed", 256).alias("collapsed_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A to Z, and the one that stays."""
    return mark_exact_copies(_table(spark, data_dir, "documents"), keep=["doc_id"])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embeddings."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"))
