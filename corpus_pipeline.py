"""From raw documents to training tokens in five stages.

Each stage is a function ``(spark, docs, data_dir)`` that returns a DataFrame; the caller writes it
as Parquet and gives what it reads back to the next one.  All but the last return the columns of
the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm import bpe, byte_bpe, decontaminate, quality_model, quality_rules, similarity_join
from playrank.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to these documents, finds poor."""
    return docs.where(quality_model.fit_quality_model(docs).score(F.col("text")) >= 0.5)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail the rules; ``n_chars`` follows the text."""
    judged = docs.select(F.struct("*").alias("doc"), quality_rules.clean_lines(F.col("text")).alias("report")).where("report.kept")
    changed = {"text": F.col("report.cleaned"), "n_chars": F.length("report.cleaned").cast("bigint")}
    return judged.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.  Rows are told
    apart by id and text, so a repeated row stays once, and rows without an id are compared as well."""
    return similarity_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item.  Each text is judged by itself, whatever
    other rows share its id."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    leaks = materialize(decontaminate.find_shared_spans(keyed, items, id_col="text_key").select("text_key"), "benchmark-leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return bpe.encode_documents(docs, byte_bpe.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
