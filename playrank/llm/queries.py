"""The corpus operators applied to whole tables of a folder: jobs ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm import (bpe, byte_bpe, decontaminate, html_text, infill, language_id, quality_model,
                          quality_rules, simhash, similarity_join, token_blocks, token_counts)
from playrank.runtime import run_folder

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether it passes line-first cleaning."""
    docs = _documents(spark, data_dir).select("doc_id", quality_rules.clean_lines(F.col("text")).alias("r"))
    return docs.select("doc_id", "r.n_words", "r.word_chars", "r.n_symbols", "r.n_dup_lines", "r.n_repeat_words", "r.base_failed", "r.kept")


def tokenise_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token blocks, read them back and report each one's place,
    length and checksum."""
    path = run_folder(spark, "token-blocks")
    token_blocks.write_tokens(_documents(spark, data_dir), byte_bpe.tokenizer_path(WORD_VOCABULARY), 2, path)
    return token_blocks.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = byte_bpe.tokenizer_path(BYTE_VOCABULARY)
    ids = _documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = _documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language_id.fit_language_model(docs.where("NOT held_out"))
    rows = docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("p"))
    return rows.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = _documents(spark, data_dir)
    scored = docs.select("doc_id", quality_model.fit_quality_model(docs).score(F.col("text")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", html_text.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def count_document_tokens(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = byte_bpe.tokenizer_path(BYTE_VOCABULARY)
    rows = _documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), path).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return similarity_join.near_duplicates(_documents(spark, data_dir))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in shared windows of test items, and those items."""
    docs = _documents(spark, data_dir)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.find_shared_spans(docs, items).withColumnRenamed("doc_id", "id")
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return (docs.select("doc_id", F.size(decontaminate.words_of(F.col("text"))).cast("bigint").alias("n_words"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
                    F.sha2(F.coalesce(ids, F.lit("")), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of documents with close ones."""
    found = simhash.similar_fingerprints(_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def make_infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests of the example and of the
    text rebuilt from it."""
    examples = infill.infilling_examples(_documents(spark, data_dir))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(infill.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
