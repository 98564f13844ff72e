"""Operators applied to whole tables: each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import credentials, decontaminate, divergence, language, licenses, main_text, mixing, outliers, packing, quality, simhash
from pricewise.llm import personal_data as personal_data_spans


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by 3-word SimHash within 2 bits."""
    groups = simhash.near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = language.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edit distance."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return decontaminate.contaminated(*tables)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed token-id matrices."""
    return packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), packing.read_vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = quality.fit_quality_model(docs.join(labels.where(~held_out), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and licence texts in every document."""
    return licenses.scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = personal_data_spans.find_personal_data(docs, personal_data_spans.train_span_classifier(docs))
    strict = F.filter("spans", lambda s: s["strict"])
    counts = (_counted(strict, kind) for kind in ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(_joined(strict), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of the sure spans, and all spans."""
    found = credentials.find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    sure = F.filter("spans", lambda s: s["sure"])
    counts = (_counted(sure, kind) for kind in credentials.KINDS[: credentials.SURE])
    return found.select("doc_id", *counts, F.sha2(_joined(sure), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def vocabulary_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of each source differs from the other sources of its language."""
    return divergence.source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", "n_chars")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    found = outliers.quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("doc_id", *counts, "base_failed", "kept")
