"""The corpus operators applied to whole tables: each query takes (spark, folder) and reads the folder's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm import decontamination, near_duplicates, packing, page_text, pii, quality, secrets, sharding, toxicity, warc
from playstar.session import run_dir
from playstar.sources.tables import read_table

N_SHARDS = 40
#: Date of the archive's records: the pages table does not say when a page was fetched.
ARCHIVE_DATE = "1970-01-01T00:00:00Z"


def tokenizer_json(path: str | None = None) -> str:
    """Content of the tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and spans of regular form, and all spans."""
    found = pii.personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("regular", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)],
        F.sha2(pii.span_list("regular").cast("binary"), 256).alias("base_sha256"),
        pii.span_list("spans").alias("spans"),
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    return page_text.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id, and the class's number of distinct texts."""
    return near_duplicates.with_class(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40 and its slot there; the shards' row counts are at most one apart."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select("doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(rows, "doc_id", N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    items = F.array_join(F.array_sort("item_ids"), ",").cast("binary")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids, chosen by checksum, never teaches the model."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, spark)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    found = quality.judged(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"), "distance"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and spans of known form, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", secrets.secrets("text").alias("found")).select("doc_id", "found.*")
    count = lambda k: F.size(F.filter("regular", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.span_list("regular").cast("binary"), 256).alias("base_sha256"), secrets.span_list("spans").alias("spans"),
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The capture history read back from WARC files that hold every page."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, F.lit(ARCHIVE_DATE))
    return warc.capture_history(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
