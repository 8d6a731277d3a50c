"""Named queries: each applies one operator of this package to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm import (
    contamination,
    conversations,
    licences,
    merkle,
    mixing,
    passages,
    privacy,
    quality,
    sharding,
    simhash,
    token_files,
    url_rules,
    warc,
)
from thermograph.session import fresh_folder, join_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_rules.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a licence, with the licences and the sentences that name them."""
    found = licences.scan_licences(table(spark, folder, "documents").select("doc_id", "text"))
    return found.where(F.size("licence_sentences") > 0).select("doc_id", "licences", "licence_sentences")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to WARC archives and read back from them."""
    archive = fresh_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archive)
    return warc.read_pages(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"
    )


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    scored = quality.ledger(table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base-1")).alias("base_failed"), quality.passes("web-1").alias("kept"), "failed_rules",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document that near-duplicate links lead to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equally many documents, with equal texts together."""
    placed = sharding.balanced_shards(table(spark, folder, "documents"), 24)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share covered."""
    return contamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and when in the training run."""
    plan = mixing.curriculum(table(spark, folder, "documents"))
    first = F.get("positions", 0)
    columns = ["doc_id", "source", "size", "source_size", "target", "taken", "positions"]
    return plan.select(*columns).orderBy(first.asc_nulls_last(), "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the identifiers' places, and all spans."""
    found = privacy.personal_data(table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in privacy.PATTERNS]
    digest = F.sha2(privacy.joined(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, privacy.joined(F.col("spans")).alias("spans"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document keeps when passages of earlier documents are removed, and their digest."""
    left = passages.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def tokenised_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in the array of all token ids, written to token files and read back from them.

    ``tokenizers`` is the folder of tokenizer files; the environment variable ``TOKENIZER_DIR`` names it by default.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    target = fresh_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), target, definition, end=2, by_word=True)
    return token_files.read_tokens(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``ids``, also of those without any turn."""
    found = conversations.repairs(turns)
    empty = {name: F.lit(0).cast("bigint") for name in found.columns[1:-2]} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    every = ids.select(F.col("conv_id").alias("id")).distinct()
    joined = every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("id").alias("conv_id"), *[F.coalesce(name, default).alias(name) for name, default in empty.items()])


def manifest_checks(published: DataFrame, received: str) -> DataFrame:
    """The manifest of published documents, and whether each one still leads to its root.

    ``received`` names the column that holds ``n_chars`` as it is now; all other columns are unchanged.
    """
    record = ["doc_id", "source", "lang", "n_chars", "text"]
    hashes = {"leaf": merkle.record_hash(*[F.col(c) for c in record]), "now": merkle.record_hash(*[F.col(received if c == "n_chars" else c) for c in record])}
    proven = merkle.manifest(published.select("doc_id", "lang", *[h.alias(n) for n, h in hashes.items()]), fresh_folder(published.sparkSession, "manifest"), "leaf")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle.folded(F.col("now"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
