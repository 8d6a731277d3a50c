"""Operators that return the caller's rows return all their columns unchanged, whatever these are called."""

from __future__ import annotations

import ast
import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermograph.llm import components, contamination, licences, merkle, mixing, privacy, quality, sharding, simhash, tables, url_rules

PLAIN = ["doc_id", "text", "lang", "source", "n_chars"]


def helper_names() -> list[str]:
    """Every word that the modules use as text, and so all names that they give to columns."""
    found = set()
    for module in (components, contamination, licences, merkle, mixing, privacy, quality, sharding, simhash, tables, url_rules):
        nodes = ast.walk(ast.parse(inspect.getsource(module)))
        found |= {n.value for n in nodes if isinstance(n, ast.Constant) and isinstance(n.value, str) and n.value.isidentifier()}
        found |= {k.arg for n in ast.walk(ast.parse(inspect.getsource(module))) if isinstance(n, ast.Call) for k in n.keywords if k.arg}
    lowest = {name.lower(): name for name in sorted(found)}  # column names ignore case
    return [name for name in lowest.values() if name.lower() not in PLAIN]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select(PLAIN)
    return documents.select("*", *[F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")).alias(name) for name in helper_names()])


def values_are_kept(before, after) -> int:
    assert after.columns == before.columns
    wrong = F.lit(False)
    for name in set(before.columns) - set(PLAIN):
        wrong |= ~F.col(name).eqNullSafe(F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")))
    rows = after.agg(F.count(F.lit(1)), F.count_if(wrong)).first()
    assert rows[1] == 0
    return rows[0]


def test_names_cover_helpers_and_measurements():
    assert {"n_words", "hash", "row", "row_hash", "position", "failed_rules", "spans"} <= set(helper_names())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_pipeline_stages_keep_all_columns(spark, docs, sf0001, name, stage):
    assert 0 < values_are_kept(docs, stage(spark, docs, sf0001))


def test_sanitised_rows_keep_all_columns(docs):
    assert values_are_kept(docs, privacy.sanitised(docs)) == docs.count()


def test_added_columns_replace_only_their_namesakes(docs):
    for found, added in (
        (quality.ledger(docs), {*quality.measured(docs.select("text")).columns, "failed_rules"}),
        (licences.scan_licences(docs), {"licences", "licence_sentences"}),
        (url_rules.filter_urls(docs, {"net/": "block"}, column="text"), {"host", "path", "rule", "verdict"}),
    ):
        own = [c for c in docs.columns if c not in added or c == "text"]
        assert values_are_kept(docs.select(own), found.select(own)) == docs.count()


def test_the_last_stage_needs_no_name_for_itself(spark, docs, sf0001):
    shards = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert shards.count() == docs.count() and {r.shard for r in shards.select("shard").distinct().collect()} <= set(range(24))
