"""Token files, conversation repair and Merkle manifests against plain versions, on made-up rows."""

from __future__ import annotations

import heapq
import json
import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermograph.llm import conversations, merkle, token_files
from thermograph.llm.elias_fano import EliasFano, encoded

CLASHING = {"ids": "x", "part": 1, "number": 2, "tree": 3, "row": 4, "group": 5, "position": 6, "leaves": 7, "id": 8}


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(value) for name, value in CLASHING.items() if name not in df.columns})


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(0, 2**62), max_size=700), st.integers(0, 61))
def test_elias_fano_returns_every_value(values, shift):
    values = sorted(v >> shift for v in values)
    read = EliasFano(encoded(np.array(values, np.uint64)))
    assert read.all().tolist() == values == [read[i] for i in range(len(read))]
    with pytest.raises(IndexError):
        read[len(values)]


def test_elias_fano_is_small():
    values = np.sort(np.random.default_rng(1).integers(0, 10**9, 100_000))
    assert EliasFano(encoded(values)).size * 8 / len(values) < 2.2 + np.log2(10**9 / len(values))


TEXTS = [(5, "Rain, rain!  It's 2024\tand Ünï code <|endoftext|>"), (-3, ""), (9, None), (None, "no id"), (5, "again"), (2, "x" * 3000 + " word " * 2000), (2**62, "é \U0001f600")]


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_token_files_keep_every_id_in_document_order(spark, scratch, monkeypatch, name, by_word):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    docs = with_clashing_columns(spark.createDataFrame(TEXTS, "doc_id bigint, text string"))
    token_files.write_tokens(docs, f"{scratch}/t", definition, 2, by_word)
    rows = token_files.read_tokens(spark, f"{scratch}/t").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, -3, 2, 5, 5, 9, 2**62]
    encode = lambda text: [*token_files.tokenizer(definition).encode(text or "", add_special_tokens=False).ids, 2]
    expected = defaultdict(list)
    for document, text in TEXTS:
        expected[document].append(encode(text))
    start = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        expected[r.doc_id].remove(ids)
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_token_files_of_many_sizes_and_of_no_rows(spark, scratch):
    definition = json.dumps({"version": "1.0", "added_tokens": [], "model": {"type": "WordLevel", "vocab": {"a": 0, "?": 1}, "unk_token": "?"}, "pre_tokenizer": {"type": "Whitespace"}})
    none = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_tokens(none, f"{scratch}/none", definition, 7)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0
    file = token_files.TokenFile(token_files.token_file([b"\1\0\2\0", b"\2\0"], [None, -5], 2) + b"TOKENS1\n")
    assert [file.tokens(i).tolist() for i in range(2)] == [[1, 2], [2]] and file.documents().to_pylist() == [None, -5]
    many = spark.range(0, 3000, 1, 7).selectExpr("id AS doc_id", "repeat('a ', int(id % 50)) AS text")
    token_files.write_tokens(many, f"{scratch}/many", definition, 7)
    rows = token_files.read_tokens(spark, f"{scratch}/many").orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [i % 50 + 1 for i in range(3000)]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows[:-1]]]).tolist()


def cheapest(rows):
    """A plain search over all edits in the order of their cost and letters."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(rows) and roles[-1:] in ("", "a"):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in out), faults
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        named = [(n, {"u": "user", "a": "assistant"}[n]) for n in following if n != "s"]
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, out))
            if faults[i] in (None, "truncated"):
                more = cost + (faults[i] is not None)
                if role[:1] and role[:1] in following:
                    heapq.heappush(heap, (more, audit + "K", i + 1, roles + role[0], (*out, (role, text))))
                for n, name in named:
                    heapq.heappush(heap, (more + 2, audit + "R", i + 1, roles + n, (*out, (name, text))))
        if audit[-3:] != "III":
            for n, name in named:
                heapq.heappush(heap, (cost + 2, audit + "I", i, roles + n, (*out, (name, ""))))


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    # Made-up turns with faults of every kind.
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "no", "", " \n", "Why?", None, "Yes. "]
    turns = [(c, rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for c in [*range(150), None] for _ in range(rng.randint(1, 6))]
    turns += [(1000, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(600)]  # longer than the first places
    df = with_clashing_columns(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    report = conversations.repairs(df)
    rows = {r.conv_id: r for r in report.collect()}
    kept = defaultdict(list)
    for r in conversations.repaired(df, report).orderBy("conv_id", "place").collect():
        kept[r.conv_id].append(f"{r.role}:{r.text}")
    grouped = defaultdict(list)
    for c, turn, role, text in turns:
        grouped[c].append((turn is not None, turn or 0, role or "", text or ""))
    assert set(rows) == set(grouped)
    for c, own in grouped.items():
        own.sort()
        cost, audit, repaired, faults = cheapest([t[2:] for t in own]) if c != 1000 else (0, "K" * 600, "\n".join(f"{t[2]}:{t[3]}" for t in own), [])
        r = rows[c]
        numbers = {t[1] for t in own if t[0]}
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, sha256(repaired.encode()).hexdigest())
        assert "\n".join(kept[c]) == repaired
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, conversations.FAULTS))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
    assert conversations.repairs(df.limit(0)).count() == 0


def plain_tree(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [merkle.node_hash(nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def test_places_in_the_log_are_those_of_completed_nodes():
    for n in range(1, 70):
        tree = plain_tree([str(i) for i in range(n)])
        log = merkle.tree_log(tree[0], merkle.levels(n))
        assert len(log) == sum(map(len, tree))
        assert all(log[merkle.place(level, i, n)] == node for level, nodes in enumerate(tree) for i, node in enumerate(nodes))


@pytest.mark.parametrize("size", [1, 3, 11])
def test_manifest_proofs_lead_to_the_root(spark, scratch, size):
    rows = [(i if i % 17 else None, [None, "de", "en", "é"][i % 7 % 4], f"text {i}") for i in range(90)] + [(200, "zz", ""), (3, "en", "text 3"), (201, "en", None)]
    df = with_clashing_columns(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"))
    df = df.withColumn("hash", merkle.record_hash(F.col("doc_id"), F.col("text")))
    proven = merkle.manifest(df, f"{scratch}/m", "hash", size=size).withColumns(
        {"now": merkle.folded(F.col("hash"), F.col("proof")), "altered": merkle.folded(F.sha2("hash", 256), F.col("proof"))}
    )
    found = proven.collect()
    assert proven.columns[: len(df.columns)] == df.columns and {r.tree for r in found} == {3}
    text = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda r: sha256((text(r[0]) + text(r[2])).encode()).hexdigest()
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, leaf(r)))
    subroots = {g: plain_tree([x[2] for x in sorted(own)])[-1][0] for g, own in groups.items()}
    root = plain_tree([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])[-1][0]
    assert sorted(r.hash for r in found) == sorted(map(leaf, rows))
    assert all((r.subroot, r.root, r.now) == (subroots[r.lang], root, root) and r.altered != root for r in found)


def test_manifest_of_no_records(spark, scratch):
    df = spark.createDataFrame([], "doc_id bigint, lang string, hash string")
    assert merkle.manifest(df, f"{scratch}/m", "hash").count() == 0
