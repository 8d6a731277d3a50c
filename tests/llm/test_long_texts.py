"""Operators take their time from the length of a text, not from how often it repeats itself."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from thermograph.llm import contamination, privacy
from thermograph.llm.words import runs


def plain_tiles(item, passages, least):
    """Greedy string tiling as it is defined: try every pair of places again after each round."""
    free_a, free_b, out = [True] * len(item), [True] * len(passages), []
    while True:
        found = []
        for i in range(len(item)):
            for j in range(len(passages)):
                n = 0
                while i + n < len(item) and j + n < len(passages) and item[i + n] == passages[j + n] != 0 and free_a[i + n] and free_b[j + n]:
                    n += 1
                if n >= least:
                    found.append((n, i, j))
        longest = max(found, default=(0,))[0]
        if not longest:
            return out
        for n, i, j in found:
            if n == longest and all(free_a[i : i + n]) and all(free_b[j : j + n]):
                free_a[i : i + n] = free_b[j : j + n] = [False] * n
                out.append(n)


def test_tiles_are_those_of_plain_tiling():
    rng = np.random.default_rng(6)
    for words in (1, 2, 3, 5, 9):
        for _ in range(25):
            item, passages = (rng.integers(low, words + 1, rng.integers(0, 35)).astype(np.int64) for low in (1, 0))
            assert contamination.tiles(item, passages, 3) == plain_tiles(item.tolist(), passages.tolist(), 3)


def test_a_repeated_word_is_tiled_in_seconds():
    word = np.full(100_000, 7, np.int64)
    begin = time.perf_counter()
    assert contamination.tiles(word[:200], word) == [200]
    assert contamination.tiles(np.append(word[:200], [1, 2, 3]), word) == [200]
    assert len(runs(word.view(np.uint64), 4)) == 99_997 and time.perf_counter() - begin < 60


def test_a_log_of_addresses_is_found_and_masked_whole(spark):
    # Made-up addresses, enough of them for several blocks.
    log = "\n".join(f"10.0.{i // 250}.{i % 250} GET é" for i in range(5000))
    found = spark.createDataFrame([(log,)], "text string").select("text", privacy.identifiers(F.col("text")).alias("spans"))
    row = found.select("spans", privacy.masked(F.col("text"), F.col("spans")).alias("masked")).first()
    assert len(row.spans) == 5000 and all(log[s.start : s.end] == s.value for s in row.spans)
    assert row.masked == "\n".join(["[ip] GET é"] * 5000)
