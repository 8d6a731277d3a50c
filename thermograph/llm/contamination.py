"""Benchmark decontamination by greedy string tiling: finds test passages even with their parts reordered.

Documents and benchmark items that share a few consecutive words are compared: the longest common
passage is marked in both, then the longest in what is left, and so on. An item counts as leaked
where such tiles cover most of its words. Case and punctuation are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.tables import stored, whole_rows
from thermograph.llm.words import PLAIN, runs, text_slices

TILE_WORDS = 4
COVERAGE = 0.6

# Bits of the table that tells which word sequences occur in the benchmark. Its 16 MB are all that is
# sent to every task, whatever the size of the benchmark; wrong hits are dropped by the join behind it.
FILTER_BITS = 1 << 27


def bit_of(seeds: np.ndarray) -> np.ndarray:
    return (seeds % np.uint64(FILTER_BITS)).astype(np.int64)


def seed_filter(items: DataFrame) -> np.ndarray:
    """One bit per hash of ``TILE_WORDS`` words in ``items`` (array column ``words``), packed."""

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            for words in batch["words"]:
                bits[bit_of(runs(np.asarray(words, np.int64).view(np.uint64), TILE_WORDS))] = True
        yield pd.DataFrame({"bits": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

    packed = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in items.select("words").mapInPandas(marked, "bits binary").toLocalIterator():
        packed |= np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return packed


def hashed_words(df: DataFrame, id: str, column: str) -> DataFrame:
    """``id`` and ``words``, the hashes of the text's words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in text_slices(batch.column(1), PLAIN):
                bounds = np.append(words.first, words.last[-1:]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(words.hashes().view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(start, stop - start), lists], ["id", "words"])

    return df.select(F.col(id).cast("bigint").alias("id"), F.col(column).alias("text")).mapInArrow(hashed, "id bigint, words array<bigint>")


def suspects(df: DataFrame, bits: np.ndarray, id: str, column: str) -> DataFrame:
    """Documents with word sequences that the filter knows: ``id``, ``passages`` and their ``seeds``.

    ``passages`` holds the hashes of the words in such sequences; a zero parts words that do not
    follow each other. Every tile lies within a passage, so nothing else of the text is needed.
    """
    shared = df.sparkSession.sparkContext.broadcast(bits)
    schema = pa.schema([("id", pa.int64()), ("passages", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            ids, passages, seeds = [], [], []
            for start, _, words in text_slices(batch.column(1), PLAIN):
                hashes = words.hashes()
                sequences = runs(hashes, TILE_WORDS)
                at = bit_of(sequences)
                hits = np.flatnonzero((table[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1)
                owner = np.searchsorted(words.last, hits, side="right")
                inside = hits + TILE_WORDS <= words.last[owner]
                hits, owner = hits[inside], owner[inside]
                for text in np.unique(owner):
                    own = hits[owner == text]
                    places = np.unique(own[:, None] + np.arange(TILE_WORDS))
                    gaps = np.flatnonzero(np.diff(places) > 1) + 1
                    ids.append(batch.column(0)[start + int(text)].as_py())
                    passages.append(np.insert(hashes[places].view(np.int64), gaps, 0))
                    seeds.append(np.unique(sequences[own].view(np.int64)))
            if ids:
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(passages, schema.types[1]), pa.array(seeds, schema.types[2])], schema=schema)

    return df.select(F.col(id).cast("bigint").alias("id"), F.col(column).alias("text")).mapInArrow(
        found, "id bigint, passages array<bigint>, seeds array<bigint>"
    )


def common_runs(item: np.ndarray, passages: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Where ``least`` words or more of both texts agree: places in each and the number of words, as long as possible.

    Hashes of ``least`` words (Karp-Rabin) tell where they agree. Places that follow each other in both
    texts are carried along as one run, so texts that repeat themselves give few runs.
    """
    places: dict[int, list[int]] = {}
    for j, h in enumerate(runs(passages.view(np.uint64), least).tolist()):
        places.setdefault(h, []).append(j)
    going: dict[int, int] = {}  # the last place of each run in the passages, and where it began in the item
    for i, h in enumerate([*runs(item.view(np.uint64), least).tolist(), None]):
        following = {j: going.pop(j - 1, i) for j in places.get(h, ())}
        for j, begin in going.items():
            yield begin, j - (i - 1 - begin), i - 1 - begin + least
        going = following


def tiles(item: np.ndarray, passages: np.ndarray, least: int = TILE_WORDS) -> list[int]:
    """Lengths of the greedy tiles of ``item`` in ``passages``: longest first, none overlapping, none under ``least``.

    Runs wait in the order of their length. One that earlier tiles have cut returns its free parts to the queue.
    """
    waiting = [(-n, i, j) for i, j, n in common_runs(item, passages, least)]
    heapq.heapify(waiting)
    used_a, used_b, out = np.zeros(len(item), bool), np.zeros(len(passages), bool), []
    while waiting and len(item) - sum(out) >= least:
        n, i, j = heapq.heappop(waiting)
        used = used_a[i : i - n] | used_b[j : j - n]
        if not used.any():
            used_a[i : i - n] = used_b[j : j - n] = True
            out.append(-n)
            continue
        ends = [-1, *np.flatnonzero(used).tolist(), -n]
        for before, after in zip(ends, ends[1:]):
            if after - before > least:
                heapq.heappush(waiting, (before + 1 - after, i + before + 1, j + before + 1))
    return out


def leaks(
    df: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id: str = "doc_id", column: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item that it leaks: ``id``, ``item``, ``coverage``, ``n_tiles``.

    A pair is returned where tiles of at least four words cover the share ``coverage`` of the item's
    words. Items of fewer than four words are never found. Rows that repeat an id are compared each
    on their own and give one row, with the highest coverage.
    """
    items = stored(hashed_words(benchmark, item, item_text).where(F.size("words") >= TILE_WORDS), "benchmark")
    texts = stored(suspects(df, seed_filter(items), id, column).withColumn("row", F.xxhash64("id", "passages")), "suspects")

    @F.pandas_udf("array<bigint>")
    def sequences(words: pd.Series) -> pd.Series:
        return pd.Series([runs(np.asarray(w, np.int64).view(np.uint64), TILE_WORDS).view(np.int64) for w in words])

    # Tiles over that share of an item begin a sequence at so many of its places at least. The sequences most
    # frequent in the documents need no look-up as long as they stand at fewer places of the item, repeats counted.
    spread = texts.select(F.explode("seeds").alias("seed")).groupBy("seed").count()
    needed = F.ceil(F.size("words") * F.lit(coverage) / TILE_WORDS - 1e-9)
    known = items.select(F.xxhash64("id", "words").alias("item_row"), needed.alias("needed"), F.explode(sequences("words")).alias("seed"))
    known = known.groupBy("item_row", "needed", "seed").agg(F.count(F.lit(1)).alias("places"))
    by_count = Window.partitionBy("item_row").orderBy(F.desc("count"), "seed")
    rare = known.join(spread, "seed", "left").fillna(0, ["count"]).withColumn("upto", F.sum("places").over(by_count)).where("upto >= needed")
    wanted = texts.select("row", F.explode("seeds").alias("seed")).join(rare.select("item_row", "seed"), "seed").select("row", "item_row").distinct()

    @F.pandas_udf("covered bigint, n_tiles bigint")
    def tiled(words: pd.Series, passages: pd.Series) -> pd.DataFrame:
        found = [tiles(np.asarray(w, np.int64), np.asarray(p, np.int64)) for w, p in zip(words, passages)]
        return pd.DataFrame({"covered": [sum(f) for f in found], "n_tiles": [len(f) for f in found]}, dtype="int64")

    pairs = wanted.join(texts.select("row", "id", "passages").distinct(), "row").join(
        items.select(F.xxhash64("id", "words").alias("item_row"), F.col("id").alias("item"), "words").distinct(), "item_row"
    )
    scored = pairs.withColumn("t", tiled("words", "passages")).withColumn("coverage", F.col("t.covered") / F.size("words"))
    best = scored.where(F.col("coverage") >= coverage).groupBy("id", "item").agg(F.max("coverage").alias("coverage"), F.max_by("t.n_tiles", "coverage").alias("n_tiles"))
    return best.select(F.col("id").alias(id), F.col("item").alias(item), "coverage", "n_tiles")


def without_leaks(df: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, column: str = "text") -> DataFrame:
    """The rows of ``df`` whose text leaks no benchmark item, whatever ids they have."""
    hashed = whole_rows(df, hash=F.xxhash64(column), text=F.col(column))
    found = leaks(hashed.select("hash", "text"), benchmark, coverage, "hash").select("hash").distinct()
    return hashed.drop("text").join(found, "hash", "left_anti").select("row.*")
