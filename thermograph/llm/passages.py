"""Repeated passages: words are removed where an earlier document already has the same long passage.

Every sequence of 13 words (a window) is represented by one of the four-word sequences in it, the one
with the smallest hash. Equal windows have equal representatives, neighbouring windows mostly share
theirs. So:

1. representatives found in one document only are dropped, which leaves the repeated parts;
2. these parts are brought together by representative, as reference shards;
3. each shard becomes a suffix automaton, and its passages are matched against it step by step: that
   gives the first document of every window;
4. a document loses the words of windows whose first document comes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.automaton import SuffixAutomaton
from thermograph.llm.words import Words, runs, text_slices

WINDOW_WORDS = 13
SEED_WORDS = 4
# Automata read sequences of this many words as one letter, each a step further: a window is then two
# letters, and the repeated parts take less than half the room on their way to a shard.
LETTER_LESS = 1
# Letters in one automaton, about a hundred megabytes; a shard takes in whole keys until it is reached.
SHARD_LETTERS = 100_000
# Representatives in more documents than this are split further, by the whole window.
COMMON = 16
LAST = 2**63 - 1


def representatives(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of windows with the same representative: ``text``, ``start``, ``count``, ``seed``, and all word hashes."""
    hashes = words.hashes()
    width = min(SEED_WORDS, window)
    seeds = runs(hashes, width)
    empty = np.zeros(0, np.int64)
    if len(hashes) < window:
        return empty, empty, empty, np.zeros(0, np.uint64), hashes
    at = np.argmin(sliding_window_view(seeds, window - width + 1), axis=1) + np.arange(len(hashes) - window + 1)
    text = np.searchsorted(words.last, np.arange(len(at)), side="right")
    inside = np.flatnonzero(np.arange(len(at)) + window <= words.last[text])
    if not len(inside):
        return empty, empty, empty, np.zeros(0, np.uint64), hashes
    at, text = at[inside], text[inside]
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]))))
    return text[new], inside[new], np.diff(np.append(new, len(at))), seeds[at[new]], hashes


def arrow(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``values[start : start + length]`` for each start."""
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    places = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - starts, lengths)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values[places].view(np.int64)))


def seeds_of(texts: DataFrame, window: int) -> DataFrame:
    """The representatives of all texts: ``seed``, an ``id`` that has it, and ``more`` ids from nearby rows.

    Texts that are read together give one row per representative, so that a passage in very many
    documents is few rows.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, _, words in text_slices(batch.column(1)):
                text, _, _, seeds, _ = representatives(words, window)
                if not len(text):
                    continue
                seeds, owners = seeds.view(np.int64), ids[start + text]
                order = np.lexsort((owners, seeds))
                seeds, owners = seeds[order], owners[order]
                other = np.concatenate(([True], seeds[1:] != seeds[:-1]))
                new = other | np.concatenate(([True], owners[1:] != owners[:-1]))
                seeds, owners, other = seeds[new], owners[new], other[new]
                first = np.flatnonzero(other)
                behind = np.diff(np.append(first, len(seeds))) - 1
                bounds = np.concatenate(([0], np.cumsum(behind))).astype(np.int32)
                more = pa.ListArray.from_arrays(pa.array(bounds), pa.array(owners[~other]), mask=pa.array(behind == 0))
                yield arrow({"seed": seeds[first], "id": owners[first], "more": more})

    return texts.select("id", "text").mapInArrow(found, "seed bigint, id bigint, more array<bigint>")


def repeated_parts(candidates: DataFrame, window: int, common: bool) -> DataFrame:
    """The parts of texts under shared representatives: ``key``, ``id``, ``mark``, ``start`` and ``letters``.

    ``candidates`` has the arrays ``seeds`` and ``common``. Windows under common seeds are returned
    one by one instead, with their own hash as ``key`` and without letters, if ``common`` is set.
    """
    chosen = "common" if common else "seeds"

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for begin, end, words in text_slices(batch.column(2)):
                text, start, count, seeds, hashes = representatives(words, window)
                tagged = lambda seed, place: seed ^ (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                wanted = batch.column(3).slice(begin, end - begin)
                owners = np.repeat(np.arange(end - begin), wanted.value_lengths().to_numpy())
                kept = np.isin(tagged(seeds, text), tagged(wanted.flatten().to_numpy().view(np.uint64), owners))
                text, start, count, key = text[kept], start[kept], count[kept], seeds[kept]
                if common:
                    each = np.repeat(np.arange(len(text)), count)
                    text, start = text[each], start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                    key, count = runs(hashes, window)[start], np.zeros(len(each), np.int64)
                letters, extra = (hashes, 0) if common else (runs(hashes, window - LETTER_LESS), LETTER_LESS)
                for i in range(0, len(text), 50_000):
                    s = slice(i, i + 50_000)
                    owner = begin + text[s]
                    place = (start[s] - words.first[text[s]]).astype(np.int32)
                    columns = {"key": key[s].view(np.int64), "id": ids[owner], "mark": marks[owner], "start": place}
                    yield arrow(columns | {"letters": lists(letters, start[s], count[s] + extra)})

    columns = candidates.where(F.size(chosen) > 0).select("id", "mark", "text", chosen)
    return columns.mapInArrow(found, "key bigint, id bigint, mark int, start int, letters array<bigint>")


def matched_parts(parts: DataFrame) -> DataFrame:
    """``id``, ``mark`` and ``at``: the places of windows that occur in an earlier document."""

    def matched(shard: list[tuple[int, int, int, int, list[int]]]) -> pa.RecordBatch:
        first: dict[tuple[int, ...], int] = {}
        for _, id, _, _, letters in shard:
            part = tuple(letters)
            first[part] = min(id, first.get(part, id))
        automaton = SuffixAutomaton()
        for part, document in first.items():
            automaton.add(part, document)
        automaton.finish()
        firsts = {part: automaton.first_documents(part, 1 + LETTER_LESS) for part in first}
        rows = []
        for _, id, mark, start, letters in shard:
            at = [start + i for i, document in enumerate(firsts[tuple(letters)]) if document < id]
            if at:
                rows.append((id, mark, at))
        ids, marks, places = list(zip(*rows)) or ((), (), ())
        return arrow({"id": pa.array(ids, pa.int64()), "mark": pa.array(marks, pa.int32()), "at": pa.array(places, pa.list_(pa.int32()))})

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SHARD_LETTERS and row[0] != shard[-1][0]:
                    yield matched(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[4])
        if shard:
            yield matched(shard)

    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(found, "id bigint, mark int, at array<int>")


def without_repeats(df: DataFrame, window: int = WINDOW_WORDS, id: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by spaces.

    A word is removed where ``window`` consecutive words around it also occur in a document with a
    smaller id. Everything is judged on the texts as they come in. A null id counts as the largest.
    Null and empty texts have no words and keep an empty text.
    """
    texts = df.select(F.coalesce(F.col(id).cast("bigint"), F.lit(LAST)).alias("id"), F.hash(column).alias("mark"), F.coalesce(F.col(column), F.lit("")).alias("text"))
    same = Window.partitionBy("seed")
    last, count = F.coalesce(F.array_max("more"), F.col("id")), 1 + F.coalesce(F.array_size("more"), F.lit(0))
    seeds = seeds_of(texts, window).select(
        "seed", "id", "more", F.min("id").over(same).alias("low"), F.max(last).over(same).alias("high"), F.sum(count).over(same).alias("n")
    )
    many = F.when(F.col("n") > COMMON, F.col("seed"))
    hits = seeds.where("low < high").select(F.when(F.col("n") <= COMMON, F.col("seed")).alias("seed"), many.alias("many"), F.explode(F.concat(F.array("id"), F.coalesce("more", F.array().cast("array<bigint>")))).alias("id"))
    by_text = hits.groupBy("id").agg(F.collect_list("seed").alias("seeds"), F.collect_list("many").alias("common"))
    candidates = texts.join(by_text, "id")
    # A place and its text's mark in one number, which is half as much to shuffle.
    placed = lambda start: F.shiftleft(F.col("mark").cast("bigint"), 32) + start
    windows = repeated_parts(candidates, window, common=True).select("key", "id", "mark", "start")
    firsts = windows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = windows.join(firsts, "key").where("first < id").select("id", F.array(placed(F.col("start"))).alias("at"))
    matched = matched_parts(repeated_parts(candidates, window, common=False))
    found = matched.select("id", F.transform("at", placed).alias("at")).union(later)
    removed = found.groupBy("id").agg(F.flatten(F.collect_list("at")).alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                out = []
                for text, at in zip(part.column(1), part.column(2)):
                    words = text.as_py().encode().split()
                    covered = np.zeros(len(words) + 1, np.int64)
                    if at.is_valid:
                        starts = at.values.to_numpy()
                        starts = np.unique(starts)
                        np.add.at(covered, starts, 1)
                        np.add.at(covered, starts + window, -1)
                    stay = np.cumsum(covered)[:-1] == 0
                    kept = [words[j] for j in np.flatnonzero(stay)] if at.is_valid else words
                    out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                n, gone, kept = zip(*out)
                yield arrow({"id": part.column(0), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.string())})

    # Both joins of the texts are by id alone, so that Spark shuffles the texts once.
    own = F.transform(F.filter("removed", lambda r: F.shiftright(r, 32) == F.col("mark")), lambda r: r.bitwiseAND(F.lit(2**32 - 1)))
    told = texts.join(removed, "id", "left").select("id", "text", own.alias("at"))
    result = told.mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept string")
    return result.select(F.when(F.col("id") != LAST, F.col("id")).alias(id), "n_words", "n_removed", "kept")
