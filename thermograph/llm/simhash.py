"""SimHash near-duplicates: fingerprints that differ in few bits, found through deletion variants.

A 64-bit fingerprint is cut into so few segments that, of two fingerprints within the distance, one
segment differs in one bit at most. Each fingerprint is therefore filed under its segments as they
are, and under every variant of them with one bit taken out. An equality join on these keys finds
every close pair; the distance over all 64 bits is then verified.

Fingerprints are compared once each, however many documents share one, and a key yields no more
than a spanning forest of its links, so a large group of near copies stays linear in its output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.components import components
from thermograph.llm.tables import stored, whole_rows

SEED = 42
# Largest number of fingerprints that are compared with each other at once; longer lists are compared block by block.
BLOCK = 2_048
# Fingerprints that one task files under their keys, of which each has 66 at the default distance.
FILED = 16_384
WHOLE = 2

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a whole text over ``shingle`` consecutive words, repeats included; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last))
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    if len(hashes) < 400:
        ones = np.unpackbits(lanes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(df: DataFrame, shingle: int = 3, column: str = "text") -> DataFrame:
    """Adds ``fingerprint``, the SimHash as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return df.withColumn("fingerprint", signed(F.col(column)))


def variants(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each fingerprint, the side it stands on under each key, and the fingerprint itself.

    With ``distance`` d there are ``d // 2 + 1`` segments: were each of them to differ in two bits or
    more, the whole would differ in more than d. A key holds the segment's number, the bit taken
    out (or none) and what is left of the segment. The side is the bit taken out, or ``WHOLE``:
    fingerprints that agree in that bit too already meet under the whole segment.
    """
    count = distance // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    keys, sides = [], []
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = (values >> np.uint64(low)) & np.uint64(2 ** (high - low) - 1)
        for bit in range(-1, high - low):
            label = np.uint64((number * 65 + bit + 1) * 0x9E3779B97F4A7C15 % 2**64)
            rest = part if bit < 0 else part & ~np.uint64(1 << bit)
            keys.append(rest * np.uint64(0xD6E8FEB86659FD93) + label)
            sides.append(np.full(len(part), WHOLE) if bit < 0 else ((part >> np.uint64(bit)) & np.uint64(1)).astype(np.int32))
    return np.concatenate(keys), np.concatenate(sides), np.tile(values, len(keys))


def forest(values: np.ndarray, apart: list[np.ndarray], distance: int) -> list[tuple[int, int]]:
    """Positions of linked ``values``: enough links to connect all that lie within ``distance`` of each other.

    Only values that differ in every array of ``apart`` are compared. Each value is visited once,
    from those found before it, so there are fewer links than values.
    """
    waiting, out, todo = np.ones(len(values), bool), [], []
    for first in range(len(values)):
        if not waiting[first]:
            continue
        waiting[first] = False
        todo.append(first)
        while todo:
            at = todo.pop()
            near = waiting & (np.bitwise_count(values ^ values[at]) <= distance)
            for part in apart:
                near &= part != part[at]
            found = np.flatnonzero(near)
            waiting[found] = False
            out += [(at, i) for i in found.tolist()]
            todo += found.tolist()
    return out


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits, directly or in steps.

    ``prints`` has one row per distinct ``fingerprint``. Keys with more than ``BLOCK`` fingerprints
    are compared as pairs of blocks, each by a task of its own.
    """

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 4_096):
                values = batch.column(0).slice(i, 4_096).to_numpy(zero_copy_only=False).view(np.uint64)
                keys, sides, owners = variants(values, distance)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(sides.astype(np.int32)), pa.array(owners.view(np.int64))], ["key", "side", "fingerprint"])

    # Fingerprints take few bytes but have many keys, so they are dealt to tasks by their number instead of their size.
    tasks = max(1, -(-prints.count() // FILED))
    keys = prints.select("fingerprint").repartition(tasks, "fingerprint").mapInArrow(filed, "key bigint, side int, fingerprint bigint")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("side").alias("least"), F.max("side").alias("most"))
    shared = sizes.where((F.col("n") > 1) & ((F.col("least") == WHOLE) | (F.col("least") < F.col("most"))))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    # The hint keeps Spark from sending the shared keys to every task: it guesses their size from that of the fingerprints.
    dealt = (
        keys.join(shared.select("key", blocks.alias("blocks")).hint("merge"), "key")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "side", "fingerprint")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            values = rows[:, 5].copy().view(np.uint64)
            starts = np.flatnonzero(np.concatenate(([True], (rows[1:, :3] != rows[:-1, :3]).any(axis=1))))
            ends = np.append(starts[1:], len(rows))
            pair = starts[ends - starts == 2]  # most groups are pairs: those are compared together
            fits = (np.bitwise_count(values[pair] ^ values[pair + 1]) <= distance) & (
                (rows[pair, 4] == WHOLE) | (rows[pair, 4] != rows[pair + 1, 4])
            ) & ((rows[pair, 1] == rows[pair, 2]) | (rows[pair, 3] != rows[pair + 1, 3]))
            found = [np.stack((pair[fits], pair[fits] + 1), axis=1)]
            for start, end in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
                apart = [rows[start:end, 4]] if rows[start, 4] != WHOLE else []
                apart += [rows[start:end, 3]] if rows[start, 1] != rows[start, 2] else []
                found.append(np.array(forest(values[start:end], apart, distance), np.int64).reshape(-1, 2) + start)
            at = np.concatenate(found)
            yield pa.record_batch([pa.array(rows[at[:, 0], 5]), pa.array(rows[at[:, 1], 5])], ["a", "b"])

    together = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return together.mapInArrow(linked, "a bigint, b bigint").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of sorted batches as arrays that never end inside a group (equal first three columns)."""
    left = np.zeros((0, 6), np.int64)
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
        rows = np.concatenate((left, rows))
        cuts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1))
        end = cuts[-1] + 1 if len(cuts) else 0
        if end:
            yield rows[:end]
        left = rows[end:]
    if len(left):
        yield left


def grouped(printed: DataFrame, distance: int, id: str) -> DataFrame:
    """``fingerprint``, its ``component`` and the component's smallest id, for each fingerprint in ``printed``."""
    classes = printed.groupBy("fingerprint").agg(F.min(id).alias("_first"))
    links = close_links(classes, distance)
    found = components(links).select(F.col("node").alias("fingerprint"), "component")
    members = classes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("_first").alias("component_id"))
    return members.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 3, id: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is
    the smallest id that links lead to. Texts without a word share the fingerprint 0. Repeated rows
    stay repeated; a null id counts only where a component has no other.
    """
    printed = stored(with_fingerprints(df.select(F.col(id), F.col(column).alias("text")), shingle, "text").drop("text"), "fingerprints")
    return printed.join(grouped(printed, distance, id), "fingerprint").select(id, "fingerprint", "component_id")


def representatives(df: DataFrame, shingle: int = 3, distance: int = 3, id: str = "doc_id", column: str = "text") -> DataFrame:
    """The rows of ``df`` that stay when one document of each group of near-duplicates is kept.

    The document with the smallest id stays, one without an id only where no other has one. Ids may
    be missing or shared by different texts: each group keeps one row all the same. Which of several
    rows with the same id and text stays is left open.
    """
    narrow = df.select(F.col(id).alias("id"), F.xxhash64(column).alias("hash"), F.col(column).alias("text"))
    printed = stored(with_fingerprints(narrow, shingle, "text").drop("text"), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "hash")).alias("first")
    kept = printed.join(grouped(printed, distance, "id"), "fingerprint").groupBy("component").agg(first)
    kept = kept.select(F.col("first.id").alias("kept"), F.col("first.hash").alias("kept_hash"))
    hashed = whole_rows(df, id=F.col(id), hash=F.xxhash64(column))
    left = hashed.join(kept, F.col("id").eqNullSafe(F.col("kept")) & (F.col("hash") == F.col("kept_hash")), "left_semi")
    return left.dropDuplicates(["id", "hash"]).select("row.*")
