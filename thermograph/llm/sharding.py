"""Sharding by balanced label propagation: documents with equal texts gather in one shard while shards stay equally large.

Every linked document starts with a shard of its own. In each round a group of equal texts moves to the shard that most
of its documents are in, among those with room for all of them; a shard takes in groups up to its quota, and the others
try again with what room is left. Groups that fit nowhere whole are fewer than the shards. They are
split, and documents without copies fill the gaps, so that the shards' counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.tables import running_totals, stored


def dealt(groups: dict[int, int], quotas: list[int]) -> dict[int, list[tuple[int, int]]]:
    """Where the documents of all groups of a size go: ``(end, shard)`` ranges of their running number.

    ``groups`` holds the number of groups by their size. The documents of a group follow each other.
    """
    room, out = list(quotas), {}
    for size in sorted(groups, reverse=True):
        count, left, end, ranges = groups[size], sum(room), 0, []
        whole = [count * r // left for r in room]
        pieces = [(shard, n * size) for shard, n in enumerate(whole) if n]
        room = [r - n * size for r, n in zip(room, whole)]
        for _ in range(count - sum(whole)):
            rest = size
            while rest:
                shard = room.index(max(room))
                n = min(rest, room[shard])
                room[shard] -= n
                rest -= n
                pieces.append((shard, n))
        for shard, n in pieces:
            end += n
            ranges.append((end, shard))
        out[size] = ranges
    return out


def propagated(groups: DataFrame, room: list[int], total: int) -> tuple[DataFrame, DataFrame]:
    """Moves whole groups into shards with room for them: ``group`` and ``shard`` of those moved, and the groups left over.

    ``groups`` has ``group``, ``members`` and ``votes``, the shards of its documents with the most frequent first.
    ``room`` is what each shard can take in and is brought up to date.
    """
    settled = groups.select("group", F.lit(0).alias("shard")).limit(0)
    while not groups.isEmpty():
        rooms = F.array(*map(F.lit, room))
        fits = lambda shard: F.get(rooms, shard) >= F.col("members")
        elsewhere = F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), fits)
        # Where no vote can be followed, groups spread over all shards that have room, differently in each round.
        spread = F.get(elsewhere, F.pmod(F.xxhash64("group", *map(F.lit, room)), F.greatest(F.size(elsewhere), F.lit(1))).cast("int"))
        wishes = groups.withColumn("shard", F.coalesce(F.get(F.filter("votes", fits), 0), spread))
        queued = running_totals(wishes.where("shard IS NOT NULL"), "shard", [F.col("group")], {"before": F.col("members")}, total)
        moved = stored(queued.where(F.col("before") + F.col("members") <= F.get(rooms, F.col("shard"))).select("group", "shard", "members"), "moved")
        taken = {row["shard"]: row["n"] for row in moved.groupBy("shard").agg(F.sum("members").alias("n")).collect()}
        if not taken:
            break
        room[:] = [r - taken.get(shard, 0) for shard, r in enumerate(room)]
        settled = settled.union(moved.select("group", "shard"))
        groups = stored(groups.join(moved.select("group"), "group", "left_anti"), "groups")
    return settled, groups


def balanced_shards(df: DataFrame, shards: int, id: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, its place there.

    ``size`` is the text's UTF-8 bytes plus 8. Slots of a shard run from 0 without gaps. Null texts
    count as empty; they and all other equal texts are kept together. The same rows always give the same
    shards. Which of several rows with the same id and text has which slot is left open.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    narrow = df.select(
        F.col(id).alias("id"), (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("crc"), F.xxhash64(text).alias("hash")
    )
    items = stored(narrow, "sharding").withColumn("group", F.struct("hash", "crc", "size"))
    total = items.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    order = [F.col("id"), F.col("hash"), F.col("crc")]
    first = F.pmod(F.xxhash64("id", "hash"), F.lit(shards)).cast("int").alias("label")
    labels = items.groupBy("group", first).agg(F.count(F.lit(1)).alias("n"))
    votes = F.transform(F.reverse(F.array_sort(F.collect_list(F.struct("n", "label")))), lambda v: v["label"])
    groups = stored(labels.groupBy("group").agg(F.sum("n").alias("members"), votes.alias("votes")), "groups")
    settled, left = propagated(groups.where("members > 1"), quotas, total)

    # The rest fills the room that is left: split groups, then documents without copies.
    rest = left.select("group", "members").union(groups.where("members = 1").select("group", "members"))
    sizes = {row["members"]: row["n"] for row in rest.groupBy("members").agg(F.count(F.lit(1)).alias("n")).toLocalIterator()}
    ranges = df.sparkSession.createDataFrame(list(dealt(sizes, quotas).items()), "members bigint, ranges array<struct<end:bigint,shard:int>>")
    # Groups of a size are numbered, then the documents of each group that has copies.
    ordered = running_totals(rest, "members", [F.col("group")], {"before": F.col("members")}, total).join(F.broadcast(ranges), "members")
    linked = items.join(left.select("group"), "group")
    copies = running_totals(linked, "group", order, {"number": F.lit(1)}, total).join(ordered.where("members > 1"), "group")
    alone = items.join(ordered.where("members = 1"), "group").withColumn("number", F.lit(0))
    keep = ["id", "size", "crc", "hash", "before", "number", "ranges"]
    shard = F.filter("ranges", lambda r: r["end"] > F.col("before") + F.col("number"))[0]["shard"]
    filled = copies.select(*keep).union(alone.select(*keep)).select("id", "size", "crc", "hash", shard.alias("shard"))
    whole = stored(items.join(settled, "group").select("id", "size", "crc", "hash", "shard").union(filled), "sharding")
    slots = running_totals(whole, "shard", order, {"slot": F.lit(1)}, total)
    return slots.select(F.col("id").alias(id), "size", F.col("crc").alias("text_crc32"), "shard", F.col("slot").cast("bigint"))
