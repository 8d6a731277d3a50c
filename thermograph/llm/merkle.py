"""Merkle manifests: one hash that vouches for every record of a dataset, and short proofs for single records.

The records of a group, in the order of their ids, are the leaves of a tree. Every two neighbours are
hashed into a node above them, and so is a last one left alone, until one node remains. The groups' nodes
are the leaves of the last tree, whose top is the root of the manifest.

Trees are kept as append-only logs. A builder takes an aligned block of leaves and writes each node as soon as
it is complete, so a node stands right behind the part of the tree below it (postorder). Where a node stands
follows from the sizes of the parts before it, so a proof reads its nodes without an index. The tops
of the blocks are the leaves of the next log, until a tree fits in one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.llm.tables import numbered, stored
from thermograph.session import join_path

# A builder's block has up to 2 ** BLOCK_LEVELS leaves, unless told otherwise.
BLOCK_LEVELS = 11
# In a step of a proof this character stands for the hash that the steps before it gave.
SELF = "_"
LOG = "tree bigint, block bigint, leaves bigint, nodes array<string>"


def record_hash(*columns: Column) -> Column:
    """SHA-256, in hex, of a record: each value as its UTF-8 length, a colon and its text; null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_hash(children: Sequence[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def levels(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return (leaves - 1).bit_length()


def place(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with ``leaves`` leaves has the node ``index`` of ``level``.

    Before leaf i come i leaves and the nodes they completed, i less its set bits. The nodes above a
    node's last leaf follow that leaf one by one.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def tree_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes up to ``height`` levels above ``leaves``, in the order in which they are completed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == 2 and level < height:
            above = node_hash(waiting[level])
            waiting[level].clear()
            complete(above, level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(height):
        if waiting[level]:  # the last node of a level is alone
            alone = node_hash(waiting[level])
            waiting[level].clear()
            complete(alone, level + 1)
    return log


def steps(log: Sequence[str], leaf: int, leaves: int, height: int) -> list[str]:
    """What is hashed on each level on the way from ``leaf`` up, with :data:`SELF` for the node itself."""
    out = []
    for level in range(height):
        other = leaf >> level ^ 1
        if other << level >= leaves:
            out.append(SELF)
        else:
            node = log[place(level, other, leaves)]
            out.append(node + SELF if other < leaf >> level else SELF + node)
    return out


def block_height(leaves: int, size: int) -> int:
    """Levels that a builder of blocks of ``2 ** size`` leaves adds in a tree with that many leaves."""
    return min(levels(leaves), size)


def write_logs(leaves: DataFrame, folder: str, size: int = BLOCK_LEVELS) -> None:
    """Write the logs of all trees to ``folder``; ``leaves`` has ``tree``, ``number`` from 0, ``leaves`` (their count) and ``digest``.

    Columns: ``tier`` (0 for the leaves' own log, 1 for that of its blocks' tops, and so on), ``tree``, ``block``,
    ``leaves`` (in the tree of this tier) and ``nodes``.
    """
    spark = leaves.sparkSession

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        count, first = block["leaves"][0].as_py(), block["number"][0].as_py()
        nodes = tree_log(block["digest"].to_pylist(), block_height(count, size))
        return pa.table({"tree": block["tree"][:1], "block": [first >> size], "leaves": [count], "nodes": [nodes]})

    tier = 0
    while True:
        path = join_path(folder, f"tier={tier}")
        blocks = leaves.groupBy("tree", F.shiftright("number", size).alias("block"))
        blocks.applyInArrow(build, LOG).write.parquet(path)
        log = read_log(spark, folder, tier)
        if log.where(F.col("block") > 0).isEmpty():
            return
        above = F.shiftright(F.col("leaves") - 1, size) + 1
        leaves = log.select("tree", F.col("block").alias("number"), above.alias("leaves"), F.element_at("nodes", -1).alias("digest"))
        tier += 1


def read_log(spark: SparkSession, folder: str, tier: int) -> DataFrame:
    return spark.read.schema(LOG).parquet(join_path(folder, f"tier={tier}"))


def highest_tier(spark: SparkSession, folder: str) -> int:
    """The tier whose blocks each hold the top of a tree."""
    return spark.read.schema(LOG + ", tier int").parquet(folder).agg(F.max("tier")).first()[0] or 0


def tops(spark: SparkSession, folder: str) -> DataFrame:
    """``tree`` and ``top``, its last node, for every tree whose logs are in ``folder``."""
    return read_log(spark, folder, highest_tier(spark, folder)).select("tree", F.element_at("nodes", -1).alias("top"))


def with_proofs(leaves: DataFrame, folder: str, size: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` (with ``tree`` and ``number``) and ``proof``, the steps from each up to the top of its tree.

    Proofs are extended from the highest log down. Each block of leaves meets its own block of the log, and
    the steps above a block are found once for all of its leaves.
    """
    spark = leaves.sparkSession
    highest = highest_tier(spark, folder)

    def extend(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        first = block["block"] << size
        inside, height = min(1 << size, block["leaves"] - first), block_height(block["leaves"], size)
        proofs = [steps(block["nodes"], n - first, inside, height) + block["higher"] for n in rows["number"].to_pylist()]
        return rows.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    higher = read_log(spark, folder, highest).select("tree", "block", F.array().cast("array<string>").alias("higher"))
    for tier in range(highest, -1, -1):
        log = read_log(spark, folder, tier).join(higher, ["tree", "block"])
        rows = read_log(spark, folder, tier - 1).select("tree", F.col("block").alias("number")) if tier else leaves
        proven = T.StructType(rows.schema.fields + [T.StructField("proof", T.ArrayType(T.StringType()))])
        block = F.shiftright("number", size).alias("block")
        found = rows.groupBy("tree", block).cogroup(log.groupBy("tree", "block")).applyInArrow(extend, proven)
        higher = found.select("tree", F.col("number").alias("block"), F.col("proof").alias("higher")) if tier else None
    return found


def manifest(df: DataFrame, folder: str, digest: str, id: str = "doc_id", group: str = "lang", size: int = BLOCK_LEVELS) -> DataFrame:
    """Write the logs of all records to ``folder``; return the rows of ``df`` with ``subroot``, ``root`` and ``proof``.

    ``digest`` names the column with the records' hashes. A tree holds the records of a group by ascending id, nulls first; records
    that share an id follow their hashes. Groups stand in the order of their UTF-8 text, null first. Without rows there is no root.

    ``proof`` leads from the record's hash to the root; :func:`folded` follows it.
    """
    spark, names = df.sparkSession, {c: f"_{i}" for i, c in enumerate(df.columns)}
    own = df.select([F.col(f"`{c}`").alias(n) for c, n in names.items()])  # no name of the caller's can clash with one of this module
    key, order = F.col(names[group]), [F.col(names[c]).asc_nulls_first() for c in (group, id, digest)]
    placed = numbered(stored(own, "manifest"), order, "manifest")
    # A tree is known by the place of its first leaf among all, which also puts the trees in order.
    groups = placed.groupBy(key.alias("group")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("leaves"))
    leaves = placed.join(groups, key.eqNullSafe(F.col("group"))).withColumn("number", F.col("position") - F.col("tree"))
    trees, upper = join_path(folder, "groups"), join_path(folder, "root")
    write_logs(leaves.select("tree", "number", "leaves", F.col(names[digest]).alias("digest")), trees, size)

    subroots = numbered(tops(spark, trees), [F.col("tree")], "manifest").select(F.col("tree").alias("below"), "top", F.lit(0).cast("bigint").alias("tree"), F.col("position").alias("number"))
    count = subroots.count()
    write_logs(subroots.select("tree", "number", F.lit(count).cast("bigint").alias("leaves"), F.col("top").alias("digest")), upper, size)
    last = tops(spark, upper).select("tree", F.col("top").alias("root"))
    ends = with_proofs(subroots, upper, size).join(last, "tree").select(F.col("below").alias("tree"), F.col("top").alias("subroot"), "root", F.col("proof").alias("end"))
    proven = with_proofs(leaves.select("tree", "number", *names.values()), trees, size).join(ends, "tree")
    return proven.select(*[F.col(n).alias(c) for c, n in names.items()], "subroot", "root", F.concat("proof", "end").alias("proof"))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a record with this hash leads to by ``proof``."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.replace(step, F.lit(SELF), node), 256))


def siblings(proof: Column) -> Column:
    """All hashes of other nodes in ``proof``, one behind the other."""
    return F.replace(F.array_join(proof, ""), F.lit(SELF), F.lit(""))
