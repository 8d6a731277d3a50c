"""Repair of conversations: the cheapest edits after which a user and an assistant take turns.

A good conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns can be kept (``K``, free), given the role user or assistant (``R``, 2), deleted (``D``, 3) or
inserted without text (``I``, 2). Blank turns and repeated ones must go; an unfinished turn that stays
costs 1 more.

The choice is a shortest path through a graph whose nodes are the number of turns read and the last role
written. A path's weight is one whole number: its high digits are the cost, and below them the letters of
its edits have fixed places, the first one highest. Places behind the last letter are zero. The smallest
number is thus the cheapest path, and among equally cheap ones the first in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from thermograph.llm.words import SPACE_CHARACTERS

LETTERS = " DIKR"  # a letter's digit is its place here; 0 ends the letters
DIGIT_BITS = 3
RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1

ROLES = {"u": "user", "a": "assistant"}
# The initials of the roles that may follow each last role; "" is the begin.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}

FAULTS = ("blank", "duplicate", "truncated")
REPORT = {name: "bigint" for name in ("gaps", *FAULTS, "illegal", "cost")} | {"audit": "string", "repaired_sha256": "string"}


class Path(NamedTuple):
    """The best way to a node: its weight, the number of its edits, and a running hash of the turns written."""

    weight: int
    edits: int
    written: hashlib._hashlib.HASH


class Repair:
    """Reads one conversation turn by turn and holds only the best path to each last role."""

    def __init__(self):
        self.places = 16
        self.best = {"": Path(0, 0, hashlib.sha256())}
        self.seen: set[bytes] = set()
        self.role: str | None = None
        self.first = self.last = None
        self.numbers = 0
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)

    def way(self, old: str, letter: str, cost: int, role: str | None = None) -> tuple[int, str, str | None]:
        """The weight of the path to ``old`` with one more edit, which writes ``role``."""
        path = self.best[old]
        letters = LETTERS.index(letter) << DIGIT_BITS * (self.places - 1 - path.edits)
        return path.weight + (cost << DIGIT_BITS * self.places) + letters, old, role

    def taken(self, way: tuple[int, str, str | None], text: str = "") -> Path:
        weight, old, role = way
        path, written = self.best[old], self.best[old].written
        if role is not None:
            written = written.copy()
            written.update(f"{chr(10) if old else ''}{role}:{text}".encode())
        return Path(weight, path.edits + 1, written)

    def insert(self) -> None:
        """Allow missing turns here: a user's, an assistant's, or both in this order."""
        if max(path.edits for path in self.best.values()) + 3 > self.places:  # double the places, with zeros behind
            self.best = {state: path._replace(weight=path.weight << DIGIT_BITS * self.places) for state, path in self.best.items()}
            self.places *= 2
        for new, role in ROLES.items():
            ways = [self.way(old, "I", INSERT, role) for old in self.best if new in FOLLOWING[old]]
            if ways and (new not in self.best or min(ways)[0] < self.best[new].weight):
                self.best[new] = self.taken(min(ways))

    def fault(self, role: str, text: str) -> str | None:
        """The first fault that the turn has, if any."""
        seen = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        repeated = seen in self.seen
        self.seen.add(seen)
        bare = text.rstrip(SPACE_CHARACTERS)
        return "blank" if not bare else "duplicate" if repeated else "truncated" if bare[-1] not in ".!?" else None

    def read(self, turn: int | None, role: str, text: str) -> None:
        """Take in the next turn; turn numbers ascend, with nulls first."""
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.numbers += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.role = role
        fault = self.fault(role, text)
        if fault:
            self.counts[fault] += 1
        self.insert()
        ways = {old: [self.way(old, "D", DELETE)] for old in self.best}
        if fault not in ("blank", "duplicate"):
            more = UNFINISHED if fault else 0
            for old in self.best:
                for new in FOLLOWING[old]:
                    if role[:1] == new:
                        ways.setdefault(new, []).append(self.way(old, "K", more, role))
                    if new in ROLES:
                        ways.setdefault(new, []).append(self.way(old, "R", RENAME + more, ROLES[new]))
        self.best = {new: self.taken(min(found, key=lambda way: way[0]), text) for new, found in ways.items()}

    def result(self) -> dict[str, int | str]:
        """The columns of :data:`REPORT`."""
        self.insert()
        path = min(self.best[state] for state in ("", "a") if state in self.best)
        digits = [path.weight >> DIGIT_BITS * (self.places - 1 - i) & 7 for i in range(path.edits)]
        return self.counts | {
            "gaps": 0 if self.first is None else self.last - self.first + 1 - self.numbers,
            "cost": path.weight >> DIGIT_BITS * self.places,
            "audit": "".join(LETTERS[d] for d in digits),
            "repaired_sha256": path.written.hexdigest(),
        }


def in_turn_order(df: DataFrame, id: str, turn: str, role: str, text: str) -> tuple[DataFrame, list]:
    """The four columns as ``id``, ``turn``, ``role`` and ``text``, and the order of a conversation's turns."""
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = df.select(F.col(id).alias("id"), F.col(turn).cast("bigint").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.select("id", "turn", blank("role"), blank("text")), [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def repairs(df: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``id``, its faults, and the ``cost`` and ``audit`` letters of the cheapest repair.

    ``gaps`` are missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` neighbours whose roles don't follow each other. ``repaired_sha256`` is the hash of the
    repaired ``role:text`` lines. Turns follow their numbers, nulls first, then role and text. Null roles and texts
    count as empty, rows without an id as one conversation.

    A task reads its conversations sorted, turn by turn. For the one at hand it keeps a few paths and 16 bytes per turn,
    so a conversation may be longer than memory.
    """
    rows, order = in_turn_order(df, id, turn, role, text)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair = None, None
        schema = pa.schema([("id", kind)] + [(n, pa.int64() if t == "bigint" else pa.string()) for n, t in REPORT.items()])
        for batch in batches:
            done = []
            for conversation, *fields in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conversation != current:
                    if repair:
                        done.append({"id": current} | repair.result())
                    current, repair = conversation, Repair()
                repair.read(*fields)
            yield pa.RecordBatch.from_pylist(done, schema)
        if repair:
            yield pa.RecordBatch.from_pylist([{"id": current} | repair.result()], schema)

    kind = to_arrow_type(rows.schema["id"].dataType)
    columns = ", ".join(f"{name} {type_}" for name, type_ in REPORT.items())
    found = rows.repartition("id").sortWithinPartitions("id", *order).mapInArrow(reports, f"id {rows.schema['id'].dataType.simpleString()}, {columns}")
    return found.withColumnRenamed("id", id)


def repaired(df: DataFrame, report: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns of all conversations: ``id``, ``place`` from 0, ``turn`` (null where inserted), ``role`` and ``text``.

    ``report`` is what :func:`repairs` returned for the same rows.
    """
    rows, order = in_turn_order(df, id, turn, role, text)
    turns = rows.withColumn("number", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
    edits = report.select(F.col(id).alias("edited"), F.posexplode(F.split("audit", "")).alias("edit", "letter")).where("letter != ''")
    so_far = Window.partitionBy("edited").orderBy("edit")
    written = F.col("letter") != "D"
    placed = edits.select(
        "edited",
        "letter",
        F.sum((F.col("letter") != "I").cast("int")).over(so_far).alias("reads"),
        (F.sum(written.cast("int")).over(so_far) - 1).alias("place"),
        F.sum(written.cast("int")).over(Window.partitionBy("edited")).alias("all"),
    ).where("letter != 'D'")
    own = F.col("edited").eqNullSafe(F.col("id")) & (F.col("reads") == F.col("number")) & (F.col("letter") != "I")
    # Pairs fill the places from the end, so a place's distance from it tells whose turn it is.
    new_role = F.when((F.col("all") - F.col("place")) % 2 == 0, ROLES["u"]).otherwise(ROLES["a"])
    return placed.join(turns, own, "left").select(
        F.col("edited").alias(id),
        "place",
        F.col("turn").alias(turn),
        F.when(F.col("letter") == "K", F.col("role")).otherwise(new_role).alias(role),
        F.coalesce("text", F.lit("")).alias(text),
    )
