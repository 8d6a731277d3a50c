"""Token files: the token ids of documents as one long array, cut into binary files with an index each.

A file holds, one after the other: the ids of its documents (2 or 4 bytes each, little-endian), the
index, and a fixed-size end that says where the index begins. The index keeps the documents' ends and
their own ids in Elias-Fano code, so finding a document takes a few bytes of memory and no table of
64-bit offsets. A trainer can map a file into memory and read its ids as a plain array.

Documents follow each other in ascending order of their ids. Each file lies in a folder of its own that
names its place in that order and its number of token ids. The first token of every file in the whole array
thus follows from a listing of the folders.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermograph.llm.elias_fano import EliasFano, encoded

# A file is closed when its ids, with 16 bytes for each document, reach this size; one task holds one file.
FILE_BYTES = 16_000_000
# Words whose ids a task remembers, and the longest of them in bytes.
REMEMBERED = 600_000
LONGEST_REMEMBERED = 40
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Up to this many files, their first places (about 30 bytes each) are sent to every task; more are joined by a shuffle.
MOST_SENT = 1_000_000
_END = struct.Struct("<QQB")  # where the index begins, documents without an id, bytes per token id
_MARK = "TOKENS1\n"  # the writer puts it behind every row, and a file is one row


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


class WordIds(dict):
    """The token ids of words, as bytes; a word is encoded when it is first met."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encode(word.decode())
        if len(self) < REMEMBERED and len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def text_encoder(definition: str, width: int, by_word: bool) -> Callable[[str], bytes]:
    """A function from a text to its token ids in ``width`` bytes each. Tasks of a Python worker share it and its words."""
    tokens, kind = tokenizer(definition), {2: "H", 4: "I"}[width]

    def encode(text: str) -> bytes:
        ids = tokens.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{kind}", *ids)

    if not by_word:
        return encode
    words = WordIds(encode)
    return lambda text: b"".join(map(words.__getitem__, text.encode().split()))


def token_file(ids: list[bytes], documents: list[int | None], width: int) -> bytes:
    """The content of a file, except for its mark. ``documents`` ascend, with nulls first."""
    known = np.array([d for d in documents if d is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(i) // width for i in ids])
    body = b"".join(ids)
    index = encoded(ends) + struct.pack("<q", least) + encoded(known.view(np.uint64) - np.uint64(least % 2**64))
    return body + index + _END.pack(len(body), len(documents) - len(known), width)


def write_tokens(
    df: DataFrame, folder: str, definition: str, end: int, by_word: bool = False, id: str = "doc_id", column: str = "text"
) -> None:
    """Write the token ids of every row's whole text, each followed by the id ``end``, to files in ``folder``.

    ``definition`` is the tokenizer's JSON text. ``by_word`` encodes each different word once; it is right
    for tokenizers that drop white space and cut texts there. Null and empty texts have the end id alone. Rows
    without an id come first, and rows that share an id follow each other. ``folder`` must not exist yet.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    width = 2 if tokenizer(definition).get_vocab_size() < 2**16 and end < 2**16 else 4

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = text_encoder(shared.value, width, by_word), end.to_bytes(width, "little")
        ids, documents, size, number, part = [], [], 0, 0, 0

        def file() -> pa.RecordBatch:
            tokens = sum(map(len, ids)) // width
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "tokens": [tokens], "content": pa.array([token_file(ids, documents, width)], pa.binary())}
            )

        for batch in batches:
            columns = batch.to_pydict()
            for part, document, text in zip(columns["part"], columns["id"], columns["text"]):
                ids.append(encode(text or "") + last)
                documents.append(document)
                size += len(ids[-1]) + 16
                if size >= FILE_BYTES:
                    yield file()
                    ids, documents, size, number = [], [], 0, number + 1
        if documents:
            yield file()

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = df.select(F.col(id).cast("bigint").alias("id"), F.col(column).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    files = rows.select(F.spark_partition_id().alias("part"), "id", "text").mapInArrow(packed, "part int, number int, tokens bigint, content binary")
    texts = files.select("part", "number", "tokens", F.col("content").cast("string").alias("value"))  # the cast keeps all bytes
    texts.write.partitionBy("part", "number", "tokens").option("lineSep", _MARK).text(folder)


class TokenFile:
    """One file's content: :meth:`tokens` returns the ids of its i-th document."""

    def __init__(self, content: bytes | memoryview):
        if bytes(content[-len(_MARK) :]) != _MARK.encode():
            raise ValueError("not a whole token file")
        at, self.unnamed, width = _END.unpack_from(content, len(content) - len(_MARK) - _END.size)
        self.ids = np.frombuffer(content, f"<u{width}", at // width)
        self.ends = EliasFano(memoryview(content)[at:])
        at += self.ends.size
        (self.least,) = struct.unpack_from("<q", content, at)
        self.names = EliasFano(memoryview(content)[at + 8 :])

    def tokens(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def documents(self) -> pa.Array:
        """The documents' own ids, null for those without."""
        return pa.concat_arrays([pa.nulls(self.unnamed, pa.int64()), pa.array(self.names.all() + np.int64(self.least))])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files of ``folder``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of token ids before the document in the whole array. ``ids`` holds its own as
    little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in zip(batch["first"].to_pylist(), batch["content"]):
                file = TokenFile(memoryview(content.as_buffer()))
                names, ends = file.documents(), file.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                i = 0
                while i < len(ends):  # slices of at least one document, so that no batch grows with the file
                    j = max(i + 1, int(np.searchsorted(ends, starts[i] + 1_000_000)))
                    data = file.ids[starts[i] : ends[j - 1]].astype("<u4")
                    bounds = (np.append(starts[i:j], ends[j - 1]) - starts[i]) * 4
                    ids = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays([names[i:j], pa.array(starts[i:j] + first), pa.array(ends[i:j] - starts[i:j]), ids], ["doc_id", "start", "n_tokens", "ids"])
                    i = j

    files = spark.read.format("binaryFile").load(folder)
    if "part" not in files.columns:  # no rows were written
        return spark.createDataFrame([], DOCUMENTS)
    # Folder names tell how many ids each file has: first added up within the parts, then over them.
    sizes = files.select("part", "number", F.col("tokens").cast("bigint"))
    within, over = Window.partitionBy("part").orderBy("number"), Window.orderBy("part")
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("all")).select("part", (F.sum("all").over(over) - F.col("all")).alias("before"))
    firsts = sizes.select("part", "number", (F.sum("tokens").over(within) - F.col("tokens")).alias("inner")).join(parts, "part")
    firsts = F.broadcast(firsts) if sizes.count() <= MOST_SENT else firsts
    placed = files.select("part", "number", "content").join(firsts, ["part", "number"])
    return placed.select((F.col("before") + F.col("inner")).alias("first"), "content").mapInArrow(documents, DOCUMENTS)
