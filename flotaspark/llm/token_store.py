"""Token ids on disk as directly addressable codes.

An id is split into chunks of eight bits, the lowest first. Level 0 holds the
first chunk of every id, and a bitmap tells which ids go on; level 1 holds the
second chunk of those only, and so on. To find an id's place in the next level,
count the set bits before it: a rank directory has that count for every 512th
bit. Any token is thus read by a few look-ups, without decoding a block.

A file is a run of segments, each of whole documents in ascending id order::

    "DAC1" | int64 body length | int64 documents | int64 tokens | int64 levels
    int64 document ids | int64 token offsets (documents + 1)
    per level: int64 entries | chunks | bitmap | rank directory

followed by a newline that Spark's text writer adds after each segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flotaspark.llm.tokens import encoder, tokenizer_file
from flotaspark.session import work_root
from flotaspark.sources.sinks import new_run_dir

MAGIC = b"DAC1"
RANK_BITS = 512
# A segment is closed once it has this many tokens; a file holds so many segments.
SEGMENT_TOKENS = 1_000_000
SEGMENTS_PER_FILE = 32


def _longs(*values: int) -> bytes:
    return np.array(values, dtype="<i8").tobytes()


def encode_segment(keys: list[int], documents: list[bytes]) -> bytes:
    """One segment of documents, given their ids as little-endian uint32 bytes."""
    left = np.frombuffer(b"".join(documents), dtype="<u4")
    offsets = np.cumsum([0, *(len(d) // 4 for d in documents)], dtype="<i8")
    levels = []
    while True:
        goes_on = left > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        per_word = np.add.reduceat(goes_on, np.arange(0, len(left), RANK_BITS), dtype="<i8") \
            if len(left) else np.zeros(0, dtype="<i8")
        ranks = np.concatenate([[0], np.cumsum(per_word)]).astype("<i8")
        levels.append(_longs(len(left)) + (left & 0xFF).astype(np.uint8).tobytes()
                      + bits.tobytes() + ranks.tobytes())
        left = left[goes_on] >> 8
        if not len(left):
            break
    body = (_longs(len(documents), int(offsets[-1]), len(levels))
            + np.array(keys, dtype="<i8").tobytes() + offsets.tobytes() + b"".join(levels))
    return MAGIC + _longs(len(body)) + body


class Segment:
    """Random access to the tokens of one segment."""

    def __init__(self, body: memoryview):
        count, self.tokens, levels = np.frombuffer(body, "<i8", 3)
        at = 24

        def read(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(body, kind, int(n), at)
            at += out.nbytes
            return out

        self.keys = read("<i8", count)
        self.offsets = read("<i8", count + 1)
        self.levels = []
        for _ in range(int(levels)):
            n = int(read("<i8", 1)[0])
            self.levels.append((read("u1", n), read("u1", (n + 7) // 8),
                                read("<i8", (n + RANK_BITS - 1) // RANK_BITS + 1)))

    def token(self, i: int) -> int:
        """Token ``i`` of the segment."""
        value = shift = 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            first = i - i % RANK_BITS
            inside = np.unpackbits(bits[first >> 3:(i >> 3) + 1], bitorder="little")
            i = int(ranks[i // RANK_BITS]) + int(inside[:i - first].sum())
            shift += 8
        return value

    def all_tokens(self) -> np.ndarray:
        """Every token of the segment, level by level."""
        out = self.levels[0][0].astype("<u4")
        where = None
        for depth, (chunks, bits, _) in enumerate(self.levels):
            if depth:
                out[where] |= chunks.astype("<u4") << np.uint32(8 * depth)
            more = np.flatnonzero(np.unpackbits(bits, count=len(chunks), bitorder="little"))
            where = more if where is None else where[more]
        return out


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of a file."""
    view, at = memoryview(content), 0
    while at < len(view):
        if view[at:at + 4] != MAGIC:
            raise ValueError(f"no token segment at byte {at}")
        size = int(np.frombuffer(view, "<i8", 1, at + 4)[0])
        yield Segment(view[at + 12:at + 12 + size])
        at += 12 + size + 1


def write_tokens(df: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int,
                 path: str) -> str:
    """Write the ids of all texts, each followed by ``end_id``, in ascending id order.

    Null or empty texts have the end id only, rows with the same id follow each
    other, and rows without an id are an error. Files sort by name in the order
    of their ids. An empty table makes a folder without segments.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys: list[int] = []
        documents: list[bytes] = []
        size = 0
        for batch in batches:
            for key, ids in zip(batch["key"], encoder(tokenizer).encode(batch["text"])):
                keys.append(key)
                documents.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield pd.DataFrame({"segment": [encode_segment(keys, documents)]})
                    keys, documents, size = [], [], 0
        if keys:
            yield pd.DataFrame({"segment": [encode_segment(keys, documents)]})

    key = F.col(id_col).cast("long")
    rows = df.select(F.when(key.isNull(), F.raise_error("a document has no id"))
                     .otherwise(key).alias("key"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key")
     .mapInPandas(encode, "segment binary")
     # The writer puts the bytes of a string out as they are.
     .select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``file``, ``number`` (place in the file),
    ``key``, ``file_start`` (tokens before it in the file), ``n_tokens`` and ``ids``
    (little-endian uint32)."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                start = number = 0
                for part in segments(content):
                    ids, at = part.all_tokens().tobytes(), part.offsets
                    n = len(part.keys)
                    yield pd.DataFrame({
                        "file": name, "number": np.arange(number, number + n), "key": part.keys,
                        "file_start": start + at[:-1], "n_tokens": np.diff(at),
                        "ids": [ids[4 * a:4 * b] for a, b in zip(at[:-1], at[1:])]})
                    start, number = start + int(at[-1]), number + n

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select(F.element_at(F.split("path", "/"), -1).alias("path"), "content")
            .mapInPandas(decode, "file string, number long, key long, file_start long, "
                                 "n_tokens long, ids binary"))


def stored_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back and describe each document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id 2, and ``ids_crc32`` is their checksum as read back.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet")
    path = write_tokens(docs, "doc_id", "text",
                        tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2,
                        path=new_run_dir(work_root(spark), "tokens"))
    found = (read_tokens(spark, path)
             .select("file", F.col("key").alias("doc_id"), "file_start", "n_tokens",
                     F.crc32("ids").alias("ids_crc32"))
             .checkpoint())
    # One row per file: few enough to be summed up in order.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (found.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
             .select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("earlier")))
    return (found.join(files, "file")
            .select("doc_id", (F.col("earlier") + F.col("file_start")).alias("start"),
                    "n_tokens", "ids_crc32"))
