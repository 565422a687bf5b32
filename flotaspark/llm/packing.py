"""Packing of training examples into fixed-length sequences.

Each sequence has three limits at once: tokens, segments (pieces of examples)
and loss-bearing tokens. This is vector bin packing; the next example for an
open sequence is the one whose demands have the largest dot product with what
the sequence has left. Examples may be cut, so a sequence without a fitting
example takes the head of one, and sequences end full unless they run out of
segments or loss.

Every task packs its own rows through a pool of bounded size, without any
shuffle. The tail that a task is left with is laid out as sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
MAX_SEGMENTS = 128
# Examples that wait in a task to be placed.
POOL_SIZE = 2048
# Sequence ids of task p start at p * 2**40.
_TASK_SHIFT = 40

PIECE_SCHEMA = ("start long, length long, ids binary, loss_tokens long, example_tokens long, "
                "sequence_id long, offset long")


class Pool:
    """Waiting pieces of examples, and the sequences built from them."""

    def __init__(self, tokens: int, segments: int, loss: int):
        self.limits = np.array([tokens, segments, loss], dtype=np.float64)
        # Demands per waiting piece: tokens, one segment, loss tokens.
        self.demand = np.zeros((0, 3))
        self.pieces: list[tuple] = []
        self.fresh: list[tuple] = []

    def add(self, example: tuple, start: int, length: int) -> None:
        self.fresh.append((example, start, length))

    def __len__(self) -> int:
        return len(self.pieces) + len(self.fresh)

    @staticmethod
    def loss_of(example: tuple, start: int, length: int) -> int:
        """Loss-bearing tokens in part of an example: those after its prompt."""
        return max(0, start + length - max(start, example[2]))

    def _settle(self) -> None:
        if self.fresh:
            rows = [(n, 1, self.loss_of(e, s, n)) for e, s, n in self.fresh]
            self.demand = np.vstack([self.demand, np.array(rows, dtype=np.float64)])
            self.pieces += self.fresh
            self.fresh = []

    def _take(self, i: int, most: int) -> tuple:
        """Piece i, cut to its first ``most`` tokens; the rest stays in the pool."""
        example, start, length = self.pieces[i]
        if length > most:
            self.pieces[i] = (example, start + most, length - most)
            self.demand[i] = (length - most, 1, self.loss_of(example, start + most, length - most))
            return example, start, most
        last = self.pieces.pop()
        if i < len(self.pieces):
            self.pieces[i] = last
            self.demand[i] = self.demand[len(self.pieces)]
        self.demand = self.demand[:len(self.pieces)]
        return example, start, length

    def sequence(self) -> list[tuple]:
        """Fill one sequence from the pool: a list of (example, start, length)."""
        self._settle()
        left, out = self.limits.copy(), []
        while self.pieces and left.min() > 0:
            fits = (self.demand <= left).all(axis=1)
            if left[1] == 1:  # the last segment has to fill what is left
                fits &= self.demand[:, 0] == left[0]
            if fits.any():
                score = np.where(fits, self.demand @ (left / self.limits**2), -1.0)
                piece = self._take(int(score.argmax()), int(left[0]))
            else:
                i = int(self.demand[:, 0].argmax())
                example, start, length = self.pieces[i]
                no_loss = max(0, example[2] - start)
                piece = self._take(i, int(min(length, left[0], no_loss + left[2])))
            out.append(piece)
            left -= (piece[2], 1, self.loss_of(*piece))
        return out


def _tail(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Lay pieces out again as sequences whose lengths are powers of two."""
    total = sum(p[2] for p in pieces)
    waiting = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        out = []
        while room:
            example, start, length = waiting.pop()
            used = min(length, room)
            out.append((example, start, used))
            room -= used
            if used < length:
                waiting.append((example, start + used, length - used))
        yield out


def pack_examples(df: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int,
                  prompt_col: str | None = None, tokens: int = SEQUENCE_TOKENS,
                  segments: int = MAX_SEGMENTS, loss_tokens: int | None = None) -> DataFrame:
    """Pack every example (a row) into sequences of at most ``tokens`` tokens.

    An example is its prompt, which bears no loss, then its text, then
    ``end_id``; null or empty texts have the end id only. Returns one row per
    piece: the row's id, ``start`` and ``length`` in the example's ids, ``ids``
    (little-endian unsigned 32-bit), ``loss_tokens``, ``example_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every id of every row,
    repeated rows and null ids included, lies in exactly one piece.
    """
    limit = tokens if loss_tokens is None else loss_tokens
    if min(tokens, segments, limit) < 1:
        raise ValueError("the limits on tokens, segments and loss tokens must be positive")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        number = TaskContext.get().partitionId() << _TASK_SHIFT
        pool = Pool(tokens, segments, limit)
        rows: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for piece in pieces:
                (key, ids, _), start, length = piece
                rows.append((key, start, length, ids[4 * start:4 * (start + length)],
                             Pool.loss_of(*piece), len(ids) // 4, number, offset))
                offset += length
            number += 1

        def frame() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["key", "start", "length", "ids", "loss_tokens",
                                              "example_tokens", "sequence_id", "offset"])
            out["key"] = out["key"].astype("object")
            rows.clear()
            return out

        for batch in batches:
            prompts = encode(batch["prompt"])
            for key, prompt, text in zip(batch["key"].tolist(), prompts, encode(batch["text"])):
                ids = prompt + text + end
                example = (None if pd.isna(key) else key, ids, len(prompt) // 4)
                start, total = 0, len(ids) // 4
                while total - start >= tokens and limit >= tokens:
                    place([(example, start, tokens)])
                    start += tokens
                if start < total:
                    pool.add(example, start, total - start)
                if len(pool) >= 2 * POOL_SIZE:
                    while len(pool) > POOL_SIZE:
                        place(pool.sequence())
                if len(rows) >= 4 * POOL_SIZE:
                    yield frame()
        while len(pool):
            pieces = pool.sequence()
            if len(pool) or sum(p[2] for p in pieces) == tokens:
                place(pieces)
            else:
                for part in _tail(pieces):
                    place(part)
        yield frame()

    key_type = df.schema[id_col].dataType.simpleString()
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    return (df.select(F.col(id_col).alias("key"), prompt.alias("prompt"),
                      F.col(text_col).alias("text"))
            .mapInPandas(pack, f"key {key_type}, {PIECE_SCHEMA}")
            .withColumnRenamed("key", id_col))


def packed_pieces(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed 2048-token sequences.

    ``ids_crc32`` is the checksum of the piece's ids and ``doc_tokens`` the
    document's number of ids, the end id 1 included.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet")
    pieces = pack_examples(docs, "doc_id", "text",
                           tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
