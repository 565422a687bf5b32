"""Fast exact token ids of whole texts from a tokenizer file.

Byte-pair tokenizers split a text into words and marks first and never merge
across these. A text can therefore be cut in front of each run of spaces and
newlines, and between a word's letters and the marks that end it, and the ids of
a piece are the same wherever it stands. The encoder keeps the ids of pieces it
has seen, so that the tokenizer itself only runs on new ones, many to a call with
newlines between them. Texts with other white space are encoded in one go.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# White space for which a cut in front of it is not known to be safe.
_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"] + [
    "\u180e", "\u200b", "\ufeff"]
_PIECE = re.compile(
    # Letters with nothing but marks between them and the next space, or anything else.
    " ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-/:-@\\[-`{-~]*(?:[ \n]|\\Z))|[ \n]*[^ \n]+|[ \n]+")

# A piece that keeps its ids behind a newline.
_PLAIN = re.compile(" ?[^ \n]+")
RUN_PIECES = 500

# Pieces are kept in two halves: once the newer one is full it replaces the older,
# from which pieces in use have moved on. Long pieces are not kept.
HALF_PIECES = 400_000
MAX_PIECE_CHARS = 64
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 2_000_000


class Encoder:
    """Encodes texts to ids, as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        newline = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._newline = newline[0] if len(newline) == 1 else None
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = (array("I", x.ids) for x in found)
        return [x.tobytes() if sys.byteorder == "little" else x.byteswap() or x.tobytes()
                for x in ids]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece; plain ones share calls, cut apart at the newlines' ids."""
        if self._newline is None:
            return dict(zip(pieces, self._encode(pieces)))
        plain: list[str] = []
        rest: list[str] = []
        for piece in pieces:
            (plain if _PLAIN.fullmatch(piece) else rest).append(piece)
        runs = [plain[i:i + RUN_PIECES] for i in range(0, len(plain), RUN_PIECES)]
        found = {}
        for run, ids in zip(runs, self._encode(["\n".join(run) for run in runs])):
            cuts = 4 * np.flatnonzero(np.frombuffer(ids, dtype="<u4") == self._newline)
            if len(cuts) == len(run) - 1:
                starts, ends = [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(ids)]
                found.update((p, ids[a:b]) for p, a, b in zip(run, starts, ends))
            else:
                rest += run
        found.update(zip(rest, self._encode(rest)))
        return found

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        pieces = [[t] if any(c in t for c in _OTHER_SPACE) else _PIECE.findall(t) for t in texts]
        if len(self._ids) > HALF_PIECES:
            self._older, self._ids = self._ids, {}
        ids, older = self._ids, self._older
        missing = set().union(*pieces).difference(ids)
        new = list(missing.difference(older))
        ids.update((piece, older[piece]) for piece in missing.difference(new))
        ids.update(self._encode_pieces(new))
        for own in pieces:
            yield b"".join(map(ids.__getitem__, own))
        for piece in new:
            if len(piece) > MAX_PIECE_CHARS:
                del ids[piece]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text in order; a null text has none."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and Python worker."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name``; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
