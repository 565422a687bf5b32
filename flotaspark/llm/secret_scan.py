"""Secrets in texts: known patterns and strings that look random.

Three patterns catch assignments (``token = ...``), access keys and long hex
strings. Other credentials have no fixed form but are random, so a window slides
over every long enough run of token characters. The counts of its characters
are updated by one character in and one out, and its Shannon entropy is held
against a limit for the narrowest character class that contains the window, so
that neighbouring punctuation does not hide a key. Runs on the allow-list (UUIDs,
dotted or dashed words, plain numbers, paths) are not secrets, and parts of a
run that are on it do not lower the limit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans at the same place are listed.
KINDS = ["assign", "access", "hex", "entropy"]

_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8

WINDOW = 20
# Runs at least a window long, without the full stops around them.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_=.-]{18,}[A-Za-z0-9+/_=-]")
# Character classes, the narrowest first, with the entropy in bits from which a
# window of 20 characters counts as random.
CLASSES = [
    ("hex", re.compile(r"[0-9a-f]+"), 3.0),
    ("upper-case hex", re.compile(r"[0-9A-F]+"), 3.0),
    ("alphanumeric", re.compile(r"[A-Za-z0-9]+"), 3.6),
    ("base64", re.compile(r"[A-Za-z0-9+/=_-]+"), 3.8),
    ("any", re.compile(r".+"), 4.0),
]
ALLOWED = [
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z"),  # UUID
    re.compile(r"[^0-9]*\Z"),  # no digit: words
    re.compile(r"[^A-Za-z]*\Z"),  # no letter: numbers, dates, rules
    re.compile(r"(?:[A-Za-z]+|[0-9]+)(?:[+/_=.-]+(?:[A-Za-z]+|[0-9]+))*[+/_=.-]*\Z"),  # paths, slugs
]


def _allowed(part: str) -> bool:
    part = part.strip("+/_=.-")
    return any(p.match(part) for p in ALLOWED)


def window_limits(run: str, window: int = WINDOW) -> list[float]:
    """The entropy from which each window of ``run`` counts as random."""
    limits = [math.inf] * (len(run) - window + 1)
    for _, pattern, least in reversed(CLASSES):
        for m in pattern.finditer(run):
            n = len(m[0]) - window + 1
            if n > 0 and not _allowed(m[0]):
                limits[m.start():m.start() + n] = [least] * n
    return limits


def random_spans(run: str, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Maximal parts of ``run`` covered by windows whose entropy reaches their limit."""
    if len(run) < window or _allowed(run):
        return
    limits = window_limits(run, window)
    term = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts = Counter(run[:window])
    total = sum(term[c] for c in counts.values())
    start = end = None
    for i in range(len(run) - window + 1):
        if i:
            out, new = run[i - 1], run[i + window - 1]
            total += term[counts[out] - 1] - term[counts[out]]
            counts[out] -= 1
            total += term[counts[new] + 1] - term[counts[new]]
            counts[new] += 1
        if math.log2(window) - total / window >= limits[i]:
            if end is None or i > end:
                if end is not None:
                    yield start, end
                start = i
            end = i + window
    if end is not None:
        yield start, end


def _covered(start: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    """Whether ``spans``, in order, hold every place from ``start`` to ``end``."""
    for a, _, b in spans:
        if a > start or start >= end:
            break
        start = max(start, b)
    return start >= end


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) in code points, in order; none for null or empty text."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text)
             if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(found)
    for m in _CANDIDATE.finditer(text):
        for start, end in random_spans(m[0]):
            start, end = m.start() + start, m.start() + end
            if not _covered(start, end, known):
                found.append((start, 3, end))
    return sorted(found)


def find_secrets(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``df``: the id and ``secrets``, an array of (kind, start, end).

    Starts and ends count code points, the end is exclusive. Null and empty
    texts, repeated rows and null ids give a row each, with an empty array where
    there is nothing to find. Overlapping spans of different kinds all stay.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "key": batch["key"],
                "secrets": [[{"kind": KINDS[k], "start": a, "end": b}
                             for a, k, b in secret_spans(t)] for t in batch["text"]]})

    key_type = df.schema[id_col].dataType.simpleString()
    return (df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
            .mapInPandas(scan, f"key {key_type}, "
                               "secrets array<struct<kind: string, start: long, end: long>>")
            .withColumnRenamed("key", id_col))


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """``text`` with every secret replaced by ``mark``; overlapping secrets share one."""
    out, at = [], 0
    for start, _, end in secret_spans(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return text if not out else "".join(out) + text[at:]


def redact_secrets(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with the secrets in ``text_col`` replaced; all rows and columns stay."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return df.withColumn(text_col, clean(text_col))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts per pattern, all spans as text, and a
    checksum of the patterns' spans to compare scans by."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = find_secrets(docs, "doc_id", "text")

    def of(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    patterns = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
        of("hex").alias("n_hex"), F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), of("entropy").alias("n_entropy"))
