"""Web archives: writing pages as WARC records and reading archives with damage.

Records are gzip members of their own, as is usual for ``.warc.gz`` files. A
page whose payload another page also has is stored as a revisit of that page.

The reader checks every record: gzip checksum, version line, length, the end of
the record and payload digest. Where a check fails it looks for the next valid
gzip member or version line, goes on there, and reports the bytes in between as
a gap, so that one bad sector costs only the records that lie in it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.store import stored
from flotaspark.session import work_root
from flotaspark.sources.sinks import new_run_dir

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[0-9]\r\n")
_GZIP = b"\x1f\x8b\x08"
# An empty gzip member: what Spark's text writer puts after each run of records.
_SEPARATOR = zlib.compressobj(wbits=31).flush().decode("latin-1")
# Records are written in runs of about this size, and a file holds so many runs.
RUN_BYTES = 2_000_000
RUNS_PER_FILE = 16

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("file string, start long, end long, gap string, record_type string, "
                 "record_id string, target_uri string, refers_to string, payload_bytes long, "
                 "payload_digest string, payload binary")


def record_bytes(record_id: str, kind: str, uri: str | None, date: str, payload: bytes,
                 digest: str, refers_to: str | None) -> bytes:
    """One uncompressed record: a response with its payload, or a revisit without."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if kind == "revisit" else http + payload
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", uri and re.sub(r"[\s\x00-\x1f]", "", uri)),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Profile", IDENTICAL if refers_to else None),
              ("WARC-Refers-To", refers_to and f"<{refers_to}>"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(block))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v not in (None, ""))
    return VERSION + head.encode() + b"\r\n" + block + END


def write_archive(df: DataFrame, id_col: str, url_col: str, html_col: str, path: str,
                  date: str = "1970-01-01T00:00:00Z", min_payload: int = 0) -> str:
    """Write a record per row of ``df`` to gzip-compressed archives in folder ``path``.

    The payload is the page in UTF-8, empty for null. Of the rows whose equal
    payloads have at least ``min_payload`` bytes, those with the largest id are
    responses and the others revisit it; rows without an id are responses.
    """
    page = df.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"),
                     F.col(url_col).alias("url"),
                     F.coalesce(html_col, F.lit("")).alias("html")) \
        .withColumn("sha1", F.sha1("html"))
    first = (page.where(F.octet_length("html") >= min_payload)
             .groupBy("sha1").agg(F.max("key").cast("string").alias("first")))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run: list[bytes] = []
        size = 0
        for batch in batches:
            for key, url, html, sha1, of in batch.itertuples(index=False):
                payload = html.encode()
                other = of if key is not None and of is not None and of != key else None
                record = record_bytes(
                    f"urn:page:{'' if key is None else key}", "revisit" if other else "response",
                    url, date, payload, base64.b32encode(bytes.fromhex(sha1)).decode(),
                    other and f"urn:page:{other}")
                pack = zlib.compressobj(level=6, wbits=31)
                run.append(pack.compress(record) + pack.flush())
                size += len(run[-1])
                if size >= RUN_BYTES:
                    yield pd.DataFrame({"run": [b"".join(run)]})
                    run, size = [], 0
        if run:
            yield pd.DataFrame({"run": [b"".join(run)]})

    (page.join(first, "sha1", "left").select("id", "url", "html", "sha1", "first")
     .mapInPandas(build, "run binary")
     # The writer puts the bytes of a string out as they are.
     .select(F.col("run").cast("string"))
     .write.option("maxRecordsPerFile", RUNS_PER_FILE)
     .option("encoding", "ISO-8859-1").option("lineSep", _SEPARATOR).text(path))
    return path


def parse_record(data: bytes, at: int) -> tuple[dict | None, int, str]:
    """The record at ``at``: its fields, where it ends, and what is wrong with it if it has none."""
    version = _VERSION_LINE.match(data, at)
    if not version:
        return None, at, "no version line"
    head_end = data.find(END, version.end() - 2)
    if head_end < 0:
        return None, at, "header without end"
    head = {}
    for line in data[version.end():head_end].split(b"\r\n"):
        name, _, value = line.partition(b":")
        head[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = head.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None, at, "no length"
    start = head_end + len(END)
    end = start + int(length)
    if data[end:end + len(END)] != END:
        return None, at, "length does not fit"
    kind, payload, full = head.get("warc-type"), data[start:end], None
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
        said = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]+)", http)
        full = int(said[1]) if said else None
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and "warc-payload-digest" in head and digest.upper() != found \
                and head["warc-payload-digest"].startswith("sha1:"):
            return None, at, "payload digest does not fit"
        digest, full = found, len(payload)
    refers = head.get("warc-refers-to")
    return {"record_type": kind, "record_id": head.get("warc-record-id", "").strip("<>"),
            "target_uri": head.get("warc-target-uri"), "refers_to": refers and refers.strip("<>"),
            "payload_bytes": full, "payload_digest": digest, "payload": payload
            }, end + len(END), ""


def _member(data: bytes, at: int) -> tuple[bytes | None, int]:
    """The decompressed gzip member at ``at`` and where it ends; None if it is damaged."""
    unpack = zlib.decompressobj(wbits=31)
    try:
        out = unpack.decompress(memoryview(data)[at:])
    except zlib.error:
        return None, at
    return (out, len(data) - len(unpack.unused_data)) if unpack.eof else (None, at)


def _next_start(data: bytes, at: int) -> int:
    """Where the next valid gzip member or version line is, or the end of the data."""
    version = _VERSION_LINE.search(data, at)
    limit = version.start() if version else len(data)
    found = data.find(_GZIP, at, limit)
    while found >= 0:
        if _member(data, found)[0] is not None:
            return found
        found = data.find(_GZIP, found + 1, limit)
    return limit


def salvage(data: bytes) -> Iterator[dict]:
    """Records and gaps of an archive in order, each with ``start`` and ``end``.

    The archive may be plain, a gzip member per record, or mixed. ``gap`` says
    what was wrong; records have none. Records in one member share its place.
    """
    at = 0
    while at < len(data):
        if data.startswith(_GZIP, at):
            out, end = _member(data, at)
            why = "damaged gzip member"
            if out is not None:
                inner = 0
                while inner < len(out):
                    record, stop, why = parse_record(out, inner)
                    if record is None:
                        stop = (m.start() if (m := _VERSION_LINE.search(out, inner + 1))
                                else len(out))
                    yield {"start": at, "end": end, **(record or {"gap": why})}
                    inner = stop
                at = end
                continue
        else:
            record, end, why = parse_record(data, at)
            if record is not None:
                yield {"start": at, "end": end, **record}
                at = end
                continue
        end = _next_start(data, at + 1)
        yield {"start": at, "end": end, "gap": why}
        at = end


def read_archive(spark: SparkSession, path: str, payloads: bool = True,
                 files: str = "*") -> DataFrame:
    """Records and gaps of the archives in ``path``, one row each (see ``salvage``).

    Gaps have ``gap`` set and no other field than file, start and end. Without
    ``payloads`` that column is null, which saves moving the pages.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows: list[dict] = []
                size = 0
                for row in salvage(content):
                    size += len(row.get("payload") or b"")
                    if not payloads:
                        row.pop("payload", None)
                    rows.append({"file": file, **row})
                    if size >= 16 * RUN_BYTES:
                        yield pd.DataFrame(rows, columns=names).astype(object).where(
                            lambda d: d.notna(), None)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype(object).where(
                    lambda d: d.notna(), None)

    return (spark.read.format("binaryFile").option("pathGlobFilter", files).load(path)
            .select("path", "content").mapInPandas(read, RECORD_SCHEMA))


def without_gaps(found: DataFrame, log: str, records: int) -> DataFrame:
    """The records in ``found``, with its gaps written to the folder ``log`` as JSON lines.

    Fails if there are not as many records as there should be.
    """
    found = stored(found, "archive_records")
    found.where("gap IS NOT NULL").select("file", "start", "end", "gap").write.json(log)
    kept = found.where("gap IS NULL")
    left = kept.count()
    if left != records:
        raise RuntimeError(f"{left} of {records} records can be read; the gaps are listed in {log}")
    return kept


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record.

    ``payload_digest`` is the SHA-1 of the page in base32, and ``refers_to`` the
    page that holds the payload of a revisit. Fails if a page can't be read back.
    """
    pages = spark.read.parquet(f"{base}/pages.parquet")
    run = new_run_dir(work_root(spark), "archive")
    path = write_archive(pages, "page_id", "url", "html", f"{run}/files")

    def page(column: str):
        return F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    records = read_archive(spark, path, payloads=False, files="part-*")
    return (without_gaps(records, f"{run}/gaps", pages.count())
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                    "record_type", page("refers_to").alias("refers_to")))
