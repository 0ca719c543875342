"""Web pages as WARC archives: writing, and reading with checked record boundaries.

Archives are written with Spark's text writer: a record is one string, and
the two line ends that close every record are the line separator.  A payload
that occurs again is stored once and referred to by revisit records.

A reader can't trust the text that starts a record, since a page may contain
it.  Every such place is a candidate with a successor, the offset where the
record it describes would end.  Pointer jumping from the start of the file
doubles the distance followed in each step and keeps only those candidates
that the chain of true records reaches.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintscope.operators.sizing import broadcast_if_small
from sprintscope.session import materialize, work_dir

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are always stored in full.
LEAST_SHARED = 100
#: Aimed size of an archive, which one task reads whole.
ARCHIVE_BYTES = 16 << 20
#: Up to this many repeated payloads (about 50 MB of digests) are sent to every task; more are joined by shuffling.
BROADCAST_PAYLOADS = 400_000
_START = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)\r?$", re.M)


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page below ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a response and the others are revisits of it.  A null page
    has an empty payload, and a null id an empty place in the record's id;
    control characters and spaces in addresses are percent-encoded.  Other
    columns are ignored.
    """
    rows = pages.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(id_col).alias("key"), F.coalesce(url_col, F.lit("")).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("bytes", F.octet_length("html"))
    digests = rows.select("key", "digest", "bytes")
    mean = digests.agg(F.avg("bytes")).first()[0] or 0
    # Only repeated payloads are listed: where the list is short, pages stay where they were read.
    shared = materialize(digests.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("times")).where("times > 1").select("digest", "first"))
    rows = rows.join(broadcast_if_small(shared, BROADCAST_PAYLOADS), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("key"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), "bytes", F.lit(LINE * 2))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    address = F.regexp_replace(F.regexp_replace("url", "[\\x00-\\x1F\\x7F]", "%0A"), " ", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: <urn:page:"), "id", F.lit(f">{LINE}WARC-Date: {date}{LINE}WARC-Target-URI: "), address,
        F.lit(f"{LINE}WARC-Payload-Digest: sha256:"), "digest",
        F.when(revisit, F.concat(F.lit(f"{LINE}WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "), F.octet_length(body), F.lit(LINE * 2), body)
    rows.select(record.alias("value")).write.option("lineSep", LINE * 2).option("maxRecordsPerFile", int(ARCHIVE_BYTES // (mean + 600)) + 1).text(path)


def record_offsets(data: bytes) -> list[tuple[int, int, int]]:
    """Start, end of the header, and end of the content of each true record, in order."""
    starts, heads, ends = [], [], []
    for found in _START.finditer(data):
        head = data.find(b"\r\n\r\n", found.start())
        length = re.search(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", data[found.start() : head + 2], re.I) if head >= 0 else None
        starts.append(found.start())
        heads.append(head + 4)
        ends.append(head + 4 + int(length[1]) if length else -1)
    if not starts or starts[0] != 0:
        return []
    offsets, successor = np.array(starts), np.array(ends) + 4
    at = np.minimum(np.searchsorted(offsets, successor), len(offsets) - 1)
    jump = np.where(offsets[at] == successor, at, np.arange(len(offsets)))
    reached = np.arange(len(offsets)) == 0
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all() and (jump[jump] == jump).all():
            break
        reached, jump = more, jump[jump]
    return [(starts[k], heads[k], ends[k]) for k in np.flatnonzero(reached) if heads[k] <= ends[k] <= len(data)]


def _records(frames):
    for frame in frames:
        for data in frame["content"]:
            rows = []
            for start, head, end in record_offsets(data):
                fields = {k.strip().lower(): v.strip().decode("utf-8", "replace") for k, v in _FIELD.findall(data[start:head])}
                http, _, payload = data[head:end].partition(b"\r\n\r\n")
                revisit = fields.get(b"warc-type") == "revisit"
                full = {k.strip().lower(): v for k, v in _FIELD.findall(http)}
                rows.append({
                    "record_id": fields.get(b"warc-record-id"), "record_type": fields.get(b"warc-type"), "url": fields.get(b"warc-target-uri"),
                    "payload_bytes": int(full.get(b"content-length", b"0")) if revisit else len(payload),
                    "payload_digest": fields.get(b"warc-payload-digest", "").rpartition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
                    "refers_to": fields.get(b"warc-refers-to"), "payload": None if revisit else payload})
            yield pd.DataFrame(rows, columns=["record_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload"])


def read_archives(spark, path: str) -> DataFrame:
    """The records of all archives below ``path``; payload is null for revisits.

    A revisit's size and digest are those of the payload it refers to.
    Records cut off by the end of a damaged file are left out, as is what
    follows a break in the chain.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        _records, "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string, payload binary")


def archived_pages(spark, folder: str) -> DataFrame:
    """Write all pages as archives, read them back and list each page's record."""
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = lambda name: F.nullif(F.regexp_extract(name, "<urn:page:(.*)>", 1), F.lit("")).cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
