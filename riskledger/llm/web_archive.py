"""Writing web pages to WARC archives and reading archives, in chunks.

A payload of any size travels as rows of at most ``CHUNK`` bytes, numbered
within their record, so neither a task nor an Arrow batch ever holds a whole
record.  Digests are computed along the way: each row that the reader returns
carries the payload's size and digest up to and including that row, and the
last row of a record those of the whole payload.

Every task writes its own archives, gzip-compressed record by record, under
names that no other attempt uses.  Spark commits the list of archives, so
what a lost or repeated task left behind is in no list and is never read.
The folder must be one that all executors reach through ``pyarrow.fs``.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.tables import read, stored
from riskledger.runtime import new_run_dir

CHUNK = 256 * 1024
#: A task begins a new archive once one holds this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
#: Payloads shorter than this are never replaced by a reference to an equal one.
LEAST_SHARED_BYTES = 1000
#: Rows of this many payload bytes go back to Spark at a time.
RETURNED_BYTES = 8 << 20

_PREFIX = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SIGNS = "%/:?#[]@!$&'()*+,;=~"

CHUNK_ROWS = (
    "record_id string, record_type string, uri string, refers_to string, chunk long, "
    "data binary, payload_bytes long, payload_digest string, last boolean"
)


def record_chunks(pages: DataFrame, least_shared: int = LEAST_SHARED_BYTES, chunk: int = CHUNK) -> DataFrame:
    """Rows (page_id, url, payload_bytes, payload_digest, refers_to, chunk, last, data) of all pages.

    Of pages with equal html of at least ``least_shared`` bytes, the one with
    the largest page_id carries the payload.  The others refer to it and have
    one row without data.  A NULL html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    described = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest")
    )
    large = described.where(F.col("payload_bytes") >= least_shared).groupBy("payload_digest")
    shared = stored(large.agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    linked = described.join(shared, "payload_digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    chunks = F.when(refers.isNull(), F.ceil(F.col("payload_bytes") / chunk)).otherwise(0)
    rows = linked.withColumn("refers_to", refers).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(chunks, F.lit(1)) - 1)))
    data = F.when(F.col("refers_to").isNull(), F.substr("payload", (F.col("chunk") * chunk + 1).cast("int"), F.lit(chunk)))
    last = F.col("refers_to").isNotNull() | ((F.col("chunk") + 1) * chunk >= F.col("payload_bytes"))
    return rows.select("page_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk", last.alias("last"), data.alias("data"))


def _record(kind: str, record_id: str, date: str, length: int, fields: dict[str, str | None]) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, **fields, "Content-Length": str(length)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None) + "\r\n").encode()


def _page_head(row: dict, date: str) -> bytes:
    """Everything that stands before a page's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    refers = row["refers_to"] is not None
    fields = {
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe=_URI_SIGNS, errors="replace"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "WARC-Refers-To": f"<{_PREFIX}{row['refers_to']}>" if refers else None,
        "WARC-Profile": _SAME_PAYLOAD if refers else None,
        "Content-Type": "application/http; msgtype=response",
    }
    page = "" if row["page_id"] is None else row["page_id"]
    length = len(http) + (0 if refers else row["payload_bytes"])
    return _record("revisit" if refers else "response", f"{_PREFIX}{page}", date, length, fields) + http


def write_archives(pages: DataFrame, folder: str, captured: dt.datetime) -> DataFrame:
    """Writes one record per page; returns the archives as (archive, records).

    ``captured`` is the UTC time that the records state.  Pages may repeat a
    page_id or have none; each row is a record of its own.
    """
    date = captured.strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        filesystem, path = arrow_fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path, recursive=True)
        archive, out, records, member = None, None, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    archive, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = filesystem.open_output_stream(f"{path}/{archive}", compression=None)
                    about = b"format: WARC File Format 1.1\r\n"
                    info = _record("warcinfo", f"urn:uuid:{uuid.uuid4()}", date, len(about), {"Content-Type": "application/warc-fields"})
                    out.write(gzip.compress(info + about + b"\r\n\r\n", mtime=0))
                if row["chunk"] == 0:
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(member.compress(_page_head(row, date)))
                out.write(member.compress(row["data"] or b""))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    records += 1
                    if out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{archive}"], "records": [records]})
                        out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{archive}"], "records": [records]})

    return stored(record_chunks(pages).mapInArrow(run, "archive string, records long"), "archive-list")


def _fields(stream) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_archive(stream, chunk: int = CHUNK) -> Iterator[dict]:
    """The rows of ``CHUNK_ROWS`` of every response, revisit and resource in an uncompressed stream.

    Raises EOFError where the archive ends inside a record, and ValueError
    where a payload does not have the SHA-1 digest that its record states.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = _fields(stream)
        left, http = int(fields["content-length"]), {}
        if fields.get("content-type", "").startswith("application/http") and left:
            start = stream.tell()
            stream.readline()
            http = _fields(stream)
            left -= stream.tell() - start
        kind, stated = fields["warc-type"], fields.get("warc-payload-digest", "")
        stated = base64.b32decode(stated[5:]).hex() if stated.startswith("sha1:") else None
        row = {
            "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        }
        if kind == "revisit":
            stream.read(left)
            size = http.get("content-length")
            yield row | {"chunk": 0, "data": None, "payload_bytes": int(size) if size else None, "payload_digest": stated, "last": True}
            continue
        digest, number, size = hashlib.sha1(), 0, 0
        while left or not number:
            data = stream.read(min(left, chunk))
            if left and not data:
                raise EOFError(f"the archive ends inside {row['record_id']}")
            left -= len(data)
            size += len(data)
            digest.update(data)
            if kind in ("response", "resource"):
                yield row | {"chunk": number, "data": data, "payload_bytes": size, "payload_digest": digest.copy().hexdigest(), "last": not left}
            number += 1
        if stated and stated != digest.hexdigest():
            raise ValueError(f"the payload of {row['record_id']} is damaged")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the files in column ``archive``, as rows of ``CHUNK_ROWS``.

    Each archive is read by one task.  Without ``payloads``, only each
    record's last row is returned, without data.
    """
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int64()),
        ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()),
    ])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                filesystem, path = arrow_fs.FileSystem.from_uri(archive)
                with filesystem.open_input_stream(path, compression=None) as file, gzip.open(file) as stream:
                    for row in parse_archive(stream):
                        if not payloads:
                            if not row["last"]:
                                continue
                            row["data"] = None
                        held.append(row)
                        size += len(row["data"] or b"") + 512
                        if size >= RETURNED_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    tasks = max(1, archives.count())
    return archives.select("archive").repartitionByRange(tasks, "archive").mapInArrow(run, CHUNK_ROWS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives and returns what the archives hold of each: size, digest, and which page has the payload."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    archives = write_archives(pages, new_run_dir(spark, "web-archives"), dt.datetime(2025, 2, 1, 2, 0))
    records = read_archives(archives, payloads=False)

    def page(name: str):
        return F.substring(name, len(_PREFIX) + 1, 20).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
