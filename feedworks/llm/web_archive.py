"""Write pages to WARC archives and read them back.

Records are sorted by id over range partitions. Each range goes into files of bounded
compressed size, one gzip member per record. A file is written under a temporary name and moved
to its own when it is complete; the manifest then lists what belongs to the archive.
The same input gives the same files, so a repeated task replaces its own work.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.sharding import range_number, sampled_splitters
from feedworks.llm.storage import stored
from feedworks.session import work_dir

#: A file is closed when its compressed size reaches this.
FILE_BYTES = 16 << 20
#: Payload bytes per range; a range is written by one task.
RANGE_BYTES = 128 << 20
RECORD_DATE = "1970-01-01T00:00:00Z"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST = "file string, records long, bytes long, sha256 string"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    named = {"WARC-Type": kind, **headers, "WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def page_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = RECORD_DATE) -> bytes:
    """One response, or a revisit of the record ``refers_to``, which leaves out the payload but states its length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Record-ID": f"<{RECORD_ID}{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _record("response", headers, http + payload)
    return _record("revisit", headers | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}, http)


class _Roll:
    """The files of one range, one after the other."""

    def __init__(self, store: fs.FileSystem, folder: str, part: int, limit: int):
        self.store, self.folder, self.part, self.limit = store, folder, part, limit
        self.number, self.out, self.done = 0, None, []

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.part:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/_temporary-{uuid.uuid4().hex}"
            self.out, self.size, self.records, self.sha = self.store.open_output_stream(self.temporary, compression=None), 0, -1, hashlib.sha256()
            self._write(_record("warcinfo", {"WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": RECORD_DATE, "WARC-Filename": self.name}, b""))
        self._write(record)
        if self.size >= self.limit:
            self.close()

    def _write(self, record: bytes) -> None:
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.sha.update(member)
        self.size, self.records = self.size + len(member), self.records + 1

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append({"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.sha.hexdigest()})
            self.out, self.number = None, self.number + 1


def _write_ranges(uri: str, file_bytes: int):
    """Write sorted rows. A row without a page (``original`` set) comes just before the page that it marks as a revisit."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(uri)
        roll, marked = None, None
        schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
        for batch in batches:
            columns = [batch.column(c) for c in ("range", "key", "original", "url", "payload")]
            for part, key, original, url, payload in zip(*columns, strict=True):
                part, key, original = part.as_py(), key.as_py(), original.as_py()
                if original is not None:
                    marked = (key, original)
                    continue
                if roll is None or roll.part != part:
                    if roll:
                        roll.close()
                        yield pa.RecordBatch.from_pylist(roll.done, schema)
                    roll = _Roll(store, folder, part, file_bytes)
                refers_to = marked[1] if marked and marked[0] == key else None
                roll.add(page_record(key, url.as_py(), payload.as_py() or b"", refers_to))
        if roll:
            roll.close()
            yield pa.RecordBatch.from_pylist(roll.done, schema)

    return write


def write_archives(
    pages: DataFrame,
    uri: str,
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record per row below the new folder ``uri`` and return the manifest.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest key is a response and the others are revisits of it. Keys are
    integers. A null payload is empty; a null url is ``about:blank``; rows with a null key come
    first and are always responses. Rows that share a key with a response are responses too.
    An empty table gives an empty manifest. Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    key = F.col(key_col).cast("long")
    digests = pages.select(key.alias("key"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("length"))
    records = stored(
        digests.select("*", F.xxhash64("digest").alias("tie"), F.lit(0).alias("row"), (F.col("length") + 512).alias("size")),
        "page-digests",
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    least_parts = pages.sparkSession.sparkContext.defaultParallelism
    splitters, _ = sampled_splitters(records, max(least_parts, -(-total // RANGE_BYTES)))
    bounds = sorted({s[1] for s in splitters if s[1] is not None})

    long_enough = records.where((F.col("length") >= min_revisit_bytes) & F.col("key").isNotNull())
    originals = long_enough.groupBy("digest").agg(F.min("key").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = long_enough.join(originals, "digest").where("key > original").select("key", "original").distinct()
    rows = pages.select(key.alias("key"), F.lit(None).cast("long").alias("original"), F.col(url_col).alias("url"), payload.alias("payload"))
    marks = revisits.select("key", "original", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
    ordered = (
        rows.unionAll(marks)
        .withColumn("range", F.when(F.col("key").isNull(), 0).otherwise(range_number(F.col("key"), bounds)).cast("int"))
        .repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("range", "key", F.col("original").isNull(), "url", F.xxhash64("payload"))
    )
    store, folder = fs.FileSystem.from_uri(uri)
    store.create_dir(folder, recursive=True)
    ordered.mapInArrow(_write_ranges(uri, file_bytes), _MANIFEST).write.parquet(f"{uri}/manifest")
    return pages.sparkSession.read.parquet(f"{uri}/manifest")


def _members(data: bytes) -> Iterator[bytes]:
    """The decompressed gzip members of a file."""
    view, at = memoryview(data), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            chunk = view[at : at + (1 << 16)]
            if not len(chunk):
                raise ValueError("archive ends inside a record")
            parts.append(member.decompress(chunk))
            at += len(chunk) - len(member.unused_data)
        yield b"".join(parts)


def _key_of(record_id: str | None) -> int | None:
    text = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(text) if text else None


def _parse(data: bytes) -> dict | None:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] == "warcinfo":
        return None
    block = rest[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and digest != _digest(payload):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {
        "key": _key_of(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _key_of(fields.get("WARC-Refers-To")),
        "payload": payload if response else None,
    }


def read_archives(spark: SparkSession, uri: str, payloads: bool = True) -> DataFrame:
    """Every page record of an archive, with its digests checked.

    Only files in the manifest are read, and their sizes must agree. A revisit has no payload; its
    length and digest are those of the full payload.
    """
    schema = "key long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" if payloads else ""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(uri)
    name = F.element_at(F.split("path", "/"), -1)
    listed = spark.read.parquet(f"{uri}/manifest").select(F.col("file"), F.col("bytes"))
    files = files.join(listed, name == F.col("file")).select("path", "content", "bytes")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * payloads]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.binary()] * payloads]
        for batch in batches:
            for path, content, size in zip(*batch.columns, strict=True):
                data = content.as_py()
                if len(data) != size.as_py():
                    raise ValueError(f"{path} has {len(data)} bytes, not {size} as in the manifest")
                found: list[dict] = []
                for record in filter(None, map(_parse, _members(data))):
                    found.append(record)
                    if len(found) == 1000:
                        yield pa.RecordBatch.from_pylist(found, pa.schema(list(zip(names, types))))
                        found = []
                yield pa.RecordBatch.from_pylist(found, pa.schema(list(zip(names, types))))

    return files.mapInArrow(scan, schema)


def page_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the files."""
    uri = work_dir(spark, "archives", uuid.uuid4().hex)
    uri = uri if "://" in uri or uri.startswith("file:") else f"file://{uri}"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), uri)
    return read_archives(spark, uri, payloads=False).drop("url").withColumnRenamed("key", "page_id")
