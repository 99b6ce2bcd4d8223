"""Write web pages to ZIP-packaged WARC archives and read them by range.

A package holds one WARC file of separately compressed records, and an index
of where each record lies, both stored without further compression.  A reader
parses the package's directory, reads the index, and then any record by its
byte range, without unpacking anything else.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qreplay import tables
from qreplay.llm.common import find_package_on_workers, read_table, stage
from qreplay.llm.zip_directory import members

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_DATE = "1970-01-01T00:00:00Z"


def _file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass(frozen=True)
class Record:
    """One archived page.  ``payload`` is null for a revisit, whose payload is
    that of the record ``refers_to``."""

    id: str
    url: str
    kind: str
    size: int
    digest: str
    refers_to: str | None
    payload: bytes | None

    def to_bytes(self) -> bytes:
        """The record in WARC 1.1 form."""
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {self.size}\r\n\r\n".encode()
        block = http + (self.payload or b"")
        fields = {
            "WARC-Type": self.kind,
            "WARC-Record-ID": f"<urn:page:{self.id}>",
            "WARC-Date": NO_DATE,
            "WARC-Target-URI": " ".join(self.url.split()),
            "WARC-Payload-Digest": f"sha1:{self.digest}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if self.kind == "revisit":
            fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{self.refers_to}>"}
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"

    @classmethod
    def from_bytes(cls, data: bytes) -> Record:
        """Parse a record; the digest of a payload is computed, not believed."""
        header, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        name = lambda field: fields[field].removeprefix("<urn:page:").removesuffix(">") if field in fields else None
        digest, stored = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
        if stored:
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        return cls(
            name("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], size, digest,
            name("WARC-Refers-To"), payload if stored else None,
        )


def _write_package(path: str, records: Iterator[Record], package_bytes: int) -> int:
    """Write records until the package holds ``package_bytes``; returns how many."""
    system, name = _file(path)
    index, at = [], 0
    with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for record in records:
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = packer.compress(record.to_bytes()) + packer.flush()
                archive.write(data)
                index.append(json.dumps({"id": record.id, "offset": at, "length": len(data)}))
                at += len(data)
                if at >= package_bytes:
                    break
        package.writestr(INDEX, "\n".join(index))
    return len(index)


def write_archives(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive ``pages`` (``id``, ``url``, ``payload``, ``kind``, ``size``,
    ``digest``, ``refers_to``) below ``folder``, which all executors reach.

    Each task writes packages of its own, named anew in every attempt, and
    begins another when one holds ``package_bytes``.  Returns
    the ``path`` and ``records`` of the packages of successful tasks, staged.
    """
    columns = ["id", "url", "kind", "size", "digest", "refers_to", "payload"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (Record(*row.values()) for batch in batches for row in batch.to_pylist())
        system, name = _file(folder)
        first = next(rows, None)
        while first is not None:
            system.create_dir(name, recursive=True)
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            # A chain leaves ``rows`` open for the next package; a generator would close it.
            written = _write_package(path, chain([first], rows), package_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [written]})
            first = next(rows, None)

    return stage(pages.select(*columns).mapInArrow(write, "path string, records long"), "archive-packages")


def read_archives(packages: DataFrame, records_per_task: int = 5000) -> DataFrame:
    """The records of the packages named in column ``path``.

    The indexes are read first.  Their entries are then dealt out in runs of
    ``records_per_task`` neighbours, so one large package has many readers.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _file(path)
                with system.open_input_file(name) as package:
                    found = {m.name: m for m in members(lambda start, n: package.read_at(n, start), package.size())}
                    archive, index = found[ARCHIVE], found[INDEX]
                    lines = package.read_at(index.size, index.start).decode().splitlines()
                for i in range(0, len(lines), records_per_task):
                    run = [json.loads(line) for line in lines[i : i + records_per_task]]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "path": [path],
                            "offsets": pa.array([[archive.start + r["offset"] for r in run]], pa.list_(pa.int64())),
                            "lengths": pa.array([[r["length"] for r in run]], pa.list_(pa.int64())),
                        }
                    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema(
            [("id", pa.string()), ("url", pa.string()), ("kind", pa.string()), ("size", pa.int64()),
             ("digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for run in batch.to_pylist():
                system, name = _file(run["path"])
                with system.open_input_file(name) as package:
                    spans = list(zip(run["offsets"], run["lengths"], strict=True))
                    for i in range(0, len(spans), 500):
                        read = [Record.from_bytes(zlib.decompress(package.read_at(n, at), 31)) for at, n in spans[i : i + 500]]
                        yield pa.RecordBatch.from_pylist([vars(r) for r in read], kind)

    runs = packages.select("path").mapInArrow(entries, "path string, offsets array<long>, lengths array<long>")
    # With a stated number of partitions, small archives are read by many tasks too.
    # Runs go to the tasks in turn; dealt by hash, several could meet in one.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = runs.repartition(tasks)
    return spread.mapInArrow(
        records, "id string, url string, kind string, size long, digest string, refers_to string, payload binary"
    )


def with_revisits(pages: DataFrame, id: str, url: str, body: str, least: int = 1000) -> DataFrame:
    """Rows for :func:`write_archives`: of equal payloads of at least ``least``
    bytes, the row with the greatest id is stored, and the others refer to it.

    A null body is empty, and a null url "".  A row without an id has the id
    "" and never refers to others nor they to it; rows that share the greatest
    id are all stored.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id).alias("own"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"),
    )
    shared = (
        rows.where((F.col("size") >= least) & F.col("own").isNotNull())
        .groupBy("size", "digest").agg(F.max("own").alias("last"), F.count("*").alias("n")).where("n > 1")
    )
    revisits = F.coalesce(F.col("own") < F.col("last"), F.lit(False))
    return rows.join(shared, ["size", "digest"], "left").select(
        F.coalesce(F.col("own").cast("string"), F.lit("")).alias("id"), "url", "size", "digest",
        F.when(revisits, "revisit").otherwise("response").alias("kind"),
        F.when(revisits, F.col("last").cast("string")).alias("refers_to"),
        F.when(~revisits, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``pages`` written to packaged archives below the checkpoint folder
    and read back: size and digest of each payload, and which records only
    refer to an equal one."""
    pages = read_table(spark, tables_dir, "pages")
    find_package_on_workers(spark)
    packages = write_archives(with_revisits(pages, "page_id", "url", "html"), tables.work_dir(spark, "web-archives"))
    kind = pages.schema["page_id"].dataType
    return read_archives(packages).select(
        F.when(F.col("id") != "", F.col("id")).cast(kind).alias("page_id"),
        F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), F.col("refers_to").cast(kind).alias("refers_to"),
    )
