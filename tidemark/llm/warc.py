"""Web archives: write pages as WARC records and read archives as a Spark data source.

Records are written by Spark's text writer, to any store it reaches.  A page
whose payload another page already has becomes a ``revisit`` record that
names the other and carries no payload.

The reader is a Python data source.  It plans one partition for each bundle of
files, takes over filters on header columns, parses a record's headers first
and steps over the payload of records that are not wanted.

Defined results: a null payload is written as an empty one; a null page id
comes back as null; of equal payloads the smallest page id is the response, as
are repeated rows of that page, and payloads known only under null ids are all
responses; line breaks in an address
become spaces; an empty table gives an empty archive and no rows.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from tidemark.llm.tables import keep, read_corpus, send_code
from tidemark.operators.joins import broadcast_if_bounded
from tidemark.session import fresh_work_dir

send_code(__name__)

LEAST_SHARED_BYTES = 100
WARC_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BUNDLE_BYTES = 64 * 2**20
BATCH_BYTES = 16 * 2**20
REPEATED_BROADCAST_ROWS = 500_000

# Column: (header, prefix and suffix around the value).
HEADER_COLUMNS = {
    "record_id": ("warc-record-id", "<urn:page:", ">"),
    "record_type": ("warc-type", "", ""),
    "target_uri": ("warc-target-uri", "", ""),
    "payload_digest": ("warc-payload-digest", "sha256:", ""),
    "refers_to": ("warc-refers-to", "<urn:page:", ">"),
}
SCHEMA = ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", http_length long, payload binary"


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``pages`` (page_id, url, payload) with digest, length, record_type and refers_to."""
    text = F.coalesce("payload", F.lit(""))
    pages = pages.select("page_id", "url", text.alias("payload"), F.sha2(text, 256).alias("digest"),
                         F.octet_length(text).cast("long").alias("length"))
    repeated = keep(pages.where(F.col("length") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1 AND first IS NOT NULL").drop("n"), "payloads")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (pages.join(broadcast_if_bounded(repeated, REPEATED_BROADCAST_ROWS),
                       (F.col("digest") == F.col("_digest")) & (F.col("length") >= least_bytes), "left")
            .select("page_id", "url", "payload", "digest", "length",
                    F.when(again, "revisit").otherwise("response").alias("record_type"),
                    F.when(again, F.col("first")).alias("refers_to")))


def _record(date: str) -> Column:
    """A whole record but for the two line ends that close it."""
    again = F.col("record_type") == "revisit"
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("length"), F.lit("\r\n\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"), F.lit("\r\nWARC-Record-ID: "), page("page_id"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.coalesce(F.regexp_replace("url", "[\r\n]+", " "), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: "), page("refers_to"),
                               F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(again, 0).otherwise(F.col("length")), F.lit("\r\n\r\n"), http,
        F.when(again, "").otherwise(F.col("payload")))


def write_warc(pages: DataFrame, path: str, date: str = WARC_DATE) -> None:
    """Write ``pages`` (page_id, url, payload) as gzipped WARC files below the new folder ``path``."""
    (mark_revisits(pages).select(_record(date).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


class Bundle(InputPartition):
    """Files that one task reads."""

    def __init__(self, files: list[str]):
        super().__init__(files)
        self.files = files


class WarcReader(DataSourceReader):
    """Reads the records that pass the header filters given to it."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADER_COLUMNS and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (column in self.wanted and isinstance(f, IsNotNull)):
                yield f

    def partitions(self) -> list[Bundle]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        bundles: list[list[str]] = []
        room = 0
        for f in sorted((f for f in found if f.is_file and f.size and f.base_name[0] not in "._"),
                        key=lambda f: f.path):
            if f.size > room:
                bundles.append([])
                room = BUNDLE_BYTES
            bundles[-1].append(f.path)
            room -= f.size
        return [Bundle(b) for b in bundles]

    def _records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the line ends between records
            headers = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.partition(b":")
                headers[name.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
            row = {c: headers[h].removeprefix(a).removesuffix(b) if h in headers else None
                   for c, (h, a, b) in HEADER_COLUMNS.items()}
            left = int(headers.get("content-length", 0))
            if any(row[c] not in values for c, values in self.wanted.items()):
                self._skip(stream, left)
                continue
            http_length, payload = None, None
            if headers.get("content-type", "").startswith("application/http"):
                while left > 0 and (line := stream.readline(left)):
                    left -= len(line)
                    name, _, value = line.partition(b":")
                    if name.lower() == b"content-length":
                        http_length = int(value)
                    if line in (b"\r\n", b"\n"):
                        break
            if self.with_payload and row["record_type"] != "revisit":
                payload = stream.read(left)
            else:
                self._skip(stream, left)
            yield (*row.values(), http_length, payload)

    @staticmethod
    def _skip(stream: io.BufferedReader, left: int) -> None:
        while left > 0 and (some := stream.read(min(left, 2**20))):
            left -= len(some)

    def read(self, partition: Bundle) -> Iterator[pa.RecordBatch]:
        names = [*HEADER_COLUMNS, "http_length", "payload"]
        types = [*[pa.string()] * len(HEADER_COLUMNS), pa.int64(), pa.binary()]
        files, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for path in partition.files:
            with files.open_input_stream(path, compression="gzip" if path.endswith(".gz") else None) as raw:
                for row in self._records(io.BufferedReader(raw, 2**18)):
                    rows.append(row)
                    held += 500 + len(row[-1] or b"")
                    if held >= BATCH_BYTES:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()


class WarcDataSource(DataSource):
    """``spark.read.format("warc").option("path", ...)``; option ``payload`` false reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives below ``path``; filters on header columns are applied while reading."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("path", path).option("payload", str(payload).lower()).load()


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then report what the archives hold of each."""
    path = fresh_work_dir(spark, "warc")
    write_warc(read_corpus(spark, tables_dir, "pages").select("page_id", "url", F.col("html").alias("payload")), path)
    full = read_warc(spark, path).where("record_type = 'response'").select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to", "target_uri")
    again = read_warc(spark, path, payload=False).where("record_type = 'revisit'").select(
        "record_id", F.col("http_length").alias("payload_bytes"), "payload_digest", "record_type", "refers_to",
        "target_uri")
    number = lambda c: F.when(F.col(c) != "", F.col(c).cast("long"))
    return full.unionByName(again).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri")
