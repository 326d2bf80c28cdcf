"""WARC archives of web pages with a two-level capture index.

Captures are dealt out in ranges of their reversed-host key (``org,example,www)/path``),
so each task writes one archive and the index of one key range. An index file holds
compressed blocks of sorted entries and, at its end, a sparse directory with the first
entry of every block. A lookup finds the archive by its first key, the block by binary
search in the directory and the entry by binary search in the block; only then does it
read the byte range of the record.

Archives live in a folder that all tasks reach through ``pyarrow.fs``: a shared mount,
HDFS or an object store. Files that a failed task left behind are in no list and are
never read.
"""

from __future__ import annotations

import gzip
import json
import math
import re
import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.url_filter import host_of
from salesmart.session import scratch_dir

LEAST_SHARED = 1000        # bytes from which an equal payload is stored once
ARCHIVE_BYTES = 1 << 30    # a fuller archive is closed and another one started
BLOCK_ENTRIES = 1000       # index entries compressed together
READ_BYTES = 8 << 20       # neighbouring records fetched by one range read
TASK_BYTES = 64 << 20      # archive bytes that one reading task takes
NO_ID = -1 << 63           # stands for a null page id in keys
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SHARD = "name string, first string, entries long, bytes long"
_CAPTURE = ("page_id long, url string, record_type string, refers_to long, refers_to_url string, "
            "payload_digest string, payload binary")


def clean_url(url: Column) -> Column:
    """The address as a header can hold it: white space and control characters are percent-encoded."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")


def capture_key(url: Column) -> Column:
    """Sorts addresses by domain, then host, then path: ``org,example,www)/path?query``."""
    url = clean_url(url)
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_replace(url, r"^.*?://[^/?#]*", ""))


# Records ------------------------------------------------------------------------------

def make_record(page_id: int | None, url: str, date: str, digest: str, payload: bytes | None,
                original: dict | None = None) -> bytes:
    """One compressed record: a response with its payload or, given ``original``, a revisit of that page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    content = http + b"\r\n" if original else http + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
    headers = [("WARC-Type", "revisit" if original else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
               ("WARC-Target-URI", url), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if original:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{original['page_id']}>"),
                    ("WARC-Refers-To-Target-URI", original["url"])]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(content)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n", 6, mtime=0)


def _page_of(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> tuple:
    """(page id, url, record type, page it refers to, that page's url, payload digest, payload)."""
    head, _, content = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = content[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    revisit = headers["WARC-Type"] == "revisit"
    return (_page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
            _page_of(headers.get("WARC-Refers-To")), headers.get("WARC-Refers-To-Target-URI"),
            headers["WARC-Payload-Digest"].removeprefix("sha1:"), None if revisit else payload)


# Archives and their index -------------------------------------------------------------

class _Folder:
    """Files of an archive folder, as tasks write and read them."""

    def __init__(self, folder: str):
        self.files, self.path = pa.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", folder)))

    def create(self, name: str):
        self.files.create_dir(self.path, recursive=True)
        return self.files.open_output_stream(f"{self.path}/{name}", compression=None)

    def open(self, name: str):
        return self.files.open_input_file(f"{self.path}/{name}")


def _packed(entries: list) -> bytes:
    return gzip.compress("\n".join(map(json.dumps, entries)).encode(), 6, mtime=0)


def _unpacked(data: bytes) -> list[tuple]:
    return [tuple(json.loads(line)) for line in gzip.decompress(data).splitlines()]


class _Archive:
    """An archive being written, with its index: entries are (key, page id, digest, offset, length)."""

    def __init__(self, folder: _Folder):
        self.name = uuid.uuid4().hex
        self.records, self.index = folder.create(f"{self.name}.warc.gz"), folder.create(f"{self.name}.idx")
        self.block, self.directory, self.entries = [], [], 0

    def add(self, place: tuple, record: bytes) -> None:
        self.block.append((*place, self.records.tell(), len(record)))
        self.records.write(record)
        self.entries += 1
        if len(self.block) == BLOCK_ENTRIES:
            self._end_block()

    def _end_block(self) -> None:
        data = _packed(self.block)
        self.directory.append((*self.block[0][:3], self.index.tell(), len(data)))
        self.index.write(data)
        self.block = []

    def close(self) -> tuple:
        if self.block:
            self._end_block()
        data = _packed(self.directory)
        self.index.write(data + struct.pack("<QQ", self.index.tell(), len(data)))
        self.index.close()
        size = self.records.tell()
        self.records.close()
        return self.name, json.dumps(self.directory[0][:3]), self.entries, size


def _read_directory(file) -> list[tuple]:
    offset, length = struct.unpack("<QQ", file.read_at(16, file.size() - 16))
    return _unpacked(file.read_at(length, offset))


class CaptureIndex:
    """Looks up captures in the archives of a folder; ``shards`` lists (first place, name) in order."""

    def __init__(self, folder: str, shards: list[tuple[tuple, str]]):
        self.folder, self.shards = _Folder(folder), shards
        self.name = self.block = None

    def _open(self, name: str) -> None:
        if name != self.name:
            self.name, self.block = name, None
            self.index, self.records = self.folder.open(f"{name}.idx"), self.folder.open(f"{name}.warc.gz")
            self.directory = _read_directory(self.index)

    def _entries(self, wanted: tuple) -> Iterator[tuple]:
        """Entries from the first that is not below ``wanted``."""
        for shard in range(max(0, bisect_right(self.shards, (wanted,)) - 1), len(self.shards)):
            self._open(self.shards[shard][1])
            for number in range(max(0, bisect_right(self.directory, wanted) - 1), len(self.directory)):
                if self.block != number:
                    *_, offset, length = self.directory[number]
                    self.block, self.lines = number, _unpacked(self.index.read_at(length, offset))
                yield from self.lines[bisect_left(self.lines, wanted):]

    def find(self, wanted: tuple) -> Iterator[bytes]:
        """Records whose (key, page id, digest) begins with ``wanted``."""
        for entry in self._entries(wanted):
            if entry[:len(wanted)] != wanted:
                return
            yield self.records.read_at(entry[4], entry[3])


# Jobs ---------------------------------------------------------------------------------

def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) below ``folder``, which is new, with one record each.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of 1000
    bytes or more, the one with the largest id is stored; the others become revisits of it.
    Repeated rows have a record each. Pages without an id are never revisits. White space
    and control characters of addresses are percent-encoded.
    """
    pages = pages.select(F.col("page_id").cast("long"), clean_url(F.col("url")).alias("url"),
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    order = ["key", "id", "digest"]
    pages = pages.select(capture_key(F.col("url")).alias("key"), F.coalesce("page_id", F.lit(NO_ID)).alias("id"), "digest",
                         "page_id", "url", "payload")
    prints = pages.where(F.octet_length("payload") >= LEAST_SHARED).drop("payload")
    originals = (prints.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    # Only keys and digests meet in this join. A note per revisit then sorts right before its page.
    notes = prints.join(originals, "digest").where("page_id < original.page_id").select(*order, "original").distinct()
    records = (pages.unionByName(notes, allowMissingColumns=True)
               .repartitionByRange(*order).sortWithinPartitions(*order, F.col("original").isNull()))

    def write(batches):
        archive, done, files, noted = None, [], _Folder(folder), (None, None)
        for batch in batches:
            for start in range(0, len(batch), 100):
                for row in batch.slice(start, 100).to_pylist():
                    place = row["key"], row["id"], row["digest"]
                    if row["original"]:
                        noted = place, row["original"]
                        continue
                    archive = archive or _Archive(files)
                    archive.add(place, make_record(row["page_id"], row["url"], date, row["digest"], row["payload"],
                                                   noted[1] if noted[0] == place else None))
                    if archive.records.tell() >= ARCHIVE_BYTES:
                        done.append(archive.close())
                        archive = None
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)],
                                             ["name", "first", "entries", "bytes"])

    records.mapInArrow(write, _SHARD).write.parquet(f"{folder}/archives")


def _batches(records: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """Parsed records in batches of bounded size."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in _CAPTURE.split(", ")]
    rows, size = [], 0
    for record in chain(records, [None]):
        if record is not None:
            rows.append(parse_record(record))
            size += len(rows[-1][-1] or b"")
        if rows and (record is None or size >= READ_BYTES or len(rows) == BLOCK_ENTRIES):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)
            rows, size = [], 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below ``folder``, with the payload of responses (null for revisits)."""
    shards = spark.read.parquet(f"{folder}/archives")

    def blocks(batches):
        files = _Folder(folder)
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with files.open(f"{name}.idx") as index:
                offsets, lengths = zip(*(entry[3:] for entry in _read_directory(index)))
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(offsets)), pa.array(offsets), pa.array(lengths)],
                                             ["name", "start", "length"])

    def fetch(batches):
        files = _Folder(folder)
        for name, start, length in chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches):
            with files.open(f"{name}.idx") as index, files.open(f"{name}.warc.gz") as records:
                entries = _unpacked(index.read_at(length, start))
                first = entries[0][3]
                for _, near in groupby(entries, lambda entry: (entry[3] - first) // READ_BYTES):
                    near = list(near)
                    begin = near[0][3]
                    data = records.read_at(near[-1][3] + near[-1][4] - begin, begin)
                    yield from (data[e[3] - begin:e[3] - begin + e[4]] for e in near)

    size = shards.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    return (shards.select("name").mapInArrow(blocks, "name string, start long, length long").repartition(tasks)
            .mapInArrow(lambda batches: _batches(fetch(batches)), _CAPTURE))


def find_captures(wanted: DataFrame, folder: str) -> DataFrame:
    """Records of the addresses in ``wanted``, found through the index.

    ``wanted`` has ``url`` and may have ``page_id`` and ``payload_digest``, which narrow the
    search (null for any). Equal rows are looked up once each. The list of archives, one
    short row for up to 1 GB of records, goes to every task.
    """
    spark = wanted.sparkSession
    shards = sorted((tuple(json.loads(row.first)), row.name)
                    for row in spark.read.parquet(f"{folder}/archives").select("first", "name").collect())
    narrow = [F.col(c) if c in wanted.columns else F.lit(None) for c in ("page_id", "payload_digest")]
    keys = wanted.select(capture_key(F.col("url")).alias("key"), narrow[0].cast("long").alias("id"),
                         narrow[1].cast("string").alias("digest"))

    def search(batches):
        index = CaptureIndex(folder, shards)
        for row in chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches):
            sought = row[:row.index(None)] if None in row else row
            yield from index.find(sought)

    return (keys.repartitionByRange(max(1, len(shards)), "key", "id").sortWithinPartitions("key", "id", "digest")
            .mapInArrow(lambda batches: _batches(search(batches)), _CAPTURE))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the ``pages`` table and measure every page's payload as read back from the archives.

    A revisit is measured by the payload of the page it refers to, found through the index.
    """
    folder = scratch_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    size, digest = F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("found_digest")
    records = read_archives(spark, folder).select(
        "page_id", "record_type", "refers_to", "refers_to_url", "payload_digest", size, digest).checkpoint()
    targets = records.where("record_type = 'revisit'").select(
        F.col("refers_to_url").alias("url"), F.col("refers_to").alias("page_id"), "payload_digest").distinct()
    originals = find_captures(targets, folder).select(
        F.col("page_id").alias("refers_to"), "payload_digest", size, digest).distinct()
    kept = records.where("record_type = 'response'").select(
        "page_id", "payload_bytes", F.col("found_digest").alias("payload_digest"), "record_type", "refers_to")
    copies = (records.where("record_type = 'revisit'").drop("payload_bytes", "found_digest")
              .join(originals, ["refers_to", "payload_digest"], "left")
              .select("page_id", "payload_bytes", F.col("found_digest").alias("payload_digest"), "record_type", "refers_to"))
    return kept.unionByName(copies)
