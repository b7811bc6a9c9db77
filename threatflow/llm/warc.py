"""Legacy ARC web archives converted to WARC.

An ARC file begins with a version block, whose version tells which fields stand in
the header line of each record.  The last field is the length of the record's
content, so contents may hold anything.  WARC records get what the old format lacks:
a type, an identifier made from the record's place in its file (reruns agree), an ISO
time and digests.  Of records with the same payload, one is written whole and the
others refer to it.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatflow.session import stored

# Header fields by version of the format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"),
}
END = "\r\n\r\n"
BATCH_BYTES = 32_000_000
READ_BYTES = 1 << 20


def arc_contents(file: BinaryIO) -> Iterator[tuple]:
    """(`offset`, `url`, `ip`, `date`, `mime`, `content`) of each record after the version block."""
    first = file.readline()
    if not first:
        return
    about = file.read(int(first.split(b" ")[-1]))
    fields = ARC_FIELDS[about.split(b" ", 1)[0]]
    while line := file.readline():
        line = line.lstrip(b"\r\n")
        if not line:
            continue
        at = file.tell() - len(line)
        values = dict(zip(fields, line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)))
        if len(values) < len(fields):
            raise ValueError(f"record at {at} has no whole header line")
        length = int(values["length"])
        content = file.read(length)
        if len(content) < length:
            raise ValueError(f"record at {at} declares {length} bytes, beyond the file's end")
        yield at, *(values[k].decode("utf-8", "replace") for k in ("url", "ip", "date", "mime")), content


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its empty line, and payload; content that isn't HTTP is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, mark, payload = content.partition(b"\r\n\r\n")
    return head + mark, payload


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; the last column holds the bulk."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _opened(content: bytes) -> BinaryIO:
    """The file, unpacked while it is read, so that a task never holds all of it unpacked."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), READ_BYTES) if content[:2] == b"\x1f\x8b" else raw


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files given as `path` and `content`, as Spark's binaryFile source reads them.

    Returns `file`, `offset`, `url`, `ip`, `date` (14 digits), `mime`, `head` and
    `payload`.  Compressed files are unpacked; null or empty ones hold nothing.  A
    record longer than its file is an error.
    """
    text, raw = pa.string(), pa.binary()
    schema = pa.schema(
        [("file", text), ("offset", pa.int64()), ("url", text), ("ip", text), ("date", text), ("mime", text), ("head", raw), ("payload", raw)]
    )

    def parse(batches):
        def rows():
            for batch in batches:
                for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                    for *named, body in arc_contents(_opened(content.as_py() or b"")):
                        yield path, *named, *split_http(body)

        return _batched(rows(), schema)

    return files.select("path", "content").mapInArrow(
        parse, "file string, offset long, url string, ip string, date string, mime string, head binary, payload binary"
    )


def write_warc(
    records: DataFrame, out: str, prefer: Column | None = None, least_shared: int = 1000, records_per_file: int = 10_000
) -> None:
    """Write records as ``read_arc`` gives them to gzipped WARC files under `out`.

    Among equal payloads of at least `least_shared` bytes, the record with the
    largest `prefer` (the earliest one by default) is the response and the others
    are revisits of it, which hold only their HTTP head.
    """
    prefer = F.concat(F.lit("-"), F.translate("date", "0123456789", "9876543210")) if prefer is None else prefer
    place = F.md5(F.concat_ws(" ", "file", "offset"))
    uuid = F.regexp_replace(place, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    named = records.withColumn("id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))).withColumn("digest", F.sha1("payload"))
    time = F.regexp_replace("date", r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z")
    first = (
        named.where(F.octet_length("payload") >= least_shared)
        .groupBy("digest")
        .agg(F.max(F.struct(prefer.alias("prefer"), "id", "url", time.alias("time"))).alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.col("digest").alias("shared"), "first")
    )
    joined = named.join(stored(first, "shared-payloads"), F.col("digest") == F.col("shared"), "left")
    revisit = F.coalesce(F.col("first.id") != F.col("id"), F.lit(False))
    http = F.octet_length("head") > 0
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))

    def line(name: str, value: Column, when: Column = F.lit(True)) -> Column:
        return F.when(when, F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise(F.lit(""))

    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("id")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Date", time),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.col("first.id"), revisit),
        line("WARC-Refers-To-Target-URI", F.col("first.url"), revisit),
        line("WARC-Refers-To-Date", F.col("first.time"), revisit),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), revisit),
        line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Two line ends close a WARC record, so they serve as the text writer's line separator.
    joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", END).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", records_per_file).text(out)


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record."""
    while file.readline():  # the format's version
        headers = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} declares {length} bytes, beyond the file's end")
        yield headers, block
        file.read(len(END))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under `path`.

    Returns `type`, `id`, `url`, `date`, `digest` (hexadecimal, as declared),
    `refers_to`, `head` and `payload`, empty for revisits.  Each file is read
    by one task, which holds the packed file and unpacks a few records at a time.
    """
    names = ("warc-type", "warc-record-id", "warc-target-uri", "warc-date", "warc-payload-digest", "warc-refers-to")
    columns = ("type", "id", "url", "date", "digest", "refers_to")
    schema = pa.schema([(c, pa.string()) for c in columns] + [("head", pa.binary()), ("payload", pa.binary())])

    def parse(batches):
        def rows():
            for batch in batches:
                for content in batch.column("content"):
                    for headers, block in warc_records(_opened(content.as_py())):
                        yield *map(headers.get, names), *split_http(block)

        return _batched(rows(), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    found = files.mapInArrow(parse, ", ".join(f"{c} string" for c in columns) + ", head binary, payload binary")
    return found.withColumn("digest", F.substring_index("digest", ":", -1))
