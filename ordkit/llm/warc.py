"""Web archives (WARC) with an index: writing, and reading selected records by byte range.

Each task writes one archive of separately compressed records into a folder that all machines share, and
returns an index row per record: file, offset, length, URL and digest. The index is written as a table
beside the archives and decides what counts: an archive that a lost or repeated task left behind is in no
index row. To read, the wanted index rows are sorted by place, and neighbouring records come in one read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordkit.llm.common import read_table
from ordkit.session import ensure_checkpoint_dir

#: Records of one file that are at most this far apart are fetched in one read, of at most ``READ_BYTES`` or one record.
GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20
#: Compressed bytes that one task reads, at least if there are fewer than the session's cores could share, and at most.
TASK_BYTES = (1 << 20, 128 << 20)
INDEX = "page_id long, file string, offset long, length long, url string, payload_digest string, record_type string"


def _record(page_id, url, payload: bytes, digest: str, first, date: str) -> bytes:
    """One response record, or a revisit of ``first``'s payload if that is another page."""
    revisit = first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder`` and return the index.

    The payload is the page in UTF-8; null is empty. Of pages with equal payloads of at least ``least_bytes``,
    the one with the smallest id is a response and the others are revisits of it; smaller payloads are always
    responses. ``folder`` is a new folder that the driver and all executors reach under this address.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("_sha", F.sha1("payload"))
    large = F.octet_length("payload") >= least_bytes
    small = known.select("page_id", "_sha", large.alias("_large"))
    first = small.where("_large").groupBy("_sha").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    later = small.join(first, "_sha").where("page_id > _first").select(F.col("page_id").alias("_id"), F.col("_sha").alias("_key"), "_first").distinct()
    records = known.join(later, (F.col("page_id") == F.col("_id")) & (F.col("_sha") == F.col("_key")), "left").select(
        "page_id", "url", "payload", F.coalesce("_first", "page_id").alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            rows = []
            for page in batch.to_pylist():
                digest = base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
                data = _gzip(_record(page["page_id"], page["url"], page["payload"], digest, page["first"], date))
                out.write(data)
                kind = "response" if page["first"] == page["page_id"] else "revisit"
                rows.append((page["page_id"], name, offset, len(data), page["url"], digest, kind))
                offset += len(data)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), INDEX_TYPES)] if rows else [pa.array([], t) for t in INDEX_TYPES]
            yield pa.RecordBatch.from_arrays(columns, INDEX_NAMES)
        if out:
            out.close()

    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
INDEX_TYPES = [pa.int64() if c.endswith("long") else pa.string() for c in INDEX.split(", ")]


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC header, the HTTP header and the payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(header["Content-Length"])].partition(b"\r\n\r\n")
    return header, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records of the given index rows: ids, type, digest, size of the full payload, and the payload itself.

    A revisit has no payload of its own; ``refers_to`` names the page that has it. Size and digest of a response are taken
    from its payload, and one that doesn't match its header stops the job.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, int, int]]]:
        """Runs of neighbouring records."""
        run: list[tuple[str, int, int]] = []
        for batch in batches:
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if run and (file != run[0][0] or offset > run[-1][1] + run[-1][2] + GAP_BYTES or offset + length > run[0][1] + READ_BYTES):
                    yield run
                    run = []
                run.append((file, offset, length))
        if run:
            yield run

    def page(urn: str | None) -> int | None:
        number = urn and urn.removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number and number != "None" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for run in ranges(batches):
            start, end = run[0][1], run[-1][1] + run[-1][2]
            with store.open_input_file(f"{root}/{run[0][0]}") as file:
                data = file.read_at(end - start, start)
            rows = {name: [] for name in names}
            for _, offset, length in run:
                header, http, payload = parse_record(zlib.decompress(data[offset - start : offset - start + length], 31))
                revisit = header["WARC-Type"] == "revisit"
                size, digest = int(http["Content-Length"]), header["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and (size, digest) != (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()):
                    raise ValueError(f"damaged record {header['WARC-Record-ID']} in {run[0][0]}")
                values = (page(header["WARC-Record-ID"]), size, digest, header["WARC-Type"], page(header.get("WARC-Refers-To")), payload if with_payload and not revisit else None)
                for name, value in zip(names, values):
                    rows[name].append(value)
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(rows[n], t) for n, t in zip(names, types)], names)

    total, (least, most) = index.agg(F.sum("length")).first()[0] or 0, TASK_BYTES
    tasks = max(total // most, min(total // least, index.sparkSession.sparkContext.defaultParallelism)) + 1
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives in the session's shared folder, and read every record back."""
    folder = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    index = write_archives(read_table(spark, root, "pages"), folder)
    return read_records(index, folder, with_payload=False).drop("payload")
