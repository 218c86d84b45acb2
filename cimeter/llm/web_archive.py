"""Web archives packed in ZIP files: written in parallel, read by byte range.

An archive is a ZIP file with two stored members: ``archive/data.warc.gz``, one
gzip member per WARC record, and ``indexes/index.tsv`` with the place of each
record.  The reader parses the ZIP directory, ZIP64 included, and fetches only
the bytes it needs; nothing is extracted.

Archives live in the shared folder.  Tasks reach it through pyarrow's file
systems, so any scheme that these know will do.
"""

import hashlib
import io
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.llm.storage import staged
from cimeter.session import work_path

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.tsv"
RECORDS_PER_ARCHIVE = 20_000
SMALLEST_REVISIT = 1000
END_SIZE, LARGEST_COMMENT = 22, 65_535


def _record(page_id, url: str | None, payload: bytes, digest: str, length: int, refers_to) -> bytes:
    """One WARC record; a revisit carries the headers of the page but not its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    revisit = refers_to is not None
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Target-URI: " + "".join((url or "").split()), f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = http if revisit else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of one uncompressed WARC record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers_to = (fields.get(name, "<urn:page:>")[10:-1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    if fields["WARC-Type"] == "revisit":
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].partition(":")[2]
    else:
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return int(page) if page else None, length, digest, fields["WARC-Type"], int(refers_to) if refers_to else None


def _write_archive(folder: str, records: Iterator[tuple]) -> str:
    """Write one archive under a name of its own and return its path."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name, index, offset = f"{uuid.uuid4().hex}.wacz", [], 0
    with system.open_output_stream(f"{root}/{name}") as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(DATA_MEMBER, "w", force_zip64=True) as data:
            for record in records:
                packer = zlib.compressobj(6, wbits=31)
                packed = packer.compress(_record(*record)) + packer.flush()
                data.write(packed)
                index.append(f"{offset}\t{len(packed)}\n")
                offset += len(packed)
        archive.writestr(INDEX_MEMBER, "".join(index))
    return f"{folder}/{name}"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns their paths.

    Of pages with equal payloads of at least 1,000 bytes, that with the largest
    page_id is stored and the others refer to it.  Null html is an empty
    payload.  A task that is run again writes new archives, and only those of
    the run that succeeded are listed.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    stored = (known.filter(F.length("payload") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.max("page_id").alias("stored_as"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id") != F.col("stored_as"), F.col("stored_as"))
    records = known.join(stored, "digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "digest",
        F.length("payload").alias("length"), refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row) for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for first in rows:
            part = (row for _, row in zip(range(RECORDS_PER_ARCHIVE - 1), rows))
            path = _write_archive(folder, (row for some in ([first], part) for row in some))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return staged(records.mapInArrow(run, "path string"), "archives")


def member_ranges(file, size: int) -> dict[str, tuple[int, int]]:
    """Name -> (offset, length) of the stored members of a ZIP file, from its central directory."""
    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - END_SIZE - LARGEST_COMMENT)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = tail_at + end - 20
    if 0xFFFF in (count,) or 0xFFFFFFFF in (length, start):
        signature, _, at = struct.unpack("<4sIQ", read(locator, 16))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        length, start = struct.unpack("<QQ", read(at, 56)[40:56])
    directory, at, members = read(start, length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            tag, used = struct.unpack("<HH", extra[:4])
            if tag == 1:  # 64-bit values, for the fields that overflow, in this order
                wide = iter(struct.unpack(f"<{used // 8}Q", extra[4:4 + used // 8 * 8]))
                plain, packed, header = (next(wide) if value == 0xFFFFFFFF else value for value in (plain, packed, header))
            extra = extra[4 + used:]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read(header + 26, 4))
            members[name] = header + 30 + own_name + own_extra, packed
        at += 46 + name_size + extra_size + comment_size
    return members


def list_records(archives: DataFrame) -> DataFrame:
    """path, offset and length of every record of the archives, from their indexes."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    members = member_ranges(file, file.size())
                    file.seek(members[INDEX_MEMBER][0])
                    index = pd.read_csv(io.BytesIO(file.read(members[INDEX_MEMBER][1])), sep="\t", names=["offset", "length"])
                index["offset"] += members[DATA_MEMBER][0]
                yield index.assign(path=path)[["path", "offset", "length"]]

    return archives.mapInPandas(run, "path string, offset long, length long")


def read_records(places: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of the records at ``places``.

    A revisit tells the length and digest of the payload that it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, part in batch.to_pandas().groupby("path"):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    for offset, length in part.sort_values("offset")[["offset", "length"]].to_numpy().tolist():
                        file.seek(offset)
                        found.append(parse_record(zlib.decompress(file.read(length), wbits=31)))
            columns = list(zip(*found)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return places.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Pages written to archives in the shared folder and read back record by record."""
    archives = write_archives(pages, work_path(pages.sparkSession, "web-archives"))
    return read_records(list_records(archives.repartition(max(1, archives.count()), "path")))  # about one a task
