"""Web pages to WARC archives and back.

An archive holds one gzip member for each record, so that a reader can start at
any record. Pages with the same payload are stored once: the others become
``revisit`` records that point to it. The reader goes through each archive from
start to end and never holds more than one record.

Tasks write files under names of their own, and a manifest lists the files of
the tasks that finished. What a lost or repeated task leaves behind is in no
manifest, so it's never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.session import stable, work_path

#: An archive is closed after this many bytes.
ARCHIVE_BYTES = 1 << 30
_CHUNK = 1 << 20
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "path string, records long, bytes long"
_RECORD = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("problem", pa.string()), ("payload", pa.binary())])
#: Records that the reader hands over together: so many, or so many bytes of payload.
_ROWS, _ROWS_BYTES = 4096, 4 << 20


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, record_id: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **fields, "WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The record of a page: a response, or a revisit of the page ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": f"<{_PAGE}{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    name = uuid.uuid4().urn if page_id is None else f"{_PAGE}{page_id}"
    return _record("revisit" if revisit else "response", name, fields, http if revisit else http + payload)


def first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id among the pages of the same payload, where that is another one.

    Payloads below ``least_bytes`` refer to nothing. Payloads are equal if their
    SHA-256 digests are; only ids and digests are grouped, never the pages.
    """
    keyed = pages.withColumn("_key", F.sha2(F.coalesce("html", F.lit("")), 256))
    own = keyed.where((F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "_key")
    top = own.groupBy("_key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    # A payload's row goes to all salts, so the pages of a very common one are dealt over tasks.
    salts = 64
    top = top.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    later = own.withColumn("_salt", F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int")).join(top, ["_key", "_salt"]).where("page_id < refers_to")
    return keyed.join(later.select("page_id", "_key", "refers_to").distinct(), ["page_id", "_key"], "left").drop("_key")


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` to archives below ``folder``, and return their manifest.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    The payload is the HTML in UTF-8, empty where it's missing. Rows without an
    id become responses with a random record id; repeated rows are written each
    time, under the same record id. Rows without a URL have no target. An empty
    table gives an empty manifest. ``folder`` must be one that all executors
    reach. ``date`` is that of the records, by default now.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows(batches):
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        out, name, records = None, "", 0
        for batch in batches:
            for page in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if out is None:
                    name, records = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                    out.write(_record("warcinfo", uuid.uuid4().urn, {"WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                out.write(page_record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"], date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield _closed(out, f"{folder}/{name}", records)
                    out = None
        if out is not None:
            yield _closed(out, f"{folder}/{name}", records)

    return stable(first_copies(pages.select("page_id", "url", "html"), least_bytes).mapInArrow(rows, _MANIFEST), "warc-manifest")


def _closed(out, path: str, records: int) -> pa.RecordBatch:
    size = out.tell()
    out.close()
    return pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})


class _Members:
    """The gzip members of an open file, one after the other, decompressed as they are read."""

    def __init__(self, file) -> None:
        self.file, self.kept, self.offset = file, b"", 0

    def _more(self) -> bool:
        new = self.file.read(_CHUNK)
        self.kept += new
        return bool(new)

    def __iter__(self) -> Iterator[tuple[int, Iterator[bytes]]]:
        while self.kept or self._more():
            yield self.offset, self._member()

    def _member(self) -> Iterator[bytes]:
        unpack = zlib.decompressobj(31)
        while not unpack.eof:
            if not self.kept and not self._more():
                raise ValueError("the archive ends within a record")
            try:
                data = unpack.decompress(self.kept, _CHUNK)
            except zlib.error as error:
                self._skip()
                raise ValueError(f"damaged record: {error}") from None
            rest = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
            self.offset += len(self.kept) - len(rest)
            self.kept = rest
            yield data

    def _skip(self) -> None:
        """Go on to what looks like the next member."""
        start = 1
        while (place := self.kept.find(b"\x1f\x8b\x08", start)) < 0:
            start = max(1, len(self.kept) - 2)
            if not self._more():
                place = len(self.kept)
                break
        self.offset += place
        self.kept = self.kept[place:]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _read(member: Iterator[bytes]) -> dict:
    """A record's fields and payload, checked against its lengths and digests."""
    data = bytearray()
    for piece in member:
        data += piece
        if b"\r\n\r\n" in data:
            break
    head, mark, rest = bytes(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    if not mark or not head.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
        for _ in member:
            pass
        raise ValueError("no WARC header with a content length")
    length = int(fields["content-length"])
    block = bytearray(rest)
    for piece in member:
        block += piece
    problem = None
    if bytes(block[length:]) != b"\r\n\r\n":
        problem = f"the block isn't {length} bytes long"
    del block[length:]
    if not problem and fields.get("warc-block-digest", "").startswith("sha1:") and _digest(block) != fields["warc-block-digest"]:
        problem = "the block doesn't match its digest"
    payload, size = bytes(block), len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", len(payload)))
    whole = fields.get("warc-type") != "revisit"
    if not problem and whole and size != len(payload):
        problem = f"the payload isn't {size} bytes long"
    digest = fields.get("warc-payload-digest")
    if not problem and whole and (digest or "").startswith("sha1:") and _digest(payload) != digest:
        problem = "the payload doesn't match its digest"
    page = lambda x: int(x[len(_PAGE) + 1 : -1]) if x and x.startswith(f"<{_PAGE}") else None
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "")[1:-1] or None, "page_id": page(fields.get("warc-record-id")),
            "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest and digest.removeprefix("sha1:"),
            "refers_to": page(fields.get("warc-refers-to")), "problem": problem, "payload": payload if whole else None}


def archives_in(spark, folder: str) -> DataFrame:
    """The ``path`` of every ``.warc.gz`` file below ``folder``, for archives that come without a manifest."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("path")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the files in the column ``path``, one row each.

    Each record has its file and offset there, type, id, target ``url``, and the
    length and digest of its whole payload. ``page_id`` and ``refers_to`` are
    those that ``write_archives`` gave; in other archives they are missing.
    Revisits have no ``payload``, and with ``payloads=False`` no record has.

    Lengths and digests are checked. ``problem`` says what is wrong with a
    record, and is missing if it's sound. After a damaged record the reader goes
    on with the next one. A file named twice is read once, and no files give no
    rows.
    """
    kept = [x for x in _RECORD if payloads or x.name != "payload"]

    def rows(batches):
        for path in (x for batch in batches for x in batch.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as file:
                found, size = [], 0
                for offset, member in _Members(file):
                    try:
                        record = _read(member)
                    except ValueError as error:
                        record = {"problem": str(error)}
                    found.append(record | {"path": path, "offset": offset})
                    size += len(record.get("payload") or b"") if payloads else 0
                    if len(found) >= _ROWS or size >= _ROWS_BYTES:
                        yield pa.RecordBatch.from_pylist(found, pa.schema(kept))
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, pa.schema(kept))

    files = archives.select("path").distinct()
    return files.repartition(files.count() or 1).mapInArrow(rows, ", ".join(f"{x.name} {_SQL[x.type]}" for x in kept))


_SQL = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Archive every page, and read the archives back: what each page's record says of its payload.

    A damaged record is an error here, since the archives are new.
    """
    folder = work_path(spark, "archives", uuid.uuid4().hex)
    records = read_archives(write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder), payloads=False)
    sound = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(" ", "path", "offset", "problem")).cast("string")).otherwise(F.col("record_type"))
    records = records.withColumn("record_type", sound).where("record_type in ('response', 'revisit')")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
