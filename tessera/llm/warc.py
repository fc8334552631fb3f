"""WARC archives: write pages, make monolithic gzip files seekable, read records by offset."""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.session import read_table

#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
CHUNK = 1 << 20
#: Every page of an archive was fetched by the same job; a fixed date keeps files reproducible.
DATE = "2024-01-01T00:00:00Z"

INDEX_SCHEMA = "file string, offset long, length long, record_id string"
RECORD_SCHEMA = (
    "record_id string, uri string, record_type string, refers_to string, payload_bytes long, "
    "payload_digest string, payload binary"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a URI or an absolute path."""
    return fs.FileSystem.from_uri(path)


def _header_text(value: str) -> str:
    """A value that can't end its header line."""
    return "".join(c for c in value if c not in "\r\n")


def warc_record(record_id: str, uri: str, record_type: str, refers_to: str | None, digest: str, payload: bytes, payload_bytes: int) -> bytes:
    """One WARC/1.1 record around an HTTP response; a revisit keeps the response's head alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Target-URI: {_header_text(uri)}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _record_name(fields: dict[str, str], key: str) -> str | None:
    return fields[key].removeprefix("<urn:page:").removesuffix(">") if key in fields else None


def parse_record(record: bytes) -> tuple:
    """Fields of one record in the order of RECORD_SCHEMA; a response's digest is taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    if warc["warc-type"] == "revisit":
        length, digest, payload = int(_fields(http)["content-length"]), warc["warc-payload-digest"].removeprefix("sha256:"), None
    else:
        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return _record_name(warc, "warc-record-id"), warc.get("warc-target-uri"), warc["warc-type"], _record_name(warc, "warc-refers-to"), length, digest, payload


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut an inflated WARC stream into its records, whatever the size of the chunks."""
    held, whole = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while True:
            if not whole:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                whole = end + 4 + int(_fields(bytes(held[:end]))["content-length"]) + 4
            if len(held) < whole:
                break
            yield bytes(held[:whole])
            del held[:whole]
            whole = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def inflate(file: io.RawIOBase) -> Iterator[bytes]:
    """Inflate a gzip file of one or more members in a single pass."""
    member = None
    while data := file.read(CHUNK):
        while data:
            member = member or zlib.decompressobj(31)
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = None
    if member:
        raise ValueError("the archive ends within a gzip member")


def with_revisits(pages: DataFrame, key: str, payload: Column) -> DataFrame:
    """Add ``payload, digest, refers_to``: the smallest ``key`` that has the same payload, if it's another one.

    Payloads under LEAST_SHARED_BYTES refer to nothing.
    """
    marked = pages.withColumn("payload", payload).withColumn("digest", F.sha2("payload", 256))
    shared = (
        marked.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min(key).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    return marked.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col(key), F.col("first")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, payload, digest, refers_to`` rows as WARC files; return their paths (``file``).

    Each Spark partition writes one gzip stream over all its records.  A task that
    runs again writes a file of another name, and only finished tasks report theirs.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        system, path = _open(part)
        pack, out = zlib.compressobj(6, zlib.DEFLATED, 31), None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                out = out or system.open_output_stream(path, compression=None)
                kind = "response" if refers_to is None else "revisit"
                kept = payload if refers_to is None else b""
                out.write(pack.compress(warc_record(str(page_id), url or "", kind, refers_to, digest, kept, len(payload))))
        if out:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [part]})

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "file string")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip WARC files with a member for each record; return the index (``file, offset, length, record_id``).

    Each file is inflated once as a stream, so memory holds one record.  The new
    file's index is also written beside it as ``.idx`` lines of offset, length and record id.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (x for batch in batches for x in batch.column("file").to_pylist()):
            source_system, source = _open(file)
            target = f"{folder}/{file.rsplit('/', 1)[-1].removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.warc.gz"
            system, path = _open(target)
            index, at = [], 0
            with source_system.open_input_stream(source, compression=None) as stream, system.open_output_stream(path, compression=None) as out:
                for record in split_records(inflate(stream)):
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = pack.compress(record) + pack.flush()
                    out.write(member)
                    head = _fields(record[: record.find(b"\r\n\r\n")])
                    index.append((target, at, len(member), _record_name(head, "warc-record-id")))
                    at += len(member)
            with system.open_output_stream(f"{path}.idx", compression=None) as sidecar:
                sidecar.write("".join(f"{offset}\t{length}\t{record}\n" for _, offset, length, record in index).encode())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*index)], ["file", "offset", "length", "record_id"])

    return files.mapInArrow(rewrite, INDEX_SCHEMA)


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` names, each by its offset, as RECORD_SCHEMA rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            found, held = [], 0
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != path:
                    system, inner = _open(file)
                    path, source = file, system.open_input_file(inner)
                source.seek(offset)
                row = parse_record(zlib.decompress(source.read(length), 31))
                found.append(row if with_payload else (*row[:-1], None))
                held += len(found[-1][-1] or b"")
                if held > 32 * CHUNK:
                    yield _batch(found)
                    found, held = [], 0
            yield _batch(found)

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        columns = zip(*found) if found else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return index.mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) and return the records read back from the archives.

    The html is stored in UTF-8, a null one as an empty payload.  Of equal payloads
    of LEAST_SHARED_BYTES or more, the one with the smallest ``page_id`` is stored and the
    others become revisit records that name it; rows that repeat that id are stored
    too, as are rows without an id.  Other columns are ignored; no pages give no records.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    make_folder(pages.sparkSession, f"{scratch.folder}/whole")
    make_folder(pages.sparkSession, f"{scratch.folder}/records")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    ready = with_revisits(pages.select(F.col("page_id").cast("string").alias("name"), F.col("page_id").cast("bigint"), "url", "html"), "page_id", html)
    ready = ready.withColumn("refers_to", F.col("refers_to").cast("string"))
    files = scratch.keep(write_archives(ready, f"{scratch.folder}/whole"), "files")
    each = files.repartition(max(1, files.count()), "file")
    index = scratch.keep(normalise_archives(each, f"{scratch.folder}/records"), "index")
    scratch.drop("whole")
    return read_records(index, with_payload)


def make_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from the WARC archives, without the payload."""
    return archive_pages(read_table(spark, data_dir, "pages"), with_payload=False).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )
