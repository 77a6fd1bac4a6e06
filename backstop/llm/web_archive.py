"""WARC archives written from and read into a chunked record table.

A payload travels as rows ``(record, chunk_no, data)`` of bounded size, with a
running SHA-1 beside them, so beyond the page's own row neither the writer nor
the reader ever holds a whole record.  Payloads already archived are written as ``revisit`` records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.llm.staging import open_store, stage
from backstop.session import new_run_dir

CHUNK_BYTES = 1 << 20
# Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
CAPTURED = "2000-01-01T00:00:00Z"
RECORD_URN = "urn:record:"

CHUNK_SCHEMA = T.StructType([
    T.StructField("record_key", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("chunk_no", T.LongType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("last", T.BooleanType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()),
])


def record_roles(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                 revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``key, digest, refers_to`` of the pages whose payload a page of larger id archives.

    Only payloads of at least ``revisit_bytes`` bytes are referred to.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    seen = pages.select(F.col(id_col).alias("key"), payload.alias("p")).where(F.length("p") >= revisit_bytes)
    seen = stage(seen.select("key", F.sha1("p").alias("digest")), "warc-digests")
    newest = seen.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    newest = stage(newest.select("digest", "refers_to"), "warc-newest")
    return stage(seen.join(newest, "digest").where("key < refers_to").distinct(), "warc-revisits")


def record_chunks(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", url_col: str | None = "url",
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of ``pages``: one row per chunk, a record's rows in order.

    A null payload is empty.  Revisits have one chunk without data.  A row with
    a null id is always a response.  Rows repeated with one id are each written.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    url = F.col(url_col).cast("string") if url_col else F.lit(None).cast("string")
    rows = pages.select(F.col(id_col).alias("key"), url.alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.length("payload").cast("long"), "digest": F.sha1("payload")})
    revisits = record_roles(pages, id_col, payload_col).withColumnRenamed("refers_to", "original")
    rows = rows.join(revisits, ["key", "digest"], "left").withColumnsRenamed({"digest": "payload_digest"})
    new = F.col("original").isNull()
    rows = rows.withColumn("n_chunks", F.when(new, F.greatest(F.lit(1), F.ceil(F.col("payload_bytes") / chunk_bytes))).otherwise(1))
    stored = F.when(new, F.col("payload")).otherwise(F.lit(b""))
    # The chunk numbers are laid out first and each piece is cut on its own row.
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), (F.col("n_chunks") - 1).cast("int"))).alias("chunk_no"))
    return rows.select(
        F.col("key").cast("string").alias("record_key"), F.when(new, "response").otherwise("revisit").alias("record_type"),
        F.col("original").cast("string").alias("refers_to"), "url", "payload_bytes", "payload_digest", "n_chunks", "chunk_no",
        F.substring(stored, F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"),
    )


def _header(row: dict, captured: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    urn = lambda key: f"<{RECORD_URN}{quote(key, safe='')}>"
    record = urn(row["record_key"]) if row["record_key"] is not None else f"<urn:uuid:{uuid.uuid4()}>"
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = [
        "WARC/1.0", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {record}", f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(row['url'] or 'urn:unknown', safe=';/?:@&=+$,#%')}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    stored = row["payload_bytes"]
    if row["record_type"] == "revisit":
        stored = 0
        lines += [f"WARC-Refers-To: {urn(row['refers_to'])}",
                  "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
    return ("\r\n".join([*lines, f"Content-Length: {len(http) + stored}"]) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str, captured: str = CAPTURED) -> DataFrame:
    """Write a chunked record table as ``.warc.gz`` files, one per task, one
    gzip member per record; returns the written files as ``path, n_records``.

    The list names only files of tasks that ended well; a repeated task writes
    a file of its own.  A payload whose chunks don't match its digest fails.
    """
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("n_records", T.LongType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = member = digest = None
        path, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for row in (r for at in range(0, batch.num_rows, 256) for r in batch.slice(at, 256).to_pylist()):
                if out is None:
                    system, local = open_store(path)
                    system.create_dir(local.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(local)
                if row["chunk_no"] == 0:
                    member, digest, n = zlib.compressobj(3, zlib.DEFLATED, 31), hashlib.sha1(), n + 1
                    out.write(member.compress(_header(row, captured)))
                out.write(member.compress(row["data"]))
                digest.update(row["data"])
                if row["chunk_no"] == row["n_chunks"] - 1:
                    if row["record_type"] == "response" and digest.hexdigest() != row["payload_digest"]:
                        raise ValueError(f"chunks of record {row['record_key']} don't match its digest")
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    return stage(chunks.mapInArrow(write, schema), "warc-files")


def _fields(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _records(stream, chunk_bytes: int) -> Iterator[dict]:
    """Chunk rows of one archive; holds one chunk at a time."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _fields(stream)
        left = int(head["content-length"])
        base = {"record_type": head["warc-type"], "url": unquote(head.get("warc-target-uri", "")),
                "record_key": _key(head.get("warc-record-id")), "refers_to": _key(head.get("warc-refers-to"))}
        size = None
        if head.get("content-type", "").startswith("application/http"):
            start = stream.readline()
            http = b""
            while (line := stream.readline()) not in (b"\r\n", b""):
                http += line
                if line.lower().startswith(b"content-length:"):
                    size = int(line.split(b":")[1])
            left -= len(start) + len(http) + 2
        declared = head.get("warc-payload-digest", "").removeprefix("sha1:")
        declared = base64.b32decode(declared).hex() if declared else None
        if base["record_type"] == "revisit":
            yield base | {"chunk_no": 0, "data": b"", "last": True, "payload_bytes": size, "payload_digest": declared}
            continue
        digest, done, n = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left - done))
            done += len(data)
            digest.update(data)
            last = done == left
            if not last and not data:
                raise ValueError(f"record {base['record_key']} is cut short")
            if last and declared and digest.hexdigest() != declared:
                raise ValueError(f"record {base['record_key']} doesn't match its digest")
            yield base | {"chunk_no": n, "data": data, "last": last, "payload_bytes": done, "payload_digest": digest.hexdigest()}
            if last:
                break
            n += 1


def _key(urn: str | None) -> str | None:
    urn = (urn or "").strip("<>")
    return unquote(urn.removeprefix(RECORD_URN)) if urn.startswith(RECORD_URN) else None


def read_archives(files: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of the archives listed in ``files.path``.

    Columns: ``CHUNK_SCHEMA``.  ``payload_bytes`` and ``payload_digest`` run up
    to and including the row's chunk, so the row marked ``last`` has those of
    the whole payload; a revisit's single row has those it declares.  With
    ``with_data=False`` payloads are read and checked, but not returned.
    """
    n = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, local = open_store(path)
            rows, size = [], 0
            with system.open_input_stream(local) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in _records(stream, chunk_bytes):
                    size += len(row["data"])
                    rows.append(row if with_data else row | {"data": None})
                    if len(rows) >= 4096 or size > 16 * chunk_bytes:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    return files.select("path").repartition(n).mapInArrow(read, CHUNK_SCHEMA)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[f.name] for r in rows], kinds[f.dataType.simpleString()]) for f in CHUNK_SCHEMA], names=CHUNK_SCHEMA.names
    )


def archive(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", url_col: str | None = "url") -> DataFrame:
    """Write ``pages`` as archives in a folder of this run; returns the list of files."""
    return write_archives(record_chunks(pages, id_col, payload_col, url_col), new_run_dir(pages.sparkSession, "warc"))
