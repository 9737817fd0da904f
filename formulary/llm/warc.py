"""Write pages as WARC archives that are the same on every run, and read them back.

Pages are dealt into ranges of their id and sorted.  The range bounds come from ids
chosen by hash, so the same pages always give the same files, however Spark splits
the work.  Each range is written as files of a limited compressed size.  A task writes to a
temporary name, then renames; a repeated task replaces a file by an equal one.  The
manifest, committed by Spark at the end, names the files that count.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.storage import stored

RANGE_BYTES = 32 << 20
FILE_BYTES = 4 << 20
MIN_REVISIT_BYTES = 100
#: Sampled ids per range; ranges then differ by about a tenth in size.
IDS_PER_RANGE = 100
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST = "path string, records long, bytes long, sha256 string"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, copy: int, first_id: int | None) -> bytes:
    """One record; a revisit (``first_id`` given) holds the HTTP headers only."""
    revisit = first_id is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}:{copy}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{first_id}:{digest}:0>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _range_bounds(pages: DataFrame, range_bytes: int) -> np.ndarray:
    n, size = pages.agg(F.count("page_id"), F.sum(F.octet_length("payload"))).first()
    ranges = max(1, -(-(size or 0) // range_bytes))
    if ranges == 1 or not n:
        return np.zeros(0, dtype=np.int64)
    part = min(1.0, ranges * IDS_PER_RANGE / n)
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(part * (1 << 30))).select("page_id").dropna().toArrow()["page_id"].to_numpy()
    chosen = np.unique(chosen)
    return chosen[np.arange(1, ranges) * len(chosen) // ranges] if len(chosen) else chosen


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page below ``folder``, a new folder; returns the manifest.

    Of pages with equal payloads of at least 100 bytes the smallest id is the response
    and the others revisit it.  A NULL payload is empty.  A page without id revisits
    another page, but is never revisited.  Repeated rows of a page are records of
    their own.
    """
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    bounds = _range_bounds(pages, range_bytes)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(bounds, ids.fillna(0).astype("int64"), side="right")).astype("int32"))

    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
    rows = pages.join(stored(shared.drop("n"), "shared_payloads"), "digest", "left").withColumn("range", range_of("page_id"))
    rows = rows.select("range", "page_id", "url", "payload", "digest", "first_id").repartition(len(bounds) + 1, "range").sortWithinPartitions("range", "page_id", "digest", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(folder)
        files.create_dir(base)
        parts: list[bytes] = []
        done: list[tuple] = []
        now, number, before, copy = None, 0, None, 0

        def close() -> None:
            nonlocal parts, number
            if parts:
                data, name = b"".join(parts), f"pages-{now:06d}-{number:05d}.warc.gz"
                held = f"{base}/{name}.{uuid.uuid4().hex}.tmp"
                with files.open_output_stream(held, compression=None) as out:
                    out.write(data)
                files.move(held, f"{base}/{name}")
                done.append((name, len(parts), len(data), hashlib.sha256(data).hexdigest()))
                parts, number = [], number + 1

        size = 0
        for batch in batches:
            for i in range(batch.num_rows):
                at, page, url_, payload, digest, first = (column[i].as_py() for column in batch.columns)
                if at != now:
                    close()
                    now, number, size = at, 0, 0
                copy = copy + 1 if before == (page, digest) else 0
                before = (page, digest)
                response = first is None or (page == first and copy == 0)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(page, url_, payload, digest, copy, None if response else first)) + packer.flush()
                if parts and size + len(member) > file_bytes:
                    close()
                    size = 0
                parts.append(member)
                size += len(member)
        close()
        columns = list(zip(*done)) if done else [(), (), (), ()]
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["path", "records", "bytes", "sha256"])

    return stored(rows.mapInArrow(write, _MANIFEST), "manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    unpack, out, rest = zlib.decompressobj(31), [], b""
    while data := rest or stream.read(1 << 20):
        out.append(unpack.decompress(data))
        rest = unpack.unused_data
        if unpack.eof:
            yield b"".join(out)
            unpack, out = zlib.decompressobj(31), []
    if any(out):
        raise ValueError("the archive ends inside a record")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the manifest's files, in any order; digests are checked.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest and
    payload (NULL for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(folder)
        kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(f"{base}/{path}", compression=None) as stream:
                    for member in _members(stream):
                        rows.append(_parsed(member))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return manifest.select("path").repartition(max(1, manifest.count()), "path").mapInArrow(read, schema)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page, refers = (fields.get(k, "<urn:page::").split(":")[2] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return (int(page) if page else None, fields.get("WARC-Target-URI"), fields["WARC-Type"], int(refers) if refers else None, size, digest, None if revisit else payload)
