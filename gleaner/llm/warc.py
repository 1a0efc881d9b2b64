"""Web archives (WARC): a writer of equal files for equal pages, and a reader.

Pages are dealt to shards by id. The shards' bounds come from running sums over
all page sizes, not from a sample, so they depend on the pages alone. Each shard
is sorted and written as compressed files that roll at a size limit, with new
headers and digests. A page whose payload another page also has is written
without it, as a revisit.

Spark writes the files: under temporary names, until all tasks have succeeded. Below
the folder lie ``archives/file=<name>/`` with one file each, and ``manifest``,
which is written last and without which there is nothing to read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import read
from gleaner.operators.numbering import running
from gleaner.session import ship_package, stored, work_dir

SHARD_BYTES = 64 << 20  # of payloads
FILE_BYTES = 16 << 20  # of compressed records
WARC_DATE = "2026-01-01T00:00:00Z"
MIN_REVISIT_BYTES = 0

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(33, 127)))
_NO_ID = -2**63


def _record_id(page_id: int, copy: int = 0) -> str:
    return f"<urn:page:{'none' if page_id == _NO_ID else page_id}{f':{copy}' if copy else ''}>"


def record(page_id: int, copy: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit has the response's HTTP header only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": _record_id(page_id, copy), "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe=_PRINTABLE)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}",
               "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:60]!r}")
        fields = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def shard_starts(sizes: DataFrame, limit: int) -> np.ndarray:
    """The first id of each shard: ids in order, cut where their bytes pass a multiple of ``limit``."""
    by_id = sizes.groupBy("id").agg(F.sum("bytes").alias("bytes"))
    before = running(by_id, ["id"], F.col("bytes"), "sum", "before", inclusive=False)
    starts = before.groupBy(F.floor(F.col("before") / limit)).agg(F.min("id").alias("id"))
    return np.sort(np.array([r.id for r in starts.select("id").collect()], np.int64))  # one number per shard


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str = WARC_DATE) -> DataFrame:
    """Writes every row of ``pages`` (page_id, url, html) as a record below
    ``folder`` and returns the manifest: (file, records, bytes).

    Of the rows with equal payloads of at least ``min_revisit_bytes``, those with
    the largest page_id are responses and the others revisit them. NULL html is an
    empty payload; a NULL page_id sorts before all others.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    small = stored(pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(_NO_ID)).alias("id"),
                                F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("bytes")),
                   "warc-payloads")
    starts = shard_starts(small, shard_bytes)
    largest = small.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("refers_to"))
    revisits = small.select("id", "digest").distinct().join(largest, "digest").where("id < refers_to")

    @F.pandas_udf("long")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids, "right") - 1)

    # a page's revisit note sorts just before its payload, so the payloads are moved once and need no join
    rows = (pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.sha1(html).alias("digest"),
                         F.lit(None).cast("string").alias("refers_to"), "url", html.alias("html"))
            .union(revisits.select("id", "digest", F.col("refers_to").cast("string"), F.lit(None), F.lit(None)))
            .withColumn("shard", shard_of("id")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, part, out, size, note, last, copy = None, 0, [], 0, None, None, 0

        def file() -> pd.DataFrame:
            data = b"".join(out)
            if data[-1]:  # the record before has 16 MB or more: an empty member ends with a zero byte
                data += gzip.compress(b"", mtime=0)
            return pd.DataFrame([(f"pages-{shard:06d}-{part:04d}.warc.gz", len(out), len(data), data[:-1])],
                                columns=["file", "records", "bytes", "data"])

        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.html is None:
                    note = (r.id, r.digest, int(r.refers_to))
                    continue
                if out and (r.shard != shard or size >= file_bytes):
                    yield file()
                    out, size, part = [], 0, part + 1 if r.shard == shard else 0
                shard = r.shard
                copy = copy + 1 if r.id == last else 0
                last = r.id
                refers_to = note[2] if note and note[:2] == (r.id, r.digest) else None
                out.append(record(r.id, copy, r.url, r.html.encode(), refers_to, date))
                size += len(out[-1])
        if out:
            yield file()

    n = max(len(starts), 1)
    in_order = rows.repartitionById(n, F.greatest("shard", F.lit(0)).cast("int")).sortWithinPartitions(
        "shard", "id", "digest", F.col("html").isNotNull(), "url")
    files = stored(in_order.mapInPandas(write, "file string, records long, bytes long, data binary"), "warc-files")
    # a text line is written as it is, so the last byte of a file, a zero, comes as its line end
    (files.select("file", F.col("data").cast("string")).write.option("lineSep", "\x00").partitionBy("file")
     .text(f"{folder}/archives"))
    files.select("file", "records", "bytes").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every
    record of the manifest's files. A response whose payload does not match its digest is an error."""
    def page(record_id: str) -> int | None:
        name = record_id.removeprefix("<urn:page:").rstrip(">").split(":")[0]
        return None if name == "none" else int(name)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in ((n.as_py(), c) for b in batches for n, c in zip(b["file"], b["content"])):
            found = []
            with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                for fields, block in records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = fields["WARC-Type"] == "response"
                    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                    found.append((name, page(fields["WARC-Record-ID"]), int(head.rpartition(b"Content-Length: ")[2]), digest,
                                  fields["WARC-Type"], None if response else page(fields["WARC-Refers-To"])))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema)

    schema = pa.schema([("file", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    ship_package(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    if manifest.isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/archives")
    rows = files.select(F.regexp_extract("path", "/file=([^/]*)/", 1).alias("file"), "content").mapInArrow(
        parse, "file string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return rows.join(manifest.select("file"), "file", "left_semi").drop("file")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as archives in the shared work folder and reads them back."""
    target = work_dir(spark, "warc")
    write_archives(read(spark, folder, "pages"), target)
    return read_archives(spark, target)
