"""WARC archives: writing, reading, and a Merkle audit of replicas.

An archive is a folder of gzip files of WARC 1.1 records. ``audit`` finds
where two replicas differ. Each file gets a tree: a leaf is the digest of the
records that start in one range of offsets, in order, and a node is the
digest of its children in order. Replicas are compared from the roots down,
and only below nodes that differ, so intact files cost one comparison each.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.common import same, written

#: Bytes of uncompressed records in one leaf of a tree.
LEAF_BYTES = 1 << 20
#: Children of a node, as a power of two.
FAN_BITS = 4
#: Records in one file, which a task reads at once.
FILE_RECORDS = 2000
#: Bytes of a file decompressed at a time, so that a fault costs no more.
STEP_BYTES = 256
#: How a gzip member begins.
MEMBER = b"\x1f\x8b\x08"
#: In place of the digest, where a file can't be read further.
UNREADABLE = "unreadable"
#: After each record.
RECORD_END = "\r\n\r\n"


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as WARC resource records under ``path``.

    Nulls are written as empty fields. Records keep the order of ``pages``
    within each partition, and files are numbered by partition.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.lit(f"WARC-Date: {date}"),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(html)),
    )
    records = pages.select(F.concat(head, F.lit("\r\n\r\n"), html).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def split_records(data: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """``offset, head, body`` of each record of an uncompressed WARC file.

    Where a head cannot be read, the bytes up to the next record that can be
    found are one record without a head.
    """
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        length = re.search(rb"\r\nContent-Length: *(\d+)", data[at:end]) if end >= 0 else None
        stop = end + 4 + int(length[1]) if length else -1
        if data.startswith(b"WARC/", at) and length and data[stop : stop + 4] in (b"\r\n\r\n", b""):
            yield at, data[at:end], data[end + 4 : stop]
            at = stop + 4
            continue
        after = data.find(b"\r\n\r\nWARC/", at)
        stop = len(data) if after < 0 else after
        yield at, b"", data[at:stop]
        at = stop + 4


def _unzipped(data: bytes) -> tuple[bytes, bool]:
    """All that can be read of a gzip file of one or more members, and whether
    it is whole. What came before a fault is kept, and reading goes on at the
    next member."""
    out, whole, at = [], True, 0
    while 0 <= at < len(data):
        stream = zlib.decompressobj(zlib.MAX_WBITS | 16)
        start = at
        try:
            while at < len(data) and not stream.eof:
                out.append(stream.decompress(data[at : at + STEP_BYTES]))
                at += STEP_BYTES
            at = min(at, len(data)) - len(stream.unused_data)
            whole &= stream.eof
        except zlib.error:
            whole = False
            at = data.find(MEMBER, max(start + 1, at))
    return b"".join(out), whole


def file_number(path: Column) -> Column:
    """What names the same file in each replica: its partition and its number
    there, without the random id between them."""
    return F.regexp_replace(path, r"^.*/part-(\d+)-.*-c(\d+)\.[^/]*$", "$1-$2")


def record_digests(spark: SparkSession, path: str) -> DataFrame:
    """``file, offset, page_id, digest`` of every record of an archive; the
    digest covers head and body, and a damaged head has no ``page_id``. A file
    with a part that can't be decompressed has one more row, which says so."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(batch.column(c) for c in ("file", "content"))):
                rows = []
                data, whole = _unzipped(content.as_py())
                for offset, head, body in split_records(data):
                    page = re.search(rb"<urn:page:(-?\d+)>", head)
                    rows.append((offset, int(page[1]) if page else None, hashlib.sha256(head + b"\r\n\r\n" + body).hexdigest()))
                if not whole:
                    rows.append((len(data), None, UNREADABLE))
                offset, page, digest = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(rows), pa.string()), pa.array(offset, pa.int64()), pa.array(page, pa.int64()), pa.array(digest, pa.string())],
                    ["file", "offset", "page_id", "digest"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select(file_number(F.col("path")).alias("file"), "content").mapInArrow(read, "file string, offset long, page_id long, digest string")


def _ordered_digest(order: str, digest: str) -> Column:
    parts = F.array_sort(F.collect_list(F.struct(order, digest)))
    text = F.transform(parts, lambda p: F.concat_ws(":", p[order].cast("string"), p[digest]))
    return F.sha2(F.concat_ws("\n", text), 256)


def tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the trees of all files, leaves first: ``file, node,
    digest``. The last level has one node per file, its root.

    A node gathers the records of one range or at most 16 children.
    """
    leaf = F.floor(F.col("offset") / LEAF_BYTES)
    levels = [written(records.groupBy("file", leaf.alias("node")).agg(_ordered_digest("offset", "digest").alias("digest")), "tree-level")]
    highest = levels[0].agg(F.max("node")).first()[0] or 0
    while highest:
        highest >>= FAN_BITS
        above = levels[-1].groupBy("file", F.shiftright("node", FAN_BITS).alias("parent")).agg(_ordered_digest("node", "digest").alias("digest"))
        levels.append(written(above.withColumnRenamed("parent", "node"), "tree-level"))
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose digests differ or that one side lacks."""
    both = left.join(right.withColumnRenamed("digest", "other"), ["file", "node"], "full")
    return both.filter(~same(F.col("digest"), F.col("other"))).select("file", "node")


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records in which two replicas differ, from their ``record_digests``:
    ``page_id, file, offset, fault``.

    The fault is "altered", "missing" from the left or the right replica, or
    "unreadable" where a file can't be decompressed further, be it in one
    replica or in both. Equal replicas and two empty ones give no rows. Where bytes are lost or
    added, all later records of that file have moved and are reported too.
    """
    one, two = written(left, "digests"), written(right, "digests")
    broken = one.union(two).filter(F.col("digest") == UNREADABLE).select("page_id", "file", "offset", F.lit(UNREADABLE).alias("fault")).distinct()
    one, two = (side.filter(F.col("digest") != UNREADABLE) for side in (one, two))
    trees = [tree(one), tree(two)]
    depth = max(map(len, trees))
    for levels in trees:  # the shorter tree's roots go up to the common height
        while len(levels) < depth:
            top = levels[-1].groupBy("file", F.shiftright("node", FAN_BITS).alias("parent")).agg(_ordered_digest("node", "digest").alias("digest"))
            levels.append(top.withColumnRenamed("parent", "node"))
    found = None
    for a, b in zip(*map(reversed, trees)):
        if found is not None:
            a, b = (side.join(found, (side["file"] == F.col("in_file")) & (F.shiftright(side["node"], FAN_BITS) == F.col("parent")), "left_semi") for side in (a, b))
        found = written(_differing(a, b), "differing-nodes").toDF("in_file", "parent")
    leaf = F.floor(F.col("offset") / LEAF_BYTES)
    one, two = (side.join(found, (side["file"] == F.col("in_file")) & (leaf == F.col("parent")), "left_semi") for side in (one, two))
    both = one.join(two.toDF("file", "offset", "other_page", "other"), ["file", "offset"], "full").filter(~same(F.col("digest"), F.col("other")))
    fault = F.when(F.col("digest").isNull(), "missing left").when(F.col("other").isNull(), "missing right").otherwise("altered")
    return both.select(F.coalesce("page_id", "other_page").alias("page_id"), "file", "offset", fault.alias("fault")).union(broken)
