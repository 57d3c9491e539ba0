"""Bulk delivery of JSON documents to a search index.

Each document becomes an action line and a source line of the index's bulk
format: ``{"index":{"_index":...}}`` (with ``"_id"`` for upserts) followed by
the document. Every task sends its rows in bulk bodies of bounded size to the
index's ``_bulk`` endpoint when an address is given; otherwise the requests are recorded in a shared
folder, one row per document with its action line, its document and the
request (task) it went out in.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.sinks.parts import write_part_once

#: Size that a bulk request grows to, unless one document is longer.
BODY_BYTES = 5 << 20


def action_line(index: str, id_col: str | None = None) -> Column:
    """The bulk action line: index the document, under ``_id`` if given."""
    meta = [F.lit(index).alias("_index")]
    if id_col:
        meta.append(F.col(id_col).cast("string").alias("_id"))
    return F.to_json(F.struct(F.struct(*meta).alias("index")))


def bulk_bodies(rows: Iterator, limit: int = BODY_BYTES) -> Iterator[bytes]:
    """Bulk bodies of about ``limit`` bytes; no document is cut."""
    lines, size = [], 0
    for row in rows:
        line = f"{row['action']}\n{row['doc']}\n".encode()
        if lines and size + len(line) > limit:
            yield b"".join(lines)
            lines, size = [], 0
        lines.append(line)
        size += len(line)
    if lines:
        yield b"".join(lines)


def _post(url: str, body: bytes) -> bytes:
    import urllib.request

    request = urllib.request.Request(f"{url.rstrip('/')}/_bulk", data=body, headers={"Content-Type": "application/x-ndjson"})
    with urllib.request.urlopen(request) as reply:
        return reply.read()


def post_documents(rows: Iterator, url: str, post: Callable[[str, bytes], bytes] = _post) -> None:
    """Send rows in bounded requests; a document that the index rejects is an error.

    The index answers with status 200 even then, so the reply is read.
    """
    for body in bulk_bodies(rows):
        reply = json.loads(post(url, body))
        if reply.get("errors"):
            rejected = [r for item in reply["items"] for r in item.values() if "error" in r]
            raise RuntimeError(f"the index rejected {len(rejected)} documents, the first with {rejected[0]['error']}")


def _recorded(requests: DataFrame) -> DataFrame:
    return requests.withColumn("request", F.spark_partition_id())


def send_bulk(
    docs: DataFrame,
    doc_col: str = "doc",
    id_col: str | None = None,
    index: str = "readings",
    url: str | None = None,
    folder: str | None = None,
    keep: list[str] | None = None,
) -> None:
    """Send the documents of ``doc_col`` in bulk bodies, one per task.

    ``keep`` columns are recorded next to each document in the folder form
    (for example the message each document came from).
    """
    keep = keep or []
    requests = docs.select(*keep, action_line(index, id_col).alias("action"), F.col(doc_col).alias("doc"))
    if url:
        requests.foreachPartition(lambda rows: post_documents(rows, url))
        return
    if folder is None:
        raise ValueError("either an index address or a folder is needed")
    _recorded(requests).write.mode("append").parquet(folder)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The documents recorded by ``send_bulk`` in ``folder``."""
    return spark.read.parquet(folder)


def send_bulk_batch(
    spark: SparkSession, docs: DataFrame, folder: str, batch_id: int, doc_col: str = "doc", id_col: str | None = None,
    index: str = "readings", keep: list[str] | None = None,
) -> bool:
    """Record one batch of requests in ``<folder>/batch=<id>``, once: a replayed
    batch adds nothing."""
    requests = docs.select(*(keep or []), action_line(index, id_col).alias("action"), F.col(doc_col).alias("doc"))
    return write_part_once(spark, _recorded(requests), f"{folder}/batch={batch_id}")


def index_documents(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The index after recorded upserts: per document identity (``key``, the
    column sent as ``_id``), the document of the latest batch."""
    requests = spark.read.parquet(folder)
    latest = F.max_by(F.col("doc"), F.col("batch"))
    return requests.groupBy(key).agg(latest.alias("doc"))
