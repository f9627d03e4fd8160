"""Write pages as WARC records, read archives back, and merge their capture indexes.

A payload seen before is stored once; later captures become revisit records.  Each archive task
yields its captures sorted by URL key and time; ranges of keys are then merged from those runs with a
tree of losers, so that the whole index comes out in order.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsweep.llm.repeats import written
from wattsweep.session import new_run_dir

MIN_SHARED_BYTES = 100
# The profile that the standard names for revisits with an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Two line ends close a header as well as a record, so the text writer's separator ends each record.
END = "\r\n\r\n"
CAPTURES = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, url string, run long")


def write_archives(pages: DataFrame, path: str, captured_at: F.Column) -> None:
    """Write gzipped WARC files below ``path``.

    ``pages`` has ``page_id, url, html``; a null html is an empty payload.  Of records with equal payloads
    of at least 100 bytes, those with the least page id hold it and the others refer to them.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("n_bytes"),
                        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    shared = written(rows.filter(F.col("n_bytes") >= MIN_SHARED_BYTES).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
                     .select("digest", "first"), "shared-payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    text("n_bytes"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    url = F.regexp_replace(text("url"), r"[\r\n]", "")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), text("page_id"), F.lit(">\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Date: "), text("date"), F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), text("first"),
                                 F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    rows.select(record.alias("value")).write.text(path, compression="gzip", lineSep=END)


def records(chunks: Iterator[str]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from archive text cut at ``END``.

    Blocks may hold ``END`` themselves; their stated length tells where they stop.
    """
    held = bytearray()
    headers: dict[str, str] | None = None
    need = 0
    for chunk in chunks:
        held += chunk.encode("utf-8", "surrogatepass") + END.encode()
        while True:
            if headers is None:
                while held[:1] in (b"\r", b"\n"):
                    del held[:1]
                stop = held.find(END.encode())
                if stop < 0:
                    break
                lines = held[:stop].decode("utf-8").split("\r\n")
                headers = dict(x.split(": ", 1) if ": " in x else (x.rstrip(":"), "") for x in lines[1:])
                need = int(headers["Content-Length"])
                del held[:stop + 4]
            if len(held) < need:
                break
            yield headers, bytes(held[:need])
            del held[:need]
            headers = None


def url_key(url: str) -> str:
    """Host with its labels reversed, then port, path and query: pages of a site sort together."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)(:\d+)?([^#]*)", url, re.IGNORECASE)
    host, port, path = found.groups("")
    host = host.lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + port + ")" + (path or "/")


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's captures, sorted by key, time and page."""
    number = lambda x: int(x) if (x := x.removeprefix("<urn:page:").removesuffix(">")) else None
    rows, run = [], TaskContext.get().partitionId()
    for head, block in records(x for batch in batches for x in batch.column("value").to_pylist()):
        http, _, payload = block.partition(END.encode())
        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:")
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        if kind == "response":
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        url = head["WARC-Target-URI"]
        refers = number(head["WARC-Refers-To"]) if kind == "revisit" else None
        rows.append((url_key(url), head["WARC-Date"], number(head["WARC-Record-ID"]), size, digest, kind,
                     refers, url, run))
    rows.sort(key=_order)
    yield from _batches(rows)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def _batches(rows, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in CAPTURES.split(", ")]
    kinds = [pa.int64() if x.endswith("long") else pa.string() for x in CAPTURES.split(", ")]
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)


def merge_runs(runs: list[list[tuple]], order=_order) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: one comparison per level for each row taken."""
    k = len(runs)
    if not k:
        return
    place = [0] * k
    key = lambda r: (0, order(runs[r][place[r]]), r) if place[r] < len(runs[r]) else (1, (), r)
    heads = [key(r) for r in range(k)]
    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while not heads[best][0]:
        yield runs[best][place[best]]
        place[best] += 1
        heads[best] = key(best)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = defaultdict(list)
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            runs[row[-1]].append(row)
    for run in runs.values():
        run.sort(key=_order)  # Rows of a run arrive nearly in order; a shuffle may swap its blocks.
    yield from _batches(merge_runs(list(runs.values())))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture history of all archives below ``path``, ordered by URL key, time and page.

    Payload sizes and digests of responses come from the payloads themselves.
    """
    runs = written(spark.read.text(path, lineSep=END).mapInArrow(_captures, CAPTURES), "capture-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, CAPTURES).drop("run")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the captures back.

    Pages carry no capture time; their ids rise in the order of capture and stand for seconds.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = new_run_dir(spark, "archives")
    write_archives(pages, path, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    return read_captures(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
