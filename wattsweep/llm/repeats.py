"""Find every fixed-length window of text that occurs more than once in a corpus.

The units of a window are bytes or words.  Neighbouring windows choose the same anchor (the unit
run of least hash in the first ``reach`` places), and what they choose depends on their own content
alone, so equal windows have equal anchors.  Runs of windows with one anchor are described by small
rows; text moves only where rows with equal anchors show different surroundings.

Nothing is capped: an anchor with very many different surroundings is resolved window by window in
an aggregate that combines before its shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattsweep.llm import texts as tx
from wattsweep.session import new_run_dir

# Different surroundings of one anchor that are compared within a task; beyond it, by aggregate.
IN_TASK_STRINGS = 5_000

RUNS = ("row_id long, version int, anchor long, run long, first int, n_windows int, "
        "lead int, from_byte int, n_bytes int")
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
RUN = ["anchor", "run"]
MARKS = "anchor long, run long, lo int, hi int"


@dataclass(frozen=True)
class Windows:
    """What a window is: ``size`` units of ``unit`` (byte or word), anchored in its first ``reach``."""

    unit: str
    size: int
    reach: int
    gram: int

    def units(self, data: np.ndarray, offsets: np.ndarray):
        """Code, first byte and end byte of every unit, and the first unit of each text."""
        if self.unit == "byte":
            at = np.arange(len(data))
            return tx.BYTE_CODES[data], at, at + 1, offsets
        starts, ends, first = tx.word_bounds(data, offsets)
        return tx.word_codes(data, starts, ends), starts, ends, first


def row_key() -> list[F.Column]:
    """Identity of a document row: its id and a hash of its text.  Rows equal in both are copies."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id"),
            F.hash("text").alias("version")]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared work folder and read back, so that lost executors cost no earlier work.

    The shuffle files behind it are dropped at once instead of when the driver collects garbage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values, from running minima of blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def _runs_of(part: pa.RecordBatch, w: Windows, names: list[str]) -> pa.RecordBatch | None:
    data, offsets = tx.text_buffer(part.column("text"))
    codes, begin, end, first = w.units(data, offsets)
    if len(codes) < w.size:
        return None
    roll = tx.Rolling(codes)
    at = np.arange(len(codes) - w.gram + 1)
    # The place in the low bits settles equal hashes in favour of the leftmost, and tells where it is.
    low = np.uint64(max(1, int(len(at)).bit_length()))
    ranked = (roll(at, at + w.gram) >> low << low) | at.astype(np.uint64)
    anchor = (_least(ranked, w.reach) & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    start = np.flatnonzero(np.arange(len(codes)) + w.size <= first[1:][doc])
    if not len(start):
        return None
    anchor, doc = anchor[start], doc[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    lo = np.flatnonzero(new)
    hi = np.append(lo[1:], len(start))
    a, doc, p, q = anchor[lo], doc[lo], start[lo], start[hi - 1] + w.size
    core = a + w.size - w.reach + 1
    anchors = tx.signed(roll(a, core))
    if names == ["anchor"]:
        return pa.RecordBatch.from_arrays([pa.array(anchors)], names=names)
    rows = part.select(["row_id", "version"]).take(pa.array(doc))
    columns = [anchors, tx.signed(tx.digests(data if w.unit == "byte" else codes, p, q)[:, 0].copy()), p - first[doc], hi - lo,
               begin[a] - begin[p], begin[p] - offsets[doc], end[q - 1] - begin[p]]
    kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 5]
    return pa.RecordBatch.from_arrays(
        [*rows.columns, *(pa.array(c).cast(k) for c, k in zip(columns, kinds))], names=names)


def window_runs(docs: DataFrame, w: Windows, schema: str = RUNS) -> DataFrame:
    """Runs of windows that share an anchor: hash of what all of them hold, and of all they cover."""
    names = [x.split()[0] for x in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                if (out := _runs_of(part, w, names)) is not None:
                    yield out

    return docs.select(*row_key(), "text").mapInArrow(scan, schema)


def _window_hashes(strings: pa.Array, w: Windows):
    """String, place in it and two hashes of every window in packed strings."""
    data, offsets = tx.text_buffer(strings)
    codes, _, _, first = w.units(data, offsets)
    counts = np.maximum(np.diff(first) - w.size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = first[owner] + place
    found = tx.digests(data if w.unit == "byte" else codes, at, at + w.size)
    return owner, place, found[:, 0].copy(), found[:, 1].copy()


def _ranges(batch: pa.RecordBatch, owner: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Join neighbouring repeated windows of a string into ranges."""
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    lo = np.flatnonzero(new)
    hi = np.append(lo[1:], len(owner)) - 1
    rows = batch.select(RUN).take(pa.array(owner[lo]))
    return pa.RecordBatch.from_arrays(
        [*rows.columns, pa.array(place[lo].astype(np.int32)),
         pa.array((place[hi] + 1 if len(lo) else place[hi[:0]]).astype(np.int32))],
        names=[*RUN, "lo", "hi"])


def _compare_sorted(w: Windows, max_bytes: int = 1 << 21):
    """Sort the windows of all strings that share an anchor, and mark those found at least twice.

    Rows of an anchor arrive together.  They are taken in blocks of whole anchors.
    """

    def marks(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, place, h1, h2 = _window_hashes(batch.column("packed"), w)
        order = np.lexsort((h2, h1))
        a, b = h1[order], h2[order]
        same = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
        again = np.zeros(len(order), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        again = np.flatnonzero(again)
        return _ranges(batch, owner[again], place[again])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for part in tx.slices(batch, "packed", max_bytes):
                if size >= max_bytes:
                    last = held[-1].column("anchor")[-1].as_py()
                    other = np.flatnonzero(part.column("anchor").to_numpy() != last)
                    cut = int(other[0]) if len(other) else len(part)
                    held.append(part.slice(0, cut))
                    part = part.slice(cut)
                    if len(part):
                        yield marks(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                        held, size = [], 0
                if len(part):
                    held.append(part)
                    size += part.column("packed").nbytes
        if held and sum(map(len, held)):
            yield marks(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return run


def _compare_counted(strings: DataFrame, w: Windows) -> DataFrame:
    """The same marks by counting single windows, for anchors with very many surroundings."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "packed"):
                owner, place, h1, h2 = _window_hashes(part.column("packed"), w)
                rows = part.select(RUN).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(place.astype(np.int32)), pa.array(tx.signed(h1)),
                     pa.array(tx.signed(h2))], names=[*RUN, "lo", "h1", "h2"])

    single = strings.mapInArrow(explode, "anchor long, run long, lo int, h1 long, h2 long")
    again = single.groupBy("h1", "h2").count().filter("count > 1").select("h1", "h2")
    return (single.join(again, ["h1", "h2"], "left_semi")
            .select(*RUN, "lo", (F.col("lo") + 1).alias("hi")))


def repeated_windows(docs: DataFrame, w: Windows,
                     partition: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Windows found at least twice, as ranges of starts: ``row_id, version, spans array<lo, hi>``.

    ``partition`` spreads packed strings over tasks, all of an anchor to one task and next to each
    other.  Ranges may touch or overlap.  Rows of ``docs`` without a repeated window are absent.
    """
    # Written first: Spark splits a skewed join only where neither side comes straight from an aggregate.
    shared = written(window_runs(docs, w, "anchor long").groupBy("anchor").count()
                     .filter("count > 1").select("anchor"), "shared-anchors")
    runs = written(window_runs(docs, w).join(shared, "anchor", "left_semi"), "window-runs")
    kinds = runs.groupBy(*RUN).agg(
        F.count("*").alias("n"),
        F.min(F.struct("row_id", "version", "from_byte", "n_bytes", "lead", "n_windows")).alias("at"))
    per_anchor = kinds.groupBy("anchor").agg(F.count("*").alias("n_kinds"))
    kinds = written(kinds.join(per_anchor, "anchor"), "run-kinds")

    whole = kinds.filter("n > 1").select(*RUN, F.lit(0).alias("lo"), F.col("at.n_windows").alias("hi"))
    unclear = kinds.filter("n_kinds > 1").select(*RUN, "n_kinds", "at.*")
    strings = (docs.select(*row_key(), F.col("text").cast("binary").alias("bytes"))
               .join(unclear, ["row_id", "version"])
               .select(*RUN, "n_kinds", "lead",
                       F.substring("bytes", F.col("from_byte") + 1, F.col("n_bytes")).alias("packed")))
    strings = written(strings, "packed-strings").dropDuplicates(RUN)
    few = partition(strings.filter(F.col("n_kinds") <= IN_TASK_STRINGS))
    marks = (whole
             .unionByName(few.select(*RUN, "packed").mapInArrow(_compare_sorted(w), MARKS))
             .unionByName(_compare_counted(strings.filter(F.col("n_kinds") > IN_TASK_STRINGS), w)))
    # One row per run, so that the join makes no more rows than there are runs.
    marks = written(marks.groupBy(*RUN).agg(F.collect_set(F.struct("lo", "hi")).alias("ranges")), "run-marks")
    in_text = F.transform("ranges", lambda x: F.struct((x["lo"] + F.col("first")).alias("lo"),
                                                       (x["hi"] + F.col("first")).alias("hi")))
    found = (runs.join(marks, RUN).select("row_id", "version", in_text.alias("ranges")).distinct()
             .groupBy("row_id", "version").agg(F.flatten(F.collect_list("ranges")).alias("spans")))
    return written(found, "repeated-windows")


def _covered(spans: pa.Array, first: np.ndarray, size: int) -> np.ndarray:
    """Which units of all texts are covered by the windows whose starts lie in their spans."""
    edges = np.zeros(first[-1] + size + 1, np.int64)
    doc = np.repeat(first[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
    flat = spans.flatten()
    np.add.at(edges, doc + pc.struct_field(flat, "lo").to_numpy(), 1)
    np.add.at(edges, doc + pc.struct_field(flat, "hi").to_numpy() + size - 1, -1)
    return np.cumsum(edges)[:first[-1]] > 0


def _cut(part: pa.RecordBatch, w: Windows) -> pa.RecordBatch:
    data, offsets = tx.text_buffer(part.column("text"))
    _, begin, _, first = w.units(data, offsets)
    gone = _covered(part.column("spans"), first, w.size)
    n_units = np.diff(first)
    sums = np.append(0, np.cumsum(gone))
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    inner = first[1:-1][first[1:-1] < len(gone)]
    opens[inner] = gone[inner]
    opened = np.append(0, np.cumsum(opens))
    # A unit owns the bytes up to the next unit or the end of its text.
    doc = np.repeat(np.arange(len(n_units)), n_units)
    until = np.minimum(np.append(begin[1:], len(data)), offsets[1:][doc]) if len(begin) else begin
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, begin[gone], 1)
    np.add.at(edges, until[gone], -1)
    keep = np.cumsum(edges)[:-1] == 0
    kept_offsets = np.append(0, np.cumsum(keep))[offsets]
    kept = pa.Array.from_buffers(
        pa.large_binary(), len(n_units),
        [None, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(data[keep])])
    return pa.RecordBatch.from_arrays(
        [part.column("doc"), pa.array(n_units.astype(np.int64)),
         pa.array((sums[first[1:]] - sums[first[:-1]]).astype(np.int64)),
         pa.array((opened[first[1:]] - opened[first[:-1]]).astype(np.int64)), kept.cast(pa.binary())],
        names=["doc", "n_units", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame, w: Windows,
                    partition: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Cut every unit that a repeated window covers out of the texts.

    Returns ``doc`` (a struct of all columns but ``text``), ``n_units``, ``n_removed``, ``n_spans``
    (unbroken removed stretches) and ``kept`` (the bytes left; a removed word takes the white space
    after it along).
    """
    found = repeated_windows(docs.select("doc_id", "text"), w, partition)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = (docs.select(*row_key(), rest.alias("doc"), "text")
            .join(found, ["row_id", "version"], "left").select("doc", "text", "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                yield _cut(part, w)

    return rows.mapInArrow(cut, T.StructType([
        rows.schema["doc"], *[T.StructField(c, T.LongType()) for c in ("n_units", "n_removed", "n_spans")],
        T.StructField("kept", T.BinaryType())]))
