"""Keep documents that pass plain rules and read more like trusted text than like the raw corpus.

Two multinomials over hashed n-grams of bytes are counted on all documents: one on the whole corpus,
one on texts that pass strict rules and so can be trusted.  A document's score is its log-likelihood
ratio between them, divided by its number of n-grams; a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattsweep.llm import texts as tx

GRAM_BYTES = 4
N_SLOTS = 1 << 16
KEEP_FROM = -0.25
MIN_WORDS = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def _later_equals(codes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose code occurs earlier, and places whose code occurs at least twice, in a document."""
    order = np.lexsort((np.arange(len(codes)), codes, doc))
    same = (codes[order][1:] == codes[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    return order[1:][same], np.unique(np.concatenate([order[1:][same], order[:-1][same]]))


def base_counts(column: pa.Array) -> np.ndarray:
    """``BASE`` for each text: words, their code points, symbols, lines equal to an earlier one, and
    words in windows of three words that occur at least twice."""
    data, offsets = tx.text_buffer(column)
    starts, ends, first = tx.word_bounds(data, offsets)
    n_docs = len(offsets) - 1
    doc = np.repeat(np.arange(n_docs), np.diff(first))
    chars = _between(tx.WORD_BYTE[data] & (data & 0xC0 != 0x80), offsets)

    breaks = np.flatnonzero(data == 0x0A)
    line_from = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_doc = np.sort(np.concatenate([np.arange(n_docs), np.searchsorted(offsets, breaks, "right") - 1]))
    line_to = np.sort(np.concatenate([offsets[1:], breaks]))
    full = np.searchsorted(starts, line_to) > np.searchsorted(starts, line_from)
    lines = tx.digests(data, line_from[full], line_to[full])[:, 0]
    again, _ = _later_equals(lines, line_doc[full])

    window = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.empty(0, np.int64)
    _, twice = _later_equals(tx.Rolling(tx.word_codes(data, starts, ends))(window, window + 3), doc[window])
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[window[twice] + k] = True
    return np.column_stack([np.diff(first), chars, _between(_SYMBOL[data], offsets),
                            np.bincount(line_doc[full][again], minlength=n_docs), _between(repeated, first)])


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every n-gram within a text, and its text."""
    at = np.arange(max(0, len(data) - GRAM_BYTES + 1))
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = at[doc[at] == doc[at + GRAM_BYTES - 1]]
    value = np.zeros(len(at), np.uint64)
    for k in range(GRAM_BYTES):
        value = value << np.uint64(8) | data[at + k]
    return (tx.mix(value) % np.uint64(N_SLOTS)).astype(np.int64), doc[at]


def trusted(base: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Strict rules: long enough, almost no symbols or repeats, few capitals."""
    n_words, chars, symbols, dup_lines, repeats = base.T
    return ((n_words >= MIN_WORDS) & (100 * symbols <= n_words) & (dup_lines == 0)
            & (20 * repeats <= n_words) & (10 * upper <= chars))


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw probability for each slot, counted on all documents.

    Each task adds up its own counts, so a fixed number of rows per task is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(N_SLOTS, np.int64), np.zeros(N_SLOTS, np.int64)
        for batch in batches:
            for part in tx.slices(batch, "text"):
                data, offsets = tx.text_buffer(part.column("text"))
                slot, doc = _grams(data, offsets)
                ok = trusted(base_counts(part.column("text")), _between(_UPPER[data], offsets))
                raw += np.bincount(slot, minlength=N_SLOTS)
                good += np.bincount(slot[ok[doc]], minlength=N_SLOTS)
        slot = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(raw[slot]), pa.array(good[slot])],
                                         names=["slot", "raw", "good"])

    rows = (docs.select("text").mapInArrow(count, "slot long, raw long, good long")
            .groupBy("slot").agg(F.sum("raw"), F.sum("good")).collect())  # at most N_SLOTS rows
    raw, good = np.ones(N_SLOTS), np.ones(N_SLOTS)
    for slot, n, m in rows:
        raw[slot] += n
        good[slot] += m
    if good.sum() == N_SLOTS:
        return np.zeros(N_SLOTS)
    return np.log(good / good.sum()) - np.log(raw / raw.sum())


def judge(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc`` (struct of all columns but the text), the base counts, ``base_failed``, ``score``, ``kept``.

    A null text counts as empty, fails the base rules and scores 0.  Where no text can be trusted, every
    score is 0 and the base rules decide alone.
    """
    ratio = log_ratios(docs)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(rest.alias("doc"), "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                slot, doc = _grams(*tx.text_buffer(part.column("text")))
                n = np.maximum(np.bincount(doc, minlength=len(part)), 1)
                scores = np.bincount(doc, ratio[slot], len(part)) / n
                base = [pa.array(x.astype(np.int64)) for x in base_counts(part.column("text")).T]
                yield pa.RecordBatch.from_arrays([part.column("doc"), *base, pa.array(scores)],
                                                 names=["doc", *BASE, "score"])

    judged = rows.mapInArrow(score, T.StructType([
        rows.schema["doc"], *[T.StructField(x, T.LongType()) for x in BASE],
        T.StructField("score", T.DoubleType())]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= keep_from))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc.doc_id", *BASE, "base_failed", "kept", "score")
