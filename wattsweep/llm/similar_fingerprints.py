"""Group near copies by their similarity hashes (SimHash), meeting in the middle of the allowed distance.

A fingerprint has 64 bits.  Each bit is the majority vote of the hashes of a text's word shingles, so that
similar texts differ in few bits.  To find all pairs within a radius, every distinct fingerprint emits every
variant of itself within half that radius.  Two fingerprints within the radius always share a variant.  The
variants are the shuffle key, and at most 65 fingerprints can share one when the radius is two, however many
documents carry them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsweep.llm import texts as tx
from wattsweep.llm.graph import components
from wattsweep.llm.repeats import written

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 2
BITS = 64

def _hashes(shingles) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], np.uint64)


def _votes(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set."""
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes | None, n_words: int = SHINGLE_WORDS) -> int:
    """Bits that more than half of the shingles' hashes have set; repeated shingles vote each time.

    Words are runs of bytes other than the space and the control characters tab to carriage return.
    A text of fewer words is one shingle.  A text without words, or a null text, has no bit set.
    """
    votes, total, words = np.zeros(BITS, np.int64), 0, []
    for piece in tx.pieces(text or b""):
        words += piece.lower().split()  # Bytes: A to Z alone change case, and words end at that white space.
        if len(words) >= n_words:
            hashes = _hashes(zip(*(words[k:] for k in range(n_words))))
            votes += _votes(hashes)
            total += len(hashes)
            words = words[len(words) - n_words + 1:]
    if words and not total:
        votes, total = _votes(_hashes([words])), 1
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def fingerprint_links(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that tie distinct fingerprints within ``radius`` bits together; ``radius`` must be even.

    All holders of a variant are within the radius of each other, so each is tied to the next one only.
    Fingerprints at most ``radius`` bits apart are thus reached from each other over links that all hold.
    """
    if radius < 2 or radius % 2:
        raise ValueError("radius must be a positive even number of bits")
    flips = [sum(1 << bit for bit in bits) for k in range(radius // 2 + 1) for bits in combinations(range(BITS), k)]
    masks = F.array(*[F.lit(x - (1 << BITS) if x >> (BITS - 1) else x).cast("long") for x in flips])
    variants = (marks.select("fingerprint", F.explode(masks).alias("mask"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")))
    holder_before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return (variants.select(holder_before.alias("a"), F.col("fingerprint").alias("b")).filter("a is not null")
            .distinct().filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))


def similar_documents(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or over others.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the least ``doc_id`` of the group,
    for every row of ``docs``.  Only ``doc_id`` and ``text`` are read, so other columns cannot clash.  Null texts and
    texts without words share the fingerprint zero and are linked like any other; repeated rows come back as often
    as they occur; rows without an id take part, and a group of such rows alone has no ``component_id``.  An empty
    table gives no rows.
    """
    marked = written(fingerprints(docs), "fingerprints")
    kinds = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprint-kinds")
    groups = components(fingerprint_links(kinds, radius)).withColumnRenamed("node", "fingerprint")
    kinds = (kinds.join(groups, "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    named = kinds.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = written(kinds.join(named, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the group of near copies that it belongs to."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
