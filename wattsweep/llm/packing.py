"""Pack tokenised documents into training sequences of one length by cutting-stock patterns.

Documents give whole sequences first; what is left of each is a tail.  A linear program over the
histogram of tail lengths decides how often to use each pattern of lengths; its columns are
generated by a knapsack that prices lengths with the program's duals.  Patterns used a whole number of
times are filled with ranked documents.  The few tails left over are laid end to end and cut.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsweep.llm.repeats import written

SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
END = "<|endoftext|>"
# How this vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte-level BPE never merges across the start of a space before other text, so such chunks can be
# encoded alone.  White space is what Unicode calls so.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]"
MAX_REMEMBERED = 800_000
# Whole sequences are numbered by task from here on, above all sequences made of tails.
WHOLE_FROM = 1 << 42
# Tail lengths are planned in steps of this many tokens; a pattern wastes less than a step per tail.
STEP = 8


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1 characters stand for
    themselves, and the letters from U+0100 on for the other bytes in order."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenBytes:
    """Token ids of texts as little-endian 32-bit bytes.  Ids of frequent chunks are remembered.

    ``vocabulary`` is a tokenizer file in JSON of a byte-level BPE whose ids rise in the order of its merges, so the ids
    say all that merging needs.  They equal those of the ``tokenizers`` library, which takes about half as long again.
    """

    def __init__(self, vocabulary: str) -> None:
        tokenizer, byte = json.loads(vocabulary), _letter_bytes()
        special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        ranks = {bytes(byte[letter] for letter in token): n
                 for token, n in tokenizer["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.chunks = re.compile(CHUNK).findall
        self.known: dict[str, bytes] = {}

    def _encode(self, chunk: str) -> bytes:
        ids = self.encoding.encode_ordinary(chunk)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        if END in text:
            ids = self.encoding.encode(text, allowed_special="all")
            return struct.pack(f"<{len(ids)}I", *ids)
        chunks = self.chunks(text)
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        for chunk in set(chunks):
            if chunk not in self.known:
                self.known[chunk] = self._encode(chunk)
        return b"".join(map(self.known.__getitem__, chunks))


TOKENS = ("doc_id long, doc_tokens long, whole array<long>, tail binary, tail_tokens int, "
          "task long, nth long")


def tokenised(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """Per document: checksums of its whole sequences, its tail, and its number among equal tails of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = TokenBytes(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(size, np.int64)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(text or "") + b"\0\0\0\0"
                    n, step = len(ids) // 4, 4 * size
                    until = n // size * step
                    whole = [zlib.crc32(ids[k:k + step]) for k in range(0, until, step)]
                    tail = n % size
                    rows.append((doc_id, n, whole, ids[until:], tail, task, seen[tail]))
                    seen[tail] += 1
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(),
                         pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=[x.split()[0] for x in TOKENS.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, TOKENS)


def _knapsack(lengths: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """How many of each length the most valuable full or part-full sequence holds."""
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fit = np.searchsorted(lengths, room, "right")
        best[room] = best[room - 1]
        if fit:
            worth = best[room - lengths[:fit]] + prices[:fit]
            k = int(worth.argmax())
            if worth[k] > best[room]:
                best[room], choice[room] = worth[k], k
    counts, room = np.zeros(len(lengths), np.int64), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= lengths[choice[room]]
    return counts


def patterns(demand: np.ndarray, size: int, rounds: int = 3_000, gap: float = 1e-3):
    """Column generation: patterns and how often the linear program uses each.

    ``demand[l]`` counts tails of length ``l``.  The revised simplex method keeps the inverse of the
    basis; it ends when no pattern can save more than ``gap`` of the sequences.
    """
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return lengths, np.zeros((0, 0), np.int64), np.zeros(0)
    copies = size // lengths
    columns = np.diag(copies)
    inverse = np.diag(1.0 / copies)
    amount = demand[lengths] / copies
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        # A hair of worth per token prefers full sequences among equals.
        column = _knapsack(lengths, np.where(prices > 0, prices + 1e-9 * lengths, -1), size)
        if column @ prices <= 1 + gap:
            break
        change = inverse @ column
        usable = change > 1e-9
        ratio = np.where(usable, amount / np.where(usable, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[:, out] = column
    return lengths, columns.T, amount


def plan(demand: np.ndarray, size: int) -> tuple[list[tuple[int, ...]], np.ndarray, int]:
    """Blocks ``(steps, first rank, last rank + 1, per sequence, first sequence, place)``.

    ``demand`` counts tails by their length in steps, of which ``size`` fill a sequence.  Only patterns
    that fill one are used.  Also returns how many tails of each length the blocks take, and the
    number of sequences.
    """
    lengths, found, amount = patterns(demand, size)
    left, blocks, n_sequences = demand.copy(), [], 0
    used = np.zeros_like(demand)
    for part in (np.floor(amount + 1e-6), np.ceil(amount)):
        for k in np.argsort(np.floor(amount) - amount, kind="stable"):
            pattern = found[k]
            inside = np.flatnonzero(pattern)
            if pattern @ lengths != size:
                continue
            times = int(min(part[k], (left[lengths[inside]] // pattern[inside]).min()))
            if times <= 0:
                continue
            place = 0
            for i in inside:
                length, count = int(lengths[i]), int(pattern[i])
                first = int(used[length])
                blocks.append((length, first, first + count * times, count, n_sequences, place))
                used[length] += count * times
                left[length] -= count * times
                place += count
            n_sequences += times
    return blocks, used, n_sequences


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of every document in a sequence of ``size`` tokens.

    A document's tokens end with the id 0.  Returns one row per piece: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence.  A sequence has less than a step of padding for each of its tails; the last may have more.  A null or empty text is the
    single id 0; repeated rows are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    tokens = written(tokenised(docs, vocabulary, size), "tokens")
    tails = tokens.filter("tail_tokens > 0")
    per_task = written(tails.groupBy("tail_tokens", "task").agg(F.count("*").alias("n")), "tail-counts")
    demand = np.zeros(size, np.int64)
    for length, n in per_task.groupBy("tail_tokens").agg(F.sum("n")).collect():  # at most size - 1 rows
        demand[length] = n
    exact = np.arange(size)
    steps = -(-exact // STEP)
    blocks, used, n_sequences = plan(np.bincount(steps, demand, -(-size // STEP) + 1).astype(np.int64),
                                     size // STEP)
    # Tails of one planned length are ranked by their exact length, so whole exact lengths are taken first.
    smaller = np.cumsum(demand) - demand
    smaller -= smaller[np.searchsorted(steps, steps)]
    taken = np.clip(used[steps] - smaller, 0, demand)

    before = Window.partitionBy("tail_tokens").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("tail_tokens", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # Both small tables have a few rows for each possible length, whatever the number of documents.
    placed = spark.createDataFrame(
        blocks, "steps int, from_rank long, to_rank long, each long, sequence long, place long")
    loose = (demand - taken) * exact
    by_length = spark.createDataFrame(
        [(k, int(steps[k]), int(smaller[k]), int(taken[k]), int(loose[:k].sum())) for k in range(1, size)],
        "tail_tokens int, steps int, smaller long, taken long, loose_from long")
    ranked = (tails.join(ranks, ["tail_tokens", "task"]).join(F.broadcast(by_length), "tail_tokens")
              .withColumn("nth", F.col("before") + F.col("nth")).withColumn("rank", F.col("smaller") + F.col("nth")))
    length = F.col("tail_tokens").cast("long")
    start = F.col("doc_tokens") - length

    in_block = F.col("rank") - F.col("from_rank")
    in_order = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    by_pattern = (ranked.filter("nth < taken").join(F.broadcast(placed), "steps")
                  .filter("rank >= from_rank and rank < to_rank")
                  .select("doc_id", start.alias("start"), length.alias("length"),
                          F.crc32("tail").alias("ids_crc32"), "doc_tokens",
                          (F.col("sequence") + F.floor(in_block / F.col("each"))).alias("sequence_id"),
                          (F.col("place") + in_block % F.col("each")).alias("slot"))
                  .withColumn("offset", F.coalesce(F.sum("length").over(in_order), F.lit(0))))

    at = F.col("loose_from") + (F.col("nth") - F.col("taken")) * length
    offset, sequence = at % size, n_sequences + F.floor(at / size)
    fits = F.least(length, size - offset)
    piece = lambda skip, length, sequence, offset: F.struct(
        skip.cast("long").alias("skip"), length.alias("length"), sequence.alias("sequence_id"),
        offset.cast("long").alias("offset"))
    end_to_end = (ranked.filter("nth >= taken")
                  .withColumn("piece", F.explode(F.filter(F.array(
                      piece(F.lit(0), fits, sequence, offset),
                      piece(fits, length - fits, sequence + 1, F.lit(0))), lambda x: x["length"] > 0)))
                  .select("doc_id", (start + F.col("piece.skip")).alias("start"), "piece.length",
                          F.crc32(F.substring("tail", (4 * F.col("piece.skip") + 1).cast("int"),
                                              (4 * F.col("piece.length")).cast("int"))).alias("ids_crc32"),
                          "doc_tokens", "piece.sequence_id", "piece.offset"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    whole = (tokens.select("doc_id", "doc_tokens", F.posexplode("whole").alias("k", "ids_crc32"))
             .withColumn("start", F.col("k").cast("long") * size)
             .withColumn("length", F.lit(size).cast("long"))
             .withColumn("sequence_id", WHOLE_FROM + F.monotonically_increasing_id())
             .withColumn("offset", F.lit(0).cast("long")))
    return whole.select(names).union(by_pattern.select(names)).union(end_to_end.select(names))


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file; without a path, the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
