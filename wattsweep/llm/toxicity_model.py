"""Find toxic documents and their toxic sentences when only whole documents are labelled.

A sentence's score comes from its words; a document is toxic unless all of its sentences are clean
(noisy-or).  Training sees labels of documents only, and the sentences that cause them emerge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattsweep.llm import texts as tx
from wattsweep.llm.labelled import bucket, labelled_sample

# Labelled documents that training reads at most.  Their hashed words reach the driver.
MAX_TRAINING_ROWS = 10_000
N_SLOTS = 1 << 20
# A longer word also counts by its first bytes, so that inflected forms share what is learned.
STEM_BYTES = (5, 7)
FLAG_FROM = 0.5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[0x80:] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?\n"]] = True


def words_of_sentences(column: pa.Array):
    """Hashed lower-case words and stems with their sentences, for all texts; text and first byte of each sentence.

    Words are runs of letters.  A sentence ends at ``.``, ``!``, ``?``, a line break or the text's end.
    """
    data, offsets = tx.text_buffer(column)
    data = _LOWER[data]
    letter = _LETTER[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begin, end = letter.copy(), letter.copy()
    begin[1:] &= ~letter[:-1] | first[1:-1]
    end[:-1] &= ~letter[1:] | first[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    codes = tx.Rolling(tx.BYTE_CODES[data])
    forms = [(np.arange(len(starts)), ends)]
    for size in STEM_BYTES:
        longer = np.flatnonzero(ends - starts > size)
        forms.append((longer, starts[longer] + size))
    word = np.concatenate([w for w, _ in forms])
    slot = (codes(starts[word], np.concatenate([e for _, e in forms])) % np.uint64(N_SLOTS)).astype(np.int32)
    opens = first[:-1].copy()
    opens[1:] |= _STOP[data[:-1]]
    number = np.cumsum(opens)[starts[word]] - 1
    used, sentence = np.unique(number, return_inverse=True)
    at = np.flatnonzero(opens)[used]
    return slot, sentence, np.searchsorted(offsets, at, "right") - 1, at, data, offsets


# Bias of a model without examples of both kinds: no text is long enough to seem toxic then.
NOTHING_LEARNT = -28.0


@dataclass(frozen=True)
class Words:
    """Weight of each word slot and of a sentence as such."""

    weight: np.ndarray
    bias: float

    def sentences(self, slot: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        total = np.bincount(sentence, self.weight[slot], n) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def noisy_or(p: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    return -np.expm1(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), n))


def train(slot: np.ndarray, sentence: np.ndarray, doc: np.ndarray, label: np.ndarray,
          rounds: int = 600, rate: float = 0.3, shrink: float = 0.01, min_docs: int = 4) -> Words:
    """Gradient steps on the log loss of noisy-or scores, with small weights drawn to zero.

    The pull to zero is ``shrink`` over the root of the number of documents.
    Words of fewer than ``min_docs`` documents keep the weight 0.  Without both labels the model
    gives every sentence the same low score.
    """
    weight = np.zeros(N_SLOTS)
    if not len(slot) or label.min() == label.max():
        return Words(weight, NOTHING_LEARNT)
    share = (label.sum() + 1) / (len(label) + 2)
    bias = float(np.log(share * len(label) / len(doc)))
    pairs = np.unique(doc[sentence] * np.int64(N_SLOTS) + slot)
    common = np.bincount(pairs % N_SLOTS, minlength=N_SLOTS) >= min_docs
    slot, sentence = slot[common[slot]], sentence[common[slot]]
    kinds, word = np.unique(slot, return_inverse=True)
    shrink /= np.sqrt(len(label))
    w, seen, bias_seen = np.zeros(len(kinds)), np.full(len(kinds), 1e-8), 1e-8
    for k in range(rounds):
        if k % 40 == 39:  # Words drawn to zero by now stay there, which makes later rounds cheap.
            live = w != 0
            slot_of = np.cumsum(live) - 1
            stay = live[word]
            word, sentence = slot_of[word[stay]], sentence[stay]
            kinds, w, seen = kinds[live], w[live], seen[live]
        p = 1 / (1 + np.exp(-np.clip(np.bincount(sentence, w[word], len(doc)) + bias, -30, 30)))
        total = np.clip(noisy_or(p, doc, len(label)), 1e-9, 1 - 1e-9)
        pull = np.where(label == 1, (1 - total) / total, -1.0)[doc] * p / len(label)
        step = np.bincount(word, pull[sentence], len(kinds))
        seen += step**2
        scale = rate / np.sqrt(seen)
        w += scale * step
        w = np.sign(w) * np.maximum(np.abs(w) - scale * shrink, 0)
        bias_seen += pull.sum() ** 2
        bias += rate / 3 * pull.sum() / np.sqrt(bias_seen)
    weight[kinds] = w
    return Words(weight, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Words:
    """Train on ``labels.toxic`` of documents.  Only texts are inputs."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                slot, sentence, doc, *_ = words_of_sentences(part.column("text"))
                key = np.unique(sentence * np.int64(N_SLOTS) + slot)
                sentence, slot = key // N_SLOTS, (key % N_SLOTS).astype(np.int32)
                cuts = np.searchsorted(doc[sentence], np.arange(len(part) + 1))
                lists = [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(v))
                         for v in (slot, sentence.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*lists, part.column("label")], names=["slot", "sentence", "label"])

    rows = (labelled_sample(docs, labels, "toxic", max_rows)
            .mapInArrow(hashed, "slot array<int>, sentence array<int>, label int").toArrow())
    label = rows["label"].to_numpy().astype(float)
    slot, sentence, doc, n = [], [], [], 0
    for k, (a, b) in enumerate(zip(rows["slot"], rows["sentence"])):
        kinds, place = np.unique(b.values.to_numpy(), return_inverse=True)
        slot.append(a.values.to_numpy())
        sentence.append((place + n).astype(np.int32))
        doc.append(np.full(len(kinds), k, np.int32))
        n += len(kinds)
    join = lambda x: np.concatenate([np.empty(0, np.int32), *x])
    slot, sentence, doc = join(slot), join(sentence), join(doc)
    del rows
    return train(slot, sentence, doc, label)


def score_toxicity(docs: DataFrame, model: Words, flag_from: float = FLAG_FROM) -> DataFrame:
    """``doc_id``, other columns but the text, ``score`` and the ``sentences`` that reach ``flag_from``.

    A sentence comes with its first byte in the UTF-8 text, its text and its score.  Null and empty
    texts score 0.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(rest.alias("doc"), "text")
    found = pa.struct([("from_byte", pa.int32()), ("text", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                slot, sentence, doc, at, _, offsets = words_of_sentences(part.column("text"))
                key = np.unique(sentence * np.int64(N_SLOTS) + slot)
                p = model.sentences(key % N_SLOTS, key // N_SLOTS, len(doc))
                raw = tx.text_buffer(part.column("text"))[0]
                flagged: list[list[dict]] = [[] for _ in range(len(part))]
                for k in np.flatnonzero(p >= flag_from):
                    until = at[k + 1] if k + 1 < len(at) and doc[k + 1] == doc[k] else offsets[doc[k] + 1]
                    flagged[doc[k]].append({"from_byte": at[k] - offsets[doc[k]], "score": p[k], "text":
                                            raw[at[k]:until].tobytes().decode("utf-8", "replace").strip()})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(noisy_or(p, doc, len(part))),
                     pa.array(flagged, pa.list_(found))], names=["doc", "score", "sentences"])

    return rows.mapInArrow(run, T.StructType([
        rows.schema["doc"], T.StructField("score", T.DoubleType()), T.StructField(
            "sentences", T.ArrayType(T.StructType([
                T.StructField("from_byte", T.IntegerType()), T.StructField("text", T.StringType()),
                T.StructField("score", T.DoubleType())])))]))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of training, to judge the scores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(bucket(5) != 0))
    rows = docs.withColumn("held_out", F.coalesce(bucket(5) == 0, F.lit(False)))
    return score_toxicity(rows, model).select(
        "doc.doc_id", "doc.held_out", "score",
        (F.col("score") >= FLAG_FROM).cast("int").alias("predicted"), "sentences")
