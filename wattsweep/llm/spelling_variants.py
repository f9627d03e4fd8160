"""Group spelling variants: words one edit apart, found by asymmetric chunks and grams.

Two words one edit apart, the first no longer than the second, are found so.  The first is cut into two disjoint
chunks.  One edit leaves a chunk whole, and the second word holds it as a gram at the same place or shifted by one.
So the first word is sent under its chunks, the second under those of its positional grams that lie within a shift
of one, and both meet in a join.  Where very many words share a chunk, what is left of them is cut in the same way
again, so that no bucket grows into a comparison of all its pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsweep.llm import texts as tx
from wattsweep.llm.repeats import written

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10
BUCKET_PAIRS = 20_000  # Comparisons within a bucket before it is cut again.
FLUSH_WORDS = 200_000

LETTERS = "a-zA-ZÀ-ÿ"


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, with A to Z in lower case, and how often each occurs."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for piece in tx.pieces(text.as_py() or b""):
                    counts.update(run_of_letters.findall(piece.lower().decode("utf-8", "replace")))
                if len(counts) >= FLUSH_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _whole_words(words: DataFrame) -> DataFrame:
    """Every word as a giver of chunks, and as a giver of grams to words as long and to words one letter shorter."""
    roles = F.array(F.struct(F.lit(False).alias("grams"), F.lit(0).alias("extra")),
                    F.struct(F.lit(True).alias("grams"), F.lit(0).alias("extra")),
                    F.struct(F.lit(True).alias("grams"), F.lit(1).alias("extra")))
    return (words.select("word", "n", F.explode(roles).alias("role")).select("word", "n", "role.*")
            .withColumn("key", F.xxhash64(F.length("word") - F.col("extra"))).withColumn("rest", F.col("word")))


def _cut(rows: DataFrame) -> DataFrame:
    """Send every row once under the left and once under the right chunk of its ``rest``, keeping the other part.

    ``extra`` is the number of letters that the giver of grams has more than the giver of chunks; it shifts the
    right gram.
    """
    length = F.length("rest")
    left = F.floor((length - F.col("extra")) / 2).cast("int")
    right = length - F.col("extra") - left
    sides = F.array(
        F.struct(F.xxhash64("key", F.lit(0), F.col("rest").substr(F.lit(1), left)).alias("key"),
                 F.col("rest").substr(left + 1, length).alias("rest")),
        F.struct(F.xxhash64("key", F.lit(1), F.col("rest").substr(length - right + 1, right)).alias("key"),
                 F.col("rest").substr(F.lit(1), length - right).alias("rest")))
    return (rows.withColumn("side", F.explode(sides))
            .select("word", "n", "grams", "extra", "side.key", "side.rest"))


def _compare(rows: DataFrame) -> DataFrame:
    """Pairs of one bucket that are exactly one edit apart."""
    a = rows.filter(~F.col("grams")).select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = rows.filter("grams").select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), "extra")
    return (a.join(b, "key").filter((F.col("extra") == 1) | (F.col("a") < F.col("b")))
            .filter(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b"))


def near_words(words: DataFrame, bucket_pairs: int = BUCKET_PAIRS) -> DataFrame:
    """All pairs ``a, n_a, b, n_b`` of distinct words that differ by one inserted, deleted or replaced letter."""
    rows, found = _whole_words(words), None
    while True:
        rows = written(_cut(rows), "word-chunks")
        work = F.count_if(~F.col("grams")) * F.count_if("grams")
        buckets = written(rows.groupBy("key").agg(
            work.alias("work"), (F.min(F.xxhash64("word")) < F.max(F.xxhash64("word"))).alias("several"),
            F.max(F.length("rest") - F.col("extra")).alias("left"))
            .filter("several and work > 0")
            .select("key", ((F.col("work") > bucket_pairs) & (F.col("left") > 1)).alias("again")), "word-buckets")
        rows = rows.join(buckets, "key")
        pairs = written(_compare(rows.filter(~F.col("again"))), "near-words")
        found = pairs if found is None else found.union(pairs)
        if buckets.filter("again").isEmpty():
            return found.distinct()
        rows = rows.filter("again").drop("again")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms.  Every pass doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not roots.filter("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Tie rare words to the frequent word that they are probably a variant of.

    Words are runs of Latin letters with at least ``min_length`` letters and ``min_count`` occurrences.  Returns
    ``word``, ``form`` (the most frequent word one edit away, the first in code-point order among equals, if it occurs at
    least ``ratio`` times as often; else null), ``root`` (the last word reached over forms, or the word itself),
    ``n``, ``n_near`` (words one edit away) and ``form_n`` (occurrences of the form, or null).

    Only ``text`` is read, so other columns cannot clash.  Null and empty texts hold no words, repeated rows count
    each time, and an empty table gives no rows.
    """
    words = written(word_counts(docs, min_length, min_count), "word-counts")
    pairs = near_words(words)
    near = (pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n"))
            .union(pairs.select("b", "a", "n_a")))
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
