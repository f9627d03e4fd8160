"""Removal of repeated passages and strings against a direct count of every window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from wattsweep.llm import repeats
from wattsweep.llm.passage_dedup import passage_removal, remove_repeated_passages
from wattsweep.llm.suffix_dedup import remove_repeated_strings, string_removal

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, size, units):
    """Doc id to (units, removed, kept units), by counting every window of the corpus."""
    cut = [(i, units(t or "")) for i, t in rows]
    seen = Counter(tuple(u[k:k + size]) for _, u in cut for k in range(len(u) - size + 1))
    out = []
    for i, u in cut:
        gone = [False] * len(u)
        for k in range(len(u) - size + 1):
            if seen[tuple(u[k:k + size])] > 1:
                gone[k:k + size] = [True] * size
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(u), sum(gone), runs, [x for x, g in zip(u, gone) if not g]))
    return out


def made_up_rows(seed, n=60):
    """Invented texts with shared passages, copies, periods, nulls, repeated rows and odd spaces."""
    rng = random.Random(seed)
    vocabulary = ["é", "a", "bb", "naïve", "x" * 30, "der", "ça", *[f"w{k}" for k in range(400)]]
    text = lambda k: "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(k))
    shared = [text(rng.randint(6, 40)) for _ in range(5)]
    rows = [(k, "".join(rng.choice([text(rng.randint(0, 30)), rng.choice(shared)]) for _ in range(4)))
            for k in range(n)]
    rows += [(n, None), (n + 1, ""), (n + 2, " \n "), (n + 3, "la " * 60), (n + 4, rows[0][1]),
             (n + 4, rows[0][1]), (n + 4, rows[1][1]), (None, rows[2][1]), (n + 6, "z" * 300)]
    return rows


@pytest.mark.parametrize("in_task", [repeats.IN_TASK_STRINGS, 1])
def test_passages_match_a_count_of_all_windows(spark, monkeypatch, in_task):
    monkeypatch.setattr(repeats, "IN_TASK_STRINGS", in_task)
    rows = made_up_rows(1)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, text string, anchor string, n_words int")
    got = Counter((r.doc.doc_id, r.n_words, r.n_removed, r.n_spans, " ".join(WORD.findall(r.text)))
                  for r in remove_repeated_passages(docs, 9).collect())
    assert got == Counter((*r[:4], " ".join(r[4])) for r in brute(rows, 9, WORD.findall))


@pytest.mark.parametrize("in_task", [repeats.IN_TASK_STRINGS, 1])
def test_strings_match_a_count_of_all_windows(spark, monkeypatch, in_task):
    monkeypatch.setattr(repeats, "IN_TASK_STRINGS", in_task)
    rows = made_up_rows(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                  for r in remove_repeated_strings(docs, 50).collect())
    assert got == Counter((*r[:4], bytes(r[4])) for r in brute(rows, 50, lambda t: list(t.encode())))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_repeated_strings(docs).count() == 0


def test_digests_on_the_shared_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    sha = lambda b: hashlib.sha256(b).hexdigest()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_removal(spark, folder).collect()}
    assert got == {i: (n, m, sha(" ".join(k).encode())) for i, n, m, _, k in brute(rows, 35, WORD.findall)}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in string_removal(spark, folder).collect()}
    assert sum(r[1] for r in got.values()) > 0
    assert got == {i: (n, m, s, sha(bytes(k)))
                   for i, n, m, s, k in brute_strings(rows, 400)}


def brute_strings(rows, size):
    cut = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(hash(u[k:k + size]) for _, u in cut for k in range(len(u) - size + 1))
    for i, u in cut:
        gone = bytearray(len(u))
        for k in range(len(u) - size + 1):
            if seen[hash(u[k:k + size])] > 1:
                gone[k:k + size] = b"\1" * size
        runs = len(re.findall(b"\1+", bytes(gone)))
        yield i, len(u), sum(gone), runs, bytes(x for x, g in zip(u, gone) if not g)


def alternating(a, b, doublings):
    """A text of two letters in an order for which sums modulo a power of two always clash with the exchanged letters."""
    text = [a, b]
    for _ in range(doublings - 1):
        text += [b if x == a else a for x in text]
    return "".join(text)


def test_different_beginnings_stay(spark):
    shared = "".join(random.Random(4).choice("abcdefgh ") for _ in range(600))
    rows = [(1, alternating("x", "y", 8) + shared), (2, alternating("y", "x", 8) + shared)]
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.n_bytes, r.n_removed, bytes(r.kept).decode()) for r in sorted(got, key=lambda r: r.doc.doc_id)] == [
        (856, 600, t[:256]) for _, t in rows]


def test_long_words_are_told_apart(spark):
    words = " ".join(f"w{k}" for k in range(34))
    rows = [(1, f"{alternating('x', 'y', 10)} {words}"), (2, f"{alternating('y', 'x', 10)} {words}")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0]
