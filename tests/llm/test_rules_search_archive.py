"""Quality rules, vector search and web archives against direct computations."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from wattsweep.llm.neighbours import embedding_neighbours, nearest_neighbours
from wattsweep.llm.quality_rules import BASE, base_counts, judge, rule_verdicts
from wattsweep.llm.web_archive import (
    SAME_PAYLOAD, archived_pages, merge_runs, read_captures, records, url_key, write_archives)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(hit))


def test_base_counts_and_verdicts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = rule_verdicts(spark, folder).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: base(t) for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)
    judged = [(r.kept, quality[r.doc_id]) for r in rows if r.doc_id in quality and not r.base_failed]
    assert all(kept for kept, good in judged if good)
    assert not any(kept for kept, good in judged if not good)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "\n\na b c\na b c\n  \n  \né é é é"), (None, "x" * 70_000), (3, "a\x0bb c\r\nq")]
    docs = spark.createDataFrame([(*r, "s", True) for r in rows], "doc_id long, text string, score string, kept boolean")
    got = Counter((r.doc.doc_id, *r[1:6]) for r in judge(docs).collect())
    assert got == Counter((i, *base(t)) for i, t in rows)


def exact(vectors, query_id, query, k):
    near = sorted((math.dist(v, query), i) for i, v in vectors if i != query_id)
    return near[:k]


def test_lines_that_only_seem_equal():
    # Two letters in an order for which sums modulo a power of two clash with the exchanged letters.
    line = "xy"
    while len(line) < 1024:
        line += line.translate(str.maketrans("xy", "yx"))
    other = line.translate(str.maketrans("xy", "yx"))
    counts = base_counts(pa.array([f"{line}\n{other}", f"{line}\n{line}"]))
    assert counts[:, BASE.index("n_dup_lines")].tolist() == [0, 1]


def test_neighbours_against_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    vectors = [(r.vec_id, np.array(r.embedding, float))
               for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {}
    for r in embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    found = total = 0
    for i, v in vectors:
        if i % 100 == 0:
            want = exact(vectors, i, v, 10)
            found += len({j for _, j in want} & {j for _, j in got[i]})
            total += len(want)
            assert all(math.isclose(s, math.dist(dict(vectors)[j], v)) for s, j in got[i])
    assert found / total > 0.95


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]),
            (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0]),
            (9, [4.0, 4.0]), (None, [1.0, 1.0]), (10, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, vectors.filter("vec_id in (0, 4, 8)"), 3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 1, 0), (0, 2, 0), (0, 2, 0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def expected_captures(pages):
    first = {}
    for i, html in pages:
        first[html or ""] = min(i, first.get(html or "", i))
    for i, html in pages:
        payload = (html or "").encode()
        again = len(payload) >= 100 and first[html] != i
        yield (i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
               first[html] if again else None)


def test_archived_pages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    rows = archived_pages(spark, folder).collect()
    assert Counter(tuple(r[:5]) for r in rows) == Counter(expected_captures(pages))
    order = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert order == sorted(order)


def test_payloads_that_look_like_records(spark, tmp_path):
    # Invented pages with line ends, record heads and repeats inside.
    odd = ["\r\n\r\n", "a\r\n", "\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 4, None, "", "é" * 60,
           "é" * 60, "é" * 49, "é" * 49, "x" * 200_000]
    pages = [(k, html) for k, html in enumerate(odd * 3)] + [(6, "é" * 60)]
    table = spark.createDataFrame([(i, None if i % 5 else f"http://A.b/{i}\r\n", h, "c") for i, h in pages],
                                  "page_id long, url string, html string, digest string")
    from pyspark.sql import functions as F
    write_archives(table, str(tmp_path / "out"), F.timestamp_seconds("page_id"))
    got = read_captures(spark, str(tmp_path / "out"))
    assert Counter(tuple(r) for r in got.select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                "refers_to").collect()) == Counter(expected_captures(pages))


def test_revisits_name_their_profile(spark, tmp_path):
    from pyspark.sql import functions as F
    pages = spark.createDataFrame([(1, "http://a.b/", "x" * 100), (2, "http://a.b/", "x" * 100)],
                                  "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "out"), F.timestamp_seconds("page_id"))
    heads = [head for (chunk,) in [(x.value,) for x in spark.read.text(str(tmp_path / "out"), wholetext=True).collect()]
             for head, _ in records(iter([chunk]))]
    profiles = {head["WARC-Type"]: head.get("WARC-Profile") for head in heads}
    assert profiles == {"response": None, "revisit": SAME_PAYLOAD}


def test_merge_of_runs_and_keys():
    rng = random.Random(4)
    for k in range(7):
        runs = [sorted((rng.randint(0, 9), j) for j in range(rng.randint(0, 20))) for _ in range(k)]
        assert list(merge_runs(runs, order=lambda r: r)) == sorted(x for r in runs for x in r)
    assert url_key("HTTPS://www.Shop.Example.org:81/a?b=1#c") == "org,example,shop:81)/a?b=1"
    assert url_key("") == ")/"
