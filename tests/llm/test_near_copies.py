"""Near copies against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from wattsweep.llm import near_copies as nc
from wattsweep.llm.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, similarity=0.8):
    """Per row: id, least id of its group and number of links."""
    sets = []
    for _, text in rows:
        w = WORD.findall(text or "")
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    holders = {}
    for k, s in enumerate(sets):
        common = Counter(j for x in s for j in holders.get(x, ()))
        for j, n in common.items():
            if n / (len(s) + len(sets[j]) - n) >= similarity:
                links[k] += 1
                links[j] += 1
                root[find(k)] = find(j)
        for x in s:
            holders.setdefault(x, []).append(k)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[find(k)] = min(i, least.get(find(k), i))
    return Counter((i, least[find(k)], links[k]) for k, (i, _) in enumerate(rows))


def test_shared_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = Counter(tuple(r) for r in nc.document_links(spark, folder).collect())
    want = brute(rows)
    assert sum((want - got).values()) <= 0.0005 * len(rows) and sum(n for _, _, n in want) > 0


@pytest.mark.parametrize("bucket", [400, 7])
def test_large_groups_split_into_blocks(spark, monkeypatch, bucket):
    monkeypatch.setattr(nc, "BUCKET", bucket)
    rng = random.Random(9)
    word = lambda: f"w{rng.randint(0, 10**6)}"
    rows = []
    for size in (60, 25, 3, 1, 1):
        words = [word() for _ in range(120)]
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(120)] = word()
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + k, t) for k, t in enumerate(["a b", "a  b", "", None, " ", "é", "a b c d e", rows[0][1]])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, path string")
    got = Counter((r.doc_id, r.class_id, r.n_links) for r in nc.near_copies(docs).collect())
    assert got == Counter({k: n for k, n in brute(rows).items() if WORD.search(dict(rows)[k[0]] or "")})
    kept = {r.doc_id for r in nc.one_of_each(docs).collect()}
    want = {c for _, c, _ in brute(rows)}
    assert kept == want and nc.one_of_each(docs).columns == docs.columns


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, None), (3, None), (None, "q")],
                                 "doc_id long, text string")
    assert sorted(map(str, nc.one_of_each(docs).toPandas()["text"])) == ["None", "None", "a b c", "q"]
    assert nc.near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
