"""Fingerprints and their groups against a direct computation over all pairs."""

import random
import re
from collections import Counter

import pytest
import xxhash

from wattsweep.llm.similar_fingerprints import fingerprint, fingerprint_groups, fingerprint_links, similar_documents
from wattsweep.llm.texts import pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """Least id reachable over pairs of at most two differing bits, by comparing all pairs."""
    group = list(range(len(marks)))
    for i, (_, a) in enumerate(marks):
        for j, (_, b) in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(marks, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return Counter((i, f"{m:016x}", least.get(g)) for (i, m), g in zip(marks, group))


def test_groups_match_all_pairs(spark):
    # Made-up texts: near copies of a few originals, odd letters, nulls, repeated rows and rows without an id.
    rng = random.Random(5)
    vocabulary = ["Été", "İ", "K", "naïve", "A b", *[f"W{k}" for k in range(300)]]
    originals = [[rng.choice(vocabulary) for _ in range(200)] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One  two"), (5, "one two"), (None, "one two"), (None, None)]
    for k in range(120):
        words = list(rng.choice(originals))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(200)] = rng.choice(vocabulary)
        rows.append((10 + k, rng.choice([" ", "\t", "\r\n"]).join(words)))
    rows += [rows[-1], rows[-1]]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, fingerprint string, component int")
    want = plain_groups([(i, plain_fingerprint(t)) for i, t in rows])
    assert Counter(map(tuple, similar_documents(docs).collect())) == want
    assert len({g for _, _, g in want}) < len({m for _, m, _ in want})


def test_links_reach_every_pair_within_the_radius(spark):
    rng = random.Random(6)
    marks = {rng.getrandbits(64) for _ in range(20)}
    for mark in list(marks):
        marks |= {mark ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(6)}
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    links = fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long")).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 and a != b for a, b in links)
    group = {m: m for m in signed}
    for _ in signed:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert all(group[a] == group[b] for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    with pytest.raises(ValueError):
        fingerprint_links(spark.range(1).toDF("fingerprint"), 3)


def test_long_texts_are_read_in_pieces():
    text = ("Alpha bèta  gamma\n" * 40).encode()
    assert b"".join(pieces(text, 7)) == text and len(list(pieces(text, 7))) == 81
    assert [w for piece in pieces(text, 7) for w in piece.split()] == text.split()
    long = " ".join(str(k) for k in range(400_000))
    assert fingerprint(long.encode()) & (2**64 - 1) == plain_fingerprint(long)


def test_empty_and_shared_tables(spark, data_root):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    got = Counter(map(tuple, fingerprint_groups(spark, f"{data_root}/sf0.001").collect()))
    assert got == plain_groups([(i, plain_fingerprint(t)) for i, t in rows])
