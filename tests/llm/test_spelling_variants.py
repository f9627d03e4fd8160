"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from wattsweep.llm.spelling_variants import near_words, spelling_variants, word_counts

LATIN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def plain_variants(texts):
    """Word to (form, root, n, near words, form's n)."""
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    counts = Counter(lower(w) for t in texts for w in LATIN.findall(t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    forms = {w: f for w, f in best.items() if counts[f] >= 10 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def made_up_texts(seed):
    """Invented words with many shared beginnings and ends, misspelt at random, some of them very frequent."""
    rng = random.Random(seed)
    letters = "aabcdeéÿ÷×"
    stems = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 9))) for _ in range(12)]
    words = [rng.choice(["", "vor", "Über"]) + s + rng.choice(["", "en", "ung"]) for s in stems for _ in range(3)]

    def spoil(w):
        k = rng.randrange(len(w))
        return w[:k] + rng.choice(["", rng.choice(letters), rng.choice(letters) + w[k]]) + w[k + 1:]

    texts = [None, "", "12 34", "İstanbul Straße Kelvins K"]
    for _ in range(60):
        texts.append(rng.choice([" ", "-", "\n", "1"]).join(
            rng.choice([w, w, w, w.upper(), spoil(w), spoil(spoil(w))]) for w in rng.choices(words[:20] + words, k=80)))
    texts += ["haushalte " * 200 + "haushalta " * 20 + "haushatta haushatta", texts[-1], "a" * 300 + " " + "a" * 301, "a" * 300 + " " + "a" * 301]
    return texts


def test_variants_match_all_pairs(spark):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    want = plain_variants(texts)
    assert got == want
    assert want["haushatta"][:2] == ("haushalta", "haushalte")


@pytest.mark.parametrize("bucket_pairs", [0, 30])
def test_full_buckets_are_cut_again(spark, bucket_pairs):
    words = word_counts(spark.createDataFrame([(t,) for t in made_up_texts(4)], "text string")).cache()
    vocabulary = [r.word for r in words.collect()]
    got = sorted(tuple(sorted((r.a, r.b))) for r in near_words(words, bucket_pairs).collect())
    assert got == sorted({(a, b) for a in vocabulary for b in vocabulary if a < b and one_edit(a, b)})


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
