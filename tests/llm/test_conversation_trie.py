"""The trie of conversations against one built from nested lists in memory."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from wattsweep.llm import conversation_trie
from wattsweep.llm.conversation_trie import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``, from the members of every distinct beginning."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below), saved,
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return Counter(out)


def made_up_conversations(seed, n=150):
    """Invented talks with few distinct turns, many copies of one talk, and one without turns."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["hi  there", "no", "", "é ü ß", "1:user"]))
    hot = [turn() for _ in range(4)]
    talks = {-7: [], 5000: [("", "a"), ("a", "")], 5001: [("", "a"), ("", "a")]}
    for conv_id in rng.sample(range(3000), n):
        talks[conv_id] = hot[:rng.choice([4, 4, 4, 3, 1])] + [turn() for _ in range(rng.choice([0, 0, 0, 1, 6]))]
    return talks


@pytest.mark.parametrize("seed, ends_per_row, splitter_turns", [(1, 50_000, 256), (2, 3, 256), (3, 2, 2)])
def test_trie_matches_one_in_memory(spark, monkeypatch, seed, ends_per_row, splitter_turns):
    monkeypatch.setattr(conversation_trie, "ENDS_PER_ROW", ends_per_row)
    monkeypatch.setattr(conversation_trie, "SPLITTER_TURNS", splitter_turns)
    talks = made_up_conversations(seed)
    rows = [(i, k or None, r or None, t or None, "x", 0) for i, turns in talks.items() for k, (r, t) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 0)],
                                  "conv_id long, turn int, role string, text string, path string, depth int")
    ids = spark.createDataFrame([(i,) for i in [*talks, -7, None]], "conv_id long")
    assert Counter(map(tuple, prefix_trie(turns, ids).collect())) == plain_trie(talks)


def test_a_very_common_conversation_spreads_over_shards(spark):
    turns = spark.range(4000).selectExpr("id as conv_id", "1 as turn", "'user' as role", "'same words' as text")
    paths = conversation_trie.conversation_paths(turns).cache()
    splitters = conversation_trie._splitters(paths)
    sizes = [r["count"] for r in conversation_trie._shard_nodes(paths, splitters)
             .filter("n_convs > 0 and depth = 1").selectExpr("n_convs as count").collect()]
    assert sum(sizes) == 4000 and len(sizes) == 8 and max(sizes) < 1000


def test_empty_tables_and_repeated_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, 1, "user", "a b")] * 2, schema)
    assert Counter(map(tuple, prefix_trie(twice).collect())) == plain_trie({1: [("user", "a b")] * 2})
