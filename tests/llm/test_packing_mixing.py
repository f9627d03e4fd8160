"""Packing against the tokenizer itself, and repetition rates of mixed sources."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattsweep.llm.mixing import mix_sources, source_rates
from wattsweep.llm.packing import pack, packed_documents, plan, read_vocabulary


def check_pieces(rows, texts, size):
    """Every token in one piece, no gaps in sequences, checksums right.  Returns the share of padding."""
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(model.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    assert by_doc.keys() == ids.keys()
    for pieces, whole in [(p, len(ids[i])) for i, p in by_doc.items()] + [(p, None) for p in by_sequence.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at and length > 0
            at += length
        assert at == whole or (whole is None and at <= size)
    tokens = sum(map(len, ids.values()))
    return 1 - tokens / (size * len(by_sequence))


def test_shared_documents_fill_their_sequences(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert check_pieces(packed_documents(spark, folder).collect(), texts, 1024) < 0.02


def test_odd_texts_in_short_sequences(spark):
    texts = [(0, None), (1, ""), (2, "a   b\n\n c\t\td's  's <|endoftext|> x"), (3, "é b  c \x1c q"),
             (4, "word " * 500), *[(k, "same text of a few tokens") for k in range(5, 60)]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, rank string, task int")
    check_pieces(pack(docs, read_vocabulary(), 64).collect(), texts, 64)
    assert pack(docs.limit(0), read_vocabulary(), 64).count() == 0


def test_patterns_waste_little():
    # Tails cut from full sequences, so that a packing without waste exists.
    rng = np.random.default_rng(5)
    parts = [np.diff([0, *np.sort(rng.integers(1, 128, rng.integers(1, 4))), 128]) for _ in range(5000)]
    demand = np.bincount(np.concatenate(parts), minlength=129)
    demand[0] = 0
    blocks, used, n_sequences = plan(demand, 128)
    assert (used <= demand).all() and used @ np.arange(129) == 128 * n_sequences
    assert used.sum() > 0.9 * demand.sum()


def test_mix_reaches_its_weights_and_is_reproducible(spark):
    rows = [(k, "word " * (1 + k % 7), ["big", "small", None][0 if k % 10 < 8 else k % 10 - 7], "c", 2.0)
            for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string, rate double")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("gone", 1.0)],
                                    "source string, weight double")
    rates = source_rates(docs, weights)
    mixed = mix_sources(docs, rates, seed=3)
    got = mixed.selectExpr("source", "length(text) + 1 as n").groupBy("source").sum("n").collect()
    total = sum(r[1] for r in got)
    share = {r[0]: r[1] / total for r in got}
    assert share == pytest.approx({"big": 0.25, "small": 0.25, None: 0.5}, abs=0.04)
    again = mix_sources(docs.repartition(7), rates, seed=3)
    key = lambda df: sorted((r.doc_id, r.copy) for r in df.select("doc_id", "copy").collect())
    assert key(mixed) == key(again)
    assert mix_sources(docs.limit(0), source_rates(docs.limit(0))).count() == 0


def test_a_column_named_copy_survives_mixing(spark):
    docs = spark.createDataFrame([(k, "text", "a", f"c{k}") for k in range(40)], "doc_id long, text string, source string, copy string")
    mixed = mix_sources(docs, spark.createDataFrame([("a", 2.0)], "source string, rate double")).collect()
    assert len(mixed) > 40 and all(r.copy == f"c{r.doc_id}" for r in mixed)
