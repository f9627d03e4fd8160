"""Join documents whose sets of word shingles are alike, along chosen paths.

Each set is summed up by fixed tokens: the least hash of its shingles under each of many hash functions.
A node of a search tree samples a few token places, and a set goes on to the child named by its token
at each of them; alike sets meet in some child.  Small buckets are compared directly, large ones
split again.  Runs repeat until a pair at the threshold is missed with a chance below one in a thousand.
Sets that meet and look alike form families; texts travel once, and links within families are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsweep.llm import texts as tx
from wattsweep.llm.graph import components
from wattsweep.llm.repeats import row_key, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
N_TOKENS = 64
MAX_DEPTH = 3
BUCKET = 400  # Sets compared with each other in one go.

_SEEDS = np.random.default_rng(11).integers(1, 2**63, N_TOKENS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def n_runs(similarity: float, recall: float, depth: int = MAX_DEPTH) -> int:
    """Runs after which two sets of this similarity have met with the probability ``recall``."""
    meet = 1.0
    for _ in range(depth):
        meet = 1 - (1 - meet / N_TOKENS) ** N_TOKENS
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, and where those of each text begin.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    data, offsets = tx.text_buffer(column)
    starts, ends, first = tx.word_bounds(data, offsets)
    n_words = np.diff(first)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), counts)
    at = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    codes = tx.Rolling(tx.word_codes(data, starts, ends))(at, np.minimum(at + SHINGLE_WORDS, first[1:][doc]))
    order = np.lexsort((codes, doc))
    codes, doc = codes[order], doc[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1])
    return codes[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


SETS = "row_id long, version int, doc_id long, node long, n int, tokens binary"


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document with words: a hash of its set, the set's size and its tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                codes, first = shingles(part.column("text"))
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                begin = first[:-1][full]
                tokens = np.column_stack([np.minimum.reduceat(codes * s >> np.uint64(32), begin) for s in _SEEDS])
                node = tx.mix(np.add.reduceat(tx.mix(codes), begin))
                rows = part.select(["row_id", "version", "doc_id"]).take(pa.array(full))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(tx.signed(node)), pa.array(np.diff(first)[full].astype(np.int32)),
                     pa.array([x.tobytes() for x in tokens.astype(np.uint32)], pa.binary())],
                    names=[x.split()[0] for x in SETS.split(", ")])

    return docs.select(*row_key(), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SETS)


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, N_TOKENS)


def _children(paths: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and path of every child.  A path alone decides which token places its children use."""
    place = tx.mix(paths[:, None] ^ _SEEDS)
    row, k = np.nonzero(place < np.uint64(2**64 / (similarity * N_TOKENS)))
    return row, tx.mix(place[row, k] + tokens[row, k].astype(np.uint64))


def _split(sets: DataFrame, similarity: float, roots: int = 0) -> DataFrame:
    """``path, node`` for the children of each ``path``, or of all ``roots`` when there is no path yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, nodes = _tokens(batch.column("tokens")), batch.column("node")
            for root in range(1, roots + 1) if roots else [0]:
                paths = (np.full(len(batch), root, np.uint64) * _SEEDS[0] if root
                         else batch.column("path").to_numpy().view(np.uint64))
                row, path = _children(paths, tokens, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(tx.signed(path)), nodes.take(pa.array(row))],
                                                 names=["path", "node"])

    return sets.mapInArrow(run, "path long, node long")


def in_blocks(rows: DataFrame, group: str, size: F.Column) -> DataFrame:
    """Spread groups over ``block`` keys such that any two rows of a group share exactly one key.

    A group of up to ``BUCKET`` rows is one block.  A larger one is dealt into parts; each pair of parts is
    a block, where only rows of different parts count, and so is each part by itself.
    """
    parts = F.ceil(size / BUCKET).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.col("other")
    return (rows.withColumn("parts", parts).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("block", F.xxhash64(group, F.least("part", other), F.greatest("part", other)))
            .withColumn("within", F.col("part") == other)
            .repartition("block").sortWithinPartitions("block", "node"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole blocks of rows that arrive sorted by block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
        for lo, hi in zip(cuts, cuts[1:]):
            part = batch.slice(lo, hi - lo)
            if held and len(part) and held[0].column("block")[0] != part.column("block")[0]:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            if len(part):
                held.append(part)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _forest(alike: Iterator[tuple[int, np.ndarray]], n: int) -> np.ndarray:
    """Least row that each row is linked to, over any number of links."""
    root = np.arange(n)
    for row, others in alike:
        joined = np.unique(root[np.append(others, row)])
        if len(joined) > 1:
            root[np.isin(root, joined[1:])] = joined[0]
    return root


def _edges(nodes: np.ndarray, root: np.ndarray) -> list[pa.Array]:
    row = np.flatnonzero(root != np.arange(len(root)))
    return [pa.array(nodes[row]), pa.array(nodes[root[row]])]


def _look_alike(similarity: float):
    """Tie sets of a block whose tokens agree about as often as the similarity asks, or up to five deviations less."""
    least = N_TOKENS * similarity - 5 * math.sqrt(N_TOKENS * similarity * (1 - similarity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches):
            if len(block) < 2:
                continue
            tokens, part = _tokens(block.column("tokens")), block.column("part").to_numpy()
            across = not block.column("within")[0].as_py()
            match = lambda k: np.flatnonzero(((tokens[k + 1:] == tokens[k]).sum(axis=1) >= least)
                                             & (not across or part[k + 1:] != part[k])) + k + 1
            root = _forest(((k, match(k)) for k in range(len(tokens) - 1)), len(tokens))
            yield pa.RecordBatch.from_arrays(_edges(block.column("node").to_numpy(), root), names=["a", "b"])

    return run


def _count_links(similarity: float):
    """Exact links of a block: per set, how many documents it is linked to, and one tie to its component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches):
            if len(block) < 2:
                continue
            codes, first = shingles(block.column("text"))
            kinds, codes = np.unique(codes, return_inverse=True)
            sizes, part = np.diff(first), block.column("part").to_numpy()
            copies = block.column("copies").to_numpy()
            across = not block.column("within")[0].as_py()
            links = np.zeros(len(block), np.int64)
            flag = np.zeros(len(kinds), np.int32)

            def match(k: int) -> np.ndarray:
                own = codes[first[k]:first[k + 1]]
                flag[own] = 1
                common = np.add.reduceat(flag[codes[first[k + 1]:]], first[k + 1:-1] - first[k + 1])
                flag[own] = 0
                # The quotient itself, so that a pair exactly at the threshold counts as written.
                alike = common / (sizes[k] + sizes[k + 1:] - common) >= similarity
                found = np.flatnonzero(alike & (not across or part[k + 1:] != part[k])) + k + 1
                links[found] += copies[k]
                links[k] += copies[found].sum()
                return found

            nodes = block.column("node").to_numpy()
            root = _forest(((k, match(k)) for k in range(len(sizes) - 1)), len(sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(nodes[root]), pa.array(links)], names=["a", "b", "links"])

    return run


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Groups and link counts of documents whose shingle sets have a Jaccard similarity of ``similarity``.

    Returns ``row_id, version`` (see :func:`row_key`), ``doc_id``, ``group``, ``class_id`` (least id in the
    group, which is all documents reached over links) and ``n_links`` (other documents at least that similar).  Texts with equal sets
    are links too, also repeated rows.  Texts without words link to nothing and are absent.
    """
    sets = written(shingle_sets(docs), "shingle-sets")
    classes = written(sets.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("least_id"),
        F.min_by(F.struct("row_id", "version", "tokens"), F.struct("row_id", "version")).alias("one"))
        .select("node", "copies", "least_id", "one.*"), "set-classes")
    tokens = classes.select("node", "tokens")

    paths = _split(tokens, similarity, roots=n_runs(similarity, recall))
    buckets = None
    for depth in range(1, MAX_DEPTH + 1):
        paths = written(paths, "paths")
        sizes = written(paths.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1"), "bucket-sizes")
        sized = paths.join(sizes, "path")
        small = sized if depth == MAX_DEPTH else sized.filter(F.col("size") <= BUCKET)
        buckets = small if buckets is None else buckets.union(small)
        if depth == MAX_DEPTH or sizes.filter(F.col("size") > BUCKET).isEmpty():
            break
        paths = _split(sized.filter(F.col("size") > BUCKET).join(tokens, "node"), similarity)
    met = in_blocks(buckets.join(tokens, "node"), "path", F.col("size"))
    ties = (met.select("block", "node", "part", "within", "tokens")
            .mapInArrow(_look_alike(similarity), "a long, b long"))

    families = written(components(ties), "families")
    sizes = written(families.groupBy("component").agg(F.count("*").alias("size")), "family-sizes")
    members = written(families.join(sizes, "component")
                      .join(classes.select("node", "copies", "row_id", "version"), "node"), "family-members")
    texts = docs.select(*row_key(), "text").join(members, ["row_id", "version"])
    compared = in_blocks(texts.dropDuplicates(["node"]), "component", F.col("size"))
    links = written(compared.select("block", "node", "part", "within", "copies", "text")
                    .mapInArrow(_count_links(similarity), "a long, b long, links long"), "links")

    groups = components(links.select("a", "b")).withColumnRenamed("component", "group")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = (classes.select("node", "copies", "least_id").join(groups, "node", "left").join(counts, "node", "left")
             .withColumn("group", F.coalesce("group", "node")))
    named = found.groupBy("group").agg(F.min("least_id").alias("class_id"))
    found = written(found.join(named, "group").select(
        "node", "group", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "set-groups")
    return sets.join(found, "node").select("row_id", "version", "doc_id", "group", "class_id", "n_links")


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each group of near copies: the one with the least id.

    All columns stay.  Texts without words stay.  Of rows equal in id and text, one stays.
    """
    found = near_copies(docs, similarity)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "row_id", "version")
    keeper = written(found.groupBy("group").agg(F.min(first).alias("one"))
                     .select("group", "one.row_id", "one.version", F.lit(True).alias("stays")), "keepers")
    gone = found.join(keeper, ["group", "row_id", "version"], "left")
    gone = written(gone.groupBy("row_id", "version").agg(F.count("stays").alias("stays")), "verdicts")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = docs.select(row, *row_key()).join(gone, ["row_id", "version"], "left")
    whole = judged.filter("stays is null or stays = 1").select("row.*")
    repeated = judged.filter("stays > 1").dropDuplicates(["row_id", "version"]).select("row.*")
    return whole.unionByName(repeated)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the class of near copies that it belongs to, and its number of links."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = near_copies(docs).select("row_id", "version", "class_id", "n_links").distinct()
    return (docs.select("doc_id", *row_key()).join(found, ["row_id", "version"], "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
