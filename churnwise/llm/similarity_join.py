"""Join of texts whose five-word shingle sets are alike, by chosen paths.

Each set is reduced to a row of min-hash tokens; two sets share a token with the
probability of their Jaccard similarity. A path is a sequence of sampled tokens.
Sets that carry the token a path samples next go on together, so similar sets stay
together and others part. Buckets that are small are compared in full, larger ones
split further, and independent runs repeat until the target recall is reached.

The runs only have to connect the sets of a group. Inside each group every pair is
then compared exactly on the whole shingle sets, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnwise.llm import textarrays as ta
from churnwise.llm.components import components
from churnwise.llm.workspace import documents, stored

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
TOKENS = 64
# Tokens a set is expected to follow from one node of a path.
BRANCHES = 2.0
# Estimates from the tokens err by 0.05 (one standard deviation) at 0.8.
SLACK = 0.2
# Rows compared in full by their tokens, and by their whole shingle sets.
BUCKET = 1024
BLOCK = 256
MAX_DEPTH = 12


def _sketches(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set hash, set size, tokens) of each of ``n`` texts from (shingle, text) pairs."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    size = np.bincount(text, minlength=n)
    first = np.concatenate([[0], np.cumsum(size)])[:-1]
    key = np.zeros(n, np.uint64)
    tokens = np.zeros((n, TOKENS), np.uint32)
    full = np.flatnonzero(size)
    if len(full):
        key[full] = np.add.reduceat(ta.mix(hashes), first[full])
        for i, factor in enumerate(ta.mix(np.arange(1, TOKENS + 1)) | np.uint64(1)):
            x = hashes * factor
            x ^= x >> np.uint64(29)
            x *= np.uint64(0xBF58476D1CE4E5B9)
            tokens[full, i] = np.minimum.reduceat(x >> np.uint64(32), first[full])
    return ta.mix(key + size.astype(np.uint64)), size, tokens


def sketches(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep``, the hash of each text's shingle set (``node``), its tokens and their lower halves.

    Different sets share a hash with probability 2**-64.
    """
    schema = docs.select(*keep).schema.add("node", "long").add("tokens", "binary").add("marks", "binary")

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ta.slices(batches, "_text"):
            key, _, tokens = _sketches(*ta.shingles(data, bounds, WIDTH), len(bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    *rows.columns[:-1],
                    pa.array(key.view(np.int64)),
                    pa.array([t.tobytes() for t in tokens], pa.binary()),
                    pa.array([t.tobytes() for t in tokens.astype(np.uint16)], pa.binary()),
                ],
                names=schema.names,
            )

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(sketch, schema)


def _tokens(column: pa.Array, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, TOKENS)


def _follow(rows: DataFrame) -> DataFrame:
    """(path, node) for every token that a set of ``rows`` (path, node, tokens) follows."""

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch["path"].to_numpy(zero_copy_only=False).view(np.uint64)
            tokens = _tokens(batch["tokens"]).astype(np.uint64) + (np.arange(TOKENS, dtype=np.uint64) << np.uint64(32))
            step = ta.mix(ta.mix(path)[:, None] + ta.mix(tokens))
            row, column = np.nonzero(step < np.uint64(int(2**64 * BRANCHES / TOKENS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ta.mix(step[row, column]).view(np.int64)), batch["node"].take(pa.array(row))], names=["path", "node"]
            )

    return rows.select("path", "node", "tokens").mapInArrow(follow, "path long, node long").distinct()


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows is connected with through the pairs (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _settled(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of ``n`` rows are close to one that stands for them, given all close pairs (a < b)."""
    led = np.zeros(n, bool)
    led[b] = True
    settled = np.zeros(n, bool)
    settled[b[~led[a]]] = True
    return settled


def _compare(members: DataFrame) -> DataFrame:
    """(path, node, root, open) for every row of ``members`` (path, block, n, node, marks).

    ``root`` is the row's smallest relative in its block of the bucket. Rows of a bucket
    of several blocks stay ``open``, except those that another row of the block stands
    for: whatever is similar to them is fairly similar to that row too.
    """
    loose, close = (math.ceil(x * TOKENS) for x in (SIMILARITY - SLACK, SIMILARITY))

    def pairs(table: pa.Table) -> pa.RecordBatch:
        group = ta.mix(table["path"].to_numpy().view(np.uint64)) + table["block"].to_numpy().astype(np.uint64)
        tokens, n = _tokens(table["marks"].combine_chunks(), np.uint16), len(table)
        found, lag, at = [], 1, np.arange(n - 1)
        while len(at := at[at + lag < n]) and len(at := at[group[at] == group[at + lag]]):
            same = (tokens[at] == tokens[at + lag]).sum(axis=1)
            near = same >= loose
            found.append((at[near], at[near] + lag, same[near] >= close))
            lag += 1
        a, b, strict = (np.concatenate([x[i] for x in found] or [np.zeros(0, int)]) for i in range(3))
        strict = strict.astype(bool)
        large = table["n"].to_numpy() > BUCKET
        node = table["node"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [
                table["path"].combine_chunks(),
                node,
                node.take(pa.array(_roots(n, a, b))),
                pa.array(large & ~_settled(n, a[strict], b[strict])),
            ],
            names=["path", "node", "root", "open"],
        )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for low in range(0, batch.num_rows, 2 * BUCKET):
                held.append(batch.slice(low, 2 * BUCKET))
                table = pa.Table.from_batches(held)
                if last := _last_group(table):
                    yield pairs(table.slice(0, last))
                held = table.slice(last).to_batches()
        if held:
            yield pairs(pa.Table.from_batches(held))

    dealt = members.repartition("path", "block").sortWithinPartitions("path", "block")
    return dealt.mapInArrow(compare, "path long, node long, root long, open boolean")


def _last_group(table: pa.Table) -> int:
    """First row of the last (path, block), which may go on in the next batch."""
    path, block = table["path"].to_numpy(), table["block"].to_numpy()
    other = np.flatnonzero((path != path[-1]) | (block != block[-1]))
    return int(other[-1]) + 1 if len(other) else 0


def _connect(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets of ``sets`` (node, tokens, marks) likely to be similar."""
    missed = math.exp(-SIMILARITY * BRANCHES)
    runs = math.ceil(math.log(1 - RECALL) / math.log(missed))
    start = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long")))
    active = sets.select(start.alias("path"), "node", "tokens")
    links = []
    for _ in range(MAX_DEPTH):
        paths = stored(_follow(active))
        counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        block = F.pmod(F.xxhash64("node", "path"), F.ceil(F.col("n") / BUCKET)).alias("block")
        members = paths.join(counts, "path").join(sets, "node").select("path", block, "n", "node", "marks")
        roots = stored(_compare(members))
        links.append(roots.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
        left = roots.where("open").select("path", "node")
        if left.isEmpty():
            break
        active = left.join(sets, "node")
    else:
        links.append(_rest(active))
    return reduce(DataFrame.unionByName, links)


def _rest(active: DataFrame) -> DataFrame:
    """Compare each set with its whole bucket, for buckets that never came apart."""
    pairs = active.alias("x").join(active.alias("y"), F.expr("x.path = y.path and x.node < y.node"))
    same = F.expr(f"size(filter(sequence(0, {TOKENS - 1}), i -> substr(x.tokens, 4 * i + 1, 4) = substr(y.tokens, 4 * i + 1, 4)))")
    near = pairs.where(same >= math.ceil((SIMILARITY - SLACK) * TOKENS))
    return near.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _exact_links(table: pa.Table) -> pa.Table:
    """(node, root, n_links) within one pair of blocks of a group, from whole shingle sets."""
    table = table.combine_chunks()
    node, side = table["node"].to_numpy(), table["side"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        common += held @ held.T
    # common / (size + size - common) >= SIMILARITY, without loss for a pair exactly at the limit.
    alike = common.astype(np.float64) * (1 + SIMILARITY) >= SIMILARITY * (size[:, None] + size[None, :]) - 1e-6
    np.fill_diagonal(alike, False)
    if side.any():
        alike &= side[:, None] != side[None, :]
    a, b = np.nonzero(np.triu(alike))
    root = _roots(len(sets), a, b)
    return pa.table({"node": node, "root": node[root], "n_links": alike.sum(axis=1).astype(np.int64)})


def _verified(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, root, n_links) per block pair for the groups (node, component, doc_id)."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    wanted = groups.join(sizes, "component").select(
        F.col("doc_id").alias("_id"), F.col("node").alias("_node"), "component", "blocks"
    )
    texts = docs.select("doc_id", "text").join(wanted, F.expr("doc_id <=> _id")).drop("doc_id", "_id")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ta.slices(batches):
            n = len(bounds) - 1
            hashes, text = ta.shingles(data, bounds, WIDTH)
            key, _, _ = _sketches(hashes, text, n)
            ends = np.searchsorted(text, np.arange(n + 1))
            held = [np.unique(hashes[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            made = pa.RecordBatch.from_arrays(
                [rows["_node"], rows["component"], rows["blocks"], pa.array(held, pa.binary())],
                names=["node", "component", "blocks", "shingles"],
            )
            # An id that several texts share brings the others along; they drop out here.
            yield made.filter(pa.array(key.view(np.int64) == rows["_node"].to_numpy()))

    found = texts.select("_node", "component", "blocks", "text").mapInArrow(
        sets, "node long, component long, blocks long, shingles binary"
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = found.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    paired = placed.select(
        "component",
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("long").alias("side"),
        "node",
        "shingles",
    ).dropDuplicates(["component", "i", "j", "node"])
    return paired.groupBy("component", "i", "j").applyInArrow(_exact_links, "node long, root long, n_links long")


def similar_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its class and its number of links.

    ``class_id`` is a document of the class, ``class_key`` names the class even where
    ids are null, ``n_links`` counts the different texts whose five-word shingle sets
    have a Jaccard similarity of 0.8 or more with this one, and ``n_copies`` the rows
    with the same set. Texts without words, null ones included, are copies of each other.
    """
    rows = stored(sketches(docs, "doc_id"))
    texts = stored(
        rows.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_copies"), F.min("tokens").alias("tokens"), F.min("marks").alias("marks")
        )
    )
    groups = components(_connect(texts.select("node", "tokens", "marks")))
    named = groups.join(texts, "node").select("node", "component", F.col("first_id").alias("doc_id"))
    verified = stored(_verified(docs, named))
    linked = components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    head = texts.select(F.col("node").alias("component"), F.col("first_id").alias("class_first"))
    classes = linked.join(head, "component").join(counts, "node").select("node", "component", "class_first", "n_links")
    every = texts.drop("tokens", "marks").join(classes, "node", "left").select(
        "node",
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("class_first")).alias("class_id"),
        F.coalesce("component", "node").alias("class_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_copies",
    )
    return rows.select("doc_id", "node").join(every, "node").select(
        "doc_id", "class_id", "n_links", "n_copies", "class_key", "node"
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every class of similar texts: the one with the lowest id."""
    found = stored(similar_texts(docs))
    chosen = found.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("best"))
    chosen = chosen.select(F.col("best.doc_id").alias("_id"), F.col("best.node").alias("_node"))
    schema = StructType([*docs.schema, StructField("_set", LongType())])

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ta.slices(batches):
            key, _, _ = _sketches(*ta.shingles(data, bounds, WIDTH), len(bounds) - 1)
            yield rows.append_column("_set", pa.array(key.view(np.int64)))

    same = F.expr("_set = _node and doc_id <=> _id")
    kept = docs.mapInArrow(keyed, schema).join(chosen, same, "left_semi")
    return kept.dropDuplicates(["_set"]).select(*docs.columns)


def run_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_texts(documents(spark, source)).drop("class_key", "node")
