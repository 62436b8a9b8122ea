"""Hard negatives: rows of another label that score high, but not too high, for an anchor.

Scores are exact integer inner products of any size, although matrices are multiplied in
``float32``: components are taken modulo several small primes, so that no product can
lose a digit, and the score is put together from its remainders.

Anchors are taken in bundles of bounded size. Every task holds the bundle and lets its
own rows pass by, twice: first for the best rows of the anchor's label, then for the best
ones of other labels below each of those. A task returns its best few, and Spark ranks
the best of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.workspace import stored

# Anchors that every task holds at once, and those it multiplies at once.
BUNDLE = 20_000
TOGETHER = 512
# Rows multiplied at once; a task starts with few, which already rule out most of the rest.
FIRST_ROWS, MOST_ROWS = 64, 4096
# Columns of one product. Remainders are small enough for sums of so many products to stay exact.
COLUMNS = 1024
_EXACT = 1 << 22
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def primes(width: int, largest: int) -> list[int]:
    """Odd primes whose remainders multiply exactly and tell all scores of such vectors apart."""
    found: list[int] = []
    candidate = 2 * isqrt(_EXACT // max(1, min(width, COLUMNS))) + 1
    while prod(found) <= 2 * width * largest**2:
        if all(candidate % d for d in range(3, isqrt(candidate) + 1, 2)):
            found.append(candidate)
        candidate -= 2
    return found


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers as the remainder that is nearest to zero."""
    return values - np.rint(values / np.float32(prime)) * np.float32(prime)


def remainders(vectors: np.ndarray, moduli: list[int]) -> list[np.ndarray]:
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in moduli]


def scores(left: list[np.ndarray], right: list[np.ndarray], moduli: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``left`` and ``right``, given by their remainders.

    The score is written in digits of mixed base, the primes, each digit found from the
    remainder and the digits before it.
    """
    total, base, digits = 0, 1, []
    for i, p in enumerate(moduli):
        digit = np.float32(0)
        for at in range(0, left[i].shape[1], COLUMNS):
            digit = _balanced(digit + left[i][:, at : at + COLUMNS] @ right[i][:, at : at + COLUMNS].T, p)
        for before, q in zip(digits, moduli):
            inverse = (pow(q, -1, p) + p // 2) % p - p // 2
            digit = _balanced(_balanced(digit - before, p) * np.float32(inverse), p)
        digits.append(digit)
        # Beyond 64 bits the products wrap around, and so does the sum, back to the score.
        total = total + digit.astype(np.int64) * np.int64((base + (1 << 63)) % (1 << 64) - (1 << 63))
        base *= p
    return total


def whole_numbers(vector: Column | str, scale: int) -> Column:
    """Components times ``scale``, rounded down; null where they aren't finite or don't fit into 64 bits."""

    def rounded(x: Column) -> Column:
        x = x.cast("double") * scale
        return F.when(F.abs(x) < float(_MOST), F.floor(x))

    return F.transform(vector, rounded)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


class Best:
    """The best ``count`` rows of every slot, ties by smaller id; ids have to come in ascending order."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int) -> None:
        self.beaten, self.high, self.count = np.where(low > _LEAST, low - 1, _LEAST), high, count
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = place == self.count - 1
        self.beaten[slot[last]] = score[last]
        stays = place < self.count
        self.slot, self.score, self.id = slot[stays], score[stays], ids[stays]


def _best(rows: DataFrame, bundle: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, count: int, moduli: list[int]) -> DataFrame:
    """(anchor, slot, score, id, rank): the best ``count`` rows for every range of scores.

    ``low`` and ``high`` have a row for each anchor and a column for each slot; both
    bounds are included. ``same`` asks for rows of the anchor's label, else of any other.
    An anchor meets no row with its own id.
    """
    width = len(bundle["vector"][0])
    slots = low.shape[1]
    held = {"id": bundle["id"].to_numpy(), "label": bundle["label"].to_numpy(), "low": low, "high": high}
    held["vector"] = _matrix(bundle["vector"].combine_chunks(), width)
    shared = rows.sparkSession.sparkContext.broadcast(held)

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        parts = [slice(a, a + TOGETHER) for a in range(0, len(anchors["id"]), TOGETHER)]
        left = [remainders(anchors["vector"][part], moduli) for part in parts]
        best = [Best(anchors["low"][part].ravel(), anchors["high"][part].ravel(), count) for part in parts]
        size = FIRST_ROWS
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                some = batch.slice(at, size)
                at, size = at + size, min(4 * size, MOST_ROWS)
                ids, labels = some["id"].to_numpy(), some["label"].to_numpy()
                right = remainders(_matrix(some["vector"], width), moduli)
                for part, own, found in zip(parts, left, best):
                    score = scores(own, right, moduli)
                    fits = (anchors["label"][part][:, None] == labels) == same
                    fits &= anchors["id"][part][:, None] != ids
                    for slot in range(slots):
                        beaten, most = found.beaten[slot::slots, None], found.high[slot::slots, None]
                        anchor, row = np.nonzero(fits & (score > beaten) & (score <= most))
                        if len(anchor):
                            found.offer(anchor * slots + slot, score[anchor, row], ids[row])
        for part, found in zip(parts, best):
            columns = [part.start + found.slot // slots, found.slot % slots, found.score, found.id]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "slot", "score", "id"])

    found = rows.sortWithinPartitions("id").mapInArrow(look, "anchor long, slot long, score long, id long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _usable(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Rows that take part, with vectors of one length, that length and the largest component."""
    whole = rows.where("id is not null and label is not null and vector is not null and size(vector) > 0")
    whole = whole.where(~F.exists("vector", lambda x: x.isNull()))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    most = isqrt(_MOST // max(width, 1))
    whole = whole.where(F.forall("vector", lambda x: x.between(-most, most)))
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    whole = stored(whole.withColumn("vector", padded))
    largest = whole.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0
    return whole, width, largest


def mine(rows: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for the anchors among ``rows`` (id long, label, vector array<long>, anchor boolean).

    For every anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels whose score is ``least`` to ``most`` percent
    of the positive's: (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Higher scores come first, ties by smaller id.

    Rows with a null id, label, vector or component take no part, nor do empty vectors
    and those with components so large that a score might not fit into 64 bits. Shorter
    vectors count as ending in zeros. Rows with the anchor's own id are neither its
    positives nor its negatives; a repeated anchor gets its results once per row. Other
    columns are ignored.
    """
    rows = rows.select(F.col("id").cast("long").alias("id"), F.xxhash64("label").alias("label"), "vector", "anchor")
    rows, width, largest = _usable(rows)
    spark, moduli = rows.sparkSession, primes(max(width, 1), max(largest, 1))
    anchors = rows.where("anchor")
    bundles = anchors.count() // BUNDLE + 1
    anchors = stored(anchors.repartition(bundles).withColumn("bundle", F.spark_partition_id()))
    rows = rows.select("id", "label", "vector")
    results = []
    for number in range(bundles):
        bundle = anchors.where(F.col("bundle") == number).select("id", "label", "vector").toArrow()
        if not len(bundle):
            continue
        everything = np.full((len(bundle), 1), _MOST)
        near = _best(rows, bundle, -everything, everything, True, positives, moduli).toArrow()
        # Bounds that no score can meet where an anchor has fewer positives.
        low, high = np.full((len(bundle), positives), _MOST), np.full((len(bundle), positives), _LEAST)
        place = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        low[place] = [-(-least * s // 100) for s in near["score"].to_pylist()]
        high[place] = [most * s // 100 for s in near["score"].to_pylist()]
        found = _best(rows, bundle, low, high, False, negatives, moduli)
        named = pa.table(
            {
                "anchor": near["anchor"],
                "slot": pa.array(place[1].astype(np.int64)),
                "anchor_id": bundle["id"].take(near["anchor"]),
                "positive_id": near["id"],
                "positive_score": near["score"],
            }
        )
        results.append(stored(found.join(spark.createDataFrame(named), ["anchor", "slot"])))
    columns = ["anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole.select(*columns)
