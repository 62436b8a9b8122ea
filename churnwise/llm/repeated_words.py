"""Removal of passages of ``WIDTH`` words that also stand somewhere else in the corpus.

Nearly all windows of that many words occur once, so most never leave their task:

* Of the ``PHRASE``-word phrases in a window the one with the smallest hash stands for
  it. Equal windows have equal phrases at equal distance, so a phrase is chosen at least
  as often as any window it stands for occurs.
* A first pass counts the chosen phrases in a count-min sketch. Every task sketches its
  own texts, the parts are added up block by block, and the sum says of any window
  whether it may occur again. It errs in one direction only.
* A second pass hands on the windows that may occur again, and Spark groups these exactly.

The sketch has a fixed largest size. A corpus too large for it fills it up: more windows
are grouped then, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from churnwise.llm import textarrays as ta
from churnwise.llm.workspace import documents, stored

WIDTH = 35
PHRASE = 8
# The sketch has two rows of cells, each a power of two: one cell for so many bytes of text, within these bounds.
BYTES_PER_CELL = 24
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 29
BLOCK = 1 << 16
# Phrases that a task holds before it hands on its part of the sketch.
HELD = 4_000_000
# One phrase in so many ends a piece, so that copies with different edits still have most pieces in common.
CUT = np.uint64(16)
_PLACE = np.uint64((1 << 31) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Windows:
    """All windows of ``width`` words in texts that lie end to end, and the phrase chosen in each."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, width: int) -> None:
        starts, ends, text = ta.words(data, bounds, ~ta.SPACE)
        self.width, n = width, len(starts)
        self.at = self.text = self.chosen = np.zeros(0, np.int64)
        self.phrase = np.zeros(0, np.uint64)
        self.first_word = np.searchsorted(text, np.arange(len(bounds) - 1))
        if n < width:
            return
        self.spans = ta.Spans(ta.Spans(data).hash(starts, ends))
        size = min(PHRASE, width)
        place = np.arange(n - size + 1)
        phrases = self.spans.hash(place, place + size)
        # The place breaks ties in favour of the first.
        least = _sliding_min((phrases & ~_PLACE) | place.astype(np.uint64), width - size + 1)
        self.at = np.flatnonzero(text[: n - width + 1] == text[width - 1 :])
        self.text = text[self.at]
        self.chosen = (least[self.at] & _PLACE).astype(np.int64)
        self.phrase = phrases[self.chosen]

    def changes(self) -> np.ndarray:
        """Whether a window has another phrase than the one before it."""
        return np.concatenate([[True], self.chosen[1:] != self.chosen[:-1]])[: len(self.chosen)]

    def hashes(self, which: np.ndarray) -> np.ndarray:
        at = self.at[which]
        return self.spans.hash(at, at + self.width)


def _cells(phrase: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each phrase in both rows of the sketch; the second row lies behind the first."""
    last = np.uint64(cells - 1)
    return (phrase & last).astype(np.int64), (ta.mix(phrase) & last).astype(np.int64) + cells


def sketch(texts: DataFrame, width: int, cells: int) -> np.ndarray:
    """Bits of the cells that chosen phrases of ``texts`` have hit twice or more."""

    def parts(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        phrase, times = np.unique(np.concatenate(held), return_counts=True)
        cell = np.sort(np.concatenate(_cells(np.repeat(phrase, np.minimum(times, 2)), cells)))
        ends = np.flatnonzero(np.diff(cell // BLOCK, append=-1)) + 1
        raw = (cell % BLOCK).astype("<u2").tobytes()
        hit = [raw[2 * a : 2 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(cell[ends - 1] // BLOCK), pa.array(hit, pa.binary())], names=["block", "hit"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, data, bounds in ta.slices(batches):
            windows = Windows(data, bounds, width)
            held.append(windows.phrase[windows.changes()])
            size += len(held[-1])
            if size > HELD:
                yield from parts(held)
                held, size = [], 0
        if size:
            yield from parts(held)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, times = None, np.zeros(BLOCK, np.int64)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "twice": [np.packbits(times > 1).tobytes()]})

        for batch in batches:
            for one, hit in zip(batch["block"].to_pylist(), batch["hit"].to_pylist()):
                if one != block:
                    if block is not None:
                        yield done()
                    block, times = one, np.zeros(BLOCK, np.int64)
                times += np.bincount(np.frombuffer(hit, "<u2"), minlength=BLOCK)
        if block is not None:
            yield done()

    found = texts.mapInArrow(count, "block long, hit binary").repartition("block").sortWithinPartitions("block")
    bits = np.zeros((2 * cells // BLOCK, BLOCK // 8), np.uint8)
    for part in found.mapInArrow(add, "block long, twice binary").toArrow().to_batches():
        for block, twice in zip(part["block"].to_pylist(), part["twice"].to_pylist()):
            bits[block] = np.frombuffer(twice, np.uint8)
    return bits.ravel()


def _suspects(texts: DataFrame, width: int, cells: int) -> DataFrame:
    """Pieces of neighbouring windows that may occur again: (doc, key, start, size, windows)."""
    shared = texts.sparkSession.sparkContext.broadcast(sketch(texts, width, cells))

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for rows, data, bounds in ta.slices(batches):
            windows = Windows(data, bounds, width)
            change = windows.changes()
            phrase = windows.phrase[change]
            again = np.ones(len(phrase), bool)
            for cell in _cells(phrase, cells):
                again &= (twice[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0
            which = np.flatnonzero(again[np.cumsum(change) - 1])
            if not len(which):
                continue
            begins = change[which] & (windows.phrase[which] % CUT == 0)
            begins[0] = True
            begins[1:] |= np.diff(windows.at[which]) != 1
            first = np.flatnonzero(begins)
            own = windows.text[which[first]]
            text = pa.array(own)
            ends = pa.array(np.append(first, len(which)).astype(np.int32))
            hashes = pa.array(windows.hashes(which).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc"].take(text),
                    rows["key"].take(text),
                    pa.array((windows.at[which[first]] - windows.first_word[own]).astype(np.int32)),
                    pa.array(np.diff(ends.to_numpy())),
                    pa.ListArray.from_arrays(ends, hashes),
                ],
                names=["doc", "key", "start", "size", "windows"],
            )

    return texts.mapInArrow(pick, "doc long, key long, start int, size int, windows array<long>")


def repeated_windows(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc, key, start, size): ranges of windows of ``texts`` (doc, key, text) that occur again.

    Windows are numbered by their first word. Equal pieces are compared once for all.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(max(1 << (size // BYTES_PER_CELL).bit_length(), LEAST_CELLS), MOST_CELLS)
    pieces = stored(_suspects(texts, width, cells).withColumn("whole", F.xxhash64("windows")))
    kinds = stored(
        pieces.groupBy("whole", "size")
        .agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("doc", "key", "start", "windows")).alias("one"))
        .select("whole", "size", "n", "one.*")
    )
    repeated = pieces.drop("windows").join(kinds.where("n > 1").select("whole", "size"), ["whole", "size"], "left_semi")
    windows = kinds.select("n", "doc", "key", "start", F.posexplode("windows").alias("place", "window"))
    again = stored(windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"))
    alone = windows.where("n = 1").join(again, "window", "left_semi")
    return repeated.select("doc", "key", "start", "size").unionByName(
        alone.select("doc", "key", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("size"))
    )


def remove_repeated_words(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``kept``, ``n_words`` and ``n_removed``.

    Words are parted by ASCII white space. ``kept`` holds the words, joined by one
    space, that no repeated window of ``width`` words covers; the first occurrence of a
    window goes like the others. A null or empty text has no words. Rows that repeat
    another are repeats of each other, whether they have an id or not. Columns of
    ``docs`` named like the added ones are replaced.
    """
    docs = docs.drop("kept", "n_words", "n_removed")
    keyed = docs.select(
        F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc"), F.xxhash64("text").alias("key"), F.struct("*").alias("row")
    )
    ranges = repeated_windows(keyed.select("doc", "key", "row.text"), width)
    found = ranges.groupBy("doc", "key").agg(F.collect_set(F.struct("start", "size")).alias("found"))
    joined = keyed.join(found, ["doc", "key"], "left").select("row", "found")
    added = [StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (pa.RecordBatch.from_arrays([b["row"], b["row"].field("text"), b["found"]], names=["row", "text", "found"]) for b in batches)
        for rows, data, bounds in ta.slices(named):
            starts, ends, text = ta.words(data, bounds, ~ta.SPACE)
            n_words = np.bincount(text, minlength=len(bounds) - 1)
            first = np.cumsum(n_words) - n_words
            places = rows["found"].offsets.to_numpy().astype(np.int64)
            flat = rows["found"].values.slice(places[0], places[-1] - places[0])
            begin = flat.field("start").to_numpy() + np.repeat(first, np.diff(places))
            steps = np.zeros(len(starts) + 1, np.int64)
            np.add.at(steps, begin, 1)
            np.add.at(steps, begin + flat.field("size").to_numpy() + width - 1, -1)
            stays = np.cumsum(steps[:-1]) == 0
            starts, ends, text = starts[stays], ends[stays], text[stays]
            # Every word but the last of a text keeps the white space behind it, as a space.
            between = ends[:-1][text[1:] == text[:-1]]
            steps = np.zeros(len(data) + 1, np.int8)
            steps[starts] += 1
            steps[ends] -= 1
            keeps = np.cumsum(steps[:-1], dtype=np.int8) > 0
            keeps[between] = True
            out = data.copy()
            out[between] = 0x20
            lengths = np.append(0, np.cumsum(ta.sums(keeps, bounds)))
            kept = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(lengths), pa.py_buffer(out[keeps]))
            left = np.bincount(text, minlength=len(bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [rows["row"], kept.cast(pa.string()), pa.array(n_words), pa.array(n_words - left)], names=["row", *(f.name for f in added)]
            )

    schema = StructType([StructField("row", docs.schema), *added])
    return joined.mapInArrow(remove, schema).select("row.*", *(f.name for f in added))


def run_remove_repeated_words(spark: SparkSession, source: str) -> DataFrame:
    """Size and digest of what is left of every document."""
    cut = remove_repeated_words(documents(spark, source).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
