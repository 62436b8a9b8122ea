"""Removal of long byte strings that also start somewhere else in the corpus.

The order of all suffixes isn't needed, only which of them share their first
``LENGTH`` bytes with another. So a few suffixes are sampled by content: of the
``GRAM``-byte strings in every window the one with the smallest hash. All windows
that chose the same sample form a run, and equal windows chose equal samples at equal
distance. The state of the runs is induced from the samples:

* a sample that occurs once rules out its whole run;
* runs that are equal from end to end are repeated as a whole;
* only runs that share a sample and differ further out, at the edges of repeated
  passages, are compared window by window, among the runs with the same sample.

The tuples travel through Spark's shuffle, which sorts and spills them on disk, so
neither a shard nor a passage has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from churnwise.llm import textarrays as ta
from churnwise.llm.workspace import documents, stored

LENGTH = 200
GRAM = 32
# Runs with one sample that a task compares at once; windows of larger groups are counted by Spark.
GROUP = 20_000
# Windows compared at once.
WINDOWS = 1_000_000
_PLACE = np.uint64((1 << 31) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, size, distance, sample, whole) of each run of windows with one sample."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    spans = ta.Spans(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = spans.hash(at, at + GRAM)
    # The place breaks ties in favour of the first.
    chosen = _least((grams & ~_PLACE) | at.astype(np.uint64), LENGTH - GRAM + 1) & _PLACE
    inside = np.ones(len(chosen) + LENGTH, np.int8)
    for end in bounds[1:]:
        inside[max(0, end - LENGTH + 1) : end] = 0
    windows = np.flatnonzero(inside[: len(chosen)])
    if not len(windows):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    sample = chosen[windows].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], sample[1:] != sample[:-1]]))
    size = np.diff(np.concatenate([first, [len(windows)]]))
    start, sample = windows[first], sample[first]
    text = np.searchsorted(bounds, start, side="right") - 1
    whole = spans.hash(start, start + size - 1 + LENGTH)
    return text, start - bounds[text], size, sample - start, grams[sample], whole


def _sampled(texts: DataFrame) -> DataFrame:
    """Runs of all ``texts`` (doc, key, text)."""

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ta.slices(batches):
            text, start, size, distance, name, whole = _runs(data, bounds)
            own = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc"].take(own),
                    rows["key"].take(own),
                    pa.array(start.astype(np.int32)),
                    pa.array(size.astype(np.int16)),
                    pa.array(distance.astype(np.int16)),
                    pa.array(name.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                ],
                names=["doc", "key", "start", "size", "distance", "sample", "whole"],
            )

    kinds = "doc long, key long, start int, size short, distance short, sample long, whole long"
    return texts.mapInArrow(sample, kinds)


def _windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place in the run, hash) of every window of the runs in ``table``."""
    size = table["size"].to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    raw = table["bytes"].combine_chunks().cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    start = (ends[:-1] - ends[0])[row] + place
    distance = table["distance"].to_numpy().astype(np.int64)[row] - place
    sample = table["sample"].to_numpy().view(np.uint64)[row]
    # Equal windows lie equally far from equal samples.
    return row, place, ta.mix(ta.Spans(data).hash(start, start + LENGTH) ^ ta.mix(sample + distance.astype(np.uint64)))


def _ranges(table: pa.Table, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """(doc, key, start, size) of the neighbouring windows among the given ones."""
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])[: len(row)])
    size = np.diff(np.concatenate([first, [len(row)]]))
    own = pa.array(row[first])
    start = table["start"].to_numpy()[row[first]] + place[first]
    columns = [table[c].combine_chunks().take(own) for c in ("doc", "key")]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))], names=["doc", "key", "start", "size"]
    )


def _compared(runs: DataFrame) -> DataFrame:
    """Ranges of repeated windows among ``runs`` with equal samples, group by group."""

    def found(table: pa.Table) -> pa.RecordBatch:
        row, place, window = _windows(table)
        _, which, counts = np.unique(window, return_inverse=True, return_counts=True)
        again = counts[which] > 1
        return _ranges(table, row[again], place[again])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows = [], 0
        for batch in batches:
            held.append(batch)
            windows += int(batch["size"].to_numpy().sum(dtype=np.int64))
            if windows > WINDOWS:
                table = pa.Table.from_batches(held)
                sample = table["sample"].to_numpy()
                last = int(np.searchsorted(sample, sample[-1]))
                if last:
                    yield found(table.slice(0, last))
                held = table.slice(last).to_batches()
                windows = int(table["size"].to_numpy()[last:].sum(dtype=np.int64))
        if held:
            yield found(pa.Table.from_batches(held))

    ordered = runs.repartition("sample").sortWithinPartitions("sample")
    return ordered.mapInArrow(compare, "doc long, key long, start int, size int")


def _counted(runs: DataFrame) -> DataFrame:
    """The same for samples with very many runs: every window is a row and Spark counts them."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for low in range(0, len(table), 10_000):
                some = table.slice(low, 10_000)
                row, place, window = _windows(some)
                own = pa.array(row)
                columns = [some[c].combine_chunks().take(own) for c in ("doc", "key")]
                start = some["start"].to_numpy()[row] + place
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(start.astype(np.int32)), pa.array(window.view(np.int64))],
                    names=["doc", "key", "start", "window"],
                )

    windows = stored(runs.mapInArrow(split, "doc long, key long, start int, window long"))
    again = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(again, "window", "left_semi").select("doc", "key", "start", F.lit(1).alias("size"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(doc, key, start, size): ranges of windows of ``texts`` (doc, key, text) that occur again."""
    runs = stored(_sampled(texts))
    # Written first, so that Spark can split the join where one sample has very many runs.
    shared = stored(runs.groupBy("sample").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sample"))
    runs = runs.join(shared, "sample", "left_semi")
    alike = ["sample", "whole", "size", "distance"]
    runs = stored(runs)
    kinds = runs.groupBy(*alike).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "key", "start")).alias("one"))
    kinds = stored(kinds)
    whole = runs.join(kinds.where("n > 1").select(*alike), alike, "left_semi")
    groups = kinds.groupBy("sample").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # One run of each kind stands for all; what is found in a repeated kind is known already.
    open_runs = kinds.join(groups, "sample").select("sample", "size", "distance", "kinds", "one.*")
    wanted = open_runs.groupBy("doc", "key").agg(F.collect_list(F.struct("sample", "size", "distance", "kinds", "start")).alias("runs"))
    cut = F.transform(
        "runs",
        lambda r: F.struct(r["sample"], r["size"], r["distance"], r["kinds"], r["start"], F.substring("raw", r["start"] + 1, r["size"] + LENGTH - 1).alias("bytes")),
    )
    raw = texts.withColumn("raw", F.col("text").cast("binary")).drop("text")
    contexts = stored(raw.join(wanted, ["doc", "key"]).select("doc", "key", F.inline(cut)))
    return (
        whole.select("doc", "key", "start", F.col("size").cast("int").alias("size"))
        .unionByName(_compared(contexts.where(F.col("kinds") <= GROUP)))
        .unionByName(_counted(contexts.where(F.col("kinds") > GROUP)))
    )


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``kept``, ``n_removed`` and ``n_spans``.

    ``kept`` holds the bytes of the text that no repeated string of ``LENGTH`` bytes
    covers. Every occurrence counts as repeated, the first one too. A null text is
    empty; rows that repeat another are repeats of each other; a row without an id is
    known by its text. With ``whole_characters`` a character goes if any of its bytes does.
    """
    key = {"doc": F.coalesce("doc_id", F.lit(-1)).cast("long"), "key": F.xxhash64("text")}
    texts = docs.select(*(c.alias(n) for n, c in key.items()), "text")
    found = repeated_windows(texts).groupBy("doc", "key").agg(F.collect_set(F.struct("start", "size")).alias("_found"))
    found = found.withColumnsRenamed({"doc": "_doc", "key": "_key"})
    joined = docs.withColumns({"_of": key["doc"], "_by": key["key"]}).join(found, F.expr("_of = _doc and _by = _key"), "left")
    joined = joined.drop("_of", "_by", "_doc", "_key")
    head = docs.drop("kept", "n_removed", "n_spans")
    names = head.columns
    added = [StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ta.slices(batches):
            lists = rows["_found"]
            ends = lists.offsets.to_numpy().astype(np.int64)
            flat = lists.values.slice(ends[0], ends[-1] - ends[0])
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
            start = flat.field("start").to_numpy().astype(np.int64) + bounds[text]
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, start, 1)
            np.add.at(steps, start + flat.field("size").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(steps[:-1]) > 0
            if whole_characters and len(data):
                begins = (data & 0xC0) != 0x80
                gone = np.logical_or.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]
            spans, _, owner = ta.words(gone.view(np.uint8), bounds, np.arange(256) == 1)
            kept = data[~gone].tobytes()
            at = np.concatenate([[0], np.cumsum(~gone)])[bounds].tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows[c] for c in names),
                    pa.array([kept[a:b] for a, b in zip(at, at[1:])], pa.binary()),
                    pa.array(ta.sums(gone, bounds)),
                    pa.array(np.bincount(owner, minlength=len(bounds) - 1).astype(np.int64)),
                ],
                names=[*names, "kept", "n_removed", "n_spans"],
            )

    return joined.mapInArrow(remove, StructType([*head.schema, *added]))


def run_remove_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Size and digest of what is left of every document."""
    cut = remove_repeats(documents(spark, source).select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
