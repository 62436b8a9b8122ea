"""Best-fit packing of tokenised texts into sequences of fixed length.

Only the lengths decide how texts fit together, and there are no more lengths than
the sequence has places. So the plan is made on the histogram: it says, for every
length, which numbers of that length go where. Texts are then numbered within their
length and take the planned slots by a join.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.vocabulary import encoder, rank_file
from churnwise.llm.workspace import documents, stored

LENGTH = 1024
END = 2
# Ids of one length that are numbered together in a task.
NUMBERED_TOGETHER = 50_000


def cut(
    docs: DataFrame, *keep: str, ranks: str | None = None, length: int = LENGTH, end: int = END, id_type: str = "<u4"
) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``keep``, ``piece``, ``start``, ``length``, ``ids``.

    Each text is encoded without special tokens and closed by ``end``; a null text is
    empty. Of a text longer than ``length`` only the first piece may be shorter.
    ``ids`` holds little-endian unsigned ids of 32 bits, or of another numpy ``id_type``.
    """
    path = ranks or rank_file()
    added = "piece integer, start long, length long, ids binary"
    head = docs.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(keep)), F.col("text").alias("_text"))
    schema = head.drop("_text").schema
    for part in added.split(", "):
        schema = schema.add(*part.split())

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode_ordinary
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                some = batch.slice(low, 256)
                rows, made = [], []
                for row, text in enumerate(some["_text"].to_pylist()):
                    ids = np.array(encode(text or "") + [end], id_type)
                    ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                    for piece, to in enumerate(ends):
                        start = max(0, to - length)
                        rows.append(row)
                        made.append((piece, start, to - start, ids[start:to].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                kept = some.take(pa.array(rows)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, *columns], names=schema.names)

    return head.mapInArrow(pieces, schema).withColumnsRenamed({f"_{i}": c for i, c in enumerate(keep)})


def plan(histogram: dict[int, int], capacity: int = LENGTH) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``histogram[length]`` pieces of each length, longest first, tightest gap first.

    Rows (length, first, last, per, sequence, offset): pieces numbered ``first`` to
    ``last`` (exclusive) of that length lie ``per`` to a sequence, from ``sequence``
    on, at ``offset`` and behind each other. Sequences filled alike are kept as one
    run, so the plan stays small however many pieces there are.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences)
    slots, used = [], 0
    for length in sorted(histogram, reverse=True):
        first, count = 0, histogram[length]
        while count:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                gap, sequence, run = gaps.pop(at)
            else:
                gap, sequence = capacity, used
                run = -(-count // (capacity // length))
                used += run
            per = gap // length
            full = min(run, count // per)
            if full:
                slots.append((length, first, first + full * per, per, sequence, capacity - gap))
                if gap % length:
                    insort(gaps, (gap % length, sequence, full))
            elif count < per:
                slots.append((length, first, first + count, count, sequence, capacity - gap))
                insort(gaps, (gap - count * length, sequence, 1))
                full = 1
                first, count = first + count, 0
                if run > 1:
                    insort(gaps, (gap, sequence + 1, run - 1))
                break
            if run > full:
                insort(gaps, (gap, sequence + full, run - full))
            first, count = first + full * per, count - full * per
    return slots


def pack(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``length`` (1 to ``capacity``).

    Pieces are numbered within their length in groups whose sizes are summed first, so
    a length that a third of all pieces share is spread over many tasks.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces)
    total = pieces.count()
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // NUMBERED_TOGETHER + 1)
    others = [c for c in pieces.columns if c != "ids"]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*others), F.lit(groups)).cast("int"))
    counts = stored(dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan(histogram, capacity), "_length long, _first long, _last long, _per long, _sequence long, _offset long"
    )
    within = Window.partitionBy("length", "_group").orderBy(*others)
    ranked = dealt.withColumn("_in_group", F.row_number().over(within)).join(starts, ["length", "_group"])
    rank = F.col("_before") + F.col("_in_group") - 1
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))
    nth = F.col("_rank") - F.col("_first")
    return (
        ranked.withColumn("_rank", rank)
        .join(F.broadcast(slots), here)
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(nth / F.col("_per"))).alias("sequence_id"),
            (F.col("_offset") + nth % F.col("_per") * F.col("length")).alias("offset"),
        )
    )


def run_pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids."""
    pieces = cut(documents(spark, source), "doc_id")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
