"""Fingerprints of texts from closed syncmers, in DataFrame functions alone.

Of all runs of K words those are anchors whose smallest word hash lies at either
edge of the run. Whether a run is an anchor depends on its own words only, so an
edit elsewhere in the text neither adds nor removes it.

Two texts are compared by place: the anchors of one are looked up in the other, and
those count that lie about equally far apart in both. So passages in another order
don't look alike, and a passage that two very long texts share is found. The smallest
anchor hashes of a text are its fingerprint in short form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.workspace import documents, stored

K = 5
# Anchor hashes in the short form of a fingerprint.
KEPT = 64
# Places by which the distance of common anchors may vary, as a share of the anchors of the
# shorter text. Words put in or left out move all that follow.
LEEWAY = 0.125
# Scripts written without spaces, and longer words than this, are read character by character.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
LONGEST_WORD = 40
# Each character of a long word, or from the first unspaced one on to the next space.
SINGLE = rf"(?:(?<!\S)(?=\S{{{LONGEST_WORD + 1}}})|(?!^)\G)\S|{UNSPACED}"
# Ids that lie in one block while texts are put in order.
BLOCK = 128


def units(text: Column) -> Column:
    """Hashes of the words of a text; unspaced runs count as one word a character."""
    spaced = F.translate(F.regexp_replace(text, SINGLE, " $0 "), "\t\n\x0b\x0c\r", "     ")
    return F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w))


def padded(hashes: Column) -> Column:
    """``hashes`` between K - 1 zeros on each side, so that short texts have several runs too."""
    edge = F.array_repeat(F.lit(0).cast("long"), K - 1)
    return F.when(F.size(hashes) > 0, F.concat(edge, hashes, edge)).otherwise(hashes)


def anchors(hashes: Column) -> Column:
    """Closed syncmers among padded ``hashes``: 31 bits of hash, then 32 of place, then a zero."""

    def closed(i: Column) -> Column:
        own = [F.get(hashes, i + j) for j in range(K)]
        return F.least(*own) == F.least(own[0], own[-1])

    def packed(i: Column) -> Column:
        upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.slice(hashes, i + 1, K)), 33), 33)
        return upper.bitwiseOR(F.shiftleft(i.cast("long"), 1))

    places = F.filter(F.sequence(F.lit(0), F.size(hashes) - K), closed)
    return F.when(F.size(hashes) >= K, F.sort_array(F.transform(places, packed))).otherwise(F.array().cast("array<long>"))


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, 33)


def with_anchors(df: DataFrame, text: str, target: str) -> DataFrame:
    """``df`` with the anchors of the column ``text`` in order of hash, each at its first place.

    Each step is a column of its own, so that it is computed once.
    """
    first = F.filter("_anchors", lambda x, i: (i == 0) | (_hash(x) != _hash(F.get("_anchors", i - 1))))
    return (
        df.withColumn("_units", units(F.col(text)))
        .withColumn("_units", padded(F.col("_units")))
        .withColumn("_anchors", anchors(F.col("_units")))
        .withColumn(target, first)
        .drop("_units", "_anchors")
    )


def with_likeness(df: DataFrame, a: str, b: str, target: str) -> DataFrame:
    """``df`` with the share of all anchors in ``a`` and ``b`` that both have, about equally far apart.

    The share is 1 for equal texts, also for two without words.
    """
    marked = F.transform(b, lambda x: x + 1)
    distance = lambda x, y: F.shiftright(F.when(x % 2 == 0, y - 1 - x).otherwise(x - 1 - y), 1)
    common = F.transform(
        "_all", lambda x, i: F.when(_hash(x) == _hash(F.get("_all", i + 1)), distance(x, F.get("_all", i + 1)))
    )
    leeway = F.least(F.size(a), F.size(b)) * LEEWAY
    # The most distances within the leeway: one more whenever those that end here make room for it.
    most = F.aggregate(
        F.slice(F.sequence(F.lit(0), F.size("_apart")), 1, F.size("_apart")),
        F.lit(0),
        lambda n, i: n + (F.get("_apart", i) - F.get("_apart", i - n) <= F.col("_leeway")).cast("int"),
    )
    return (
        df.withColumn("_all", F.sort_array(F.concat(a, marked)))
        .withColumns({"_apart": F.sort_array(F.array_compact(common)), "_leeway": leeway})
        .withColumn("_most", most)
        .withColumn(target, F.when(F.size("_all") == 0, 1.0).otherwise(F.col("_most") / (F.size("_all") - F.col("_most"))))
        .drop("_all", "_apart", "_leeway", "_most")
    )


def as_text(found: Column) -> Column:
    """Short form of a fingerprint: the smallest anchor hashes."""
    return F.array_join(F.transform(F.slice(found, 1, KEPT), lambda x: F.lpad(F.lower(F.hex(_hash(x))), 8, "0")), "")


def _next_block(firsts: DataFrame) -> DataFrame:
    """(block, following) over all blocks in order; the last is followed by the first.

    Blocks are dealt to partitions by range. Only the first block of each partition is
    ordered in one place.
    """
    dealt = stored(firsts.select("block").repartitionByRange("block").withColumn("part", F.spark_partition_id()))
    inner = dealt.withColumn("following", F.lead("block").over(Window.partitionBy("part").orderBy("block")))
    parts = dealt.groupBy("part").agg(F.min("block").alias("first"))
    order = Window.orderBy("part")
    parts = parts.select(
        "part", F.coalesce(F.lead("first").over(order), F.min("first").over(order)).alias("next_first")
    )
    return inner.join(parts, "part").select("block", F.coalesce("following", "next_first").alias("following"))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, anchors, next_text, next_anchors) of ``docs`` in order of doc_id.

    The last document is followed by the first. Documents without an id come after all
    others; null texts are empty. The texts are shuffled once: each block of ids also gets
    the first text of the block that follows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 8)
    placed = docs.withColumn("place", F.coalesce("doc_id", unnamed)).withColumn("block", F.floor(F.col("place") / BLOCK))
    firsts = placed.groupBy("block").agg(F.min(F.struct("place", F.xxhash64("text"), "text")).alias("first"))
    following = _next_block(placed.select("block").distinct())
    guests = firsts.join(following.withColumnRenamed("block", "_to"), F.col("block") == F.col("following")).select(
        F.lit(None).cast("long").alias("doc_id"), F.col("first.text").alias("text"),
        F.col("first.place").alias("place"), F.col("_to").alias("block"), F.lit(True).alias("guest"),
    )
    rows = with_anchors(placed.withColumn("guest", F.lit(False)).unionByName(guests), "text", "anchors")
    order = Window.partitionBy("block").orderBy("guest", "place", F.xxhash64("text"))
    return (
        rows.withColumns({"next_text": F.lead("text").over(order), "next_anchors": F.lead("anchors").over(order)})
        .where(~F.col("guest"))
        .drop("place", "block", "guest")
    )


def run_fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to a half-overwritten copy and to the next.

    In the edited copy the last half of the text is replaced by the start of the next
    document, which shows how a fingerprint follows a large edit.
    """
    pairs = with_next(documents(spark, source)).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    both = with_anchors(pairs.withColumn("edited", edited), "edited", "edited_anchors")
    both = with_likeness(both, "anchors", "edited_anchors", "near_edited")
    return with_likeness(both, "anchors", "next_anchors", "near_next").select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"),
        as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
