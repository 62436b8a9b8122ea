"""Quality rules with limits that adapt to each language and source.

Every text is measured once. A quantile sketch per language and source gives the
usual spread of each measure; sketches merge, so the fewer texts a source has, the
more the limits of its whole language count. A text far outside the spread is rejected, whatever the
absolute values of its source are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnwise.llm import textarrays as ta
from churnwise.llm.workspace import documents, stored

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Measures held against their usual spread, and the least distance from the upper
# quartile that counts as unusual, so that an even source doesn't reject its own texts.
RATIOS = {
    "symbol_share": 0.05,
    "dup_line_share": 0.40,
    "repeat_share": 0.30,
    "word_length": 4.0,
}
# Distances between the quartiles that a text may lie beyond the upper one.
SPREADS = 6.0
# Texts of a source at which its own limits count as much as those of its language.
EVEN_AT = 200


def _measure_slice(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    n = len(bounds) - 1
    starts, ends, text = ta.words(data, bounds, ~ta.SPACE)
    spans = ta.Spans(data)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True

    repeated = np.zeros(len(starts), bool)
    if len(starts) >= 3:
        word = spans.hash(starts, ends)
        at = np.flatnonzero(text[:-2] == text[2:])
        three = ta.mix(ta.mix(word[at]) + word[at + 1]) + word[at + 2]
        three = ta.mix(three ^ ta.mix(text[at].astype(np.uint64)))
        _, place, counts = np.unique(three, return_inverse=True, return_counts=True)
        again = at[counts[place] > 1]
        for i in range(3):
            repeated[again + i] = True

    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks + 1]))
    begins = begins[begins < len(data)]
    stops = np.concatenate([begins[1:], [len(data)]])[: len(begins)]
    stops = stops - (data[stops - 1] == 10)
    full = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[full], stops[full]
    line_text = np.searchsorted(bounds, begins, side="right") - 1
    line = ta.mix(spans.hash(begins, stops) ^ ta.mix(line_text.astype(np.uint64)))
    first = np.unique(line, return_index=True)[1]
    lines = np.bincount(line_text, minlength=n)
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": ta.sums(~ta.SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": ta.sums(symbol[data], bounds),
        "n_dup_lines": lines - np.bincount(line_text[first], minlength=n),
        "n_repeat_words": np.bincount(text[repeated], minlength=n),
        "n_lines": lines,
    }


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts over each whole text, beside the columns ``keep``; a null text is empty."""
    names = [*COUNTS, "n_lines"]
    kept = docs.select(*keep)
    schema = StructType([*kept.schema, *(StructField(n, LongType()) for n in names)])
    text = "text" if "text" in keep else "_text"
    given = kept.columns

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in ta.slices(batches, text):
            found = _measure_slice(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in given), *(pa.array(found[k].astype(np.int64)) for k in names)],
                names=schema.names,
            )

    whole = kept if text in keep else docs.select(*keep, F.col("text").alias(text))
    return whole.mapInArrow(counts, schema)


def with_ratios(measured: DataFrame) -> DataFrame:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return measured.withColumns(
        {
            "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "dup_line_share": F.col("n_dup_lines") / lines,
            "repeat_share": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words,
        }
    )


def limits(rated: DataFrame) -> DataFrame:
    """Upper limit of every ratio per (lang, source), from merged quantile sketches."""
    own = rated.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS),
    )
    whole = own.groupBy("lang").agg(*(F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATIOS))
    both = own.join(whole.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))

    def reach(sketch: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(SPREADS * (high - low), F.lit(least))

    def limit(ratio: str, least: float) -> Column:
        own, whole = reach(ratio, least), reach(f"all_{ratio}", least)
        return ((F.col("n") * own + EVEN_AT * whole) / (F.col("n") + EVEN_AT)).alias(f"max_{ratio}")

    return both.select("lang", "source", *(limit(r, least) for r, least in RATIOS.items()))


def _verdict(rated: DataFrame, bounds: DataFrame) -> DataFrame:
    """``rated`` with ``base_failed``, ``kept`` and the limits of its language and source."""
    bounds = bounds.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    unusual = reduce(lambda a, b: a | b, (F.col(r) > F.col(f"max_{r}") for r in RATIOS))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rated.join(bounds, same, "left").withColumns(
        {"base_failed": failed, "kept": ~failed & ~F.coalesce(unusual, F.lit(False))}
    )


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and the ratios for every row of ``docs``.

    Fixed rules reject texts under 50 words and texts of which more than half the
    words lie in repeated three-word runs. The adaptive limits reject the rest of
    the junk. Null languages and sources form groups of their own; rows that repeat
    are judged alike; an empty table gives an empty result.
    """
    rated = with_ratios(stored(measure(docs, "doc_id", "lang", "source")))
    judged = _verdict(rated, limits(rated))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", *RATIOS, *(f"max_{r}" for r in RATIOS))


def good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns.

    Texts are measured again next to the finished limits, so they needn't be shuffled.
    """
    bounds = stored(limits(with_ratios(stored(measure(docs, "lang", "source")))))
    # Other columns are set aside under names that none of the measures has.
    aside = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("lang", "source", "text")}
    measured = measure(docs.toDF(*(aside.get(c, c) for c in docs.columns)), *aside.values(), "lang", "source", "text")
    kept = _verdict(with_ratios(measured), bounds).where("kept")
    return kept.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def run_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(documents(spark, source))
