"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source)``, where ``docs`` is all that the stage
before has kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.packing import cut, pack
from churnwise.llm.quality_rules import good_texts
from churnwise.llm.repeats import remove_repeats
from churnwise.llm.similarity_join import one_of_each
from churnwise.llm.surrogates import replace, secret_key
from churnwise.llm.workspace import documents, stored


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of similar ones."""
    return one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Texts without the passages that also occur elsewhere."""
    cut_texts = remove_repeats(docs, whole_characters=True)
    return _with_text(cut_texts.withColumn("text", F.col("kept").cast("string")), docs.columns)


def private_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Texts with surrogates in place of private data."""
    return _with_text(replace(docs, secret_key(spark)), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of every piece and its place in a training sequence; ids take 16 bits."""
    return pack(cut(docs, "doc_id", id_type="<u2"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("private data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = documents(spark, source)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source))
    return docs
