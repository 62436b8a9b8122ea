"""Removal of repeated passages of words, against plain Python and SQL."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from churnwise.llm import repeated_words
from compare import assert_same

SQL = Path(repeated_words.__file__).with_name("remove_repeated_words.sql")


def plain(texts, width):
    """(kept, n_words, n_removed) of each text."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    for w in split:
        gone = {i + j for i in range(len(w) - width + 1) if counts[tuple(w[i : i + width])] > 1 for j in range(width)}
        yield " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)


@pytest.mark.parametrize("width", [1, 3, 8, 35])
def test_odd_texts(odd_docs, width):
    docs = odd_docs.collect()
    wanted = Counter((d.doc_id, *row) for d, row in zip(docs, plain([d.text for d in docs], width)))
    found = repeated_words.remove_repeated_words(odd_docs, width).select("doc_id", "kept", "n_words", "n_removed").collect()
    assert Counter(map(tuple, found)) == wanted


def test_a_full_sketch_changes_nothing(odd_docs, monkeypatch):
    usual = repeated_words.remove_repeated_words(odd_docs, 10).select("doc_id", "kept").collect()
    monkeypatch.setattr(repeated_words, "_cells", lambda phrase, cells: ((phrase % 7).astype("int64"), (phrase % 3).astype("int64") + cells))
    full = repeated_words.remove_repeated_words(odd_docs, 10).select("doc_id", "kept").collect()
    assert Counter(usual) == Counter(full)


def test_words_repeated_within_one_text(spark):
    # Made-up texts: one word over and over, and a passage that overlaps itself.
    texts = ["a " * 100, "b " * 35, "b " * 34, "x y " * 30 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_words.remove_repeated_words(docs).orderBy("doc_id").collect()
    assert [(r.kept, r.n_words, r.n_removed) for r in rows] == list(plain(texts, 35))


def test_clashing_columns_and_no_rows(odd_docs, no_docs):
    names = ["doc_id", "text", "lang", "source", "n_chars", "found", "row", "kept", "n_words", "n_removed"]
    for docs in (odd_docs, no_docs):
        new = repeated_words.remove_repeated_words(docs.selectExpr("*", "1 kept", "2 found", "'x' row", "3 n_words"))
        assert sorted(new.columns) == sorted(names) and new.count() == docs.count()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, data):
    source = request.getfixturevalue(data)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{source}/documents.parquet'")
    assert_same(repeated_words.run_remove_repeated_words(spark, source), con, SQL.read_text())
