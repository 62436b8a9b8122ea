import os
from pathlib import Path

import pytest

# Python workers of the test session import the library from here.
os.environ["PYTHONPATH"] = f"{Path(__file__).resolve().parents[2]}:{os.environ.get('PYTHONPATH', '')}"

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = " ".join(f"word{i * 7919 % 1009}" for i in range(400))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null and empty values, copies, near copies, repeated ids, one very long text."""
    near = PROSE.replace("word7", "other7", 1)
    rows = [
        (1, PROSE, "en", "a", 1),
        (2, PROSE, "en", "a", 1),
        (3, near, "en", None, 1),
        (4, None, None, None, None),
        (5, "", "en", "a", 0),
        (6, "ünï 日本語 \U0001f600\n\n\x00 tail", "xx", "b", 9),
        (7, "a" * 3000, "en", "b", 3000),
        (7, "same id, other text " * 30, "en", "b", 3000),
        (None, "no id " + " ".join(f"x{i * i}" for i in range(90)), "en", "a", None),
        (9, " ".join(f"long{i * 31 % 9973}" for i in range(20_000)), "en", "a", 1),
        (9, " ".join(f"long{i * 31 % 9973}" for i in range(20_000)), "en", "a", 1),
        (10, "start " + PROSE[600:1400] + " end of it", "en", "a", 1),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
