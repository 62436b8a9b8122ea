"""Fill declared column defaults for columns a load file lacks.

A column absent from the file takes its declared default (the load time for
timestamp defaults); a present column keeps its values, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnwise.sources.schema import TABLES
from churnwise.sources.tables import DEFAULT_LOAD_TIME, conform


def apply_declared_defaults(
    df: DataFrame, table: str, load_time: str = DEFAULT_LOAD_TIME
) -> DataFrame:
    return conform(df, TABLES[table], load_time)
