"""Preprocessing fitted on the training split: median fill and z-score for
numbers, most-frequent fill and one-hot slots for categories.

The statistics are computed with distributed aggregates
(:mod:`churnwise.ml.stats`) and then written as literals into built-in Spark ML
stages: a ``SQLTransformer`` that fills and scales, a ``StringIndexerModel``
per category built from its sorted labels with unseen values kept apart, a
``OneHotEncoder`` that drops that unseen slot (so unseen values encode to all
zeros) and a ``VectorAssembler``. The resulting ``PipelineModel`` holds no
Python code, so it saves, reloads and scores streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnwise.ml import stats

ID_COLUMNS = ("customer_id", "churn_status")
CATEGORICAL_COLUMNS = ["gender", "city", "state", "country"]
FEATURES = "features"


def numeric_columns(df: DataFrame, exclude=ID_COLUMNS) -> list[str]:
    """Every numeric input column in frame order; booleans, text and dates drop out."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


@dataclass
class PreprocessFit:
    numeric: list[str]
    fill_values: dict[str, float | None]
    scaling: dict[str, tuple[float, float]]
    categorical: list[str]
    modes: dict[str, str | None]
    categories: dict[str, list[str]] = field(default_factory=dict)

    @property
    def kept_numeric(self) -> list[str]:
        return [c for c in self.numeric if self.fill_values[c] is not None]

    def layout(self) -> list[tuple[str, int, int]]:
        """``(source column, first slot, width)`` of every input in vector order."""
        out, pos = [], 0
        for c in self.kept_numeric:
            out.append((c, pos, 1))
            pos += 1
        for c in self.categorical:
            width = len(self.categories.get(c, []))
            out.append((c, pos, width))
            pos += width
        return out

    def pipeline_stages(self) -> list:
        exprs = []
        for i, c in enumerate(self.kept_numeric):
            mean, scale = self.scaling[c]
            fill = self.fill_values[c]
            exprs.append(
                f"(coalesce(CAST(`{c}` AS DOUBLE), {_sql_double(fill)}) - {_sql_double(mean)})"
                f" / {_sql_double(scale)} AS `__num{i}`"
            )
        for i, c in enumerate(self.categorical):
            mode = self.modes.get(c)
            fill = "CAST(NULL AS STRING)" if mode is None else _sql_string(mode)
            exprs.append(f"coalesce(CAST(`{c}` AS STRING), {fill}) AS `__cat{i}`")
        select = ", ".join(["*", *exprs])
        stages: list = [SQLTransformer(statement=f"SELECT {select} FROM __THIS__")]
        vec_inputs = [f"__num{i}" for i in range(len(self.kept_numeric))]
        if self.categorical:
            for i, c in enumerate(self.categorical):
                stages.append(
                    StringIndexerModel.from_labels(
                        self.categories.get(c, []),
                        inputCol=f"__cat{i}",
                        outputCol=f"__idx{i}",
                        handleInvalid="keep",
                    )
                )
            stages.append(
                OneHotEncoder(
                    inputCols=[f"__idx{i}" for i in range(len(self.categorical))],
                    outputCols=[f"__hot{i}" for i in range(len(self.categorical))],
                    dropLast=True,
                    handleInvalid="error",
                )
            )
            vec_inputs += [f"__hot{i}" for i in range(len(self.categorical))]
        stages.append(VectorAssembler(inputCols=vec_inputs, outputCol=FEATURES))
        return stages

    def to_pipeline_model(self, train: DataFrame) -> PipelineModel:
        """Built-in stages with the fitted constants (the encoder reads label counts)."""
        return Pipeline(stages=self.pipeline_stages()).fit(train.limit(0))


def fit_preprocessing(
    train: DataFrame,
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    approximate: bool = False,
) -> PreprocessFit:
    """Fit fill, scale and category constants on the training rows only."""
    numeric = numeric_columns(train) if numeric is None else numeric
    categorical = CATEGORICAL_COLUMNS if categorical is None else categorical
    train = train.select(*numeric, *categorical)
    if approximate:
        counts = stats.non_null_counts(train, numeric)
        approx = stats.approx_medians(train, [c for c in numeric if counts[c] > 0])
        fills = {c: approx.get(c) for c in numeric}
    else:
        fills = stats.exact_medians(train, numeric)
    kept = {c: v for c, v in fills.items() if v is not None}
    scaling = stats.means_and_scales(train, kept)
    mode_rows = stats.modes(train, categorical).collect() if categorical else []
    modes = {r.column_name: r.fill_value for r in mode_rows}
    cat_rows = stats.categories(train, {c: modes.get(c) for c in categorical}).collect() if categorical else []
    cats: dict[str, list[tuple[int, str]]] = {c: [] for c in categorical}
    for r in cat_rows:
        cats[r.column_name].append((r.slot, r.category))
    return PreprocessFit(
        numeric=numeric,
        fill_values=fills,
        scaling=scaling,
        categorical=categorical,
        modes=modes,
        categories={c: [v for _, v in sorted(cats[c])] for c in categorical},
    )
