"""Model inputs: labelled rows, splits, folds, weights, fitted preprocessing and
the design matrix, each also available as its own job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.ml import preprocess, split, stats
from churnwise.plans import features, profiles


@dataclass
class ModelingData:
    """Labelled rows of one source folder and everything fitted from them."""

    spark: SparkSession
    source_dir: str
    as_of: str = DEFAULT_AS_OF
    folds: int = 5
    seed: int = split.SEED

    @cached_property
    def rows(self) -> DataFrame:
        """Training-frame rows, written once because every later step reads them.

        A reliable checkpoint in the session's checkpoint folder cuts the long
        feature lineage, so a lost executor costs a re-read, not a rebuild.
        """
        f = profiles.customer_features(*profiles.feature_inputs(self.spark, self.source_dir), as_of=self.as_of)
        rows = features.training_frame(f, self.as_of)
        if self.spark.sparkContext.getCheckpointDir():
            return rows.checkpoint(eager=True)
        return rows.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def split(self) -> DataFrame:
        return split.stratified_split(self.rows, seed=self.seed).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def fold_of(self) -> DataFrame:
        return split.stratified_folds(self.rows, folds=self.folds, seed=self.seed)

    @cached_property
    def labelled(self) -> DataFrame:
        """Rows with their customer's split."""
        return self.rows.join(self.split.select("customer_id", "split"), "customer_id")

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "train").drop("split")

    @cached_property
    def fit(self) -> preprocess.PreprocessFit:
        return preprocess.fit_preprocessing(self.train_rows.select(*features.TRAINING_COLUMNS))

    @cached_property
    def pipeline(self):
        return self.fit.to_pipeline_model(self.train_rows)

    def design(self) -> DataFrame:
        """Every labelled row with its split, label and feature vector."""
        return self.pipeline.transform(self.labelled).select(
            "customer_id",
            "split",
            F.col("churn_status").cast("int").alias("label"),
            preprocess.FEATURES,
        )


def run_stratified_split(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    return ModelingData(spark, source_dir, as_of).split


def run_stratified_folds(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    return ModelingData(spark, source_dir, as_of).fold_of


def run_class_weights(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    return split.class_weights(ModelingData(spark, source_dir, as_of).train_rows)


def run_impute_median(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    train = ModelingData(spark, source_dir, as_of).train_rows.select(*features.TRAINING_COLUMNS)
    medians = stats.exact_medians(train, preprocess.numeric_columns(train))
    rows = [(c, v, v is None) for c, v in medians.items()]
    return spark.createDataFrame(rows, "column_name string, fill_value double, dropped boolean")


def run_impute_median_approx(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    data = ModelingData(spark, source_dir, as_of)
    fit = preprocess.fit_preprocessing(
        data.train_rows.select(*features.TRAINING_COLUMNS), categorical=[], approximate=True
    )
    rows = [(c, fit.fill_values[c], fit.fill_values[c] is None) for c in fit.numeric]
    return spark.createDataFrame(rows, "column_name string, fill_value double, dropped boolean")


def run_standardize(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    train = ModelingData(spark, source_dir, as_of).train_rows.select(*features.TRAINING_COLUMNS)
    fit = preprocess.fit_preprocessing(train, categorical=[])
    rows = [(c, *fit.scaling[c]) for c in fit.kept_numeric]
    return spark.createDataFrame(rows, "column_name string, mean double, scale double")


def run_impute_mode(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    return stats.modes(ModelingData(spark, source_dir, as_of).train_rows, preprocess.CATEGORICAL_COLUMNS)


def run_one_hot_encode(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    train = ModelingData(spark, source_dir, as_of).train_rows
    modes = stats.modes(train, preprocess.CATEGORICAL_COLUMNS).collect()
    return stats.categories(train, {r.column_name: r.fill_value for r in modes})


def run_design_matrix(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    design = ModelingData(spark, source_dir, as_of).design()
    return design.select(
        "customer_id", "split", "label", vector_to_array(preprocess.FEATURES).alias("features")
    )
