"""Learned models over tidy runs: abort risk and run duration.

Both use Spark ML pipelines (string indexing, one-hot encoding, a linear
model), trained on the earlier part of the run history and applied to the
later part, which stands in for "new" runs.  Training is distributed like
any Spark ML fit; scoring is a narrow map over the runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["instrument", "method_simplified", "process_type"]


def _features(runs: DataFrame) -> DataFrame:
    return runs.select(
        "*",
        F.coalesce("instrument", F.lit("?")).alias("f_instrument"),
        F.coalesce("method_simplified", F.lit("?")).alias("f_method_simplified"),
        F.coalesce("process_type", F.lit("?")).alias("f_process_type"),
        F.hour("start_time").cast("string").alias("f_hour"),
        F.weekday("start_time").cast("string").alias("f_weekday"),
    )


def _encoder(columns: list[str]) -> list:
    # One indexer for all columns learns their values in a single pass over the runs.
    index = StringIndexer(inputCols=columns, outputCols=[f"{c}_ix" for c in columns], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in columns], outputCols=[f"{c}_oh" for c in columns], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in columns], outputCol="features")
    return [index, onehot, assemble]


def _split_by_time(runs: DataFrame, train_share: float) -> tuple[DataFrame, DataFrame]:
    cutoff = runs.select(F.percentile_approx(F.col("start_time").cast("timestamp").cast("double"), train_share, 1000)).scalar()
    t = F.col("start_time").cast("timestamp").cast("double")
    return runs.where(t <= cutoff), runs.where(t > cutoff)


def abort_risk_model(tidy: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Chance that a finished run aborts, from instrument, method, process type and start hour.

    Trained on finished runs (complete or aborted) started up to the
    ``train_share`` quantile of start time; returns the later runs scored,
    with their actual outcome for checking.
    """
    finished = _features(
        tidy.where(F.col("start_time").isNotNull() & F.col("status").isin("complete", "aborted"))
    ).withColumn("label", (F.col("status") == "aborted").cast("double"))
    train, test = _split_by_time(finished, train_share)
    cols = ["f_instrument", "f_method_simplified", "f_process_type", "f_hour"]
    model = Pipeline(stages=[*_encoder(cols), LogisticRegression(regParam=0.05, maxIter=50)]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "instrument",
        "filename",
        "method_simplified",
        "process_type",
        F.hour("start_time").alias("start_hour"),
        F.get(vector_to_array("probability"), 1).alias("abort_probability"),
        (F.col("label") == 1.0).alias("aborted"),
    )


def run_duration_forecast(tidy: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Predicted run minutes from method, instrument, start hour and weekday.

    Trained on runs with a positive duration started up to the
    ``train_share`` quantile of start time; returns the later runs with the
    prediction next to the actual minutes.
    """
    runs = _features(
        tidy.where(F.col("start_time").isNotNull() & (F.col("run_duration_minutes") > 0))
    ).withColumn("label", F.col("run_duration_minutes"))
    train, test = _split_by_time(runs, train_share)
    cols = ["f_instrument", "f_method_simplified", "f_process_type", "f_hour", "f_weekday"]
    model = Pipeline(stages=[*_encoder(cols), LinearRegression(regParam=0.1, maxIter=50)]).fit(train)
    return model.transform(test).select(
        "instrument",
        "filename",
        "method_simplified",
        "start_time",
        F.col("run_duration_minutes").alias("actual_minutes"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_minutes"),
    )
