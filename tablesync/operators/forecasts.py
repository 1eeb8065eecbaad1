"""Models trained on historical runs to predict a new run's failure probability and duration.

Both models are linear, over hashed features of a run's first version and its config. Feature
hashing avoids a job vocabulary, and regularization shrinks rare jobs towards their group average.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log1p,
    struct,
    substring,
    to_json,
    try_element_at,
    when,
)

from tablesync.functions.times import timestamp_literal, format_utc
from tablesync.functions.values import first_match
from tablesync.operators.health import run_duration_seconds
from tablesync.operators.joins import lookup_exact
from tablesync.operators.ledger import COMPLETED, FAILED, JOB
from tablesync.session import create_literal_df

FEATURES = [
    "job",
    "job_type",
    "trigger_type",
    "shift",
    "runner",
    "size",
    "cluster",
    "sized",
    "volume",
]
NUM_HASHED_FEATURES = 2**14
MAX_ITERATIONS = 25
SHIFT_HOURS = 4
# Declared row counts are encoded as a log ratio to this baseline, so unknown (0) means typical.
TYPICAL_INPUT_ROWS = 20_000

# L2 regularization strength, expressed as a number of training examples.
PRIOR_WEIGHT = 1.0


def build_run_examples(
    ledger: DataFrame, configs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build one example per run with features, ``label``, ``actual_seconds`` and time-split flags.

    ``is_past`` runs were last updated before the cutoff; ``is_new`` runs first appear at or after it.
    """
    declared_rows = try_element_at("custom_attributes", lit("input_rows")).alias(
        "input_rows"
    )
    runs = ledger.groupBy("run_id").agg(
        F.min(struct("last_updated_time", *JOB, "trigger_type", declared_rows)).alias(
            "first"
        ),
        F.max(
            struct(
                col("last_updated_time").alias("newest_time"),
                "status",
                "start_time",
                "end_time",
            )
        ).alias("newest"),
    )
    runners = configs.select(
        *JOB,
        col("job_runner.type").alias("runner"),
        col("job_runner.config.instance_size").alias("size"),
        "job_runner.config.cluster",
    )
    row_count = col("input_rows").try_cast("bigint")
    status = col("status")
    hour = substring("last_updated_time", 12, 2).try_cast("int")
    cutoff_time = format_utc(timestamp_literal(cutoff))
    return lookup_exact(
        runs.select("run_id", "first.*", "newest.*"), runners, JOB
    ).select(
        "run_id",
        *JOB,
        "trigger_type",
        "runner",
        "size",
        "cluster",
        to_json(struct(*JOB)).alias("job"),
        floor(hour / SHIFT_HOURS).cast("string").alias("shift"),
        row_count.isNotNull().alias("sized"),
        when(row_count > 0, log(row_count / TYPICAL_INPUT_ROWS))
        .otherwise(0.0)
        .alias("volume"),
        first_match([(status == FAILED, 1), (status == COMPLETED, 0)]).alias("label"),
        when(status == COMPLETED, run_duration_seconds()).alias("actual_seconds"),
        (col("newest_time") < cutoff_time).alias("is_past"),
        (col("last_updated_time") >= cutoff_time).alias("is_new"),
    )


def _fit(
    estimator: LogisticRegression | LinearRegression, examples: DataFrame
) -> PipelineModel:
    # Two featureless examples keep the fit defined with no training data or a constant target.
    dummy_examples = create_literal_df(
        examples.sparkSession, [[0.0], [1.0]], "target double"
    )
    train_df = examples.filter("is_past and target is not null").select(
        *FEATURES, "target"
    )
    train_df = train_df.unionByName(dummy_examples, allowMissingColumns=True)
    estimator.setParams(
        labelCol="target",
        regParam=PRIOR_WEIGHT / train_df.count(),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)


def fit_failure_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on historical runs to predict failure."""
    labelled = examples.withColumn("target", col("label").cast("double"))
    return _fit(LogisticRegression(), labelled)


def score_failures(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Add ``failure_probability``."""
    probability = vector_to_array(col("probability"))[1].alias("failure_probability")
    return model.transform(runs).select(*runs.columns, probability)


def fit_duration_model(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log-transformed durations to estimate the median duration."""
    labelled = examples.withColumn("target", log1p("actual_seconds"))
    return _fit(LinearRegression(), labelled)


def score_durations(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``."""
    seconds = expm1(greatest("prediction", lit(0.0))).alias("predicted_seconds")
    return model.transform(runs).select(*runs.columns, seconds)
