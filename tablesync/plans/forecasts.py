"""Jobs that train on the runs before a cutoff and score the runs after it.

Each writes its ``models``, the ``scores`` of the reloaded model and holdout metrics in ``quality``.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx, when

from tablesync.operators import forecasts
from tablesync.operators.ledger import JOB
from tablesync.sources.dataset import AS_OF, read_tables
from tablesync.sources.folders import Folder, materialize, resolve_output_folder
from tablesync.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

CUTOFF = AS_OF - timedelta(days=10)


def _load_examples(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    job_runs, configs = read_tables(spark, data_dir, "job_runs", "job_configs")
    return materialize(forecasts.build_run_examples(job_runs, configs, cutoff))


def _save_model(model: PipelineModel, out: Folder) -> str:
    path = f"{out.path}/models/{uuid.uuid4().hex}"
    model.save(path)
    return path


def _report_model_quality(metrics: DataFrame, model_path: str, out: Folder) -> None:
    stored = SnapshotTable(out / "quality").replace(
        metrics.withColumn("model", lit(model_path))
    )
    log.info("Held-out quality: %s", stored.first().asDict())


def predict_run_failure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the failure probability of new runs.

    The model is trained on runs that were FAILED or COMPLETED before ``cutoff``. Runs that started
    after it are scored using only their first version. ``label`` is the actual outcome, included
    for evaluation.
    """
    out = resolve_output_folder(spark, "predict_run_failure", output)
    examples = _load_examples(spark, data_dir, cutoff)
    model_path = _save_model(forecasts.fit_failure_model(examples), out)
    scores = forecasts.score_failures(
        PipelineModel.load(model_path), examples.filter("is_new")
    )
    scores = scores.select("run_id", *JOB, "label", "failure_probability")
    scores = SnapshotTable(out / "scores").replace(scores)

    holdout = scores.dropna(subset=["label"])
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability"
    ).evaluate(holdout)
    metrics = holdout.agg(
        count("*").alias("runs"),
        avg("label").alias("failure_share"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
    _report_model_quality(metrics, model_path, out)
    return scores


def predict_run_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the duration of new runs to help set their timeouts.

    The model is trained on runs that completed before ``cutoff``. Runs that started after it are
    scored using only their first version. ``actual_seconds`` is included for evaluation.
    """
    out = resolve_output_folder(spark, "predict_run_duration", output)
    examples = _load_examples(spark, data_dir, cutoff)
    model_path = _save_model(forecasts.fit_duration_model(examples), out)
    scores = forecasts.score_durations(
        PipelineModel.load(model_path), examples.filter("is_new")
    )
    scores = scores.select("run_id", "actual_seconds", "predicted_seconds")
    scores = SnapshotTable(out / "scores").replace(scores)

    median = (
        examples.filter("is_past")
        .agg(percentile_approx("actual_seconds", 0.5))
        .first()[0]
    )
    actual = col("actual_seconds")
    metrics = scores.agg(
        count(actual).alias("runs"),
        avg(F.abs(actual - col("predicted_seconds"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(median))).alias("error_of_past_median"),
    )
    _report_model_quality(metrics, model_path, out)
    return scores
