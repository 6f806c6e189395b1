"""Run training trials: fit each model, evaluate it on the holdout set, save it and log the run."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    lit,
    map_concat,
    map_from_arrays,
    sha2,
    substring,
)
from pyspark.util import inheritable_thread_target

from holdfast.columns import LABEL
from holdfast.models.families import (
    C_VALUES,
    FAMILIES,
    Trial,
    default_trials,
    batch_trials,
    sweep_trials,
)
from holdfast.models.store import ModelStore
from holdfast.models.training_set import Fit, Model, TrainingSet
from holdfast.operators import evaluation
from holdfast.operators.profiling import count_gaps
from holdfast.operators.registry import REGISTERED_NAME
from holdfast.operators.runs import ACTIVE, best_runs
from holdfast.operators.splitting import split_by_customer
from holdfast.session import get_size_setting, create_small_df
from holdfast.sources.warehouse import Warehouse

MAX_PARALLEL_FITS = 8

# Models are assembled on the driver, where a deep forest needs this much memory.
_BYTES_PER_FIT = 512 * 1024**2
_RUN_ID_LENGTH = 32
_RESULT_SCHEMA = """
    run_id string, start_ms bigint, end_ms bigint, tp bigint, fp bigint, fn bigint, tn bigint,
    figures map<string,double>, params map<string,string>, tags map<string,string>,
    artifact_uri string"""
_SQL_TYPES = {int: "int", float: "double", str: "string"}


@dataclass(frozen=True)
class Study:
    """A set of trials that are logged together.

    Run ids are derived from ``experiment`` and ``label``, so rerunning a study skips its completed
    trials; use a new label to retrain. ``tags``, such as a developer's name, are attached to
    every run.
    """

    label: str
    experiment: str = REGISTERED_NAME
    tags: Mapping[str, str] = field(default_factory=dict)

    def run_id(self, trial: Trial) -> str:
        """Return the deterministic run id for a trial."""
        run_key = f"{self.experiment}/{self.label}/{trial.family}/{trial.number}"
        return hashlib.sha256(run_key.encode()).hexdigest()[:_RUN_ID_LENGTH]


@dataclass(frozen=True)
class BestRun:
    """The best run of a study, with its model loaded from the warehouse."""

    run_id: str
    family: str
    metrics: Mapping[str, float]
    model: Model


def train(
    training_set: TrainingSet,
    trials: Sequence[Trial],
    warehouse: Warehouse,
    study: Study,
) -> DataFrame:
    """Run the pending trials in parallel and return the logged runs for all ``trials``."""
    completed_run_ids = set(warehouse.runs.labels())
    pending_trials = [
        trial for trial in trials if study.run_id(trial) not in completed_run_ids
    ]
    learner_types = list({FAMILIES[trial.family].learner for trial in pending_trials})
    learners = dict(
        zip(
            learner_types,
            run_in_parallel(
                warehouse.spark, lambda cls: cls(training_set), learner_types
            ),
        )
    )

    def run_batch(batch: Sequence[Trial]) -> None:
        family = FAMILIES[batch[0].family]
        start_ms = _now_ms()
        for fits in family.fits(
            learners[family.learner], [trial.params for trial in batch]
        ):
            fitted_trials = [
                (batch[index], fit, start_ms) for index, fit in fits.items()
            ]
            run_in_parallel(warehouse.spark, lambda args: log_run(*args), fitted_trials)

    def log_run(trial: Trial, fit: Fit, start_ms: int) -> None:
        run_id = study.run_id(trial)
        predicted = evaluation.predict_label(
            "probability", evaluation.EVALUATION_THRESHOLD
        )
        counts = fit.holdout.agg(
            *evaluation.confusion_counts(predicted, col(LABEL))
        ).first()
        result = {
            "run_id": run_id,
            "start_ms": start_ms,
            "end_ms": _now_ms(),
            **counts.asDict(),
            "figures": {"n_rows": training_set.n_rows, **fit.figures},
            "params": {name: str(value) for name, value in trial.params.items()},
            "tags": {
                **study.tags,
                "model_name": trial.family,
                "trial": str(trial.number),
            },
            "artifact_uri": fit.model.save(warehouse, run_id),
        }
        results = create_small_df(warehouse.spark, [result], _RESULT_SCHEMA)
        warehouse.runs.upsert(
            build_run_log_rows(results, lit(study.experiment)), run_id
        )

    # Schedule the deepest trees first: they take longest and would otherwise become stragglers.
    pending_trials.sort(key=lambda trial: -trial.params.get("max_depth", 0))
    run_in_parallel(warehouse.spark, run_batch, batch_trials(pending_trials))
    return warehouse.runs.read().filter(
        col("run_id").isin([study.run_id(t) for t in trials])
    )


def train_sweep(
    customers: DataFrame,
    warehouse: Warehouse,
    study: Study,
    c_values: Iterable[float] = C_VALUES,
) -> DataFrame:
    """Train the default churn model on processed customers: one logistic regression per C value."""
    training_set = TrainingSet(split_by_customer(customers))
    return train(training_set, sweep_trials(c_values), warehouse, study)


def train_best(
    training_set: TrainingSet,
    families: str | Iterable[str],
    warehouse: Warehouse,
    study: Study,
) -> BestRun:
    """Fit each model family once and return the run with the best F1, breaking ties by duration.

    ``families`` is a list or a comma-separated string.
    """
    runs = train(training_set, default_trials(families), warehouse, study)
    best_run = (
        best_runs(runs, 1).join(runs.select("run_id", "metrics"), "run_id").first()
    )
    model = ModelStore.of(warehouse).load(best_run.run_id)
    return BestRun(best_run.run_id, best_run.family, best_run.metrics, model)


def log_null_counts(
    training_set: TrainingSet, warehouse: Warehouse, study: Study
) -> None:
    """Record each column's null count before a study trains on the data."""
    null_counts = count_gaps(
        training_set.rows, [c for c in training_set.rows.columns if c != "side"]
    )
    warehouse.training_gaps.append(
        null_counts.withColumn("study", lit(study.label)), study.label
    )


def run_id_column(experiment: Column, label: str) -> Column:
    """Compute :meth:`Study.run_id` as a column, from each row's trial ``family`` and ``number``."""
    run_key = concat_ws("/", experiment, lit(label), "family", "number")
    return substring(sha2(run_key, 256), 1, _RUN_ID_LENGTH)


def build_run_log_rows(results: DataFrame, experiment: Column) -> DataFrame:
    """Build run log rows from fit results, with scores, confusion counts and figures as metrics."""
    metric_names = (*evaluation.SCORES, *evaluation.CONFUSION_COLUMNS)
    eval_metrics = map_from_arrays(lit(list(metric_names)), array(*metric_names))
    return evaluation.with_scores(results).select(
        "run_id",
        experiment.alias("experiment"),
        lit(ACTIVE).alias("lifecycle"),
        "start_ms",
        "end_ms",
        map_concat(eval_metrics, "figures").alias("metrics"),
        "params",
        "tags",
        "artifact_uri",
    )


def build_trial_report(runs: DataFrame, family: str) -> DataFrame:
    """Report a model family's runs with typed hyperparameters and metrics.

    ``is_best`` marks the first trial with the highest F1.
    """
    params = col("params")
    metrics = col("metrics")
    defaults = FAMILIES[family].defaults
    report = runs.select(
        col("tags")["trial"].cast("int").alias("trial"),
        metrics["n_rows"].cast("bigint").alias("n_rows"),
        *[
            params[name].cast(_SQL_TYPES[type(defaults[name])]).alias(name)
            for name in defaults
        ],
        metrics["rounds"].cast("int").alias("rounds"),
        *[
            metrics[name].cast("bigint").alias(name)
            for name in evaluation.CONFUSION_COLUMNS
        ],
        *[metrics[name].alias(name) for name in evaluation.SCORES],
    )
    best_run = report.orderBy(desc("f1_score"), "trial").first()
    return report.withColumn("is_best", col("trial") == best_run.trial)


def run_in_parallel(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    max_fits_in_memory = (
        get_size_setting(spark, "spark.driver.memory", "1g") // _BYTES_PER_FIT
    )
    pool = ThreadPoolExecutor(max(1, min(MAX_PARALLEL_FITS, max_fits_in_memory)))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
