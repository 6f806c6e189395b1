"""Command-line interface: one subcommand per job, run against the given ``--warehouse``."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from holdfast.columns import LABEL, FeatureSet
from holdfast.models import families
from holdfast.models.preparation import Recipe
from holdfast.models.store import ModelStore, ServedModel
from holdfast.models.training_set import TrainingSet, as_examples
from holdfast.operators.choices import OPTIONS
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.documents import SUCCESS
from holdfast.operators.registry import PRODUCTION_ALIAS, REGISTERED_NAME
from holdfast.operators.runs import RUNS_KEPT, finished_runs
from holdfast.operators.splitting import HOLDOUT_PERCENT, split_by_customer
from holdfast.plans import (
    customers,
    deployment,
    guided,
    job_training,
    monitoring,
    pooling,
    requests,
    scoring,
    session_models,
    sessions,
    training,
    uploads,
)
from holdfast.session import build_session, materialize_parquet
from holdfast.sources.inputs import SCHEMAS, input_exists, read_input, stream_input
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import intake, serving, tracking, unattended

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("holdfast").setLevel(logging.INFO)
    result = options.run(
        Warehouse(build_session(), options.warehouse, options.id_type), options
    )
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _ingest(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load CSV extracts into the raw table and clean them into the processed table."""
    customers.ingest_extracts(
        options.paths,
        warehouse,
        options.target,
        options.drop,
        options.load_date,
        options.schema,
        multi_line=not options.single_line,
    )
    return customers.reconcile_loads(warehouse).orderBy("load_date", ascending=False)


def _upload(warehouse: Warehouse, options: Options) -> DataFrame:
    """Validate uploaded files and store their records."""
    uploads.store_uploads(
        _read_input_table(warehouse, options, "upload_files"), warehouse
    )
    return warehouse.upload_receipts.read().groupBy("status").count()


def _process(warehouse: Warehouse, options: Options) -> DataFrame:
    """Process uploads according to their processing requests."""
    requests_df = _read_input_table(warehouse, options, "process_requests")
    if _has_upload_rows(warehouse, options):
        requests.store_requests(
            requests_df, _read_input_table(warehouse, options, "upload_rows"), warehouse
        )
    else:
        requests.store_own_requests(
            requests_df, _read_stored_uploads(warehouse), warehouse
        )
    return warehouse.request_receipts.read().groupBy("status").count()


def _train(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train models on the processed customers and log them as runs."""
    trials = families.standard_trials(options.families, options.c, options.search)
    if options.patience:
        trials = families.with_setting(trials, "patience", options.patience)
    training_set = TrainingSet(
        split_by_customer(warehouse.processed_customers.read(), options.holdout)
    )
    runs = training.train(training_set, trials, warehouse, _build_study(options))
    return finished_runs(runs).drop("artifact_uri").orderBy("f1_score", ascending=False)


def _train_uploads(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train separate models for each upload, and list the uploads that cannot be trained."""
    if _has_upload_rows(warehouse, options):
        expected_jobs = _read_input_table(warehouse, options, "upload_rows")
        examples = as_examples(
            job_training.labelled_jobs(expected_jobs), FeatureSet.of(expected_jobs)
        )
    else:
        expected_jobs = warehouse.upload_receipts.read().filter(
            col("status") == SUCCESS
        )
        examples = job_training.own_examples(_read_stored_uploads(warehouse))
    uploads_warehouse = _get_uploads_warehouse(warehouse)
    job_training.train_uploads(
        examples,
        uploads_warehouse,
        options.label,
        options.families,
        options.search,
        expected=expected_jobs,
    )
    return uploads_warehouse.untrainable_jobs.read_commit(options.label)


def _export_records(warehouse: Warehouse, options: Options) -> DataFrame:
    """Write one upload's processed rows into a new folder of JSON records."""
    processed_df = warehouse.processed_uploads.read().filter(
        col("job_id") == options.job
    )
    requests.export_processed(processed_df, options.folder)
    return requests.read_processed_export(warehouse.spark, options.folder, options.job)


def _process_file(warehouse: Warehouse, options: Options) -> DataFrame:
    """Process one CSV file using its own schema."""
    uploads_warehouse = _get_uploads_warehouse(warehouse)
    sessions.process_sessions(
        _upload_session_file(warehouse, options), uploads_warehouse
    )
    return sessions.read_processed_cells(uploads_warehouse, options.session).orderBy(
        "record_no", "column_name"
    )


def _train_file(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train on one CSV file using its own schema, and deploy the best model."""
    session_df = _upload_session_file(
        warehouse,
        options,
        families=options.families.split(","),
        holdout_percent=options.holdout,
        c_values=list(options.c),
        forest_trials=options.search,
        forest_ranges=struct(
            *map(lit, [*options.depth, *options.split, *options.leaf])
        ),
    )
    uploads_warehouse = _get_uploads_warehouse(warehouse)
    experiment = f"{job_training.EXPERIMENT_PREFIX}{options.session}"
    runs = session_models.train_sessions(session_df, uploads_warehouse, options.label)
    deployment.deploy_experiments(uploads_warehouse, options.label, [experiment])
    return runs.orderBy("run_no")


def _score_file(warehouse: Warehouse, options: Options) -> DataFrame:
    """Score a CSV file with the model that was deployed for a session."""
    session_df = sessions.create_session_from_file(
        warehouse.spark, options.path, options.session
    )
    batch_df = session_df.withColumn("batch_id", lit(options.batch).cast("bigint"))
    return session_models.score_session_batches(
        batch_df, _get_uploads_warehouse(warehouse)
    ).orderBy("record_no")


def _deploy(warehouse: Warehouse, options: Options) -> DataFrame:
    """Keep and register the top runs, and promote the best if it outperforms the current models."""
    if options.per_experiment:
        return deployment.deploy_experiments(
            warehouse, options.label, count=options.keep
        )
    return deployment.deploy_best(warehouse, options.label, options.name, options.keep)


def _set_alias(warehouse: Warehouse, options: Options) -> None:
    """Point an alias at a version, for example to roll back."""
    deployment.move_alias(
        warehouse, options.label, options.name, options.version, options.alias
    )


def _score(warehouse: Warehouse, options: Options) -> DataFrame:
    """Score the processed customers and log the predictions."""
    if options.all_stages:
        models = ModelStore.of(warehouse).stage_leaders(options.name)
    else:
        models = [_load_champion(warehouse, options)]
    scoring.score_customers(
        warehouse.processed_customers.read(), models, warehouse, options.label
    )
    predictions = warehouse.predictions.read_commit(options.label)
    return predictions.groupBy("model_name", "predicted").count()


def _score_batches(warehouse: Warehouse, options: Options) -> DataFrame:
    """Score customer batches submitted as CSV text."""
    batches = _read_input_table(warehouse, options, "score_batches")
    scoring.score_batches(batches, _load_champion(warehouse, options), warehouse)
    return warehouse.batch_receipts.read_last().groupBy("status").count()


def _export(warehouse: Warehouse, options: Options) -> None:
    """Write the prediction log into a new folder of CSV files."""
    scoring.export_predictions(warehouse.predictions.read(), options.folder)


def _monitor(warehouse: Warehouse, options: Options) -> DataFrame:
    """Check the monitored models for drift and low accuracy."""
    return monitoring.monitor(
        _load_monitoring_inputs(warehouse, options), warehouse, options.label
    )


def _retrain(warehouse: Warehouse, options: Options) -> DataFrame:
    """Retrain and deploy if a monitored model needs retraining."""
    monitoring_inputs = _load_monitoring_inputs(warehouse, options)
    return monitoring.retrain_if_needed(
        monitoring_inputs, warehouse, options.label, options.name
    )


def _watch(warehouse: Warehouse, options: Options) -> None:
    """Monitor and retrain automatically until stopped."""
    unattended.run_monitoring_streams(
        warehouse, _read_input_table(warehouse, options, "monitored_models")
    )


def _run_pipeline(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run the end-to-end pipeline from uploaded files to exported predictions."""
    files = _read_input_table(warehouse, options, "upload_files")
    batches = _read_input_table(warehouse, options, "score_batches")
    study = _build_study(options)
    recipe = Recipe(options.missing, options.encoding, options.scaling)
    return guided.upload_to_predictions(
        files, batches, warehouse, study, options.families, recipe
    )


def _run_stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job on a trigger interval, or until all available data is processed."""
    table, start_query = _STREAMING_JOBS[options.job]
    extra_args = []
    if start_query in (serving.score_customers, serving.score_batches):
        extra_args.append(lambda: _load_champion(warehouse, options))
    elif start_query is tracking.retrain_signal:
        extra_args.append(_read_input_table(warehouse, options, "monitored_models"))
    elif start_query is tracking.drift_by_load:
        cleaned_df = clean_customers(_read_input_table(warehouse, options, table))
        tracking.store_drift_reference(cleaned_df, warehouse)
    stream_df = stream_input(warehouse.spark, options.inputs, table)
    start_query(stream_df, *extra_args, warehouse, options.every).awaitTermination()


# Maps each streaming job to its input table and the function that starts its query.
_STREAMING_JOBS = {
    "ingest-uploads": ("upload_files", intake.ingest_uploads),
    "deduplicate-customers": ("raw_customers", intake.deduplicate_customers),
    "score-customers": ("raw_customers", serving.score_customers),
    "score-batches": ("score_batches", serving.score_batches),
    "daily-accuracy": ("prediction_logs", tracking.daily_accuracy),
    "latest-prediction": ("prediction_logs", tracking.latest_prediction),
    "retrain-signal": ("prediction_logs", tracking.retrain_signal),
    "drift-by-load": ("raw_customers", tracking.drift_by_load),
}


def _read_input_table(warehouse: Warehouse, options: Options, table: str) -> DataFrame:
    return read_input(warehouse.spark, options.inputs, table)


def _has_upload_rows(warehouse: Warehouse, options: Options) -> bool:
    """Check for an ``upload_rows`` input, which takes precedence over data stored by ``upload``."""
    return input_exists(warehouse.spark, options.inputs, "upload_rows")


def _read_stored_uploads(warehouse: Warehouse) -> DataFrame:
    return materialize_parquet(
        pooling.with_typed_cells(warehouse.upload_records.read())
    )


def _get_uploads_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the separate warehouse for models trained on uploads.

    A model with a perfect F1 on a tiny upload's three holdout rows must not compete for Production.
    """
    return Warehouse(warehouse.spark, (warehouse.root / "upload_models").path)


def _upload_session_file(
    warehouse: Warehouse, options: Options, **settings
) -> DataFrame:
    settings |= {name: getattr(options, name) for name in ("target_column", *OPTIONS)}
    return sessions.upload_file(
        _get_uploads_warehouse(warehouse), options.path, options.session, **settings
    )


def _load_monitoring_inputs(
    warehouse: Warehouse, options: Options
) -> monitoring.MonitoringInputs:
    monitored_models = _read_input_table(warehouse, options, "monitored_models")
    return monitoring.MonitoringInputs.from_warehouse(warehouse, monitored_models)


def _build_study(options: Options) -> training.Study:
    tags = {"developer": options.developer} if options.developer else {}
    return training.Study(options.label, options.name, tags)


def _load_champion(warehouse: Warehouse, options: Options) -> ServedModel:
    champion = ModelStore.of(warehouse).champion(options.name)
    if champion is None:
        raise LookupError(
            f"{options.name} has no stored Production model; deploy one first"
        )
    return champion


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    now = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S")
    shared_options = {
        "inputs": {"required": True, "help": "folder of the input tables"},
        "label": {
            "default": now,
            "help": "names this run; repeat it to resume after a stop",
        },
        "name": {"default": REGISTERED_NAME, "help": "experiment and registered model"},
        "families": {"default": families.LINEAR, "help": ",".join(families.FAMILIES)},
        "developer": {"help": "recorded as a tag on every run"},
        "c": {
            "nargs": "+",
            "type": float,
            "default": families.C_VALUES,
            "help": "values of c",
        },
        "search": {
            "type": int,
            "metavar": "TRIALS",
            "help": "search the trees' settings",
        },
        "holdout": {
            "type": int,
            "default": HOLDOUT_PERCENT,
            "help": "percent held out",
        },
        "session": {
            "type": int,
            "required": True,
            "help": "the number that names the upload",
        },
    }

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the maintained tables"
        )
        subparser.add_argument(
            "--id-type",
            choices=("bigint", "string"),
            default="bigint",
            help="of customer ids",
        )
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        subparser.set_defaults(run=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("paths", nargs="+", help="CSV files or folders")
    ingest.add_argument("--target", default=LABEL, help="the column that says who left")
    ingest.add_argument(
        "--drop", action="append", default=[], help="a column to leave out"
    )
    ingest.add_argument(
        "--load-date", type=datetime.date.fromisoformat, help="default: today"
    )
    ingest.add_argument(
        "--schema", default=SCHEMAS["raw_customers"], help="such as 'age int'"
    )
    ingest.add_argument(
        "--single-line", action="store_true", help="no field holds a line break"
    )

    add_command("upload", _upload, "inputs")
    add_command("process", _process, "inputs")

    records = add_command("records", _export_records)
    records.add_argument("job")
    records.add_argument("folder")

    training_options = ("label", "families", "c", "search", "holdout")
    train = add_command("train", _train, "name", "developer", *training_options)
    train.add_argument(
        "--patience", type=int, help="rounds that boosting waits for a gain"
    )
    add_command(
        "train-uploads", _train_uploads, "inputs", "label", "families", "search"
    )

    process_file = add_command("process-file", _process_file, "session")
    train_file = add_command("train-file", _train_file, "session", *training_options)
    for file_parser in (process_file, train_file):
        file_parser.add_argument("path")
        file_parser.add_argument("--target", dest="target_column", default=LABEL)
        for name, choices in OPTIONS.items():
            file_parser.add_argument(
                f"--{name.replace('_', '-')}", choices=choices, default=choices[0]
            )
    for name, bounds in families.TREE_RANGES.items():
        flag = f"--{name.rpartition('_')[2]}"
        train_file.add_argument(
            flag, nargs=2, type=int, default=bounds, help=f"range of {name}"
        )
    score_file = add_command("score-file", _score_file, "session")
    score_file.add_argument("path")
    score_file.add_argument(
        "--batch", type=int, required=True, help="answered only once"
    )

    deploy = add_command("deploy", _deploy, "label", "name")
    deploy.add_argument(
        "--keep", type=int, default=RUNS_KEPT, help="how many runs to keep"
    )
    deploy.add_argument(
        "--per-experiment", action="store_true", help="each under its own name"
    )

    alias = add_command("alias", _set_alias, "label", "name")
    alias.add_argument("version", type=int)
    alias.add_argument("--alias", default=PRODUCTION_ALIAS)

    score = add_command("score", _score, "label", "name")
    score.add_argument(
        "--all-stages", action="store_true", help="also Staging and Archived"
    )

    add_command("score-batches", _score_batches, "inputs", "name")
    add_command("export", _export).add_argument("folder")
    add_command("monitor", _monitor, "inputs", "label")
    add_command("retrain", _retrain, "inputs", "label", "name")
    add_command("watch", _watch, "inputs")

    pipeline = add_command(
        "guided", _run_pipeline, "inputs", "label", "name", "families", "developer"
    )
    pipeline.add_argument(
        "--missing", choices=("none", "mean", "median", "mode", "constant")
    )
    pipeline.add_argument("--encoding", choices=("none", "label", "target"))
    pipeline.add_argument("--scaling", choices=OPTIONS["scaling_method"])
    pipeline.set_defaults(name=guided.EXPERIMENT, **vars(guided.DEFAULT_RECIPE))

    stream = add_command("stream", _run_stream, "inputs", "name")
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--every", help="an interval such as '1 minute'")
    return parser
