"""Command-line interface. Each command is a function whose docstring is its help text."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from threadtone import catalog
from threadtone.operators.models import Model
from threadtone.operators.training import TrainingSettings
from threadtone.plans.adhoc import run_statement
from threadtone.plans.backfill import MonthlyFlags
from threadtone.plans.charts import build_charts
from threadtone.plans.merge import LatestVersions
from threadtone.plans.refresh import DailySentiment
from threadtone.plans.reports import publish_reports
from threadtone.plans.scoring import score_delivery, load_scored_archive
from threadtone.plans.study import run_study
from threadtone.plans.training import train_and_save
from threadtone.sources.json_dumps import parse_valid_rows, load_dump
from threadtone.sources.label_files import read_labels
from threadtone.sources.line_files import read_lines
from threadtone.sources.model_store import ModelFolder, load_latest_model
from threadtone.sources.portable_models import export_model
from threadtone.sources.schemas import COMMENTS, SUBMISSIONS
from threadtone.sources.tables import Archive, NotStreamableError, store
from threadtone.sources.versioned_table import VersionedTable
from threadtone.streaming.retraining import RetrainingPipeline

_DUMPS = {"comments": COMMENTS, "submissions": SUBMISSIONS}


def _settings(args: Namespace) -> TrainingSettings:
    try:
        return TrainingSettings(seed=args.seed, penalties=tuple(args.penalties))
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc


def _resolve_model(spark: SparkSession, args: Namespace) -> Model:
    if args.model:
        return ModelFolder(spark, args.model).load()
    archive = Archive(spark, args.archive)
    if "saved_models" not in archive.table_names():
        raise SystemExit(
            f"{args.archive} holds no saved model; name a model folder with --model."
        )
    return load_latest_model(archive)


def _read_delivery(spark: SparkSession, args: Namespace, dataset: str) -> DataFrame:
    return parse_valid_rows(
        read_lines(spark, f"{args.delivery}/{dataset}"), _DUMPS[dataset]
    )


def _output_result(df: DataFrame, args: Namespace) -> None:
    (store(df, args.result) if args.result else df).show(truncate=60)


def _study(spark: SparkSession, args: Namespace) -> None:
    """Load raw files, train both classifiers, score all comments and publish the reports."""
    input_paths = args.comment_files, args.submission_files, args.label_files
    run_study(spark, *input_paths, args.output, _settings(args), args.overwrite)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load raw files into an archive table. Invalid dump lines are quarantined."""
    archive = Archive(spark, args.archive)
    if args.content == "labels":
        store(read_labels(spark, args.files), archive.path("comment_labels"))
        return
    table_path = archive.path(f"forum_{args.content}")
    quarantine_dir = f"{args.archive}/quarantine"
    schema = _DUMPS[args.content]
    result = load_dump(
        spark, args.files, schema, table_path, f"{quarantine_dir}/{args.content}"
    )
    print(
        f"{result.rows.count()} rows loaded, {result.quarantine.count()} lines set aside"
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a delivery into an archive of latest record versions, initialized on the first run."""
    source = Archive(spark, args.archive)
    target = Archive(spark, args.output)
    for dataset, schema in _DUMPS.items():
        latest_versions = LatestVersions(spark, target.path(f"forum_{dataset}"), schema)
        latest_versions.start_from(source.table(f"forum_{dataset}"))
        merged_df = latest_versions.merge(_read_delivery(spark, args, dataset))
        print(dataset, dict(merged_df.groupBy("status").count().collect()))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a merge or streaming output table into evenly sized files."""
    VersionedTable.open(spark, args.table).compact()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, cross-validate and save both classifiers using an archive's manual labels."""
    inputs = map(
        Archive(spark, args.archive).table, ["comment_labels", "forum_comments"]
    )
    model = train_and_save(*inputs, args.output, _settings(args), args.overwrite)
    best_results = {
        row["target"]: row for row in model.notes["cross_validation"] if row["chosen"]
    }
    for target, row in best_results.items():
        print(
            f"{target}: penalty {row['penalty']}, mean area under ROC {row['mean_auc']}"
        )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model as a Spark ML pipeline that can be loaded without this package."""
    export_model(spark, _resolve_model(spark, args), args.output, args.overwrite)


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain on an archive's incoming labels and score its comments with the best model."""
    archive = Archive(spark, args.archive)
    tables = archive.table("forum_comments"), archive.table("forum_submissions")
    streams = archive.stream("comment_labels"), archive.stream("forum_comments")
    pipeline = RetrainingPipeline(args.output, *tables, _settings(args))
    if not args.every:
        pipeline.catch_up(*streams).show()
        return
    with pipeline.running(*streams, args.every):
        spark.streams.awaitAnyTermination()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score an archive's comments with a saved model and write the results."""
    store(
        load_scored_archive(
            spark, args.archive, _resolve_model(spark, args)
        ).candidates(),
        args.output,
    )


def _score_delivery(spark: SparkSession, args: Namespace) -> None:
    """Score a delivery's comments, including those on threads already in the archive."""
    submissions_df = Archive(spark, args.archive).table("forum_submissions")
    score_delivery(
        spark, args.delivery, args.output, _resolve_model(spark, args), submissions_df
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Score an archive's comments month by month, resuming where a previous run stopped."""
    scored_archive = load_scored_archive(
        spark, args.archive, _resolve_model(spark, args)
    )
    print("Months scored:", *MonthlyFlags(spark, args.output).backfill(scored_archive))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply a delivery to the daily sentiment table, built from the archive on the first run."""
    daily = DailySentiment(spark, args.output, _resolve_model(spark, args))
    daily.start_from(Archive(spark, args.archive))
    daily.apply(
        _read_delivery(spark, args, "comments"),
        _read_delivery(spark, args, "submissions"),
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the five reports and two top-N lists from a saved table of scored comments."""
    publish_reports(spark, spark.read.parquet(args.flags), args.output, args.overwrite)


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Build the data for the time series chart, maps and score plots from the reports."""
    build_charts(
        spark,
        args.reports,
        Archive(spark, args.archive).table("map_shapes"),
        args.output,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query by name (see the list command) and show its first rows."""
    query = catalog.discover_queries()[args.name]
    if args.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} writes nothing of its own; --result stores its rows."
        )
    options = {"output": args.output} if args.output else {}
    _output_result(query(spark, args.archive, **options), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over an archive's tables and scores, with row-level rules available as functions."""
    model = _resolve_model(spark, args) if args.model else None
    _output_result(run_statement(spark, args.statement, args.archive, model), args)


def parser() -> ArgumentParser:
    """Build the argument parser. Parsing sets ``run`` to the command's (spark, args) handler."""
    defaults = TrainingSettings()
    argument_specs = {
        "archive": {"help": "folder with one <table>.parquet per input table"},
        "comment_files": {
            "help": "JSON-lines file or folder of comments, compressed or not"
        },
        "submission_files": {"help": "JSON-lines file or folder of submissions"},
        "label_files": {"help": "headerless CSV file or folder of hand labels"},
        "delivery": {
            "help": "folder with JSON-lines files in comments/ and submissions/"
        },
        "content": {"choices": [*_DUMPS, "labels"]},
        "files": {"help": "file or folder to read"},
        "flags": {"help": "table written by the score command"},
        "reports": {"help": "folder written by the report command"},
        "table": {"help": "folder of the table"},
        "name": {"choices": list(catalog.discover_queries()), "metavar": "name"},
        "statement": {"help": "a Spark SQL query"},
        "output": {"help": "folder to write to"},
        "--output": {
            "help": "folder for the tables, models or reports that the query writes"
        },
        "--result": {"help": "store all result rows here as a Parquet table"},
        "--model": {"help": "model folder (default: the archive's newest saved model)"},
        "--seed": {"type": int, "default": defaults.seed, "help": "seed of the split"},
        "--penalties": {
            "type": float,
            "nargs": "+",
            "default": defaults.penalties,
            "help": "L2 strengths for cross-validation to choose from",
        },
        "--every": {
            "help": 'keep running and look for new files this often, like "1 minute"'
        },
        "--overwrite": {
            "action": "store_true",
            "help": "replace what an earlier run wrote",
        },
    }
    root = ArgumentParser(
        "threadtone", description="Sentiment analytics for discussion forums."
    )
    subparsers = root.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[SparkSession, Namespace], None], usage: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for argument in usage.split():
            subparser.add_argument(argument, **argument_specs[argument])

    train_flags = "--seed --penalties --overwrite"
    add_command(
        "study",
        _study,
        f"comment_files submission_files label_files output {train_flags}",
    )
    add_command("load", _load, "content files archive")
    add_command("merge", _merge, "archive delivery output")
    add_command("compact", _compact, "table")
    add_command("train", _train, f"archive output {train_flags}")
    add_command("retrain", _retrain, "archive output --seed --penalties --every")
    add_command("export", _export, "archive output --model --overwrite")
    add_command("score", _score, "archive output --model")
    add_command("score-delivery", _score_delivery, "archive delivery output --model")
    add_command("backfill", _backfill, "archive output --model")
    add_command("refresh", _refresh, "archive delivery output --model")
    add_command("report", _report, "flags output --overwrite")
    add_command("charts", _charts, "archive reports output")
    add_command("query", _query, "name archive --output --result")
    add_command("sql", _sql, "archive statement --model --result")
    subparsers.add_parser("list", help="Name all queries and say what each is for.")
    return root


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from the standard Spark configuration."""
    args = parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    builder = SparkSession.builder.appName(f"threadtone {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        args.run(spark, args)
    except (
        FileExistsError,
        FileNotFoundError,
        NotStreamableError,
        AnalysisException,
    ) as exc:
        raise SystemExit(str(exc)) from exc
