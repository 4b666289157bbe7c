"""Load a REST source into a dataset, run models over it, export it and look at it."""

from __future__ import annotations

import os
import sys
import tomllib
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tideweir.plans.api_load import UNLOADED_TABLE, load_from_api, load_responses
from tideweir.plans.flow import Flow
from tideweir.plans.loader import Loader
from tideweir.plans.models import query, read_models, run_models
from tideweir.session import build_session
from tideweir.sources.http import DEFAULT_CONNECTIONS, Client
from tideweir.sources.replay import Recording
from tideweir.sources.spec import Source
from tideweir.storage.dataset import DEFAULT_DATASET, Dataset
from tideweir.storage.exports import ExportMismatch, export_tables
from tideweir.storage.object_store import ObjectStore
from tideweir.tracker import streams

TOKEN_ENV_VAR = "TIDEWEIR_TOKEN"

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if any scope was not loaded or an export fails verification."""
    args = _build_parser().parse_args(argv)
    try:
        return 0 if args.command(build_session(), args) else 1
    except ExportMismatch as exc:
        print(exc, file=sys.stderr)
        return 1


def _run_sync(spark: SparkSession, args: Namespace) -> bool:
    loader = _create_loader(spark, args)
    last_run = loader.dataset.progress(loader.source.name)
    flow = Flow(loader, read_models(args.models), args.to, _create_object_store(args))
    for table in flow.from_api(*_resolve_scopes_and_client(spark, loader.source, args)):
        print(f"{table}: verified and published")
    return _report_load_status(loader, last_run)


def _load(spark: SparkSession, args: Namespace) -> bool:
    loader = _create_loader(spark, args)
    last_run = loader.dataset.progress(loader.source.name)
    if args.landed:
        loader.load_runs(
            {
                r.name: spark.read.parquet(f"{args.landed}/{r.name}")
                for r in loader.source.resources
            }
        )
    elif args.responses:
        load_responses(loader, loader.next_run_no, spark.read.parquet(args.responses))
    else:
        load_from_api(loader, *_resolve_scopes_and_client(spark, loader.source, args))
    return _report_load_status(loader, last_run)


def _create_loader(spark: SparkSession, args: Namespace) -> Loader:
    source = Source.from_config(tomllib.loads(args.source.read_text(encoding="utf-8")))
    return Loader(source, Dataset(spark, args.location, args.dataset), args.run_date)


def _resolve_scopes_and_client(
    spark: SparkSession, source: Source, args: Namespace
) -> tuple[DataFrame, Client | Recording]:
    """Return the scopes to fetch and either an HTTP client or a recording to replay."""
    single_scope_df = spark.range(1).select(
        col("id").alias(source.scope), lit(args.base_url).alias("base_url")
    )
    scopes_df = spark.read.parquet(args.scopes) if args.scopes else single_scope_df
    if args.replay:
        return scopes_df, Recording.of(spark.read.parquet(args.replay))
    throttle_options = {
        "max_connections": args.max_connections,
        "requests_per_second": args.requests_per_second,
    }
    return scopes_df, Client(token=os.environ.get(TOKEN_ENV_VAR), **throttle_options)


def _create_object_store(args: Namespace) -> ObjectStore:
    return ObjectStore.from_environment(use_tls=args.tls, path_style=args.path_style)


def _report_load_status(loader: Loader, last_run: int | None) -> bool:
    """Print the load report for runs after ``last_run`` and return whether every scope was loaded."""
    report_df = loader.dataset.load_report().where(col("writer") == loader.source.name)
    report_df = (
        report_df if last_run is None else report_df.where(col("run_no") > last_run)
    )
    _show_rows(report_df.orderBy("run_no", "table_name"))
    return report_df.where(
        (col("table_name") == UNLOADED_TABLE) & (col("n_rows") > 0)
    ).isEmpty()


def _run_models(spark: SparkSession, args: Namespace) -> bool:
    run_models(_open_existing_dataset(spark, args), read_models(args.folder))
    return True


def _export(spark: SparkSession, args: Namespace) -> bool:
    dataset = _open_existing_dataset(spark, args)
    tables = {name: dataset.read(name) for name in args.table or dataset.tables}
    for audit in export_tables(
        tables, args.to, dataset.name, _create_object_store(args)
    ).collect():
        print(
            f"{audit.table_name}: {audit.n_rows} rows, {audit.n_missing} missing, {audit.n_extra} extra"
        )
    return True


def _run_compact(spark: SparkSession, args: Namespace) -> bool:
    dataset = _open_existing_dataset(spark, args)
    with dataset.transaction() as transaction:
        for table in args.table or dataset.tables:
            print(f"{table}: {transaction.compact(table).path}")
    return True


def _run_show(spark: SparkSession, args: Namespace) -> bool:
    dataset = _open_existing_dataset(spark, args)
    if args.sql:
        _show_rows(query(dataset, args.sql))
        return True
    for table in dataset.tables:
        print(f"{table}: {dataset.schema(table).simpleString()}")
    _show_rows(dataset.load_report().orderBy(desc("run_no"), "writer", "table_name"))
    return True


def _run_job(spark: SparkSession, args: Namespace) -> bool:
    module_name, _, function_name = f"tideweir.tracker.{args.name}".rpartition(".")
    result_df = getattr(import_module(module_name), function_name)(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_rows(result_df)
    return True


def _run_stream(spark: SparkSession, args: Namespace) -> bool:
    job = getattr(streams, args.name)(
        Dataset(spark, args.location, args.dataset), *args.folders
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
    return True


def _open_existing_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    dataset = Dataset(spark, args.location, args.dataset)
    if not dataset.tables:
        raise SystemExit(f"nothing has been loaded into {dataset.folder}")
    return dataset


def _show_rows(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tideweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    dataset_parser = ArgumentParser(add_help=False)
    dataset_parser.add_argument("location", help="the folder that holds the dataset")
    dataset_parser.add_argument("--dataset", default=DEFAULT_DATASET)
    store_parser = ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--to", required=True, help="a folder or an s3:// location"
    )
    store_parser.add_argument("--tls", action=BooleanOptionalAction)
    store_parser.add_argument("--path-style", action=BooleanOptionalAction)

    sync = subparsers.add_parser(
        "sync",
        parents=[dataset_parser, store_parser],
        help="fetch, load, run models and export them",
    )
    sync.set_defaults(command=_run_sync)
    sync.add_argument(
        "--models",
        type=Path,
        required=True,
        help="a folder of SQL models; its tables are exported",
    )
    _add_source_arguments(sync, may_be_fetched_earlier=False)

    load = subparsers.add_parser(
        "load",
        parents=[dataset_parser],
        help=f"load a source; the token is ${TOKEN_ENV_VAR}",
    )
    load.set_defaults(command=_load)
    _add_source_arguments(load, may_be_fetched_earlier=True)

    models = subparsers.add_parser(
        "models", parents=[dataset_parser], help="run a folder of SQL models"
    )
    models.set_defaults(command=_run_models)
    models.add_argument("folder", type=Path)

    export = subparsers.add_parser(
        "export",
        parents=[dataset_parser, store_parser],
        help="export tables as verified Parquet",
    )
    export.set_defaults(command=_export)
    export.add_argument(
        "--table", action="append", help="may be repeated; all tables if not given"
    )

    compact = subparsers.add_parser(
        "compact", parents=[dataset_parser], help="rewrite tables as one folder each"
    )
    compact.set_defaults(command=_run_compact)
    compact.add_argument(
        "--table", action="append", help="may be repeated; all tables if not given"
    )

    show = subparsers.add_parser(
        "show",
        parents=[dataset_parser],
        help="list the tables and loads, or run a query",
    )
    show.set_defaults(command=_run_show)
    show.add_argument("--sql")

    job = subparsers.add_parser("job", help="run one of the issue tracker's jobs")
    job.set_defaults(command=_run_job)
    job.add_argument("name", help="such as marts.issues.weekly_backlog")
    job.add_argument("data_dir", help="the folder of the input tables")
    job.add_argument(
        "--output", help="write the result to this new folder instead of printing it"
    )

    stream = subparsers.add_parser(
        "stream",
        parents=[dataset_parser],
        help="run one of the issue tracker's streaming jobs",
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("name", help="such as merge_issues")
    stream.add_argument("folders", nargs="+", help="where the job's input files land")
    stream.add_argument(
        "--every",
        help='keep running at an interval such as "5 minutes" instead of stopping',
    )
    return parser


def _add_source_arguments(
    command: ArgumentParser, may_be_fetched_earlier: bool
) -> None:
    command.add_argument(
        "--source", type=Path, required=True, help="the source's description, in TOML"
    )
    input_group = command.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--base-url", help="fetch from this one API root")
    input_group.add_argument(
        "--scopes", help="fetch from the base_url of every row of this Parquet table"
    )
    if may_be_fetched_earlier:
        input_group.add_argument(
            "--responses", help="load this Parquet log of responses by listing and page"
        )
        input_group.add_argument(
            "--landed", help="load the landed records in <folder>/<resource>"
        )
    command.add_argument(
        "--replay", help="answer the requests from this Parquet log of responses by URL"
    )
    command.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    command.add_argument("--max-connections", type=int, default=DEFAULT_CONNECTIONS)
    command.add_argument("--requests-per-second", type=float)
