"""Command-line interface. See `python -m forecourt --help`."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt import jobs
from forecourt.catalog import LANDING_TABLES
from forecourt.errors import WarehouseError
from forecourt.ingestion.load import (
    Source,
    ingest,
    build_load_report,
    build_mirror_hooks,
)
from forecourt.ingestion.marks import WatermarkPolicy
from forecourt.ingestion.repairs import resync_tables
from forecourt.marts.sales import DAILY_MARTS
from forecourt.plans.build import MODELS, BuildResult, build_from_own_tables
from forecourt.plans.daily import run_daily_pipeline
from forecourt.plans.publishing import publish_models
from forecourt.plans.views import check_stored_models, publish_views
from forecourt.runtime.scratch import checkpoint
from forecourt.runtime.session import session_builder
from forecourt.sources.database import DatabaseSource, DatabaseTarget
from forecourt.sources.files import FolderSource
from forecourt.sources.warehouse import Warehouse

# Maps a job parameter's type annotation to its argparse settings.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
}

_BUILD_FLAGS = {
    "full_refresh": "rebuild the fact instead of merging into it",
    "gated": "skip what depends on a failed check, and exit with 1",
    "incremental_marts": "update the marts from only the fact's changed rows",
}


def _source(spark: SparkSession, arguments: Namespace) -> Source:
    if arguments.database:
        return DatabaseSource.from_environment(spark)
    return FolderSource(spark, arguments.source)


def _get_watermark_policy(arguments: Namespace) -> WatermarkPolicy:
    return WatermarkPolicy(arguments.not_after, timedelta(days=arguments.lookback_days))


def _get_build_options(arguments: Namespace) -> dict[str, bool]:
    return {name: getattr(arguments, name) for name in _BUILD_FLAGS}


def _finish_build(result: BuildResult, arguments: Namespace) -> int:
    result.report().show(len(result.layers), truncate=False)
    return int(arguments.gated and result.failed)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=False)


def _day(spark: SparkSession, arguments: Namespace) -> int:
    """Load the landing tables, build the models and run the data quality checks."""
    source = _source(spark, arguments)
    warehouse = Warehouse(spark, arguments.warehouse)
    result = run_daily_pipeline(
        source,
        warehouse,
        _get_watermark_policy(arguments),
        **_get_build_options(arguments),
    )
    return _finish_build(result, arguments)


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Load new and changed rows into the landing tables."""
    warehouse = Warehouse(spark, arguments.warehouse)
    table_names = arguments.tables
    mirror_hooks = (
        build_mirror_hooks(DatabaseTarget.from_environment(spark), table_names)
        if arguments.mirror
        else None
    )
    loads = ingest(
        _source(spark, arguments),
        warehouse,
        table_names,
        _get_watermark_policy(arguments),
        mirror_hooks,
    )
    build_load_report(warehouse, loads).show(truncate=False)


def _build(spark: SparkSession, arguments: Namespace) -> int:
    """Build and validate the models from the warehouse's landing tables."""
    warehouse = Warehouse(spark, arguments.warehouse)
    result = build_from_own_tables(
        warehouse, arguments.select, **_get_build_options(arguments)
    )
    return _finish_build(result, arguments)


def _check(spark: SparkSession, arguments: Namespace) -> int:
    """Show failed data quality checks for the stored models, and exit with 1 if there are any."""
    failed_df = checkpoint(
        check_stored_models(Warehouse(spark, arguments.warehouse))
    ).filter("NOT passed")
    failed_df.drop("passed").show(failed_df.count(), truncate=False)
    return int(not failed_df.isEmpty())


def _resync(spark: SparkSession, arguments: Namespace) -> None:
    """Fully reconcile the landing tables with the source, repairing every mismatch."""
    warehouse = Warehouse(spark, arguments.warehouse)
    resync_tables(_source(spark, arguments), warehouse, arguments.tables).show(
        100, truncate=False
    )


def _run(spark: SparkSession, arguments: Namespace) -> None:
    """Run one job by name."""
    job = getattr(jobs, arguments.job)
    _, *param_names = inspect.signature(job).parameters
    _write_or_show(
        job(spark, **{name: getattr(arguments, name) for name in param_names}),
        arguments,
    )


def _sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run Spark SQL against the stored tables and staging views."""
    publish_views(Warehouse(spark, arguments.warehouse))
    _write_or_show(spark.sql(arguments.query), arguments)


def _export(spark: SparkSession, arguments: Namespace) -> None:
    """Export stored tables to the database at FORECOURT_TARGET_URL, overwriting existing copies."""
    warehouse = Warehouse(spark, arguments.warehouse)
    target = DatabaseTarget.from_environment(spark)
    for name in arguments.tables:
        print(f"{name}: {target.write(name, warehouse.read(name))} rows")


def _publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the dimension, fact and mart tables as plain Parquet, overwriting existing copies."""
    publish_models(Warehouse(spark, arguments.warehouse), arguments.location)


def _superseded(spark: SparkSession, arguments: Namespace) -> None:
    """Print the data directories referenced only by old table versions."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for name in warehouse.table_names():
        for path in warehouse.table(name).superseded_folders(arguments.keep):
            print(path)


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_subcommand(subparsers, name: str, func: Callable) -> ArgumentParser:
    docstring = inspect.getdoc(func)
    return subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of exported source tables")
    source_group.add_argument(
        "--database", action="store_true", help="read FORECOURT_SOURCE_URL"
    )


def _add_watermark_args(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--not-after",
        type=datetime.fromisoformat,
        help="later change times do not move the mark",
    )
    add(
        "--lookback-days",
        type=float,
        default=0,
        help="also take changes this far before the mark",
    )


def _add_landing_table_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", nargs="+", choices=LANDING_TABLES, default=LANDING_TABLES
    )


def _add_build_args(parser: ArgumentParser) -> None:
    for name, help_text in _BUILD_FLAGS.items():
        parser.add_argument(_format_flag(name), action="store_true", help=help_text)


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _add_job_parser(subparsers, name: str) -> None:
    """Add a subcommand that exposes a job's parameters as CLI options."""
    job = getattr(jobs, name)
    parser = _add_subcommand(subparsers, name, job)
    parser.add_argument(
        "--data", dest="data_dir", required=True, help="folder of input tables"
    )
    _add_output_args(parser)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "warehouse_dir":
            parser.add_argument(
                "--warehouse", dest="warehouse_dir", help="where to keep tables"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                _format_flag(parameter.name),
                default=parameter.default,
                help="default: %(default)s",
                **_OPTION_TYPES[parameter.annotation],
            )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forecourt", description="Run the sales warehouse.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *arg_adders: Callable
    ) -> ArgumentParser:
        subparser = _add_subcommand(subparsers, name, action)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of stored tables"
        )
        for add_args in arg_adders:
            add_args(subparser)
        return subparser

    add_command("day", _day, _add_source_args, _add_watermark_args, _add_build_args)
    ingest_parser = add_command(
        "ingest",
        _ingest,
        _add_source_args,
        _add_watermark_args,
        _add_landing_table_args,
    )
    ingest_parser.add_argument(
        "--mirror", action="store_true", help="also load FORECOURT_TARGET_URL"
    )
    build_parser = add_command("build", _build, _add_build_args)
    build_parser.add_argument(
        "--select", nargs="+", default=list(MODELS), help="models to build"
    )
    add_command("check", _check)
    add_command("resync", _resync, _add_source_args, _add_landing_table_args)
    add_command("sql", _sql, _add_output_args).add_argument("query")
    mart_names = [mart.name for mart in DAILY_MARTS]
    add_command("export", _export).add_argument(
        "--tables", nargs="+", default=mart_names
    )
    add_command("publish", _publish).add_argument(
        "location", help="folder that reporting tools read"
    )
    superseded_parser = add_command("superseded", _superseded)
    superseded_parser.add_argument(
        "--keep", type=int, default=30, help="versions of each table to keep"
    )

    run_parser = _add_subcommand(subparsers, "run", _run)
    run_parser.set_defaults(action=_run)
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        _add_job_parser(job_subparsers, name)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    try:
        return arguments.action(session_builder().getOrCreate(), arguments) or 0
    except WarehouseError as error:
        print(f"forecourt: {error}", file=sys.stderr)
        return 1
