"""The command line: list and run jobs, and load, refresh, query or compact a warehouse."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.incremental.scheduled import apply_changes, refresh_lifetime
from martwright.operators.frames import count_rows, literal_frame
from martwright.plans.load import build_from_csv, load_csv_folder
from martwright.quality.suite import RESULTS_TABLE
from martwright.registry import Job, all_jobs
from martwright.session import create_session
from martwright.sources.raw import load_parquet, raw_name
from martwright.sources.schemas import RAW_SCHEMAS
from martwright.storage.warehouse import Warehouse
from martwright.streaming.ingest import ingest_event_files


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        print(describe_jobs())
        return
    if arguments.command == "run":
        raw_params = dict(arguments.set)
        if arguments.warehouse:
            raw_params["warehouse_dir"] = arguments.warehouse
        try:
            arguments.parameters = parse_job_parameters(
                all_jobs()[arguments.job], raw_params
            )
        except ValueError as error:
            parser.error(str(error))

    result = arguments.action(
        create_session(arguments.master, dict(arguments.conf)), arguments
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def describe_jobs() -> str:
    """Return one line per job with its name and docstring summary."""
    return "\n".join(
        f"{name:<35}{inspect.getdoc(job_fn).splitlines()[0]}"
        for name, job_fn in sorted(all_jobs().items())
    )


def parse_job_parameters(job_fn: Job, raw_params: dict[str, str]) -> dict[str, Any]:
    """Parse string values into the annotated types of a job's optional parameters."""
    parameters = list(inspect.signature(job_fn).parameters.values())[2:]
    type_parsers = {date: date.fromisoformat, int: int, float: float}
    param_parsers = {
        param.name: type_parsers.get(param.annotation, str) for param in parameters
    }
    if unknown := sorted(set(raw_params) - set(param_parsers)):
        raise ValueError(
            f"{job_fn.__name__} takes {sorted(param_parsers)}, not {unknown}"
        )
    return {name: param_parsers[name](value) for name, value in raw_params.items()}


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return all_jobs()[arguments.job](spark, arguments.source, **arguments.parameters)


def _build_csv(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.warehouse)
    build_from_csv(warehouse, arguments.source)
    return warehouse.read(RESULTS_TABLE)


def _load_csv(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    with Warehouse(spark, arguments.warehouse).transaction() as transaction:
        return load_csv_folder(transaction, arguments.source)


def _load_parquet(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.warehouse)
    with warehouse.transaction() as transaction:
        load_parquet(transaction, arguments.source, RAW_SCHEMAS)
    return _count_raw_rows(warehouse)


def _apply_changes(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.warehouse)
    apply_changes(warehouse, arguments.source, arguments.before)
    return _count_raw_rows(warehouse)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.warehouse)
    return refresh_lifetime(warehouse, arguments.source, arguments.today)


def _count_raw_rows(warehouse: Warehouse) -> DataFrame:
    table_names = filter(warehouse.has, map(raw_name, RAW_SCHEMAS))
    counts = count_rows({name: warehouse.read(name) for name in table_names})
    return literal_frame(
        warehouse.spark, counts.items(), "table_name string, row_count bigint"
    )


def _watch_csv(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return ingest_event_files(Warehouse(spark, arguments.warehouse), arguments.source)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.compact()
    folders = [(folder,) for folder in warehouse.unused_folders()]
    return spark.createDataFrame(folders, "unused_folder string")


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    Warehouse(spark, arguments.warehouse).attach()
    return spark.sql(arguments.query)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    kv_opts = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    shared.add_argument("--conf", help="a Spark option", **kv_opts)
    shared.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )

    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list all jobs")

    run = commands.add_parser("run", parents=[shared], help="run one job")
    run.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run.add_argument(
        "--source", required=True, help="folder of source tables, or a warehouse"
    )
    run.add_argument("--warehouse", help="folder in which the job stores its tables")
    run.add_argument("--set", help="a parameter of the job", **kv_opts)
    run.set_defaults(action=_run)

    def add_load_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, parents=[shared], help=help_text)
        command.add_argument("--source", required=True, help="folder of the input")
        command.add_argument("--warehouse", required=True)
        command.set_defaults(action=action)
        return command

    add_load_command("load-csv", _load_csv, "replace the raw tables from CSV files")
    add_load_command(
        "load-parquet", _load_parquet, "replace the raw tables from Parquet tables"
    )
    add_load_command("build-csv", _build_csv, "load CSV files and build on them")
    add_load_command(
        "watch-csv", _watch_csv, "load the clickstream files that land in a folder"
    )
    apply = add_load_command(
        "apply-changes", _apply_changes, "apply the feeds to the raw tables"
    )
    apply.add_argument(
        "--before", type=date.fromisoformat, help="leave changes from this day on"
    )
    refresh = add_load_command(
        "refresh", _refresh, "bring the marts to the start of a day"
    )
    refresh.add_argument("--today", type=date.fromisoformat, required=True)

    compact = commands.add_parser(
        "compact",
        parents=[shared],
        help="rewrite merged tables and list unused folders",
    )
    compact.add_argument("--warehouse", required=True)
    compact.set_defaults(action=_compact)

    sql = commands.add_parser(
        "sql", parents=[shared], help="query a warehouse's tables"
    )
    sql.add_argument("query")
    sql.add_argument("--warehouse", required=True)
    sql.set_defaults(action=_query)
    return parser
