"""Command-line interface: `python -m starload load`, `retire`, `list` and `run`."""

import argparse
import inspect
import posixpath
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path

from starload.jobs import AREAS, all_jobs, get_area_jobs
from starload.plans.car_sales import CAR_SALES, read_feeds
from starload.plans.description import star_from_json
from starload.plans.warehouse import Warehouse
from starload.runtime import scratch_scope
from starload.session import build_session
from starload.sources.store import TableStore

# The header must match the declared columns, and a malformed line fails the load.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
}


def _run_load_command(options: argparse.Namespace) -> None:
    if options.format == "csv" and not options.columns:
        raise SystemExit(
            "CSV needs --columns: inferred types could turn ids into numbers or times"
        )
    star = (
        star_from_json(options.star.read_text(encoding="utf-8"))
        if options.star
        else CAR_SALES
    )
    spark = build_session(options.master)
    reader = (
        spark.read.options(**_CSV_OPTIONS) if options.format == "csv" else spark.read
    )
    landing_df = reader.load(options.landing, options.format, options.columns)
    warehouse = Warehouse(
        spark,
        star,
        options.silver,
        options.gold,
        options.silver_schema,
        options.gold_schema,
    )
    landing_parent_dir = posixpath.dirname(options.landing.rstrip("/")) or "."
    feeds = read_feeds(spark, options.feeds or landing_parent_dir, star)
    if options.batch_column:
        silver_df = warehouse.append_silver(landing_df, options.batch_column)
        warehouse.load_batches(silver_df, options.batch_column, feeds)
    else:
        warehouse.load(landing_df, feeds, adopt=options.adopt)
    print(f"gold is at release {warehouse.gold.release}")
    for name in star.tables:
        print(
            f"  {options.gold_schema}.{name}: {warehouse.gold.read(name).count()} rows"
        )


def _run_retire_command(options: argparse.Namespace) -> None:
    _, unused_folders = TableStore(build_session(options.master), options.layer).retire(
        options.keep
    )
    for folder in unused_folders:
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    params = dict(options.set)
    accepted_params = inspect.signature(job).parameters
    if options.out and "out_dir" not in accepted_params:
        raise SystemExit(
            f"{options.job} keeps no tables; use --result to store what it returns"
        )
    if unknown_params := sorted(params.keys() - accepted_params.keys()):
        raise SystemExit(f"{options.job} has no parameter {', '.join(unknown_params)}")
    if options.out:
        params["out_dir"] = options.out
    spark = build_session(options.master)
    with scratch_scope(spark):
        result_df = job(spark, options.data, **params)
        if options.result:
            result_df.write.parquet(options.result)
        else:
            result_df.show()


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, converting the value to an int, float or date where possible."""
    name, value = text.split("=", 1)
    for convert in (int, float, date.fromisoformat):
        with suppress(ValueError):
            return name, convert(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="Load and work on a star schema."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    load = subparsers.add_parser(
        "load", parents=[spark_parser], help="load landed rows into a warehouse"
    )
    load.add_argument(
        "--landing", required=True, help="file or folder of the landed rows"
    )
    load.add_argument(
        "--format", default="parquet", choices=["parquet", "csv"], help="its format"
    )
    load.add_argument(
        "--columns", help="its columns, such as 'shop_id string, amount int'"
    )
    load.add_argument("--silver", required=True, help="folder of the silver layer")
    load.add_argument("--gold", required=True, help="folder of the gold layer")
    load.add_argument(
        "--silver-schema", default="silver", help="catalog schema of silver"
    )
    load.add_argument("--gold-schema", default="gold", help="catalog schema of gold")
    load.add_argument(
        "--star", type=Path, help="JSON description of the star; car sales without"
    )
    load.add_argument(
        "--feeds", help="folder of the dimensions' feeds, if not beside the landing"
    )
    mode_group = load.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--batch-column", help="merge only the new batches that this column numbers"
    )
    mode_group.add_argument(
        "--adopt", action="store_true", help="take over another tool's gold tables"
    )
    load.set_defaults(command=_run_load_command)

    retire = subparsers.add_parser(
        "retire",
        parents=[spark_parser],
        help="close old releases and list the folders safe to delete",
    )
    retire.add_argument("layer", help="folder of the silver or gold layer")
    retire.add_argument(
        "--keep", type=int, default=2, help="releases that stay readable"
    )
    retire.set_defaults(command=_run_retire_command)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", parents=[spark_parser], help="run a job")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", help="folder in which the job keeps its tables between runs"
    )
    run.add_argument(
        "--result", help="new Parquet folder for the result, instead of showing it"
    )
    run.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a job parameter as NAME=VALUE",
    )
    run.set_defaults(command=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


if __name__ == "__main__":
    main()
