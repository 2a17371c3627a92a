"""The command line: load exports, run jobs, evaluate measures, and query or tend stored tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import JOB_GROUPS, JOBS
from tallyhouse.measures import MEASURES, ScopeError, Selection, evaluate, formatted
from tallyhouse.measures.evaluation import GROUPING_COLUMNS
from tallyhouse.measures.selection import SLICERS
from tallyhouse.operators.keys import KeyViolation
from tallyhouse.period import Period
from tallyhouse.plans.load import load_csv_exports
from tallyhouse.quality.reconciliation import ReconciliationError
from tallyhouse.rules import Thresholds
from tallyhouse.session import build_session
from tallyhouse.sources.csv_exports import CsvLayout, write_export
from tallyhouse.sources.tables import TableArea
from tallyhouse.studies.retention import ASSIGNMENTS, TrialConflict, trial_readout
from tallyhouse.warehouse.model import open_warehouse
from tallyhouse.warehouse.staging import CleaningOptions

log = logging.getLogger(__name__)

SELECTION_OPTIONS = ("period", *SLICERS)
JOB_OPTIONS = (
    "output_dir",
    "calendar",
    "run_id",
    "previous_run",
    "files_per_batch",
    "recent",
    "seed",
    "trial_id",
    "coverage_baseline",
    "stop_on_alert",
    "count",
)
THRESHOLD_OPTIONS = tuple(field.name for field in fields(Thresholds))


class UsageError(ValueError):
    """Raised when a job is given options it does not support."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for a failed data check and 2 for a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(format_catalogue())
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = _sort_result(args.action(build_session(), args), args.order_by)
    except (UsageError, ScopeError, TrialConflict, FileNotFoundError) as error:
        parser.error(str(error))
    except AnalysisException as error:
        # Missing input or invalid query. Report only the first line; the rest is the query plan.
        parser.error(str(error).strip().splitlines()[0])
    except (KeyViolation, ReconciliationError) as error:
        log.error("stopped before publishing: %s", error)
        return 1

    _output_result(result, args)
    if args.fail_if and not result.filter(args.fail_if).isEmpty():
        log.error("the result has rows where %s", args.fail_if)
        return 1
    return 0


def format_catalogue() -> str:
    """Format a list of all jobs and measures with one-line descriptions."""
    sections = {
        title: {name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()}
        for title, jobs in JOB_GROUPS.items()
    }
    sections["Measures"] = {
        name: measure.description for name, measure in MEASURES.items()
    }
    return "\n\n".join(
        "\n".join(
            [
                title,
                *(
                    f"  {name:31} {description}"
                    for name, description in entries.items()
                ),
            ]
        )
        for title, entries in sections.items()
    )


def _handle_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = CsvLayout(args.extra_columns, dict(args.file), args.single_line)
    return load_csv_exports(spark, args.data, args.output_dir, layout=layout)


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = _get_provided_options(args, JOB_OPTIONS)
    if args.cleaning:
        options["cleaning"] = CleaningOptions(**dict.fromkeys(args.cleaning, True))
    if thresholds := _get_provided_options(args, THRESHOLD_OPTIONS):
        options["thresholds"] = Thresholds(**thresholds)
    slicers = _get_provided_options(args, SELECTION_OPTIONS)
    options |= (
        {"selection": Selection(**slicers)} if "selection" in job_params else slicers
    )
    if unsupported := [
        f"--{name.replace('_', '-')}" for name in options if name not in job_params
    ]:
        raise UsageError(f"{args.job} does not take {', '.join(unsupported)}")
    return job(spark, args.data, **options)


def _handle_measure(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    selection = Selection(**_get_provided_options(args, SELECTION_OPTIONS))
    warehouse = open_warehouse(spark, args.data, selection.period)
    result = evaluate(warehouse, selection, args.measures, args.by, totals=args.totals)
    if args.by:
        result = result.orderBy(
            *(name for name in result.columns if name not in args.measures)
        )
    return result if args.save_csv or args.save_parquet else formatted(result)


def _handle_readout(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    trial_tables = TableArea(spark, args.trial).tables()
    if ASSIGNMENTS not in trial_tables:
        raise FileNotFoundError(
            f"{args.trial} holds no trial; run retention_test_groups first"
        )
    assignments = trial_tables[ASSIGNMENTS]
    if args.period:
        date_columns = {
            "start_date": F.lit(args.period.start),
            "end_date": F.lit(args.period.end),
        }
        assignments = assignments.withColumns(date_columns)
    return trial_readout(open_warehouse(spark, args.data), assignments)


def _handle_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = dict(TableArea(spark, args.data).tables())
    if not tables or "raw_orders" in tables:
        tables |= open_warehouse(spark, args.data).tables
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(args.query)


def _handle_folders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    area = TableArea(spark, args.data)
    list_folders = area.unused_folders if args.unused else area.folders
    rows = [(name, folder) for name in area.tables() for folder in list_folders(name)]
    return spark.createDataFrame(rows, "table_name string, folder string")


def _handle_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    compacted_tables = TableArea(spark, args.data).compact()
    return spark.createDataFrame(
        [(name,) for name in compacted_tables], "compacted_table string"
    )


def _sort_result(result: DataFrame, order_by: str | None) -> DataFrame:
    if order_by is None:
        return result
    return result.sparkSession.sql(
        "SELECT * FROM {result} ORDER BY " + order_by, result=result
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save_csv:
        write_export(result, args.save_csv)
    elif args.save_parquet:
        result.write.parquet(args.save_parquet)
    else:
        result.show(args.show, truncate=False)


def _get_provided_options(
    args: argparse.Namespace, names: Sequence[str]
) -> dict[str, object]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _parse_period(text: str) -> Period:
    try:
        start, end = map(date.fromisoformat, text.split(":"))
    except ValueError:
        raise argparse.ArgumentTypeError(
            "give two days, such as 2018-01-01:2018-06-30"
        ) from None
    return Period(start, end)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, metavar="DIR", help="the input folder")
    common.add_argument(
        "--fail-if", metavar="SQL", help="exit with 1 if a result row meets this"
    )
    common.add_argument(
        "--order-by", metavar="SQL", help="sort the result, as by 'revenue DESC'"
    )
    output = common.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    output.add_argument(
        "--save-csv", metavar="DIR", help="write all rows to a new folder"
    )
    output.add_argument(
        "--save-parquet", metavar="DIR", help="write all rows to a new folder"
    )

    filters = argparse.ArgumentParser(add_help=False, parents=[common])
    filters.add_argument(
        "--period", type=_parse_period, metavar="FIRST:LAST", help="the purchase days"
    )
    for slicer in SLICERS:
        filters.add_argument(
            f"--{slicer.replace('_', '-')}", help="keep only this value"
        )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and measures")

    load = commands.add_parser(
        "load", parents=[common], help="load the nine CSV exports"
    )
    load.set_defaults(action=_handle_load)
    load.add_argument(
        "--output-dir", required=True, metavar="DIR", help="where to keep tables"
    )
    load.add_argument(
        "--extra-columns", action="store_true", help="ignore undeclared columns"
    )
    load.add_argument(
        "--file", nargs=2, action="append", default=[], metavar=("TABLE", "NAME")
    )
    load.add_argument(
        "--single-line", nargs="+", default=[], metavar="TABLE", help="split these"
    )

    run = commands.add_parser("run", parents=[filters], help="run a job")
    run.set_defaults(action=_handle_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--output-dir", metavar="DIR", help="where to keep tables")
    run.add_argument(
        "--calendar",
        type=_parse_period,
        metavar="FIRST:LAST",
        help="the date dimension",
    )
    run.add_argument(
        "--run-id", help="resume the refresh that was started under this id"
    )
    run.add_argument(
        "--previous-run", metavar="RUN_ID", help="stop if this run had more data"
    )
    run.add_argument(
        "--files-per-batch", type=int, metavar="N", help="size of a stream's batches"
    )
    run.add_argument(
        "--recent",
        type=_parse_period,
        metavar="FIRST:LAST",
        help="whom a trial takes in",
    )
    run.add_argument("--seed", help="a name that decides who gets which arm of a trial")
    run.add_argument(
        "--trial-id", type=int, metavar="N", help="the id to store a trial under"
    )
    run.add_argument(
        "--coverage-baseline", type=Decimal, metavar="PCT", help="least coverage"
    )
    run.add_argument(
        "--stop-on-alert", action="store_const", const=True, help="hold the report"
    )
    run.add_argument("--count", type=int, metavar="N", help="the length of a watchlist")
    for threshold in THRESHOLD_OPTIONS:
        run.add_argument(
            f"--{threshold.replace('_', '-')}", type=int, help="hide figures below this"
        )
    cleaning_rules = [field.name for field in fields(CleaningOptions)]
    run.add_argument(
        "--cleaning", nargs="+", choices=cleaning_rules, help="optional staging rules"
    )

    measure = commands.add_parser(
        "measure", parents=[filters], help="evaluate measures"
    )
    measure.set_defaults(action=_handle_measure)
    measure.add_argument("measures", nargs="+", choices=MEASURES, metavar="MEASURE")
    measure.add_argument(
        "--by", nargs="+", default=[], choices=GROUPING_COLUMNS, metavar="COLUMN"
    )
    measure.add_argument(
        "--totals", action="store_true", help="add subtotals and a grand total"
    )

    readout = commands.add_parser(
        "readout", parents=[common], help="compare trials' two arms"
    )
    readout.set_defaults(action=_handle_readout)
    readout.add_argument(
        "--trial", required=True, metavar="DIR", help="where the arms are stored"
    )
    readout.add_argument(
        "--period", type=_parse_period, metavar="FIRST:LAST", help="other days to count"
    )

    sql = commands.add_parser(
        "sql", parents=[common], help="query the tables of a folder"
    )
    sql.set_defaults(action=_handle_sql)
    sql.add_argument("query", help="a Spark SQL query")

    folders = commands.add_parser(
        "folders", parents=[common], help="list the tables' files"
    )
    folders.set_defaults(action=_handle_folders)
    folders.add_argument(
        "--unused", action="store_true", help="list those no longer in use"
    )

    compact = commands.add_parser(
        "compact", parents=[common], help="merge small appended files"
    )
    compact.set_defaults(action=_handle_compact)
    return parser
