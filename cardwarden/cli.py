"""Command-line interface for warehouse loading and maintenance, ad-hoc SQL and the built-in plans."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.filenames import BATCH_DATE_FORMAT
from cardwarden.jobs.daily import DATES_PER_COMMIT, run_daily, withdraw_files
from cardwarden.jobs.upkeep import clean_up, import_extract
from cardwarden.plans.catalog import plans
from cardwarden.session import build_session
from cardwarden.sources.extract import ExtractReader
from cardwarden.sources.landing import Landing
from cardwarden.storage.scratch import tidy
from cardwarden.storage.warehouse import Warehouse
from cardwarden.streaming import arrivals


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, plan in plans().items():
            print(f"{name:36} {_get_doc_summary(plan)}")
        return
    spark = SparkSession.getActiveSession() or build_session(options.master)
    with tidy(spark):
        options.command(spark, options)


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Load the landing folder and update the fact tables, terminal history and fraud report."""
    landing = Landing.open(spark, options.landing, options.date_format)
    bank = ExtractReader(spark, options.dimensions).bank()
    days = run_daily(
        Warehouse(spark, options.warehouse),
        landing,
        bank,
        options.dates_per_commit,
        options.archive,
    )
    print(
        "processed",
        ", ".join(map(str, days)) or "nothing: every batch date is finished",
    )


def _import(spark: SparkSession, options: Namespace) -> None:
    """Initialise a warehouse from an extract's dimensions, facts and terminal history."""
    import_extract(
        Warehouse(spark, options.warehouse), ExtractReader(spark, options.data)
    )


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Permanently remove loaded files from the warehouse and restate the reports."""
    paths_df = spark.createDataFrame([(path,) for path in options.paths], "path string")
    print(
        "restated",
        ", ".join(
            map(str, withdraw_files(Warehouse(spark, options.warehouse), paths_df))
        )
        or "nothing",
    )


def _unneeded(spark: SparkSession, options: Namespace) -> None:
    """List the folders of staging tables and superseded copies, which can be deleted while no job is writing."""
    for folder in clean_up(Warehouse(spark, options.warehouse)):
        print(folder)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming files to load a single feed or keep the fraud report up to date."""
    warehouse = Warehouse(spark, options.warehouse)
    folder = arrivals.DropFolder(
        options.landing, options.archive, date_format=options.date_format
    )
    if options.what in arrivals.FEED_STREAMS:
        query = arrivals.FEED_STREAMS[options.what](warehouse, folder, options.every)
    elif options.dimensions:
        bank = ExtractReader(spark, options.dimensions).bank()
        query = arrivals.stream_landing_to_report(
            warehouse, folder, bank, every=options.every
        )
    else:
        raise SystemExit("watching the report needs --dimensions")
    query.awaitTermination()


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the warehouse's tables with Spark SQL."""
    Warehouse(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in plan on a folder of Parquet extracts or on a warehouse."""
    _write_or_show(plans()[options.plan](spark, options.data), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cardwarden",
        description="Card-transaction warehousing and fraud screening.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("plans", help="List the ready-made plans.").set_defaults(
        command=None
    )

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(command=handler)
        return subparser

    daily = add_command("daily", _daily)
    watch = add_command("watch", _watch)
    sql = add_command("sql", _sql)
    run = add_command("run", _run)
    import_ = add_command("import", _import)
    withdraw = add_command("withdraw", _withdraw)
    for command in (
        daily,
        watch,
        sql,
        import_,
        withdraw,
        add_command("unneeded", _unneeded),
    ):
        command.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
    for command in (daily, watch):
        command.add_argument("--landing", required=True, help="the drop folder")
        command.add_argument(
            "--dimensions",
            required=command is daily,
            help="folder with the bank_*.parquet extracts",
        )
        command.add_argument(
            "--date-format",
            default=BATCH_DATE_FORMAT,
            help="how file names write the batch date",
        )
        command.add_argument(
            "--archive", help="folder to move loaded and quarantined files to"
        )
    for command in (sql, run):
        command.add_argument(
            "--output",
            help="new folder for the whole result as Parquet, instead of a preview",
        )
    daily.add_argument(
        "--dates-per-commit",
        type=int,
        default=DATES_PER_COMMIT,
        help="backlog dates taken together",
    )
    watch.add_argument("what", choices=[*arrivals.FEED_STREAMS, "report"])
    watch.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    sql.add_argument("statement")
    run.add_argument("plan", choices=list(plans()), metavar="PLAN")
    run.add_argument(
        "--data",
        required=True,
        help="folder of Parquet extracts, or a warehouse's root folder",
    )
    import_.add_argument("--data", required=True, help="folder of Parquet extracts")
    withdraw.add_argument(
        "paths", nargs="+", metavar="PATH", help="a file's path within the drop folder"
    )
    return parser
