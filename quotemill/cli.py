"""Load, clean, publish and analyse daily wholesale market prices."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.fields import SheetOptions
from quotemill.plans import (
    extract,
    full_run,
    load,
    master,
    quarantine,
    report,
    transform,
)
from quotemill.plans.archive_ledger import ArchiveLedger
from quotemill.queries.catalog import get_all_queries
from quotemill.schema import COMMON_PRODUCE
from quotemill.sources.archives import read_archive_files
from quotemill.sources.serving import Database
from quotemill.sources.sheets import (
    register_new_sheets,
    read_sheet_lines,
    stream_sheets,
)
from quotemill.sources.tables import save_table, stream_files
from quotemill.sources.versioned import VersionedTable, is_versioned
from quotemill.streaming.activity import FeedLateness, SearchTrends, UploadSessions
from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.board import PriceBoard
from quotemill.streaming.tables import CleanedLayer, DailyPrices, MasterUpsert

PASSWORD_ENV_VAR = "QUOTEMILL_DB_PASSWORD"
SHEET_POLL_SECONDS = 60

# Each streaming job, the kind of table it reads (None for CSV sheets) and the options it takes.
STREAM_JOBS = {
    "cleaned-layer": (CleanedLayer, None, ["period"]),
    "master-upsert": (MasterUpsert, "quote_feed", ["master"]),
    "daily-prices": (DailyPrices, "quote_feed", ["period"]),
    "price-board": (PriceBoard, "quote_feed", []),
    "price-alerts": (PriceAlerts, "quote_feed", ["master"]),
    "feed-lateness": (FeedLateness, "quote_feed", []),
    "upload-sessions": (UploadSessions, "quote_feed", []),
    "search-trends": (SearchTrends, "dashboard_requests", ["master"]),
}

_ARCHIVES_HELP = "folder of ZIP files, or an archive table whose name ends in .parquet"
_MASTER_DIR_HELP = "folder of the versioned master table"
_MASTER_TABLE_HELP = "master table, versioned or plain Parquet"
_SHEETS_HELP = "folder searched for CSV files"
_FEED_HELP = "Parquet table of messages"
_REPORT_OUTPUT_HELP = "gets one table per section of the report"


def _download(spark: SparkSession, args: Namespace) -> None:
    """Fetch a list of archives and add them to an archive table."""
    urls = (
        spark.read.text(args.url_list)
        .selectExpr("trim(value) AS url")
        .filter("url != ''")
    )
    extract.collect_downloads(urls, args.archive_table)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Unpack ZIP archives, each into its own folder."""
    listing = extract.extract_files(
        _read_archives(spark, args.archives), args.output_dir
    )
    if args.report_dir:
        save_table(listing, f"{args.report_dir}/listing")


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Turn CSV price sheets into the cleaned layer, the master table and three query tables."""
    transform.transform_folder(
        spark, args.input_dir, args.output_dir, **_get_sheet_options(args)
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """List the sheet lines with unusual dates or prices, and what the given formats make of them."""
    recovered = transform.recover_folder(
        spark, args.input_dir, **_get_sheet_options(args)
    )
    save_table(recovered, f"{args.output_dir}/recovered")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Copy the master table and its query tables into the serving database."""
    publish = (
        load.publish_master if is_versioned(spark, args.source) else load.publish_layers
    )
    publish(spark, args.source, _build_database(args))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's tables, from a master table or from the serving database."""
    quotes = (
        master.read_master(spark, args.master)
        if args.master
        else load.fetch_master(spark, _build_database(args))
    )
    report.write_report(
        spark, report.market_report(quotes, args.keywords, args.search), args.output_dir
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform, load and report, resuming at the first unfinished stage."""
    full_run.archives_to_report(
        _read_archives(spark, args.archives),
        args.work_dir,
        _build_database(args),
        args.keywords,
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Split CSV price sheets into accepted quotes and quarantined lines or files."""
    screen = quarantine.screen_headers if args.by_header else quarantine.screen_lines
    screen(read_sheet_lines(spark, args.input_dir), args.output_dir)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split typed quotes into accepted and quarantined ones."""
    quarantine.quarantine_invalid_quotes(
        spark.read.parquet(args.quotes), args.output_dir
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Add the quotes of archives that have not been seen before to a raw table."""
    ArchiveLedger(spark, args.ledger_dir).load(_read_archives(spark, args.archives))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge feed messages into the master table."""
    table = _open_master_table(spark, args)
    feed = spark.read.parquet(args.feed)
    if args.daily:
        master.merge_and_refresh(
            table, master.open_daily_prices(spark, args.daily), feed
        )
    else:
        master.merge_feed(table, feed)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Merge feed messages into the master table, and carry them on to the database and the report."""
    table = _open_master_table(spark, args)
    feed = spark.read.parquet(args.feed)
    full_run.corrections_to_report(
        table, feed, args.output_dir, _build_database(args), args.keywords, args.search
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the master table, expire its old versions, and print the folders that can now be deleted."""
    for folder in master.keep_house(
        master.open_master(spark, args.master_dir), args.keep
    ):
        print(folder)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Reload one year of the master table."""
    master.backfill_year(
        _open_master_table(spark, args), spark.read.parquet(args.quotes), args.year
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from a growing folder, resuming where the last run stopped."""
    job_type, table, options = STREAM_JOBS[args.job]
    if "master" in options and not args.master:
        raise SystemExit(f"{args.job} needs --master")
    values = {
        "master": master.read_master(spark, args.master) if args.master else None,
        "period": args.period,
    }
    job = job_type(
        spark, args.job_dir, **{option: values[option] for option in options}
    )
    if table:
        job.start(
            stream_files(spark, args.input_dir, table), args.every, args.keep
        ).awaitTermination()
        return
    ledger = f"{args.job_dir}/seen_sheets"
    query = job.start(
        stream_sheets(spark, args.input_dir, ledger, **_get_sheet_options(args)),
        args.every,
        args.keep,
    )
    while not query.awaitTermination(SHEET_POLL_SECONDS):
        register_new_sheets(spark, args.input_dir, ledger)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query and store its result under its name."""
    save_table(
        get_all_queries()[args.name](spark, args.data_dir),
        f"{args.output_dir}/{args.name}",
    )


def _read_archives(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else read_archive_files(spark, path)
    )


def _open_master_table(spark: SparkSession, args: Namespace) -> VersionedTable:
    return master.open_master(
        spark,
        args.master_dir,
        master.read_master(spark, args.seed) if args.seed else None,
    )


def _build_database(args: Namespace) -> Database:
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    given = {key: value for key, value in login.items() if value}
    return Database(args.url, given, args.table_prefix, args.readers, args.writers)


def _add_database_options(parser: ArgumentParser, sources=None) -> None:
    (sources or parser).add_argument(
        "--url", required=sources is None, help="JDBC URL of the serving database"
    )
    parser.add_argument(
        "--user", help=f"database user; the password is read from ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument("--table-prefix", default=Database.table_prefix)
    parser.add_argument(
        "--readers",
        type=int,
        default=Database.readers,
        help="connections that read a table",
    )
    parser.add_argument(
        "--writers",
        type=int,
        default=Database.writers,
        help="connections that write a table",
    )


def _get_sheet_options(args: Namespace) -> dict:
    given = {option.name: getattr(args, option.name) for option in fields(SheetOptions)}
    return {name: value for name, value in given.items() if value is not None}


def _add_sheet_options(parser: ArgumentParser) -> None:
    parser.add_argument("--sep", help="character between fields")
    parser.add_argument("--encoding")
    parser.add_argument(
        "--date-format",
        dest="dateFormat",
        action="append",
        help="such as dd/MM/yyyy; repeatable",
    )
    parser.add_argument(
        "--price-prefix",
        dest="pricePrefix",
        action="append",
        help="such as 'Rs '; repeatable",
    )
    parser.add_argument("--thousands-sep", dest="thousandsSep")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quotemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, **positionals: str | Sequence[str]
    ) -> ArgumentParser:
        """Each positional argument comes with its help text or its choices."""
        added = commands.add_parser(
            handler.__name__[1:], help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        for name, meaning in positionals.items():
            if isinstance(meaning, str):
                added.add_argument(name, help=meaning)
            else:
                added.add_argument(
                    name, choices=meaning, metavar=name, help=", ".join(meaning)
                )
        return added

    command(
        _download,
        url_list="text file with one URL per line",
        archive_table="Parquet table to append to",
    )

    options = command(_extract, archives=_ARCHIVES_HELP, output_dir="created if absent")
    options.add_argument(
        "--report-dir", help="gets the listing of files and unreadable archives"
    )

    _add_sheet_options(
        command(_transform, input_dir=_SHEETS_HELP, output_dir="root of the layers")
    )
    _add_sheet_options(
        command(_recover, input_dir=_SHEETS_HELP, output_dir="gets the table")
    )
    _add_database_options(
        command(_load, source=f"root of the layers, or {_MASTER_DIR_HELP}")
    )

    reporting = command(_report, output_dir=_REPORT_OUTPUT_HELP)
    sources = reporting.add_mutually_exclusive_group(required=True)
    sources.add_argument("--master", help=_MASTER_TABLE_HELP)
    _add_database_options(reporting, sources)
    run = command(
        _run, archives=_ARCHIVES_HELP, work_dir="gets the layers and the report"
    )
    update = command(
        _update,
        master_dir=_MASTER_DIR_HELP,
        feed=_FEED_HELP,
        output_dir=_REPORT_OUTPUT_HELP,
    )
    for options in (run, update):
        _add_database_options(options)
    for options in (reporting, run, update):
        options.add_argument(
            "--keywords", nargs="+", default=COMMON_PRODUCE, help="select the basket"
        )
    for options in (reporting, update):
        options.add_argument("--search", help="commodity whose history to add")

    options = command(_screen, input_dir=_SHEETS_HELP, output_dir="gets both tables")
    options.add_argument(
        "--by-header", action="store_true", help="find columns by name, not position"
    )
    command(
        _validate, quotes="Parquet table of raw quotes", output_dir="gets both tables"
    )
    command(
        _ingest,
        archives=_ARCHIVES_HELP,
        ledger_dir="holds the ledger and the raw table",
    )

    merge = command(_merge, master_dir=_MASTER_DIR_HELP, feed=_FEED_HELP)
    merge.add_argument(
        "--daily", help="folder of a daily price table to refresh as well"
    )
    backfill = command(
        _backfill, master_dir=_MASTER_DIR_HELP, quotes="Parquet table of raw quotes"
    )
    backfill.add_argument("year", type=int)
    for options in (merge, update, backfill):
        options.add_argument(
            "--seed", help="Parquet table to start from if there is no master table yet"
        )
    command(_compact, master_dir=_MASTER_DIR_HELP).add_argument(
        "--keep", type=int, default=2, help="versions to keep"
    )

    options = command(
        _stream,
        job=list(STREAM_JOBS),
        input_dir="watched folder",
        job_dir="holds the job's state",
    )
    _add_sheet_options(options)
    options.add_argument("--master", help=_MASTER_TABLE_HELP)
    options.add_argument(
        "--period",
        choices=["year", "month", "day"],
        default="month",
        help="partition size",
    )
    options.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    options.add_argument("--keep", type=int, help="versions to keep; by default all")

    command(
        _query,
        name=sorted(get_all_queries()),
        data_dir="folder of tables",
        output_dir="gets the result",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    args.handler(SparkSession.builder.appName("quotemill").getOrCreate(), args)
