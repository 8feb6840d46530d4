"""Scan, profile and keep the history of a data lake."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lakescope.functions.times import utc_now, utc_time
from lakescope.jobs.discover import discover_tables
from lakescope.jobs.history import HistoryTable
from lakescope.jobs.registry_load import Targets
from lakescope.jobs.run_log import RunLog
from lakescope.jobs.scan import scan_lake
from lakescope.operators import metadata, profile, reports
from lakescope.operators.scd2 import PRODUCTS, Dimension
from lakescope.plans import catalog
from lakescope.session import build_session
from lakescope.sources.delta import delta_tables
from lakescope.sources.exports import publish_table
from lakescope.sources.listing import list_tree, listed_files
from lakescope.sources.native import read_any
from lakescope.sources.stored import store

DEFAULT_SHOW_ROWS = 50

_PROFILE_REPORT_COLUMNS = [
    "column_name",
    "row_count_text",
    "null_pct_text",
    "distinct_text",
    "pk_flag",
]


def _show(options: Namespace, title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(options.rows, truncate=80)


def scan(spark: SparkSession, options: Namespace) -> None:
    """Describe every file under a folder, and report totals and schema groups."""
    found = scan_lake(
        spark,
        options.root,
        options.output,
        recursive=not options.top_only,
        incremental=options.incremental,
        delta_tables=options.delta_tables,
        trust_footers=options.trust_footers,
        samples=options.samples,
    )
    if options.table:
        publish_table(
            metadata.summary(found.metadata), options.table, options.table_format
        )
    _show(options, "Totals", found.totals)
    _show(
        options,
        "Files by extension and status",
        reports.file_counts(found.records).orderBy("breakdown", "label"),
    )
    _show(options, "Schema groups", found.schema_groups.orderBy(desc("file_count")))
    _show(options, "Folders that could not be listed", found.unlisted_folders)


def scan_delta(spark: SparkSession, options: Namespace) -> None:
    """Describe every Delta table under a folder at its latest version."""
    tables = delta_tables(listed_files(list_tree(spark, options.root)))
    _show(options, "Delta tables", store(tables, options.output).orderBy("table_path"))


def discover(spark: SparkSession, options: Namespace) -> None:
    """Size and profile the table folders of a Parquet feed, and write the registry template."""
    found = discover_tables(
        spark,
        options.base,
        options.source_system,
        options.output,
        table=options.table,
        profile=not options.no_profile,
        exact=options.exact,
        partitioned=options.partitioned,
    )
    _show(options, "Tables", found.tables.drop("fields").orderBy("table_name"))
    if found.profile is not None:
        columns = profile.format_profile(found.profile).orderBy(
            "table_name", "position"
        )
        _show(
            options,
            "Columns",
            columns.select("table_name", *_PROFILE_REPORT_COLUMNS, "column_type"),
        )


def profile_table(spark: SparkSession, options: Namespace) -> None:
    """Print the schema and the exact column profile of one file or folder of Parquet files."""
    table = read_any(spark, options.path)
    table.printSchema()
    if options.row_cap == 0:
        return
    columns = (
        profile.profile_sample(table, options.row_cap)
        if options.row_cap
        else profile.exact_profile(table)
    )
    profile.format_profile(columns).orderBy("position").select(
        _PROFILE_REPORT_COLUMNS
    ).show(len(table.columns), truncate=False)


def load_tables(spark: SparkSession, options: Namespace) -> None:
    """Load every enabled table of a filled-in registry into its own target."""
    targets = Targets(spark, options.targets).load(
        read_any(spark, options.registry), options.base
    )
    latest = targets.outcomes().filter(col("load_no") == targets.manifest.version)
    _show(options, "Tables", latest.orderBy("status", "table_name"))


def load_history(spark: SparkSession, options: Namespace) -> None:
    """Load a snapshot into a type 2 history, which is created if absent."""
    history = HistoryTable(
        spark,
        options.history,
        Dimension(options.keys, options.tracked),
        name=options.name,
    )
    load = {
        "plain": history.load,
        "validated": history.load_validated,
        "full": history.load_full,
    }[options.mode]
    load(read_any(spark, options.source), options.at or utc_now())
    _show(options, "Versions", history.read().groupBy("is_current").count())


def log_exits(spark: SparkSession, options: Namespace) -> None:
    """Append a scheduler's exit reports to a run log, and queue an alert for each failure."""
    exits = read_any(spark, options.exits)
    log = RunLog(spark, options.log, options.name).append(exits).queue_alerts(exits)
    print(f"The log ends at id {log.highest_id()}.")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = catalog()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(options, options.name, result)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakescope", description=__doc__)
    parser.add_argument(
        "--run-log",
        metavar="LOCATION",
        help="log this command's own run, and alert if it fails",
    )
    parser.add_argument(
        "--run-id", default="manual", help="the scheduled run to log it under"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=DEFAULT_SHOW_ROWS,
        help="how many rows of each report to print",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the ready-made queries.")

    def command(
        job: Callable[[SparkSession, Namespace], None], **positional: str
    ) -> Callable[..., object]:
        own = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        for name, meaning in positional.items():
            own.add_argument(name, help=meaning)
        return own.add_argument

    option = command(
        scan, root="the folder to scan", output="where to store the results"
    )
    option("--top-only", action="store_true", help="leave out subfolders")
    option(
        "--incremental",
        action="store_true",
        help="read only files that are new, changed or failed",
    )
    option(
        "--delta-tables",
        action="store_true",
        help="describe each Delta table by one row, not by its files",
    )
    option(
        "--trust-footers",
        action="store_true",
        help="take Parquet null counts from footers",
    )
    option("--samples", type=int, default=0, help="first rows to keep per file")
    option("--table", help="also publish a summary as this catalog table")
    option("--table-format", default="parquet", help="the catalog table's format")

    command(scan_delta, root="the folder to search", output="where to store the result")

    option = command(
        discover,
        base="the feed's folder",
        source_system="its name",
        output="where to store the results",
    )
    option("--table", help="look at this table only")
    option("--no-profile", action="store_true", help="read footers only")
    option("--exact", action="store_true", help="count distinct values exactly")
    option("--partitioned", action="store_true", help="follow key=value folders")

    command(
        load_tables,
        registry="the filled-in registry",
        base="the feed's folder",
        targets="where the targets lie",
    )

    option = command(profile_table, path="the file or folder")
    option(
        "--row-cap",
        type=int,
        help="profile a sample of this many rows; 0 prints only the schema",
    )

    option = command(
        load_history, source="the snapshot", history="the history's location"
    )
    option(
        "--mode",
        choices=["plain", "validated", "full"],
        default="plain",
        help="the kind of load",
    )
    option("--keys", nargs="+", default=PRODUCTS.keys, help="the business key")
    option(
        "--tracked",
        nargs="+",
        default=PRODUCTS.tracked,
        help="columns whose change starts a version",
    )
    option("--at", type=utc_time, help="the load time; now by default")
    option("--name", help="offer the history to SQL under this name in the catalog")

    option = command(log_exits, exits="the exit reports", log="the run log's location")
    option("--name", help="offer the log to SQL under this name in the catalog")

    option = command(query)
    option(
        "name",
        choices=catalog(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    option("data_dir", help="the folder of input tables")
    option("--output", help="write the result as Parquet instead of showing it")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    if options.command == "queries":
        for name, function in catalog().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    with (
        RunLog(spark, options.run_log).logged(options.run_id, options.command)
        if options.run_log
        else nullcontext()
    ):
        options.job(spark, options)
