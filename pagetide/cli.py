"""The command line: run a job on paths of your own, or any query on a folder of tables."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs import exports, ingest
from pagetide.jobs.daily_pages import DailyPagesTable
from pagetide.jobs.history import RolledUpTotals
from pagetide.jobs.hourly_logs import HourlyLogTable
from pagetide.jobs.hourly_totals import HourlyTotalsTable
from pagetide.jobs.report import run_report
from pagetide.jobs.search import TitleIndex
from pagetide.plans.markdown import render_markdown, sort_report
from pagetide.queries.catalog import all_queries
from pagetide.session import build_session
from pagetide.sources.deliveries import read_deliveries
from pagetide.sources.raw_log import read_log
from pagetide.sources.tables import create_overwrite_writer, validate_no_path_overlap
from pagetide.sources.text import read_lines, write_lines
from pagetide.streaming.ingest import DropResentRows, LateRowSplit, LogIngest
from pagetide.streaming.job import StreamJob
from pagetide.streaming.leaderboards import (
    SlidingTopProjects,
    TopTerms,
    TopTitlePerProject,
)
from pagetide.streaming.upserts import HourlyStats, LatestCorrections, PageActivityRuns

STREAM_JOBS = {
    "drop-resent-rows": DropResentRows,
    "late-row-split": LateRowSplit,
    "hourly-stats": HourlyStats,
    "page-activity-runs": PageActivityRuns,
    "latest-corrections": LatestCorrections,
    "top-terms": TopTerms,
    "sliding-top-projects": SlidingTopProjects,
    "top-title-per-project": TopTitlePerProject,
}
TOTALS_TABLES = {
    "hourly": HourlyTotalsTable,
    "daily": DailyPagesTable,
    "rolled-up": RolledUpTotals,
}

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]


def report(spark: SparkSession, options: Options) -> DataFrame:
    """Answer the five headline questions for raw log files."""
    if options.markdown:
        validate_no_path_overlap(spark, options.input, options.markdown)
        if options.report:
            validate_no_path_overlap(spark, options.report, options.markdown)
    answers = run_report(spark, options.input, options.report)
    if options.markdown:
        write_lines(render_markdown(answers), options.markdown)
    return sort_report(answers)


def export_top_titles(spark: SparkSession, options: Options) -> None:
    """Write each project's top title in raw log files as a text listing."""
    validate_no_path_overlap(spark, options.input, options.output)
    exports.export_top_title_lines(read_log(spark, options.input), options.output)


def load(spark: SparkSession, options: Options) -> DataFrame:
    """Load raw log files into a table, and print figures about what was loaded."""
    validate_no_path_overlap(spark, options.input, options.table)
    return ingest.load_with_metrics(read_lines(spark, options.input), options.table)


def validate(spark: SparkSession, options: Options) -> DataFrame:
    """Load raw log files, quarantine the malformed lines, and count those by reason."""
    validate_no_path_overlap(spark, options.input, options.output)
    validated = ingest.load_with_quarantine(
        read_lines(spark, options.input), options.output
    )
    return validated.rejected.groupBy("reason").count().orderBy("reason")


def load_hourly(spark: SparkSession, options: Options) -> None:
    """Bring a table up to date with a landing folder of hourly log files."""
    HourlyLogTable(spark, options.table).load(*read_deliveries(spark, options.input))


def store_totals(spark: SparkSession, options: Options) -> None:
    """Add Parquet rows of the hourly feed to each page's hourly totals, once per batch name."""
    feed = spark.read.parquet(options.input)
    HourlyTotalsTable(spark, options.table).store(
        feed, options.batch, options.replace_days
    )


def correct_totals(spark: SparkSession, options: Options) -> None:
    """Merge Parquet rows of corrections into stored hourly totals."""
    HourlyTotalsTable(spark, options.table).correct(spark.read.parquet(options.input))


def add_daily(spark: SparkSession, options: Options) -> None:
    """Fold Parquet rows of the hourly feed into daily page totals, once per batch name."""
    DailyPagesTable(spark, options.table).add(
        spark.read.parquet(options.input), options.batch
    )


def roll_up(spark: SparkSession, options: Options) -> None:
    """Add Parquet rows of the hourly feed to totals that shrink from hours to days after a week."""
    RolledUpTotals(spark, options.table).add(
        spark.read.parquet(options.input), options.batch
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Fold each day of a table of totals into one piece, and list the folders no longer read."""
    table = TOTALS_TABLES[options.kind](spark, options.table).table
    table.compact()
    print(*table.superseded(), sep="\n")


def index(spark: SparkSession, options: Options) -> None:
    """Build the title index from a Parquet table of records."""
    TitleIndex(spark, options.index).build(spark.read.parquet(options.input))


def search(spark: SparkSession, options: Options) -> DataFrame:
    """Find the most viewed pages whose title has every term of a text, such as List_of."""
    return TitleIndex(spark, options.index).search([options.text]).orderBy("place")


def stream(spark: SparkSession, options: Options) -> DataFrame:
    """Run a streaming job on a folder in which Parquet files land, resuming where it stopped."""
    return _run_stream_job(STREAM_JOBS[options.job](spark, options.folder), options)


def stream_ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Parse raw lines as they land in Parquet files, dating them from a table of deliveries."""
    job = LogIngest(spark, options.folder, lambda: spark.read.parquet(options.files))
    return _run_stream_job(job, options)


def _run_stream_job(job: StreamJob, options: Options) -> DataFrame:
    validate_no_path_overlap(job.spark, options.input, options.folder)
    schema = job.spark.read.parquet(options.input).schema
    arrivals = job.spark.readStream.schema(schema).parquet(options.input)
    job.start(arrivals, options.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run a query by name on a folder of the standard tables; print it or save it."""
    result = all_queries()[options.name].run(spark, options.data)
    if not options.output:
        return result
    validate_no_path_overlap(spark, options.data, options.output)
    create_overwrite_writer(result, options.output).save()
    return None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagetide", description="Page-view log analytics"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Command, *required: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in required:
            command.add_argument(option, required=True)
        command.add_argument(
            "--master", help="Spark master URL; leave out under spark-submit"
        )
        command.add_argument(
            "--show", type=int, default=40, help="rows to print (default: 40)"
        )
        return command

    reporting = add(report, "--input")
    reporting.add_argument(
        "--report", default="", help="where to save the report as Parquet"
    )
    reporting.add_argument(
        "--markdown", default="", help="where to save it as text for people"
    )
    add(export_top_titles, "--input", "--output")
    add(load, "--input", "--table")
    add(validate, "--input", "--output")
    add(load_hourly, "--input", "--table")
    add(store_totals, "--input", "--table", "--batch").add_argument(
        "--replace-days",
        action="store_true",
        help="discard the stored totals and corrections of every day that the input touches",
    )
    add(correct_totals, "--input", "--table")
    add(add_daily, "--input", "--table", "--batch")
    add(roll_up, "--input", "--table", "--batch")
    add(compact, "--table").add_argument("kind", choices=TOTALS_TABLES)
    add(index, "--input", "--index")
    add(search, "--index", "--text")
    streaming = add(stream, "--input", "--folder")
    streaming.add_argument("job", choices=STREAM_JOBS)
    for command in (streaming, add(stream_ingest, "--input", "--files", "--folder")):
        command.add_argument(
            "--every", help="keep running, at an interval such as '5 minutes'"
        )
    by_name = add(query, "--data")
    by_name.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see `list`"
    )
    by_name.add_argument(
        "--output", default="", help="where to save the result as Parquet"
    )
    commands.add_parser("list", help="List the queries with their purposes.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, found in all_queries().items():
            print(f"{name:30}{found.purpose}")
        return

    spark = build_session(options.master)
    spark.sparkContext.setLogLevel("WARN")
    result = options.run(spark, options)
    if result is not None:
        result.show(options.show, truncate=False)
