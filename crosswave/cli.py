"""Command-line interface with one subcommand per job. Paths can be local or URIs on any Hadoop file system."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crosswave.errors import CrosswaveError, QualityGateError
from crosswave.jobs import (
    bronze,
    charts,
    consolidation,
    gold,
    landing,
    medallion,
    release,
    report,
    selection,
    silver,
    updates,
)
from crosswave.plans.index import named_queries
from crosswave.questionnaire import OPEN_EDITION
from crosswave.session import build_session
from crosswave.sinks.files import write_parquet
from crosswave.sinks.gold import read_gold_table
from crosswave.sinks.respondents import RespondentTable
from crosswave.sources.csv_files import read_header
from crosswave.sources.sheets import read_crosswalk, read_lists, read_rules
from crosswave.sources.tables import read_table
from crosswave.sources.uploads import read_uploads
from crosswave.storage import Store, require_path_exists
from crosswave.streaming import bronze as bronze_stream
from crosswave.streaming import respondents as respondent_stream
from crosswave.streaming import submissions as submission_stream
from crosswave.streaming.runner import read_file_stream, await_all

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | dict | None]

MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "uploads": {
        "required": True,
        "help": "folder into which files are uploaded by hand",
    },
    "headers": {
        "required": True,
        "help": "table of each edition's known headers: survey_year and header_text",
    },
    "landing": {
        "required": True,
        "help": "folder of deliveries, laid out as survey_year=YEAR/NAME",
    },
    "manifest": {"required": True, "help": "JSON manifest, or a folder of them"},
    "source": {
        "required": True,
        "help": "output of the bronze job, or a folder with one CSV file per edition",
    },
    "crosswalk": {"required": True, "help": "crosswalk as a .csv sheet or Parquet"},
    "responses": {
        "required": True,
        "help": "response table: a catalog name, or the path of Parquet files",
    },
    "export": {"required": True, "help": "CSV export of the response table"},
    "inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "table": {
        "required": True,
        "help": "folder of the stored table; refresh also takes a catalog name",
    },
    "dictionary": {
        "help": "silver's data dictionary, which tells the editions that asked each question"
    },
    "header": {
        "required": True,
        "help": "CSV file whose first record is the header of the arriving records",
    },
    "output": {"required": True, "help": "folder below which the job writes"},
    "database": {"default": "default", "help": "catalog database for the job's tables"},
    "rules": {"required": True, "help": "keyword rules as a .csv sheet or Parquet"},
    "lists": {"required": True, "help": "category lists as a .csv sheet or Parquet"},
    "run-id": {"help": "id under which the run is recorded"},
    "edition": {
        "type": int,
        "default": OPEN_EDITION,
        "help": "the edition concerned; by default the open one",
    },
    "interval": {
        "help": "keep running, with a batch every e.g. '1 minute'; by default stop when caught up"
    },
    "only": {
        "nargs": "+",
        "default": [],
        "choices": list(report.INDICATORS),
        "metavar": "INDICATOR",
    },
}


def _create_store(args: Arguments) -> Store:
    return Store(args.output, args.database)


def _require_checks_passed(
    results_df: DataFrame, pass_condition: str, summary: str
) -> DataFrame:
    """Return the check results, or raise ``QualityGateError`` if any fail so schedulers see a non-zero exit code."""
    if failures := results_df.where(~expr(pass_condition)).take(MAX_DISPLAY_ROWS):
        raise QualityGateError(summary, [str(row.asDict()) for row in failures])
    return results_df


def _land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load valid response uploads into the landing zone and write the manifest that bronze validates them against."""
    require_path_exists(spark, args.uploads, "upload area")
    uploads_df = read_uploads(spark, args.uploads)
    headers_df = read_table(spark, args.headers)
    file_status_df = landing.land_uploads(
        uploads_df, headers_df, args.landing, args.manifest, _create_store(args)
    )
    return _require_checks_passed(
        file_status_df, "status = 'landed'", "these uploads were not landed"
    )


def _bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the landing files that match the manifest into bronze."""
    file_status_df = bronze.run_bronze(
        spark, args.landing, args.manifest, _create_store(args), args.run_id
    )
    return _require_checks_passed(
        file_status_df,
        f"status = '{bronze.LOADED}'",
        "bronze was loaded without these files",
    )


def _silver(spark: SparkSession, args: Arguments) -> dict:
    """Harmonise the analysed questions of all editions into the silver table."""
    rules = read_rules(spark, args.rules)
    result = silver.run_silver(
        spark, args.source, args.crosswalk, rules, _create_store(args), args.run_id
    )
    return {"rows_in": result.rows_in, "rows_out": result.rows_out}


def _consolidate(spark: SparkSession, args: Arguments) -> dict:
    """Consolidate every question from all editions into one table."""
    raw = silver.read_raw(spark, args.source)
    crosswalk = read_crosswalk(spark, args.crosswalk)
    result = consolidation.consolidate(
        raw, crosswalk, _create_store(args), args.run_id
    ).require_published()
    return {"rows_in": result.rows_in, "rows_out": result.rows_out}


def _gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the gold tables from a response table and publish them if all pass their quality gate."""
    return gold.run_gold(
        spark,
        args.responses,
        read_rules(spark, args.rules),
        _create_store(args),
        args.run_id,
    )


def _charts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Aggregate the stored gold tables into data series for the chart report."""
    series_df, _ = charts.run_charts(spark, _create_store(args))
    return series_df


def _run(spark: SparkSession, args: Arguments) -> dict:
    """Run landing, bronze, silver and gold; reuse the run id to resume an interrupted run."""
    rules = read_rules(spark, args.rules)
    return medallion.run_layers(
        spark,
        args.landing,
        args.manifest,
        args.crosswalk,
        rules,
        _create_store(args),
        args.run_id,
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the published indicators from a CSV export."""
    rules = read_rules(spark, args.rules)
    category_lists = read_lists(spark, args.lists)
    tables = report.run_report(
        spark,
        args.export,
        rules,
        category_lists,
        _create_store(args),
        args.only,
        args.run_id,
    )
    return tables[args.only[0]] if args.only else report.headline_findings(tables)


def _select(spark: SparkSession, args: Arguments) -> None:
    """Publish the analyst-facing columns as CSV."""
    selection.publish_selection(
        spark, args.responses, _create_store(args), args.dictionary
    )


def _release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a response table if it passes the release rules."""
    results_df = release.release_responses(
        read_table(spark, args.responses), _create_store(args)
    )
    return _require_checks_passed(
        results_df, "passed or not blocking", "the responses were not published"
    )


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile a response table's row counts against the stored gold summary."""
    summary_df = read_gold_table(spark, _create_store(args), "summary")
    reconciliation_df = release.reconcile(
        read_table(spark, args.responses), summary_df, _create_store(args)
    )
    return _require_checks_passed(
        reconciliation_df, "reconciled", "silver and gold disagree"
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace one edition of a stored table with a newer snapshot."""
    return updates.refresh_edition(
        spark, args.table, read_table(spark, args.responses), args.edition
    )


def _merge(spark: SparkSession, args: Arguments) -> dict:
    """Merge a batch of responses into a stored respondent table."""
    return vars(
        updates.merge_delivery(
            RespondentTable(spark, args.table), read_table(spark, args.responses)
        )
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the modified editions of a merged or streaming table. Do not run alongside other writers."""
    require_path_exists(spark, args.table, "stored table")
    RespondentTable(spark, args.table).compact()


def _list_expired_paths(spark: SparkSession, args: Arguments) -> dict:
    """List the directories referenced only by earlier versions of a merged or streaming table."""
    require_path_exists(spark, args.table, "stored table")
    return {"unused_folders": RespondentTable(spark, args.table).unused_folders()}


def _read_response_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    require_path_exists(spark, args.inbox, "inbox")
    return read_file_stream(spark, args.inbox, spark.read.parquet(args.inbox).schema)


def _stream_bronze(spark: SparkSession, args: Arguments) -> None:
    """Append an edition's incoming records to bronze."""
    require_path_exists(spark, args.header, "header")
    header = read_header(spark, args.header)
    records_df = read_file_stream(
        spark, args.inbox, bronze_stream.build_record_schema(len(header))
    )
    bronze_stream.ingest(
        records_df,
        _create_store(args),
        args.edition,
        args.run_id,
        args.interval,
        header,
    ).awaitTermination()


def _stream_respondents(spark: SparkSession, args: Arguments) -> None:
    """Upsert the response stream into a table with one row per respondent."""
    responses_df = _read_response_stream(spark, args)
    await_all(
        respondent_stream.start_respondent_upserts(
            responses_df, _create_store(args), args.interval
        )
    )


def _stream_shares(spark: SparkSession, args: Arguments) -> None:
    """Update an edition's gender shares by level from the response stream."""
    responses_df = _read_response_stream(spark, args)
    rules = read_rules(spark, args.rules)
    respondent_stream.start_share_updates(
        responses_df, rules, _create_store(args), args.edition, args.interval
    ).awaitTermination()


def _stream_daily(spark: SparkSession, args: Arguments) -> None:
    """Update daily submission counts from the response stream."""
    responses_df = _read_response_stream(spark, args)
    submission_stream.count_submissions(
        responses_df, _create_store(args), args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a directory of tables."""
    result_df = named_queries()[args.name](spark, args.data)
    return (
        write_parquet(result_df, Store(args.output).path(args.name))
        if args.output
        else result_df
    )


COMMANDS: dict[str, tuple[Command, str]] = {
    "run": (_run, "landing manifest crosswalk rules output database run-id"),
    "land": (_land, "uploads headers landing manifest output database"),
    "bronze": (_bronze, "landing manifest output database run-id"),
    "silver": (_silver, "source crosswalk rules output database run-id"),
    "consolidate": (_consolidate, "source crosswalk output database run-id"),
    "gold": (_gold, "responses rules output database run-id"),
    "charts": (_charts, "output database"),
    "report": (_report, "export rules lists output database only run-id"),
    "select": (_select, "responses dictionary output database"),
    "release": (_release, "responses output database"),
    "reconcile": (_reconcile, "responses output database"),
    "refresh": (_refresh, "table responses edition"),
    "merge": (_merge, "table responses"),
    "compact": (_compact, "table"),
    "expired": (_list_expired_paths, "table"),
    "stream-bronze": (
        _stream_bronze,
        "inbox header edition output database run-id interval",
    ),
    "stream-respondents": (_stream_respondents, "inbox output database interval"),
    "stream-shares": (_stream_shares, "inbox rules edition output database interval"),
    "stream-daily": (_stream_daily, "inbox output database interval"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="crosswave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])

    queries = named_queries()
    query_parser = subparsers.add_parser(
        "query",
        help=_query.__doc__,
        epilog="\n".join(
            f"{name:28}{query_fn.__doc__}" for name, query_fn in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(command=_query)
    query_parser.add_argument("name", choices=list(queries), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds each table as NAME.parquet"
    )
    query_parser.add_argument(
        "--output", help="also write the whole result as Parquet below this folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on errors such as invalid input or a failed quality gate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("crosswave").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except CrosswaveError as error:
        print(f"crosswave: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(json.dumps(result, ensure_ascii=False, indent=2))
    return 0
