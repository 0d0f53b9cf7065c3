"""Support-ticket and customer-meeting analytics on Apache Spark."""

import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.catalog import QUERIES
from deskloom.plans.dashboard.lists import LinkTemplates
from deskloom.plans.dashboard.snapshot import (
    build_dashboard,
    read_panel,
    read_stream_tickets,
)
from deskloom.plans.intake.exports import ExportStore, read_exports, read_tickets
from deskloom.plans.intake.note_files import append_note_files, load_note_files
from deskloom.plans.learning.classifiers import TARGETS, predict
from deskloom.plans.meetings.follow_ups import MeetingSettings
from deskloom.plans.meetings.notes import NotesTable
from deskloom.plans.meetings.runs import MeetingJob
from deskloom.plans.scoring.csv_export import write_enriched_csv
from deskloom.plans.scoring.enriched import read_results
from deskloom.plans.scoring.runs import score_tickets
from deskloom.plans.scoring.settings import TICKET_FORMATS, ScoringSettings
from deskloom.services import DryRunService, ModelSettings, RecordedService, TextService
from deskloom.services.configured import PREFIX, configured_model, configured_service
from deskloom.session import build_session
from deskloom.sources.batch_table import publish
from deskloom.sources.folders import as_note_files, read_folder
from deskloom.sources.tables import read_optional_table, read_table, stream_table
from deskloom.streaming.job import StreamJob
from deskloom.streaming.meetings import EventMatches, MeetingNotes
from deskloom.streaming.monitors import ErrorWindows, UnscoredTickets
from deskloom.streaming.results import CustomerSentiment, LatestResults, WeeklyCounts
from deskloom.streaming.tickets import ExportIngest, TicketScoring

# Streaming jobs that need no text service, with their source tables.
_STREAMS = {
    "latest-results": (LatestResults, ["ticket_results"]),
    "weekly-counts": (WeeklyCounts, ["ticket_results"]),
    "customer-sentiment": (CustomerSentiment, ["ticket_results"]),
    "error-windows": (ErrorWindows, ["ticket_replies"]),
    "unscored-tickets": (UnscoredTickets, ["tickets", "ticket_results"]),
    "event-matches": (EventMatches, ["meeting_docs", "calendar_events"]),
}

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--inbox": {"required": True, "help": "folder of the files to load"},
    "--output": {
        "required": True,
        "help": "folder of the job's tables; reuse it to continue",
    },
    "--every": {
        "help": "keep running and look for new data this often, such as '1 minute'"
    },
    "--model": {"help": "name of the hosted model"},
    "--replies": {
        "help": "Parquet table of recorded replies to use in place of a hosted model"
    },
    "--dry-run": {
        "action": "store_true",
        "help": "send no request, and write to OUTPUT/dry-run",
    },
    "--batch-size": {"type": int, "help": "prompts per saved batch"},
}
_SERVICE_OPTIONS = ("--model", "--replies", "--dry-run", "--batch-size")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(dict(arguments.conf))
    arguments.run(spark, arguments).show(arguments.rows, truncate=60)


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run one of the listed queries on a data folder."""
    query = QUERIES[arguments.name]
    query_kwargs = {name: json.loads(value) for name, value in arguments.set}
    if arguments.output:
        query_kwargs["output"] = arguments.output
    _, _, *accepted_params = signature(query).parameters
    if unknown_params := sorted(set(query_kwargs) - set(accepted_params)):
        raise SystemExit(
            f"{arguments.name} takes no {', '.join(unknown_params)}; it takes: {accepted_params}"
        )
    result = query(spark, arguments.data, **query_kwargs)
    if not arguments.save:
        return result
    result.write.parquet(arguments.save)
    return spark.read.parquet(arguments.save)


def _load_exports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load a folder of CSV exports of any size."""
    store = ExportStore(spark, arguments.output)
    store.load(
        read_exports(spark, arguments.inbox, dict(arguments.header)), arguments.label
    )
    return store.daily_ledger()


def _watch_exports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Incrementally load the CSV exports added to a folder since the last run."""
    job = ExportIngest(spark, arguments.output, arguments.inbox, dict(arguments.header))
    return job.catch_up(every=arguments.every)


def _load_notes(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load a folder of JSON notes files."""
    files = as_note_files(read_folder(spark, arguments.inbox))
    return load_note_files(files, arguments.output, dict(arguments.key))


def _import_notes(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Append a folder of JSON notes files to the notes table of `meetings`."""
    files = as_note_files(read_folder(spark, arguments.inbox))
    notes = NotesTable.linked(spark, arguments.output, arguments.data)
    return append_note_files(files, notes, arguments.output)


def _update_follow_up_status(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Mark follow-ups in the notes table of `meetings` as done, or as pending again."""
    notes = NotesTable.linked(spark, arguments.output, arguments.data)
    return notes.mark_follow_ups(F.expr(arguments.where), done=not arguments.pending)


def _score(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Score tickets into the enriched table, continuing where an earlier run stopped."""
    options = dict(
        vars(arguments),
        headers=dict(arguments.header),
        model=_resolve_model(spark, arguments),
    )
    setting_names = [setting.name for setting in fields(ScoringSettings)]
    settings = {
        name: options[name] for name in setting_names if options.get(name) is not None
    }
    run = score_tickets(spark, _build_text_service(spark, arguments), **settings)
    if arguments.csv:
        write_enriched_csv(run.results, arguments.csv, options["headers"])
    return run.summary.orderBy("measure", "place")


def _predict(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Score tickets with a model saved by a `learned_*` query, at no API cost."""
    tickets = spark.read.parquet(arguments.tickets)
    predictions = predict(tickets, TARGETS[arguments.target], arguments.learned)
    return publish(predictions, f"{arguments.output}/predictions")


def _process_meetings(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Turn meeting documents into calls, drafts and notes."""
    job = _build_meeting_job(spark, arguments)
    meeting_docs = read_table(spark, arguments.data, "meeting_docs")
    if arguments.which == "one":
        return job.process_one_each(meeting_docs, arguments.name)
    run = (
        job.backfill(meeting_docs)
        if arguments.which == "all"
        else job.refresh(meeting_docs)
    )
    return run.outcomes.groupBy("status").count()


def _run_dashboard(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Build the dashboard's panels from the outputs of scoring and of `meetings`."""
    notes = (
        NotesTable.linked(spark, arguments.meetings).numbered()
        if arguments.meetings
        else None
    )
    results = read_results(spark, arguments.scored, dict(arguments.header))
    if arguments.tickets:
        tickets = read_tickets(spark, arguments.tickets)
    else:
        tickets = read_stream_tickets(spark, arguments.scored)
    links = LinkTemplates(arguments.calls_url, arguments.drafts_url)
    build_dashboard(results, notes, arguments.output, tickets, links)
    return read_panel(spark, arguments.output, "headline")


def _run_stream_command(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Keep a table up to date as files are added to the input tables."""
    if arguments.job == "meeting-notes":
        job = MeetingNotes(_build_meeting_job(spark, arguments))
        return _run_stream(job, ["meeting_docs"], arguments)
    if arguments.job == "scoring":
        static_tables = ("ticket_results", "products")
        static_dfs = [
            read_optional_table(spark, arguments.data, name) for name in static_tables
        ]
        settings = ModelSettings(
            _resolve_model(spark, arguments), batch_size=arguments.batch_size
        )
        job = TicketScoring(
            arguments.output,
            *static_dfs,
            _build_text_service(spark, arguments),
            settings,
        )
        return _run_stream(job, ["tickets"], arguments)
    job_class, source_tables = _STREAMS[arguments.job]
    return _run_stream(job_class(spark, arguments.output), source_tables, arguments)


def _run_stream(
    job: StreamJob, source_tables: list[str], arguments: Namespace
) -> DataFrame:
    streams = [stream_table(job.spark, arguments.data, name) for name in source_tables]
    return job.catch_up(*streams, every=arguments.every)


def _build_meeting_job(spark: SparkSession, arguments: Namespace) -> MeetingJob:
    settings = MeetingSettings(
        _resolve_model(spark, arguments),
        batch_size=arguments.batch_size,
        portal_id=arguments.portal_id,
    )
    service = _build_text_service(spark, arguments)
    job = MeetingJob.on_tables(
        spark, arguments.data, arguments.output, service, settings
    )
    job.tables.notes = NotesTable.linked(spark, job.folder, arguments.data)
    return job


def _resolve_model(spark: SparkSession, arguments: Namespace) -> str | None:
    return arguments.model or configured_model(spark)


def _build_text_service(spark: SparkSession, arguments: Namespace) -> TextService:
    if arguments.dry_run:
        return DryRunService()
    if arguments.replies:
        return RecordedService(spark.read.parquet(arguments.replies))
    if not spark.conf.get(f"{PREFIX}.url", None):
        raise SystemExit(f"set {PREFIX}.url, or pass --replies or --dry-run")
    return configured_service(spark)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    key_value_opts = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    parser = ArgumentParser(prog="deskloom", description=__doc__)
    parser.add_argument("--conf", help="a Spark setting", **key_value_opts)
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, handler: Callable, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    query_cmd = add_command("query", _run_query, "--data")
    query_cmd.add_argument("name", choices=QUERIES, metavar="name")
    query_cmd.add_argument("--output", help=_OPTIONS["--output"]["help"])
    query_cmd.add_argument(
        "--set", help="a parameter of the query, as JSON", **key_value_opts
    )
    query_cmd.add_argument(
        "--save", help="new folder to write the result to as Parquet"
    )

    load_exports_cmd = add_command("load-exports", _load_exports, "--inbox", "--output")
    load_exports_cmd.add_argument(
        "--label", required=True, help="name of this load; each is applied once"
    )
    watch_exports_cmd = add_command(
        "watch-exports", _watch_exports, "--inbox", "--output", "--every"
    )
    load_notes_cmd = add_command("load-notes", _load_notes, "--inbox", "--output")
    load_notes_cmd.add_argument(
        "--key", help="the JSON key of a note column", **key_value_opts
    )
    import_notes_cmd = add_command("import-notes", _import_notes, "--inbox", "--output")
    follow_up_cmd = add_command("follow-up", _update_follow_up_status, "--output")
    follow_up_cmd.add_argument(
        "--where", required=True, help="SQL condition that chooses the notes"
    )
    follow_up_cmd.add_argument(
        "--pending", action="store_true", help="mark them as not done"
    )
    for notes_table_cmd in (import_notes_cmd, follow_up_cmd):
        notes_table_cmd.add_argument(
            "--data", help="folder of the stored notes; by default the last used"
        )

    score_cmd = add_command("score", _score, "--output", *_SERVICE_OPTIONS)
    score_cmd.add_argument(
        "--tickets",
        required=True,
        help="Parquet table, output of a load, or CSV file or folder",
    )
    score_cmd.add_argument("--tickets-format", choices=TICKET_FORMATS)
    score_cmd.add_argument(
        "--products", help="Parquet table or CSV file of the product list"
    )
    score_cmd.add_argument("--product-name-column")
    score_cmd.add_argument("--product-category-column")
    score_cmd.add_argument(
        "--max-products", type=int, help="refuse a longer product list"
    )
    score_cmd.add_argument(
        "--stored-results", help="earlier results, as Parquet or CSV"
    )
    score_cmd.add_argument(
        "--resume", action=BooleanOptionalAction, help="skip classified tickets"
    )
    score_cmd.add_argument(
        "--limit", type=int, help="take only so many unfinished tickets"
    )
    score_cmd.add_argument("--max-tokens", type=int)
    score_cmd.add_argument("--max-attempts", type=int)
    score_cmd.add_argument("--backoff-seconds", type=float)
    score_cmd.add_argument(
        "--run-id", help="repeat it on a restart to request no saved ticket again"
    )
    score_cmd.add_argument(
        "--csv", help="new folder to export the enriched table to as CSV"
    )

    predict_cmd = add_command("predict", _predict, "--output")
    predict_cmd.add_argument("target", choices=TARGETS)
    predict_cmd.add_argument(
        "--tickets", required=True, help="Parquet table of the tickets to score"
    )
    predict_cmd.add_argument(
        "--learned", required=True, help="output folder of the learned query"
    )

    meetings_cmd = add_command(
        "meetings", _process_meetings, "--data", "--output", *_SERVICE_OPTIONS
    )
    meetings_cmd.add_argument(
        "which",
        choices=["all", "recent", "one"],
        help="all new documents, the new among each owner's 20 latest, or one per owner",
    )
    meetings_cmd.add_argument(
        "--name", help="with `one`: a text that the document's name must hold"
    )

    dashboard_cmd = add_command("dashboard", _run_dashboard, "--output")
    dashboard_cmd.add_argument(
        "--scored",
        required=True,
        help="output of `score` or its stream, or Parquet or CSV results",
    )
    for csv_cmd in (load_exports_cmd, watch_exports_cmd, score_cmd, dashboard_cmd):
        csv_cmd.add_argument(
            "--header", help="the CSV header of a ticket column", **key_value_opts
        )
    dashboard_cmd.add_argument(
        "--tickets", help="Parquet table to take fresh percentiles from"
    )
    dashboard_cmd.add_argument("--meetings", help="output folder of `meetings`")
    dashboard_cmd.add_argument(
        "--calls-url", default=LinkTemplates.calls, help="with %%s for the portal id"
    )
    dashboard_cmd.add_argument("--drafts-url", default=LinkTemplates.drafts)

    stream_cmd = add_command(
        "stream",
        _run_stream_command,
        "--data",
        "--output",
        "--every",
        *_SERVICE_OPTIONS,
    )
    stream_cmd.add_argument("job", choices=[*_STREAMS, "scoring", "meeting-notes"])
    for portal_cmd in (meetings_cmd, stream_cmd):
        portal_cmd.add_argument("--portal-id", help="the CRM portal that notes link to")
    return parser
