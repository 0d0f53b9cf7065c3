"""Entry points that run each streaming job over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskloom.functions.scores import RESULT_FIELDS
from deskloom.plans.dashboard.snapshot import build_dashboard, read_ticket_metrics
from deskloom.plans.meetings.notes import NOTE_CONTENT
from deskloom.plans.meetings.runs import MeetingJob
from deskloom.plans.scoring.replies import SCORE_COLUMNS
from deskloom.services.recorded import RecordedService
from deskloom.sources.tables import read_table, read_tables, stream_table
from deskloom.sources.workspace import output_folder
from deskloom.streaming.job import StreamJob
from deskloom.streaming.meetings import EventMatches, MeetingNotes
from deskloom.streaming.monitors import ErrorWindows, UnscoredTickets
from deskloom.streaming.results import CustomerSentiment, LatestResults, WeeklyCounts
from deskloom.streaming.tickets import TicketScoring


def stream_results_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest result for each ticket, regardless of arrival order."""
    job = LatestResults(spark, output_folder(spark, "latest-results", output))
    latest = _process_available_input(job, data_dir, "ticket_results")
    return latest.select("ticket_id", "saved_at", "ticket_name", *RESULT_FIELDS)


def stream_weekly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the weekly counts as results are saved and superseded."""
    job = WeeklyCounts(spark, output_folder(spark, "weekly-counts", output))
    return _process_available_input(job, data_dir, "ticket_results")


def stream_customer_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each customer's sentiment as results are saved and superseded."""
    job = CustomerSentiment(spark, output_folder(spark, "customer-sentiment", output))
    return _process_available_input(job, data_dir, "ticket_results")


def stream_model_error_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the text service's failure rate in sliding windows."""
    job = ErrorWindows(spark, output_folder(spark, "error-windows", output))
    return _process_available_input(job, data_dir, "ticket_replies")


def stream_unscored_tickets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track tickets that are still unscored or took more than a day to be scored."""
    job = UnscoredTickets(spark, output_folder(spark, "unscored-tickets", output))
    return _process_available_input(job, data_dir, "tickets", "ticket_results")


def stream_ticket_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming tickets that are not yet classified, replaying `ticket_replies`."""
    job = _build_replay_scoring_job(spark, data_dir, output)
    return _process_available_input(job, data_dir, "tickets").select(
        "ticket_id", *SCORE_COLUMNS
    )


def stream_scores_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming tickets and return the dashboard metrics over stored and streamed scores."""
    job = _build_replay_scoring_job(spark, data_dir, output)
    _process_available_input(job, data_dir, "tickets")
    build_dashboard(
        job.enriched.read(), None, f"{job.folder}/dashboard", job.tickets.read()
    )
    return read_ticket_metrics(spark, f"{job.folder}/dashboard")


def stream_meeting_notes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a call, draft and note for each incoming document, replaying `followup_replies`."""
    service = RecordedService(read_table(spark, data_dir, "followup_replies"))
    folder = output_folder(spark, "stream-meetings", output)
    job = MeetingNotes(MeetingJob.on_tables(spark, data_dir, folder, service))
    return _process_available_input(job, data_dir, "meeting_docs").select(
        "doc_id", *NOTE_CONTENT
    )


def stream_meeting_event_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally match documents to calendar events as data arrives on either stream."""
    job = EventMatches(spark, output_folder(spark, "event-matches", output))
    return _process_available_input(job, data_dir, "meeting_docs", "calendar_events")


def _build_replay_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None
) -> TicketScoring:
    table_names = ("ticket_results", "products", "ticket_replies")
    results, products, replies = read_tables(spark, data_dir, *table_names)
    folder = output_folder(spark, "stream-scoring", output)
    return TicketScoring(folder, results, products, RecordedService(replies))


def _process_available_input(
    job: StreamJob, data_dir: str, *table_names: str
) -> DataFrame:
    return job.catch_up(
        *[stream_table(job.spark, data_dir, name) for name in table_names]
    )
