"""Check end-to-end dashboard pipelines against the reference SQL for their individual steps."""

from functools import partial
from pathlib import Path

import pytest

from deskloom.functions.csv_text import NULL_MARKERS
from deskloom.functions.scores import PERCENTILE
from deskloom.plans.dashboard import queries as dashboard
from deskloom.plans.dashboard.snapshot import read_ticket_metrics
from deskloom.plans.intake import queries as intake
from deskloom.plans.scoring import queries as scoring
from deskloom.plans.scoring.csv_export import (
    CorruptResultsError,
    enriched_rows,
    write_enriched_csv,
)
from deskloom.plans.scoring.csv_run import run_csv_pipeline
from deskloom.services import RecordedService
from deskloom.sources.batch_table import publish_folder, published_folder
from deskloom.sources.tables import read_tables
from deskloom.sql_text import sql_text
from deskloom.streaming import queries as streaming
from tests.awkward import generate_edge_case_tables
from tests.support import (
    BASE_TIME,
    RecordingClient,
    Stopped,
    assert_same_rows,
    collect_as_dicts,
    make_dataframe,
    result,
    run_sql,
    ticket,
    write_tables,
)

WEEKLY_PANELS = ("sparklines", "product_quality", "client_experience", "sentiment")


def get_sql_rows_by_ticket(module, name, data_dir):
    return {row["ticket_id"]: row for row in run_sql(sql_text(module, name), data_dir)}


def expected_dashboard_metrics(folder, results):
    """Compute the expected dashboard metrics from result rows with precomputed percentiles."""
    result_rows = [row | {"saved_at": BASE_TIME} for row in results.values()]
    data_dir = write_tables(folder, ticket_results=result_rows)

    def run_reference_sql(name):
        return run_sql(sql_text(dashboard, name), data_dir)

    panel_items = [
        (
            "dashboard_snapshot",
            "all",
            list(run_reference_sql("dashboard_snapshot")[0].items())[:6],
        )
    ]
    for name in WEEKLY_PANELS:
        rows = run_reference_sql(f"weekly_{name}")
        panel_items += [
            (f"weekly_{name}", str(row["week"]), list(row.items())[2:]) for row in rows
        ]
    for row in run_reference_sql("customer_sentiment_ranking"):
        metrics = [(name, row[name]) for name in ("tickets", "avg_sentiment")]
        item = "{tier}:{place}:{customer}".format(**row)
        panel_items.append(("customer_sentiment_ranking", item, metrics))

    percentile_tenths = {}
    for row in run_reference_sql("current_results"):
        percentile = results[row["ticket_id"]].get(PERCENTILE)
        if row["customer"] is not None and percentile is not None:
            percentile_tenths.setdefault(row["customer"], []).append(
                round(10 * percentile)
            )
    ranked = sorted(
        (sum(values) / (10 * len(values)), name)
        for name, values in percentile_tenths.items()
    )
    for tier, customers in {"top": ranked[:3], "bottom": ranked[3:][::-1][:3]}.items():
        for rank, (mean, name) in enumerate(customers, 1):
            metrics = [
                ("tickets", len(percentile_tenths[name])),
                ("avg_percentile", mean),
            ]
            panel_items.append(
                ("customer_speed_ranking", f"{tier}:{rank}:{name}", metrics)
            )
    return [
        {"panel": panel, "item": item, "measure": measure, "figure": float(value)}
        for panel, item, metrics in panel_items
        for measure, value in metrics
    ]


def test_streaming_pipeline_handles_out_of_order_tickets(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    incoming_tickets = tables.pop("tickets")
    data_dir = write_tables(tmp_path / "data", **tables)
    for batch_index in (1, 0):
        write_tables(data_dir, tickets=incoming_tickets[batch_index::2])
        metrics_df = streaming.stream_scores_to_dashboard(
            spark, data_dir, f"{tmp_path}/out"
        )

    tickets = get_sql_rows_by_ticket(streaming, "current_tickets", data_dir)
    results = get_sql_rows_by_ticket(streaming, "current_results", data_dir)
    for ticket_id in results.keys() & tickets.keys():
        results[ticket_id][PERCENTILE] = tickets[ticket_id][PERCENTILE]
    for ticket_id, scores in get_sql_rows_by_ticket(
        streaming, "stream_ticket_enrichment", data_dir
    ).items():
        results[ticket_id] = tickets[ticket_id] | scores
    assert_same_rows(
        collect_as_dicts(metrics_df),
        expected_dashboard_metrics(tmp_path / "expected", results),
    )


def test_csv_pipeline_builds_dashboard_from_exports_and_stored_results(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    headers = {"ticket_id": "Case", "ttc": "Duration"}
    data_dir = write_tables(tmp_path / "data", **tables)
    (tmp_path / "inbox").mkdir()
    for file_id, received_at, text in tables["export_files"]:
        file = tmp_path / "inbox" / f"{file_id}_{received_at:%Y%m%dT%H%M%S}.csv"
        file.write_bytes((text or "").encode())
    table_names = ("tickets", "ticket_results", "ticket_replies")
    tickets_df, stored_df, replies_df = read_tables(spark, data_dir, *table_names)
    write_csv = partial(
        write_enriched_csv, enriched_rows(stored_df, tickets_df), headers=headers
    )
    publish_folder(spark, write_csv, f"{tmp_path}/stored")
    run(
        spark,
        tmp_path,
        RecordedService(replies_df),
        tickets=tickets_df,
        stored_headers=headers,
    )

    results = get_sql_rows_by_ticket(scoring, "enriched_csv_export", data_dir)
    merged_tickets = get_sql_rows_by_ticket(
        intake, "ticket_export_merge", data_dir
    ).values()
    merged_dir = write_tables(
        tmp_path / "merged",
        tickets=[row | {"exported_at": row["as_of"]} for row in merged_tickets],
        ticket_results=[row | {"saved_at": BASE_TIME} for row in results.values()],
        ticket_replies=tables["ticket_replies"],
    )
    current_tickets = get_sql_rows_by_ticket(scoring, "current_tickets", merged_dir)
    for ticket_id, row in get_sql_rows_by_ticket(
        scoring, "ticket_enrichment_resume", merged_dir
    ).items():
        if row["origin"] != "kept":
            fields = (current_tickets[ticket_id] | row).items()
            results[ticket_id] = {
                name: v for name, v in fields if v not in NULL_MARKERS
            }
    metrics_df = read_ticket_metrics(spark, f"{tmp_path}/out/dashboard")
    assert_same_rows(
        collect_as_dicts(metrics_df),
        expected_dashboard_metrics(tmp_path / "expected", results),
    )


def test_interruption_or_corrupt_csv_does_not_repeat_paid_requests(
    spark, tmp_path, stop_before_commit
):
    (tmp_path / "inbox").mkdir()
    client = RecordingClient(tmp_path / "requests", result(0, saved_at=None))
    run_pipeline = partial(run, spark, tmp_path, client.service())
    stop_before_commit("stored")
    with pytest.raises(Stopped):
        run_pipeline(tickets=make_dataframe(spark, "tickets", [ticket(1)]))
    assert (
        run_pipeline(tickets=make_dataframe(spark, "tickets", [ticket(1)])).already_done
        == 1
    )

    # The truncated file is synthetic test data.
    Path(published_folder(spark, f"{tmp_path}/stored"), "more.csv").write_text(
        '"Ticket ID'
    )
    with pytest.raises(CorruptResultsError):
        run_pipeline(tickets=make_dataframe(spark, "tickets", [ticket(1), ticket(2)]))
    assert len(client.prompts()) == 1


def run(spark, folder, service, **settings):
    paths = {"inbox": "inbox", "stored_csv": "stored", "output": "out"}
    paths = {name: f"{folder}/{subdir}" for name, subdir in paths.items()}
    return run_csv_pipeline(spark, service, label="first", **paths, **settings)
