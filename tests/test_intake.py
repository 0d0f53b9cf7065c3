"""Tests for loading exports and note files from folders. The malformed files are synthetic."""

import gzip
import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from deskloom.plans.intake import queries
from deskloom.plans.intake.exports import (
    REQUIRED_HEADERS,
    ExportStore,
    merge_exports,
    parse_exports,
    read_exports,
)
from deskloom.plans.intake.note_files import (
    NOTE_KEYS,
    append_note_files,
    export_notes,
    load_note_files,
    parse_note_files,
)
from deskloom.plans.intake.validation import validate_tickets
from deskloom.plans.meetings.notes import NotesTable
from deskloom.sources.batch_table import published_folder
from deskloom.sources.folders import as_note_files, read_folder
from deskloom.sources.tables import read_table, read_tables
from deskloom.sql_text import sql_text
from tests.awkward import generate_export_csv
from tests.support import (
    BASE_TIME,
    Stopped,
    assert_same_rows,
    collect_as_dicts,
    make_dataframe,
    run_sql,
    ticket,
)

HEADER = ",".join(REQUIRED_HEADERS.values())


def make_inbox(tmp_path, files):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, text in files.items():
        (inbox / name).write_bytes(text.encode())
    return str(inbox)


def test_rejected_records_are_quarantined_with_reason(spark, tmp_path):
    files = {
        "good.csv": "\r\n".join(
            [
                f"{HEADER},Priority,Region",
                '1,"a\r\nb",NA,,,,,High,north',
                "2,short",
                "x,,,,,,,,",
            ]
        ),
        "header.csv": HEADER,
        "empty.csv": "",
        "cut.csv": f'{HEADER}\n3,,,,,,\n4,"cut',
        "narrow.csv": "Ticket ID\n5",
    }
    store = ExportStore(spark, f"{tmp_path}/out")
    store.load(read_exports(spark, make_inbox(tmp_path, files)), "first")

    (loaded,) = collect_as_dicts(store.tickets.read())
    assert (loaded["ticket_name"], loaded["query_transcript"]) == ("a\r\nb", None)
    assert (loaded["priority"], loaded["other_columns"]) == (
        "High",
        {"Region": "north"},
    )
    rejected_df = store.quarantine.read().select(
        "file_name", "row_index", "reason", "raw_record"
    )
    assert sorted(rejected_df.collect()) == [
        ("cut.csv", -1, "broken_quoting", None),
        ("empty.csv", -1, "empty_file", None),
        ("good.csv", 1, "bad_width", "2,short"),
        ("good.csv", 2, "bad_id", "x,,,,,,,,"),
        ("narrow.csv", -1, "missing_header", None),
    ]
    assert store.daily_ledger().groupBy().sum().first() == (5, 3, 1, 2)


def test_retry_completes_interrupted_load(
    spark, tmp_path, awkward_dir, stop_before_commit
):
    records_df = parse_exports(read_table(spark, awkward_dir, "export_files"))
    stop_before_commit("quarantine")
    with pytest.raises(Stopped):
        ExportStore(spark, str(tmp_path)).load(records_df, "first")
    store = ExportStore(spark, str(tmp_path))
    store.load(records_df, "first")
    expected = run_sql(sql_text(queries, "export_records"), awkward_dir)
    assert {row["status"] for row in expected} == {
        "ok",
        "bad_file",
        "bad_width",
        "bad_id",
    }
    assert_same_rows(collect_as_dicts(store.records()), expected)


def test_block_reads_match_whole_file_reads(spark, tmp_path):
    rng = Random(8)
    csv_texts = [generate_export_csv(rng) for _ in range(40)]
    csv_texts.append(
        f'{HEADER}\n1,"' + 'quoted, ""long""\n\n' * 60 + '",,,,,\n2,5" disk,,,,,\n'
    )
    files = {
        f"{index}_20250303T120000.csv": text or ""
        for index, text in enumerate(csv_texts)
    }
    inbox = make_inbox(tmp_path, files)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    block_read_df = read_exports(session, inbox, whole_file_bytes=0)
    assert_same_rows(
        collect_as_dicts(block_read_df), collect_as_dicts(read_exports(spark, inbox))
    )


def test_truncated_files_yield_same_rows_across_read_modes(spark, tmp_path):
    body = f'{HEADER}\r\n1,,,,,,"x"\r\n\r\n2,"é\r\n",,,,,x\r\n\r\r\n'.encode()
    truncated_contents = [
        bom + body[:end] for bom in (b"", b"\xef\xbb\xbf") for end in range(-42, 0)
    ]
    for extension, encode in {"csv": bytes, "csv.gz": gzip.compress}.items():
        (tmp_path / extension).mkdir()
        for index, content in enumerate(
            [*truncated_contents, b"\r", b"\r\n", b"\xef\xbb"]
        ):
            (tmp_path / extension / f"{index}_20250303T120000.{extension}").write_bytes(
                encode(content)
            )

    def rows(folder, **options):
        return collect_as_dicts(
            read_exports(spark, f"{tmp_path}/{folder}", **options).drop("file_name")
        )

    whole_file_rows = rows("csv")
    assert_same_rows(rows("csv", whole_file_bytes=0), whole_file_rows)
    assert_same_rows(rows("csv.gz"), whole_file_rows)


def test_compressed_export_matches_uncompressed_export(spark, tmp_path):
    text = f'{HEADER}\n1,"two\nlines",,,,,\n'
    inbox = make_inbox(tmp_path, {"plain.csv": text})
    (tmp_path / "inbox" / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    names_df = read_exports(spark, inbox).select("file_name", "ticket_name")
    assert sorted(names_df.collect()) == [
        ("packed.csv.gz", "two\nlines"),
        ("plain.csv", "two\nlines"),
    ]


def test_header_mapping_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="subject"):
        parse_exports(make_dataframe(spark, "export_files", []), {"subject": "Title"})


def test_merge_exports_is_idempotent(spark, awkward_dir):
    tickets_df, files_df = read_tables(spark, awkward_dir, "tickets", "export_files")
    merged_df = merge_exports(tickets_df, parse_exports(files_df))
    remerged_df = merge_exports(merged_df, parse_exports(files_df))
    assert {row["action"] for row in collect_as_dicts(merged_df)} == {
        "inserted",
        "updated",
        "kept",
    }
    assert_same_rows(
        collect_as_dicts(remerged_df),
        [{**row, "action": "kept"} for row in collect_as_dicts(merged_df)],
    )


def test_update_preserves_columns_missing_from_export(spark):
    existing_df = make_dataframe(
        spark, "tickets", [ticket(1, priority="High", channel="chat")]
    )
    file_row = (
        1,
        BASE_TIME + timedelta(days=1),
        f"{HEADER},Channel\n1,Renamed,,,,,,phone",
    )
    (row,) = collect_as_dicts(
        merge_exports(
            existing_df,
            parse_exports(make_dataframe(spark, "export_files", [file_row])),
        )
    )
    assert (row["ticket_name"], row["ttc"]) == ("Renamed", None)
    assert (row["priority"], row["channel"]) == ("High", "phone")


def test_validation_writes_all_findings(spark, tmp_path):
    rows = [
        ticket(1, create_date="1/1/2025", associated_company="Acme"),
        ticket(2, ttc="0:00"),
    ]
    validate_tickets(make_dataframe(spark, "tickets", rows), str(tmp_path))
    findings_df = spark.read.parquet(published_folder(spark, f"{tmp_path}/findings"))
    rules = ["blank_date", "no_customer", "unusable_ttc"]
    assert sorted(findings_df.collect()) == [(2, rule) for rule in rules]


def test_notes_are_strictly_typed_and_malformed_files_quarantined(spark, tmp_path):
    notes = [
        {
            "date": "2025-03-03",
            "participant_emails": ["a@x.example"],
            "follow_up_done": True,
        },
        {"portal_id": 7, "participant_emails": ["a", 1], "follow_up_done": "true"},
    ]
    files = {"1_kim.json": json.dumps(notes), "2_kim.json": "[]"}
    files |= {"3_ash.json": "[{}", "4_ash.json": ""}
    files = as_note_files(read_folder(spark, make_inbox(tmp_path, files)))
    columns = ["file_id", "note_index", "owner_email", "note_date", "portal_id"]
    loaded_df = load_note_files(files, f"{tmp_path}/out")
    assert sorted(
        loaded_df.select(*columns, "participant_emails", "follow_up_done").collect()
    ) == [
        (1, 0, "kim", "2025-03-03", None, ["a@x.example"], True),
        (1, 1, "kim", None, "7", None, None),
        (3, -1, "ash", None, None, None, None),
        (4, -1, "ash", None, None, None, None),
    ]
    quarantine_df = spark.read.parquet(
        published_folder(spark, f"{tmp_path}/out/quarantine")
    )
    assert dict(quarantine_df.select("file_id", "raw_text").collect()) == {
        3: "[{}",
        4: "",
    }


def test_large_note_file_is_not_copied_per_note(spark, tmp_path):
    text = json.dumps(
        [{"source_doc": f"d{n}", "summary": "x" * 200} for n in range(20_000)]
    )
    loaded_df = load_note_files(
        make_dataframe(spark, "note_files", [(1, "kim", text)]), str(tmp_path)
    )
    assert loaded_df.filter("source_doc = 'd' || note_index").count() == 20_000


def test_parse_note_files_supports_custom_key_mapping(spark):
    files_df = make_dataframe(
        spark, "note_files", [(1, "kim", '[{"crm call": 7, "done": true}]')]
    )
    note = parse_note_files(
        files_df, {"call_id": "crm call", "follow_up_done": "done"}
    ).first()
    assert (note["call_id"], note["follow_up_done"]) == ("7", True)


def test_strict_append_preserves_order_and_is_idempotent(spark, tmp_path):
    def make_file_row(file_id, owner, *source_docs):
        return (
            file_id,
            owner,
            json.dumps([{"source_doc": source_doc} for source_doc in source_docs]),
        )

    note = {"note_seq": 5, "owner_email": "kim", "source_doc": "a"}
    rows = [
        make_file_row(2, "kim", "b", "z"),
        make_file_row(1, "kim", "z", "a"),
        make_file_row(3, "ash", "c"),
        (4, "ash", ""),
    ]
    files_df = make_dataframe(spark, "note_files", rows)
    existing_df = make_dataframe(spark, "meeting_notes", [note])
    updated_df = existing_df.union(
        make_dataframe(
            spark, "meeting_notes", [note | {"note_seq": 6, "source_doc": "s"}]
        )
    )
    tables = (
        NotesTable(spark, str(tmp_path), notes_df)
        for notes_df in (existing_df, updated_df)
    )
    reports = [
        sorted(append_note_files(files_df, table, str(tmp_path)).collect())
        for table in tables
    ]
    refused_row = ("ash", "refused", 2, 1, 0, 0, None)
    assert reports[0] == [refused_row, ("kim", "ok", 2, 0, 2, 3, "b")]
    assert reports[1] == [refused_row, ("kim", "ok", 2, 0, 0, 4, None)]

    folder = Path(
        export_notes(NotesTable(spark, str(tmp_path), updated_df), f"{tmp_path}/json")
    )
    lines = [
        line for path in folder.glob("*.json") for line in path.read_text().splitlines()
    ]
    exported_notes = sorted(map(json.loads, lines), key=lambda note: note["note_seq"])
    seq_doc_pairs = [(note["note_seq"], note["source_doc"]) for note in exported_notes]
    assert seq_doc_pairs == [(5, "a"), (6, "s"), (7, "z"), (8, "b")]
    assert all(
        list(note) == ["note_seq", "owner_email", *NOTE_KEYS.values()]
        for note in exported_notes
    )
