"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskloom.functions import scores
from deskloom.plans.meetings.documents import DOCUMENT_TYPE
from deskloom.services import HostedService, RequestFailed
from deskloom.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 3, 12)


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


class RecordingClient:
    """Fake client that returns a fixed synthetic reply and records each request in its own file."""

    def __init__(self, folder, answer, failing=()):
        self.folder = Path(folder)
        self.answer = answer
        self.failing = failing
        self.folder.mkdir(exist_ok=True)

    def __call__(self, instructions, prompt, settings):
        (self.folder / uuid4().hex).write_text(prompt)
        if any(text in prompt for text in self.failing):
            raise RequestFailed
        return json.dumps(self.answer)

    def service(self, **options):
        return HostedService(
            self, **{"requests_per_minute": 1e6, "tasks": 2, **options}
        )

    def prompts(self):
        return sorted(file.read_text() for file in self.folder.iterdir())


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, schema, rows):
    """Build a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir, **tables):
    """Append a Parquet file to each given input table and create any missing tables as empty."""
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            file = path / f"part-{len(list(path.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(name, tables.get(name, [])), file)
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_as_dicts(df):
    """Collect the DataFrame's rows as dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Compare lists of dicts, ignoring row order but not column order; floats use 10 significant digits."""

    def to_hashable(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        if isinstance(value, dict):
            return tuple((name, to_hashable(item)) for name, item in value.items())
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    actual = Counter(map(to_hashable, actual))
    expected = Counter(map(to_hashable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def evaluate_column_function(spark, function, values, value_type="string"):
    """Apply a column function to each value and return the results in input order."""
    input_df = make_dataframe(
        spark, f"place int, value {value_type}", list(enumerate(values))
    )
    result_df = input_df.select("place", function(F.col("value")).alias("result"))
    return [
        row["result"]
        for row in sorted(collect_as_dicts(result_df), key=lambda row: row["place"])
    ]


def ticket(ticket_id, **columns):
    """Build a ticket row with a synthetic transcript."""
    transcript = f"Customer: Question {ticket_id}.\nAgent: Answer."
    defaults = {
        "query_transcript": transcript,
        "ttc": f"{ticket_id}:00",
        "exported_at": BASE_TIME,
    }
    return {
        "ticket_id": ticket_id,
        "ticket_name": f"Ticket {ticket_id}",
        **defaults,
        **columns,
    }


def result(ticket_id, **columns):
    """Build a result row for a classified ticket."""
    return {
        "ticket_id": ticket_id,
        scores.EXPERIENCE: "High",
        "saved_at": BASE_TIME,
        **columns,
    }


def make_reply(ticket_id, attempt=1, outcome="ok", reply_text=None):
    """Build a synthetic row for a recorded scoring reply."""
    return {
        "ticket_id": ticket_id,
        "attempt": attempt,
        "outcome": outcome,
        "reply_text": reply_text or json.dumps({scores.EXPERIENCE: "Medium"}),
        "requested_at": BASE_TIME,
        "model_name": "test-model",
    }


def make_document(doc_id, **columns):
    """Build a synthetic meeting document row."""
    return {
        "doc_id": doc_id,
        "owner_email": "owner@desk.example",
        "doc_name": f"Meeting {doc_id}",
        "mime_type": DOCUMENT_TYPE,
        "modified_time": BASE_TIME,
        "doc_text": f"Notes of {doc_id}",
        **columns,
    }
