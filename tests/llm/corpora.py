"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from deskloom.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, collect_as_dicts, make_dataframe

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "spare",
    "doc_key",
    "text_key",
    "row",
    "key",
    "node",
    "group",
    "data",
    "_block",
    "a.b",
)
_SCHEMA = ", ".join(
    [SCHEMAS["documents"], *[f"`{name}` string" for name in CONFLICTING_COLUMNS]]
)


def words(seed, count):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def prose(seed, count=80):
    return " ".join(words(seed, count))


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    tokens = text.split()
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    for position, word in zip(positions, words(seed, n_edits)):
        tokens[position] = word
    return " ".join(tokens)


def numbered(texts, first=0):
    return [{"doc_id": first + i, "text": text} for i, text in enumerate(texts)]


def edge_case_rows():
    """Return rows covering common edge cases.

    Includes nulls in every column, blank and very long texts, ties, and duplicate rows and ids.
    """
    return [
        *numbered([None, "", " \t\r\n\x0b\x0c", "one", "ONE", "😀 \x00 ß"], first=9000),
        *numbered([prose("long", 60_000), "x" * 150_000, "7" * 50_000], first=9010),
        *numbered([prose("tie")] * 2, first=-2),
        *[
            {
                "doc_id": 9020,
                "text": prose("row"),
                "lang": "en",
                "source": "",
                "n_chars": 1,
            }
        ]
        * 3,
        {"doc_id": 9021, "text": prose("one text of an id")},
        {"doc_id": 9021, "text": prose("another text of that id")},
        {"doc_id": None, "text": prose("no id")},
        {"doc_id": None, "text": prose("row")},
        {"doc_id": None, "text": None},
    ]


def make_corpus(spark, rows):
    """Build a multi-partition DataFrame from the rows, adding columns with conflicting names."""
    extra_columns = {name: f"own {name}" for name in CONFLICTING_COLUMNS}
    return make_dataframe(
        spark, _SCHEMA, [row | extra_columns for row in rows]
    ).repartition(3)


def apply_and_check_passthrough(spark, operator, rows, *args, **kwargs):
    """Apply the operator, assert it preserves all input rows and columns, and return its rows."""
    docs = make_corpus(spark, rows)
    result = collect_as_dicts(operator(docs, *args, **kwargs))
    expected = sorted(
        repr([row[name] for name in docs.columns]) for row in collect_as_dicts(docs)
    )
    assert (
        sorted(repr([row[name] for name in docs.columns]) for row in result) == expected
    )
    return result


def id_order(row):
    return (row["doc_id"] is None, row["doc_id"])


def text_or_empty(row):
    return row["text"] or ""


def shingles(text, width):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def write_corpus(data_dir, **tables):
    """Write each corpus table as Parquet with the given rows and return the directory path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
