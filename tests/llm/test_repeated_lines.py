"""Check line and paragraph deduplication against a single-pass, set-based reference."""

import hashlib
import re

from pyspark.sql import functions as F

from deskloom.llm import queries
from deskloom.llm.repeated_lines import remove_repeated_units
from tests.llm.corpora import (
    apply_and_check_passthrough,
    numbered,
    edge_case_rows,
    prose,
    read_rows,
    text_or_empty,
    write_corpus,
)
from tests.support import collect_as_dicts


def kept_texts(result):
    return [row["kept_text"] for row in sorted(result, key=lambda row: row["doc_id"])]


def test_keeps_first_occurrence_and_reports_original_offsets(spark, spread_out):
    texts = [
        "Héad\nfirst\n\nStraße ﬁn",
        "é\r\n HÉAD \r\nsecond\nsecond\nSTRASSE  fin\n\nend",
    ]
    texts.append("\n\nhéad")
    result = apply_and_check_passthrough(
        spark, remove_repeated_units, numbered(texts) + edge_case_rows()
    )
    changed = {
        row["doc_id"]: row for row in result if row["kept_text"] != text_or_empty(row)
    }
    assert {doc_id: row["kept_text"] for doc_id, row in changed.items()} == {
        1: "é\r\nsecond\nend",
        2: "\n\n",
        -1: "",
        9004: "",
        None: "",
    }
    assert changed[1]["removed"] == [{"start": 4, "end": 13}, {"start": 20, "end": 41}]


def test_deduplicates_paragraphs_by_custom_rank(spark):
    rows = numbered(["a\nb\n\nc", "a b\n \nd", "a\n\nc"])
    result = apply_and_check_passthrough(
        spark, remove_repeated_units, rows, "paragraph", rank=-F.col("doc_id")
    )
    assert kept_texts(result) == ["", "a b\n \nd", "a\n\nc"]


def test_removes_short_lines_only_when_passage_meets_min_words(spark):
    rows = numbered(["a b\nc\nd", "x\na b\nc\ny\nd", "a b\nz"])
    result = apply_and_check_passthrough(
        spark, remove_repeated_units, rows, min_words=3
    )
    assert kept_texts(result) == ["a b\nc\nd", "x\ny\nd", "a b\nz"]


def test_wrapped_line_mode_removes_mid_line_duplicates(spark):
    first_sentence, *other_sentences = (f"{prose(i, 12)}. " for i in range(4))
    passage = first_sentence + "So. ".join(other_sentences)
    rows = numbered([f"One {passage}end", f"Another {passage}close"])
    line_result = apply_and_check_passthrough(
        spark, remove_repeated_units, rows, "line"
    )
    wrapped_result = apply_and_check_passthrough(
        spark, remove_repeated_units, rows, "wrapped line"
    )
    assert kept_texts(line_result) == [row["text"] for row in rows]
    assert kept_texts(wrapped_result) == [
        rows[0]["text"],
        f"Another {first_sentence}close",
    ]


def test_query_removes_duplicate_lines_of_any_length(spark, tmp_path):
    # The licence line and the greeting are synthetic test data.
    licence = "Shared under the Example Open Licence, some rights reserved.\n"
    greeting = "Cheers\n"
    unique_lines = [f"{prose(i, 10)}\n" for i in range(3)]
    texts = [
        licence + unique_lines[0] + greeting,
        unique_lines[1] + licence,
        greeting + unique_lines[2],
    ]
    data_dir = write_corpus(tmp_path, documents=numbered(texts))
    result = collect_as_dicts(queries.repeated_line_removal(spark, data_dir))
    assert {row["doc_id"]: row["kept_sha256"] for row in result} == {
        doc_id: hashlib.sha256(kept_text.encode()).hexdigest()
        for doc_id, kept_text in enumerate([texts[0], *unique_lines[1:]])
    }


def wrapped_lines(text):
    for line in text.splitlines(keepends=True):
        start = 0
        for sentence in re.finditer(r"([^.!?]*)[.!?](?=( *)(\S?))", line):
            if len(sentence[1].encode()) >= 24 and sentence[2] and sentence[3]:
                yield line[start : sentence.end(2)]
                start = sentence.end(2)
        yield line[start:]


def test_query_matches_reference_on_sample_documents(spark, medium_dir):
    actual = {
        row["doc_id"]: row
        for row in collect_as_dicts(queries.repeated_line_removal(spark, medium_dir))
    }
    seen = set()

    def is_duplicate(line):
        dedup_key = tuple(line.casefold().split())
        return dedup_key in seen or bool(seen.add(dedup_key))

    for row in sorted(
        read_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        kept_text = "".join(
            line for line in wrapped_lines(text_or_empty(row)) if not is_duplicate(line)
        )
        assert (
            actual[row["doc_id"]]["kept_sha256"]
            == hashlib.sha256(kept_text.encode()).hexdigest()
        )
