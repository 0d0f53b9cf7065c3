"""Test column functions against hand-computed values and Python's standard library parsers.

All replies, conversations and malformed inputs are synthetic.
"""

import csv
import io
import json
import re
from datetime import date, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from deskloom.functions import (
    csv_text,
    customers,
    json_text,
    scores,
    text,
    times,
    transcripts,
)
from deskloom.functions.numbers import rounded_ratio
from tests.support import evaluate_column_function

CASES = {
    times.duration_seconds: {
        "1:02:03": 3723,
        "5:30": 330,
        "0:90:00": 5400,
        "-1:90:00": 1800,
        " +1 :\t0\r\n": 60,
        "999999999:0:0": 3599999996400,
        **dict.fromkeys(
            ["0:00:00", "-5:00", "a:b:c", "1:2:3:4", "1.5:00", "1::2", "7", "", None]
        ),
    },
    times.created_time: {
        "4/3/2026": datetime(2026, 3, 4),
        "2026-03-04": datetime(2026, 3, 4),
        " 09/03/2025 02:30\n": datetime(2025, 3, 9, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["29/2/2025", "3/13/2025", "2026-3-4", "1/1/2025 24:00", "1/1/0000", None]
        ),
        **dict.fromkeys(["", "--", "x\n4/3/2026", "4/3/2026\nx"]),
    },
    times.iso_day: {
        "2025-03-09": date(2025, 3, 9),
        **dict.fromkeys([" 2025-03-09", "2025-03-09 10:00", "2025-02-30", None]),
    },
    times.stamp_time: {
        "Call 2026/03/31 15:56 BST": datetime(2026, 3, 31, 15, 56),
        "12026/03/31\t 15:567": datetime(2026, 3, 31, 15, 56),
        **dict.fromkeys(
            ["2026/13/31 15:56 or 2026/03/31 15:56", "2026-03-31 15:56", "Call"]
        ),
        "0000/01/01 10:00 or 2026/03/31 15:56": None,
    },
    times.stamp_time_utc: {
        "2026/03/31 00:30 CEST": datetime(2026, 3, 30, 22, 30),
        "2026/03/31 00:30 EST-": datetime(2026, 3, 31, 5, 30),
        "2026/03/31 00:30 ESTIMATE": datetime(2026, 3, 31, 0, 30),
        "2026/03/31 00:30 bst": datetime(2026, 3, 31, 0, 30),
    },
    text.has_text: {"a": True, "\xa0": True, " \t\r\n": False, "": False, None: False},
    text.words: {
        "Sign-On at 80% für ALLE": ["sign", "on", "at", "für", "alle"],
        None: [],
    },
    scores.is_flagged: {
        "TRUE": True,
        "1": True,
        "Yes": True,
        " true": False,
        None: False,
    },
    scores.sentiment_value: {"positive": 2, "negative": 0, "Neutral": None, None: None},
    customers.known_name: {" Acme\t": "Acme", " NaN ": None, "": None, "nano": "nano"},
    customers.contact_address: {
        "A (x) (y (z))": "z",
        "A ()": "",
        "A (x": None,
        None: None,
    },
    json_text.without_fences: {
        " ```json\r\n{}\n``` ": "{}",
        "```JSON{}```": "JSON{}",
        "{}```": "{}",
        "````": "`",
        "```é😀```": "é😀",
        "```": "",
        None: "",
    },
    csv_text.without_missing_marks: {
        "Null": "Null",
        " NA": " NA",
        "NA": None,
        "": None,
    },
    text.tokens: {
        "Hi, ÉVA\nbye.": ["hi,", "éva", "bye."],
        "a\r\nb": ["a", "", "b"],
        None: [""],
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cases = CASES[function]
    assert dict(zip(cases, evaluate_column_function(session, function, cases))) == cases


def test_messages_end_at_next_speaker_line(spark):
    def parse_transcript(transcript):
        customer_turns = transcripts.split_turns(
            transcripts.normalize_transcript(transcript), transcripts.CUSTOMER
        )
        return F.array_append(
            transcripts.extract_customer_messages(customer_turns),
            transcripts.last_speaker(customer_turns),
        )

    cases = {
        "intro\r\nCustomer: a\r\n> Agent: b\r\n\r\nAgent:": ["a\n> Agent: b", "Agent"],
        " Agent: hi\nCustomer: a\nCustomer:": ["a", "", "Customer"],
        "no speaker": [None],
    }
    assert evaluate_column_function(spark, parse_transcript, cases) == list(
        cases.values()
    )


def test_week_starts_on_monday(spark):
    boundary_times = [datetime(2026, 3, 29, 23, 59), datetime(2026, 3, 30)]
    weeks = evaluate_column_function(
        spark, times.week_of, boundary_times, "timestamp_ntz"
    )
    assert weeks == [date(2026, 3, 23), date(2026, 3, 30)]


def test_customer_name_falls_back_to_contact(spark):
    pairs = [
        [" Acme ", "Kim"],
        ["nan", " Kim (k@x.example)"],
        [None, "(k@x.example)"],
        ["", "NAN"],
    ]
    names = evaluate_column_function(
        spark, lambda p: customers.customer_name(p[0], p[1]), pairs, "array<string>"
    )
    assert names == ["Acme", "Kim", "", None]


def test_bucket_lower_bounds_are_inclusive(spark):
    labels = evaluate_column_function(
        spark, scores.sentiment_label, [0.79, 0.8, 1.49, 1.5], "double"
    )
    assert labels == ["Negative", "Neutral", "Neutral", "Positive"]
    labels = evaluate_column_function(
        spark, scores.speed_label, [32.9, 33.0, 66.0, None], "double"
    )
    assert labels == ["Fast", "Average", "Slow", None]
    zones = evaluate_column_function(
        spark, lambda v: scores.gauge_zone(v, (2, 4), True), [1.9, 2.0, 4.0], "double"
    )
    assert zones == ["good", "warn", "bad"]


def test_rounded_ratio_rounds_half_to_even(spark):
    pairs = [[a, b] for a in range(45) for b in range(1, 13)] + [[10**17 + 5, 10]]
    actual = evaluate_column_function(
        spark, lambda p: rounded_ratio(p[0], p[1]), pairs, "array<bigint>"
    )
    assert actual == [round(Fraction(a, b)) for a, b in pairs]


def test_timestamp_is_converted_to_utc_ntz(spark):
    micros = [1762061400000001]
    actual = evaluate_column_function(
        spark, lambda value: times.to_utc_ntz(F.timestamp_micros(value)), micros, "long"
    )
    assert actual == [datetime(2025, 11, 2, 5, 30, 0, 1)]


def generate_mutations(original, fragments, count):
    rng = Random(7)
    for _ in range(count):
        characters = list(original)
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(characters) + 1)
            characters[offset : offset + rng.choice([0, 1, 1, 5, 99])] = rng.choice(
                fragments
            )
        yield "".join(characters)


def parse_strict_json(candidate):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(candidate, parse_constant=reject_constant)
    except ValueError:
        return None


JSON_FRAGMENTS = ["", "", *"{}[]\",:\\'\n\t\x0b 0-.e/"]
JSON_FRAGMENTS += ["null", "NaN", "{}", ",{}", '"a":', "]}", "\\u"]


def test_parse_json_object_matches_python_parser(spark):
    texts = list(
        generate_mutations(
            '{"a": "x\\u00e9", "b": [1, {"a": 2}], "a": "y\\n"}', JSON_FRAGMENTS, 4000
        )
    )
    actual = evaluate_column_function(
        spark, lambda value: json_text.parse_json_object(value, ["a"]), texts
    )
    for candidate, parsed in zip(texts, actual):
        expected = parse_strict_json(candidate)
        assert (parsed is not None) == isinstance(expected, dict), candidate
        if parsed is not None and isinstance(expected.get("a"), str | None):
            assert parsed["a"] == expected.get("a"), candidate


def test_parse_json_object_preserves_numeric_literals(spark):
    numbers = [
        "1e999",
        "-0",
        "0.12345678901234567890",
        "1.50",
        '[1E2,{"b":-0.0},"3.0"]',
        "9" * 30,
    ]
    texts = [
        f'{{"7": "\\"8", "a": {number} }}'
        for number in [*numbers, "01.5", "1.", "{1.5: 2}"]
    ]
    actual = evaluate_column_function(
        spark, lambda value: json_text.parse_json_object(value, ["a"])["a"], texts
    )
    assert actual == [*numbers, None, None, None]


def test_parse_json_object_rejects_sentinel_from_another_plan(spark):
    sentinel = re.search(
        "m[0-9a-f]{32}", str(json_text.parse_json_object(F.col("value"), ["a"]))
    )[0]
    # Synthetic reply that injects the previous plan's sentinel.
    forged_reply = f'{{"a": "x"}},{{"{sentinel}":true}}]}} junk'
    assert evaluate_column_function(
        spark, lambda value: json_text.parse_json_object(value, ["a"]), [forged_reply]
    ) == [None]


def test_parse_json_object_array_matches_python_parser(spark):
    texts = list(
        generate_mutations('[{"a": "x"}, {}, {"b": [{}]}]', JSON_FRAGMENTS, 4000)
    )
    actual = evaluate_column_function(
        spark, lambda value: json_text.parse_json_object_array(value, ["a"]), texts
    )
    for candidate, parsed in zip(texts, actual):
        expected = parse_strict_json(candidate)
        is_object_array = isinstance(expected, list) and all(
            isinstance(item, dict) for item in expected
        )
        assert (None if parsed is None else len(parsed)) == (
            len(expected) if is_object_array else None
        )


def split_csv(value):
    records = csv_text.split_csv_records(value)
    all_valid = F.forall(records, csv_text.is_csv_record)
    return F.when(all_valid, F.transform(records, csv_text.csv_fields))


def test_csv_splitting_matches_python_parser(spark):
    def parse_with_python(candidate):
        try:
            return [
                row
                for row in csv.reader(io.StringIO(candidate, ""), strict=True)
                if row
            ]
        except csv.Error:
            return None

    rng = Random(3)
    fragments = ['"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "😀", '"b"']
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]
    assert evaluate_column_function(spark, split_csv, texts) == list(
        map(parse_with_python, texts)
    )


def test_large_csv_field_is_not_truncated(spark):
    field = 'line "quoted"\r\n' * 100_000
    quoted = '"' + field.replace('"', '""') + '"'
    assert evaluate_column_function(spark, split_csv, [f"\N{BOM}a,{quoted}\n"]) == [
        [["a", field]]
    ]
