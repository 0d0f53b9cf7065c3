"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from deskloom.llm import queries
from deskloom.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    apply_and_check_passthrough,
    numbered,
    edge_case_rows,
    read_rows,
    text_or_empty,
    write_corpus,
)
from tests.support import collect_as_dicts


def extract_digits(match):
    return [int(digit) for digit in re.sub("[^0-9]", "", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def test_query_matches_reference_regexes(spark, small_dir, tmp_path):
    fragments = [*"@.-_+ ()é😀\n10", "a@b.c", "1.2", ".255", ".256", ".00000000000007"]
    fragments += ["9" * 12, "4111", "4111 1111 1111 1111", "+49 30 1234", "10.0.0.1"]
    fuzz_texts = [
        "".join(random.Random(i).choices(fragments, k=60)) for i in range(400)
    ]
    rows = read_rows(small_dir, "documents") + numbered(
        [None, "a@b.c_d@e.f", *fuzz_texts], first=1000
    )
    result = queries.personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    result_by_id = {row["doc_id"]: row for row in collect_as_dicts(result)}

    for row in rows:
        spans, actual = [], result_by_id[row["doc_id"]]
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items():
            matches = [
                m for m in re.finditer(pattern, text_or_empty(row)) if is_valid(m[0])
            ]
            assert actual[f"n_{kind}"] == len(matches)
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in matches]
        assert (
            actual["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert actual["spans"].startswith(",".join(spans))


def test_masking_depends_on_checksums_and_context(spark):
    expected = {
        "é GB82 WEST 1234 5698 7654 32 é": "é # é",
        "GB83 WEST 1234 5698 7654 32": None,
        "SSN: 123-45-6789": "SSN: #",
        "part 123-45-6789": None,
        "ssn 000-45-6789": None,
        "(202) 555-0143 is my phone": "# is my phone",
        "call about order 202-555-0143": None,
        "call +1 (202) 555-0143.": "call #.",
        "😀 a@10.0.0.1, order 4111-1111-1111-1111": "😀 #, order #",
        "card 4111 1111 1111 1112": None,
        "card 4111 1111 1111 1111": "card #",
    }
    result = apply_and_check_passthrough(
        spark, find_personal_data, numbered(expected) + edge_case_rows(), mask="#"
    )
    for row in result:
        assert row["masked_text"] == (expected.get(row["text"]) or text_or_empty(row))
    scores = {
        row["doc_id"]: [(f["kind"], f["score"]) for f in row["findings"]]
        for row in result
    }
    assert scores[7] == [("phone", 1.0)]
    assert scores[8] == [("email", 0.7), ("ip", 0.5), ("card", 0.6)]
    assert scores[10] == [("card", 1.0)]


def test_iban_match_excludes_trailing_uppercase_words_and_digits(spark):
    def make_iban(country, length):
        bban = ("1234567890" * 3)[: length - 4]
        remainder = (
            int("".join(str(int(char, 36)) for char in f"{bban}{country}00")) % 97
        )
        return f"{country}{98 - remainder:02}{bban}"

    lengths = {
        "NO": 15,
        "BE": 16,
        "NL": 18,
        "AT": 20,
        "DE": 22,
        "ES": 24,
        "PL": 28,
        "LC": 32,
    }
    ibans = [make_iban(*country) for country in lengths.items()]
    ibans += [" ".join(re.findall(".{1,4}", iban)) for iban in ibans]
    suffixes = ("", " BIC ABCDEFGH", " EUR", " 2025", ".")
    cases = {f"IBAN {iban}{suffix}": iban for iban in ibans for suffix in suffixes}
    for row in apply_and_check_passthrough(spark, find_personal_data, numbered(cases)):
        actual = [
            row["text"][f["start"] : f["end"]]
            for f in row["findings"]
            if f["kind"] == "iban"
        ]
        assert actual == [cases[row["text"]]]


def test_handles_text_with_many_findings(spark):
    [row] = apply_and_check_passthrough(
        spark, find_personal_data, numbered(["é a@b.example " * 20_000]), mask="#"
    )
    assert [finding["start"] for finding in row["findings"]] == list(
        range(2, 280_000, 14)
    )
    assert row["masked_text"] == "é # " * 20_000
