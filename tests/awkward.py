"""Generate small random tables with many ties, duplicates, nulls and boundary values.

All conversations, replies, addresses and malformed texts here are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from deskloom.functions import scores
from deskloom.plans.intake.exports import HEADERS, REQUIRED_HEADERS
from deskloom.plans.meetings.documents import DOCUMENT_TYPE

# Daylight saving time starts on this date in the test session's time zone, skipping an hour.
START = datetime(2025, 3, 9)

OWNERS = ["a@desk.example"] * 4 + ["b+c@desk.example", "B+C@desk.example"]
COMPANIES = [
    None,
    "",
    " \t",
    "NaN",
    " Alpha ",
    "Alpha",
    "alpha",
    "Beta",
    "B",
    "Ünal 商事",
    "😀 Ltd",
]
COMPANIES += ["ﬁ Ltd", "Gamma (100%)", "Delta", "Epsilon Farms", "Epsilon Farms North"]
ADDRESSES = [
    None,
    "",
    "no-at-sign",
    " p0@x.example",
    "P0@X.example",
    "É@x.example",
    "é@x.example",
]
ADDRESSES += [f"p{n}@x.example" for n in range(40)]
DURATIONS = [
    None,
    "",
    "0:00:00",
    "-1:90:00",
    " +1 : 2 :\t3\n",
    "1:2:3:4",
    "1_0:00",
    "１:00",
    "5:30",
]
DURATIONS += [
    "24:00:00",
    "12:00:00",
    "72:00:00",
    "1234567890:00",
    "999999999:00",
    "-5:00",
    "1:",
]
BAD_DATES = [
    None,
    " ",
    "31/02/2025",
    "03/13/2025",
    "2025-3-9",
    "2025-03-09T02:30",
    "1/1/0000",
]
BAD_DATES += [
    "9/3/2025 24:00",
    "9/3/2025 2:30",
    "9/3/2025  02:30",
    "9/3/2025 23:59:60",
    "9/3/25",
]
LINES = [
    "Customer: hi",
    "Customer:",
    "Agent: a: b",
    "> Agent: quoted",
    " Customer: indented",
    "",
]
LINES += [
    "customer: lower",
    'uses WIDGET (PRO) and "Zephrä"',
    "c++ kit\r",
    "ends with \\",
    "#,😀",
]
ACTIONS = "x\nnext Steps\r\n* KIM will call\r\n\n*\n\t*p will É\n* P WILL é\nend\n* not listed"
MAIL = 'Dear all,\n"hi"\n- Kim will call\r\n* other'
SUBJECTS = [
    None,
    "",
    " ",
    "NA",
    "Export all",
    "sign-on at 80%",
    "ZEPHRÄ",
    "zephra",
    'a "b", c',
]
NON_OBJECTS = [
    "",
    "null",
    "42",
    "[{}]",
    '"{}"',
    "{} {}",
    "{},{}",
    "{}]",
    "{'a': 1}",
    '{"a": 1,}',
]
NON_OBJECTS += [
    '{"a": NaN}',
    '{"a": 01}',
    '{"body": "cut\n}',
    '{"sentiment_score": "a\\x}',
    "{",
]


def generate_edge_case_tables(seed):
    """Return the rows of every input table, keyed by table name."""
    random = Random(seed)
    docs = [_document(random, n) for n in range(150)]
    doc_names = [doc["doc_name"] for doc in docs[:40]] + [None, "gone", "7"]
    products = [
        None,
        "",
        " ",
        "Widget",
        "Widget (Pro)",
        "widget",
        "C++ Kit",
        "Zephrä",
        "Widget",
    ]
    tables_to_duplicate = {
        "tickets": _versions(random, range(160), "exported_at", _ticket)
        + _incident_tickets(),
        "ticket_results": _versions(random, range(50, 190), "saved_at", _result),
        "ticket_replies": _replies(random, "ticket_id", range(5, 170), _scoring_reply),
        "meeting_docs": docs,
        "calendar_events": [_event(random, n) for n in range(260)],
        "followup_replies": _replies(
            random, "doc_id", [d["doc_id"] for d in docs], _mail_reply
        ),
    }
    tables = {
        **{
            name: rows + random.choices(rows, k=40)
            for name, rows in tables_to_duplicate.items()
        },
        "products": [
            (-n, name, random.choice([None, "Tools"]))
            for n, name in enumerate(products)
        ],
        "export_files": [
            (n, _random_time(random, 24 * 20), generate_export_csv(random))
            for n in range(60)
        ],
        "contacts": [
            (
                100 - n,
                random.choice(ADDRESSES[:14]),
                None,
                "Doe",
                random.choice(COMPANIES),
            )
            for n in range(16)
        ],
        "meeting_notes": [_note(random, n, doc_names) for n in range(70)],
        "note_files": [_note_file(random, n, doc_names) for n in range(40)],
    }
    for name, row in _overdue_meeting().items():
        tables[name].append(row)
    return tables


def _overdue_meeting():
    """Return rows for a weeks-old meeting with action items and a note that is still pending."""
    owner = {"owner_email": OWNERS[0]}
    name = "Kick-off"
    doc = {
        "doc_id": "old",
        "doc_name": name,
        "mime_type": DOCUMENT_TYPE,
        "doc_text": ACTIONS,
    }
    return {
        "meeting_docs": {**owner, **doc, "modified_time": START - timedelta(days=20)},
        "meeting_notes": {**owner, "note_seq": 1, "source_doc": name},
    }


def generate_export_csv(random):
    """Generate a CSV export in a random dialect, occasionally malformed."""
    header = [
        *REQUIRED_HEADERS.values(),
        *random.sample([*HEADERS.values(), "Region", ""], 2),
    ]
    random.shuffle(header)
    header = header[: -1 if random.random() < 0.1 else None]
    values = [
        *SUBJECTS[1:],
        "Null",
        "null",
        " nan",
        "two\nlines",
        "two\r\n\r\nlines",
        "\\",
        "1:00",
    ]

    def random_cell(column):
        if column == "Ticket ID":
            valid_id = str(random.randrange(150, 175))
            return random.choice([valid_id] * 6 + ["", " 1", "007", "9" * 19])
        return random.choice(values)

    def format_cell(text):
        needs_quotes = set(text) & set(',"\r\n') or random.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [header] + [
        list(map(random_cell, header)) for _ in range(random.randrange(5))
    ]
    lines = [",".join(map(format_cell, record)) for record in records]
    edge_case_line = random.choice(
        ["", "", '""', " ", "1,short", lines[-1] + ',5" disk', '"a"b,c']
    )
    lines.insert(random.randrange(1, len(lines) + 1), edge_case_line)
    eol = random.choice(["\n", "\r\n"])
    text = (
        random.choice(["", "\ufeff", eol])
        + eol.join(lines)
        + random.choice(["", eol, eol * 2])
    )
    return random.choice(
        [text] * 10 + [None, "", eol, text[: random.randrange(len(text))]]
    )


def _random_time(random, hours, step_minutes=30):
    return START + timedelta(
        minutes=step_minutes * random.randrange(hours * 60 // step_minutes)
    )


def _versions(random, ids, time_column, make_row):
    times = [START + timedelta(days=days) for days in (0, 1, 2, 15, 30, 31, 70)]
    return [
        {**make_row(Random(ticket_id) if random.random() < 0.5 else random), **key}
        for ticket_id in ids
        for time in random.sample(times, random.randint(1, 3))
        for key in [{"ticket_id": ticket_id, time_column: time}]
    ]


def _snapshot(random):
    created = _random_time(
        random, *random.choice([(4, 30), (24 * 70, 720), (24 * 70, 720)])
    )
    date_strings = [
        f"{created:{fmt}}" for fmt in ("%d/%m/%Y %H:%M", " %F %T\r\n", "%F")
    ]
    date_strings.append(f"{created.day}/{created.month}/{created.year}")
    address = random.choice(ADDRESSES[2:])
    contacts = [None, "nan", "Kim"] * 4 + [
        f" ({address})",
        f"Kim (x) ((y) {address}) ({address} )",
    ]
    return {
        "ticket_name": random.choice(SUBJECTS),
        "ttc": random.choice(DURATIONS + [f"{random.randrange(40)}:00:00"] * 15),
        "associated_company": random.choice(COMPANIES + ["Alpha"] * 6),
        "associated_contact": random.choice(contacts),
        "create_date": random.choice(date_strings * 12 + BAD_DATES),
        "priority": random.choice([None, "", "High"]),
        "channel": random.choice([None, "chat"]),
        "ticket_owner": random.choice([None, "Ash", "Ash ", "Blake", "Alpha"]),
    }


def _ticket(random):
    snapshot = _snapshot(random)
    transcript = random.choice(["\n", "\r\n"]).join(
        random.choices(LINES, k=random.randrange(9))
    )
    choices = [transcript] * 8 + [None, " \r\n", "\xa0"]
    return {**snapshot, "query_transcript": random.choice(choices)}


def _incident_tickets():
    """Return enough tickets about one product on two consecutive days to trigger an incident."""
    common = {"query_transcript": LINES[8], "exported_at": START}
    days = [f"{START + timedelta(days=80 + n % 2):%F}" for n in range(12)]
    return [
        {"ticket_id": 200 + n, "create_date": day, **common}
        for n, day in enumerate(days)
    ]


def _fields(random):
    fields = {
        name: random.choice(
            [*valid] * 4 + [None, "", " ", valid[0].upper(), f"{valid[-1]} "]
        )
        for name, valid in scores.VALID_SCORES.items()
    }
    fields[scores.FLAG] = random.choice(
        [None, "TRUE", "1", "Yes", " true", "no", "1.0"]
    )
    return {**fields, scores.DESCRIPTION: random.choice(SUBJECTS)}


def _result(random):
    return {**_snapshot(random), **_fields(random)}


def _scoring_reply(random):
    extra = random.choice([True, False, 3, 1.5, [1, "é"], {scores.SENTIMENT: "nested"}])
    return {
        **_fields(random),
        random.choice([scores.FLAG, "extra", "Sentiment_Score"]): extra,
    }


def _mail_reply(random):
    values = {"subject": random.choice([None, "", "Thanks 😀", 7]), "body": MAIL}
    return {key: value for key, value in values.items() if random.random() < 0.7}


def _replies(random, id_column, ids, make_payload):
    def random_reply_text():
        payload = json.dumps(make_payload(random), ensure_ascii=random.random() < 0.5)
        with_duplicate_keys = (
            '{"subject": "first", "sentiment_score": "first", ' + payload[1:]
        )
        fenced = [
            f"```json\r\n{payload}\n```\n",
            f"```{payload}",
            f"```JSON{payload}```",
        ]
        malformed = [None, f"{payload} Done.", "😀" * 400, random.choice(NON_OBJECTS)]
        return random.choice([payload] * 8 + [with_duplicate_keys, *fenced, *malformed])

    return [
        {
            id_column: row_id,
            "attempt": attempt,
            "outcome": random.choice(["ok"] * 3 + ["rate_limited", "api_error", "OK"]),
            "reply_text": random_reply_text(),
            "requested_at": _random_time(random, 30, 5),
            "model_name": random.choice(["small", "large"]),
            "latency_ms": random.choice([None, 5, 2_000_000_000]),
        }
        for row_id in ids
        for attempt in range(random.choice([3, 4, 14]))
        if random.random() < 0.8
    ]


def _document(random, number):
    timestamp = f"{_random_time(random, 60, 15):%Y/%m/%d %H:%M}"
    tz_suffix = random.choice(
        ["", " BST", " CEST", " EST", " est", " CETx", "  CET", "7"]
    )
    names = [f"{random.choice(COMPANIES[4:])} Renewal - {timestamp}{tz_suffix}"] * 5
    names += [
        "Weekly",
        "renewal",
        timestamp.replace(" ", "\t "),
        f"2025/02/30 10:00 then {timestamp}",
    ]
    return {
        "doc_id": f"d{number}",
        "owner_email": random.choice(OWNERS) if number else "sheets-only@desk.example",
        "doc_name": random.choice(names),
        "mime_type": DOCUMENT_TYPE if number % 12 else "text/csv",
        "modified_time": _random_time(random, 60)
        + timedelta(microseconds=random.choice([-1, 0, 0, 1])),
        "doc_text": random.choice(
            [None, "", " \r\none\r\ntwo\n", "﻿" + "😀\n" * 3000, ACTIONS]
        ),
    }


def _event(random, number):
    def random_attendee():
        name = random.choice([None, "", "Kim"])
        is_self = random.choice([None, False, False, True])
        attendee = {
            "email": random.choice(ADDRESSES[:16]),
            "display_name": name,
            "is_self": is_self,
        }
        return random.choice([attendee] * 9 + [None])

    owner = random.choice(OWNERS)
    start = _random_time(random, random.choice([6, 48]))
    minutes = [0, 15, 30, 30, 60, 240, -30, -200, -240, -500]
    minutes += (
        [24 * 60, 90 * 24 * 60] if number % 10 == 0 and owner == OWNERS[0] else []
    )
    kinds = random.choice([["phone", "video"], ["Video"], [None], [], [], [], [], []])
    return {
        "event_id": f"e{number}",
        "owner_email": owner,
        "start_time": start,
        "end_time": start + timedelta(minutes=random.choice(minutes)),
        "entry_points": random.choice(
            [[(kind, None) for kind in kinds]] * 5 + [None, [None]]
        ),
        "attendees": random.choice(
            [[random_attendee() for _ in range(random.randrange(5))]] * 6 + [None]
        ),
    }


def _note(random, number, doc_names):
    day = f"{_random_time(random, 24 * 70, 24 * 60 * 7):%Y-%m-%d}"
    return {
        "note_seq": 1000 - 7 * number,
        "owner_email": random.choice([*OWNERS, "left@desk.example"]),
        "note_date": random.choice(
            [day] * 12 + [None, "", f"{day}\n", "2025-02-30", "2025-3-9"]
        ),
        "participant": random.choice([None, "", "Kim"]),
        "participant_emails": random.choice([None, [], ["p0@x.example", None]]),
        "company": random.choice(COMPANIES + ["Alpha"] * 8),
        "summary": random.choice([None, "", "😀" * 130]),
        "follow_up_done": random.choice([None, False, True]),
        "portal_id": random.choice([None, "", "42"]),
        "draft_id": random.choice([None, "", " "]),
        "source_doc": random.choice(doc_names),
    }


def _note_file(random, number, doc_names):
    def random_note():
        values = {
            "date": random.choice([None, "2025-03-09", 20250309]),
            "participant_emails": random.choice(
                [None, [], ["é@x"], ["a", 1], [None], '["a"]']
            ),
            "follow_up_done": random.choice([None, True, False, "true", 1]),
            "company": random.choice(COMPANIES + [{"name": "Alpha"}]),
            "source_doc": random.choice(
                doc_names[-8:] + [7, 8, "", f"fresh {number % 9}"]
            ),
            "pinned": True,
        }
        return {key: value for key, value in values.items() if random.random() < 0.8}

    text = json.dumps(
        [random_note() for _ in range(random.randrange(4))],
        indent=random.choice([None, 2]),
    )
    if number % 4:
        with_duplicate_keys = text.replace(
            '"pinned"', '"source_doc": "last", "follow_up_done"'
        )
        return (
            number,
            random.choice(OWNERS[:-1]),
            random.choice([text, f"\r\n{text} ", with_duplicate_keys]),
        )
    malformed = [
        None,
        "",
        "{}",
        "[1]",
        "[{}, null]",
        "[[]]",
        '["{}"]',
        text * 2,
        text[:-1],
        "[{},]",
    ]
    return number, OWNERS[-1], malformed[number // 4]
