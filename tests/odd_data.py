"""Small synthetic test tables with many rows of each edge case.

They cover nulls in every nullable column, duplicates, same-second ties, fractional seconds,
boundary ids, labels that differ only in case or Unicode normalisation form, days and weeks with no
events, and two hot keys: a shared account with a third of the rows and a help desk everyone messages.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pulsemart.schemas import (
    BAND_CANDIDATES_SCHEMA,
    DUMP_LINES_SCHEMA,
    EVENT_SCHEMAS,
    MART_SCHEMA,
    MART_MEASURES,
    RECEIPTS_SCHEMA,
)
from tests.events import (
    make_arrow_table,
    parse_timestamp,
    append_log_files,
    message,
    view,
)

GUEST, HELP_DESK = 7, 8

_EDGE_CASE_IDS = [None, 0, -5, 2**63 - 1, -(2**63), HELP_DESK]
_EDGE_CASE_VALUES = {
    "gender": [None, 0, 1, 2, -1],
    "age": [None, -1, 0, 1, 18, 19, 25, 55, 56, 100, 101],
    "os": [
        None,
        "",
        "iOS",
        "iOS ",
        "ios",
        "Android",
        "unknown",
        "0",
        "Андроид",
        "Ａ",
        "😀",
    ],
    "source": [None, "", "ads", "Ads", "organic", "café", "café", "x" * 1800],
}
_ACTIONS = ["view"] * 12 + ["like"] * 4 + [None, "", "View", "like ", "share"]
_SECONDS_LATE = [0] * 6 + [
    2,
    40,
    300,
    899,
    900,
    1800,
    -120,
    126_000,
    172_800,
    172_801,
    400_000,
]
_DAYS_AGO = (
    [0] * 6 + [1] * 6 + [2, 2, 3, 3, 5, 5, 6, 7, 7, 8, 9, 10, 12, 14, 31, 32, 45]
)


def _random_timestamp(rng: random.Random, days_ago: int) -> datetime:
    """Return a timestamp near the start or end of a day or the poll time, often on a bucket boundary."""
    bucket = rng.choice([0, 1, 2, 62, 63, 64, 65, 66, 67, 94, 95])
    seconds = rng.choice([0, 0, 1, 450, 450.5, 899, 899.999999, rng.randrange(900)])
    return parse_timestamp("2024-01-09") + timedelta(
        days=-days_ago, minutes=15 * bucket, seconds=seconds
    )


def _random_user_id(rng: random.Random, days_ago: int, hot_user_id: int) -> int | None:
    """Return the hot key, an edge-case id, or an id from a user base that grows daily."""
    id_upper_bound = max(20, 70 - 5 * days_ago)
    return rng.choices(
        [hot_user_id, rng.choice(_EDGE_CASE_IDS), rng.randrange(10, id_upper_bound)],
        [33, 7, 60],
    )[0]


def generate_log_rows(count: int = 3000) -> list[dict]:
    """Generate feed and messenger log rows, sorted by ingestion time."""
    rng, rows = random.Random(1), []
    for _ in range(count):
        days_ago = rng.choice(_DAYS_AGO)
        user_id = _random_user_id(rng, days_ago, GUEST)
        event_time = _random_timestamp(rng, days_ago)
        user_rng = random.Random(user_id or 0)
        fields = {
            "gender": user_rng.choice([0, 1]),
            "age": user_rng.randrange(12, 70),
            "os": user_rng.choice(["iOS", "Android"]),
            "source": user_rng.choice(["ads", "organic"]),
            **{
                name: rng.choice(values)
                for name, values in _EDGE_CASE_VALUES.items()
                if rng.random() < 0.12
            },
            "loaded_at": event_time + timedelta(seconds=rng.choice(_SECONDS_LATE)),
        }
        event_time = None if rng.random() < 0.02 else event_time
        # Simulate a feed outage on one day and a messenger outage on another.
        if days_ago != 6 and (days_ago == 3 or rng.random() < 0.6):
            row = view(user_id, event_time, **fields, action=rng.choice(_ACTIONS))
        else:
            inactive_user_id = rng.randrange(100, 120)
            receiver_id = rng.choices(
                [_random_user_id(rng, 0, HELP_DESK), user_id, inactive_user_id],
                [90, 4, 6],
            )[0]
            row = message(user_id, receiver_id, event_time, **fields)
        rows.append(row)
        if rng.random() < 0.08:
            rows.append(
                {
                    **row,
                    "loaded_at": row["loaded_at"] + timedelta(hours=rng.randrange(3)),
                }
            )
    # Add a same-second burst of help desk messages and two isolated components of the message graph.
    rows += [message(sender, HELP_DESK, "16:00") for sender in range(10, 40)]
    rows += [message(sender, sender + 1, "16:00") for sender in (200, *range(300, 320))]
    return sorted(rows, key=lambda row: row["loaded_at"])


def generate_clock_skew_rows() -> list[dict]:
    """Generate rows with event times that are off by decades or at the limits of the date range."""
    return [
        row
        for event_time in (
            "0001-01-01 00:00",
            "1582-10-10",
            "1969-12-31 23:59",
            "9999-12-31 12:00",
        )
        for row in (
            view(HELP_DESK, event_time, loaded_at="2024-01-09 12:00"),
            message(500, HELP_DESK, event_time, loaded_at="2024-01-09 12:00"),
        )
    ]


def format_dump_line(row: dict) -> tuple[str, str]:
    """Return the service name and tab-separated dump line for a log row."""
    service = "feed" if "action" in row else "messenger"
    values = {**row, "time": row["time"] and row["time"].isoformat(" ")[:19]}
    fields = [values[name] for name in EVENT_SCHEMAS[service].names]
    return service, "\t".join(
        r"\N" if field is None else str(field) for field in fields
    )


def _generate_dump_lines() -> list[dict]:
    rng, lines = random.Random(2), []
    # Synthetic values used to deliberately corrupt fields.
    corrupt_values = [
        "",
        " 7",
        "+7",
        "1.0",
        "٣",
        "-",
        "9" * 20,
        "2024-02-30 10:00:00",
        "2024-01-08",
        "\t",
    ]
    for row in rng.choices(generate_log_rows(), k=400):
        service, line = format_dump_line(
            {**row, "user_id": rng.choice([row["user_id"], 900])}
        )
        fields = line.split("\t")
        if rng.random() < 0.3:
            fields[rng.randrange(7)] = rng.choice(corrupt_values)
        lines.append((service, "\t".join(fields)))
    lines += [("feed", None), ("feed", ""), ("other", lines[0][1]), *lines[:20]]
    return [
        {
            "line_id": n,
            "file_name": f"{service} {n % 3}",
            "service": service,
            "line": line,
        }
        for n, (service, line) in enumerate(lines)
    ]


def _generate_mart_history() -> list[dict]:
    rng = random.Random(3)
    days = [
        date(2023, 6, 1),
        date(2023, 12, 3),
        *(date(2024, 1, day) for day in (4, 5, 7, 8)),
    ]
    slices = [("gender", "male"), ("age", "До 18"), ("os", "Web"), ("os", "Web ")]
    return [
        {
            "event_date": rng.choice(days),
            **dict(
                zip(("dimension", "dimension_value"), rng.choice(slices), strict=True)
            ),
            **{
                name: rng.choice([0, 1, 1, 2.5, 2.5, float("nan")])
                for name in MART_MEASURES
            },
        }
        for _ in range(50)
    ]


def _generate_receipts() -> list[dict]:
    rng = random.Random(4)
    return [
        {
            "notice_id": notice_id,
            "kind": rng.choices(
                ["alert", "feed_report", "app_report", "Alert"], [96, 1, 1, 2]
            )[0],
            "period_start": _random_timestamp(rng, rng.choice(_DAYS_AGO)),
            "metric": rng.choice(
                [None, "views", "likes", "ctr", "messages", "users_mess"]
            ),
            "sent_at": parse_timestamp("2024-01-09"),
        }
        for notice_id in range(600)
    ]


def _generate_band_candidates() -> list[dict]:
    rng = random.Random(5)
    return [
        {
            "candidate_id": candidate_id,
            "metric": rng.choice(
                [None, "CTR", "ctr", "ctr", "views", "views", "users_mess"]
            ),
            "a": rng.choice(
                [None, -1, 0, 0.5, 1.5, 3.8, 3.8, float("inf"), float("nan")]
            ),
            "n": rng.choice([None, 0, 1, 2, 3, 4, 7, 12, 96, 5000]),
        }
        for candidate_id in range(80)
    ]


def write_tables(data_dir: Path, with_rows: bool = True) -> str:
    """Write the test tables to ``data_dir`` and return its path."""
    append_log_files(data_dir, generate_log_rows() if with_rows else [])
    for name, schema, generate_rows in (
        ("export_lines", DUMP_LINES_SCHEMA, _generate_dump_lines),
        ("mart_history", MART_SCHEMA, _generate_mart_history),
        ("sent_notices", RECEIPTS_SCHEMA, _generate_receipts),
        ("band_candidates", BAND_CANDIDATES_SCHEMA, _generate_band_candidates),
    ):
        pq.write_table(
            make_arrow_table(generate_rows() if with_rows else [], schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
