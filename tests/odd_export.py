"""Generate a small export with many nulls, ties, duplicates and window boundary values.

All data is synthetic, including the deliberately malformed JSON and timestamp strings.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import make_arrow_table, utc_time, make_message
from trendlake.sources.export import EXPORT_SCHEMAS

# The last two values sort differently as UTF-8 bytes than as UTF-16 code units.
_NAMES = ["", " ", "a", "A", "a ", "é", "～", "🎉"]
_VIDEOS = [*_NAMES, *(f"v{index}" for index in range(40))]
_CHANNELS = [*_NAMES, *(f"c{index}" for index in range(16))]
_TITLES = [
    "",
    "Red fox",
    "RED FOX red",
    'Say "hi"\n\tnow \\',
    "Crêpe №5 новый 動画",
    "123",
    "long " * 900 + "tail",
]
_COUNTERS = [None, 0, -3, 100_000, 1_000_000, 5_000_000_000]
_COUNTER_TEXTS = [
    None,
    "0",
    "7",
    "007",
    "-2",
    "5000000000",
    "n/a",
    "1,204",
    "1.5",
    "",
    "9" * 23,
]
_INVALID_INGESTED_AT = [
    None,
    "",
    "junk",
    "2024-02-30 10:00:00",
    "2024-03-09 24:00:00",
    "2024-3-9 1:02:03",
    "2024-03-09T10:00:00",
]
_INVALID_PUBLISHED_AT = [
    None,
    "",
    "2024-03-06T10:00:00.250Z",
    "2024-03-06T10:00:00+02:00",
    "2024-03-06 10:00:00",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[]",
    b"7",
    b'"text"',
    b"plain",
    b"\x80\xc3(",
    b'{"video_id":"\xff"}',
]
_SCHEMA_DRIFT_FIELDS = [
    {"viewCount": "12"},
    {"likeCount": 1.5},
    {"viewCount": 2**63},
    {"Video_Id": "x"},
    {"a.b": [{}], "": True},
]


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.08):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_time_near_hour(rng: Random, start: datetime, hours: int) -> datetime:
    return start + timedelta(
        hours=rng.randrange(hours), seconds=rng.choice([0, 0, 0, 1, -1, 1800])
    )


def _generate_observation(rng: Random, start: datetime) -> tuple[dict, datetime]:
    video_index = 8 if rng.random() < 1 / 3 else rng.randrange(len(_VIDEOS))
    observed_at = _random_time_near_hour(rng, start, 30)
    views = (
        int((observed_at - utc_time("06 00:00")).total_seconds() // 1800) ** 2
        * (video_index % 5)
        * _maybe_edge_case(rng, 1, [2])
    )
    row = {
        "video_id": _maybe_edge_case(rng, _VIDEOS[video_index], [None]),
        "title": _maybe_edge_case(
            rng, _TITLES[video_index % len(_TITLES)], [None, *_TITLES]
        ),
        "channel": _maybe_edge_case(
            rng, _CHANNELS[video_index // 2], [None, _CHANNELS[video_index // 6 * 3]]
        ),
        "published_at": _maybe_edge_case(
            rng, f"2024-03-07T{video_index % 12:02}:00:00Z", _INVALID_PUBLISHED_AT
        ),
        "viewcount": _maybe_edge_case(rng, views, _COUNTERS),
        "likecount": _maybe_edge_case(rng, views // 10, _COUNTERS, 0.3),
        "ingested_at": _maybe_edge_case(rng, str(observed_at), _INVALID_INGESTED_AT),
    }
    return _maybe_edge_case(rng, row, [dict.fromkeys(row)], 0.01), observed_at


def _generate_bronze_rows(rng: Random) -> list[dict]:
    rows = []
    for start in ("07 09:00", "07 09:00", "09 20:00", "13 09:00") * 600:
        row, observed_at = _generate_observation(rng, utc_time(start))
        delay = _maybe_edge_case(rng, 0, [-90, 0.999999, 3600, 3601, 86400], 0.4)
        rows += [
            {**row, "processing_time": observed_at + timedelta(seconds=delay)}
        ] * _maybe_edge_case(rng, 1, [2, 3])
    return rows


def _generate_silver_rows(rng: Random, bronze_rows: list[dict]) -> list[dict]:
    rows = [
        {
            **row,
            "published_at": _maybe_edge_case(
                rng, _random_time_near_hour(rng, utc_time("03 22:00"), 4), [None]
            ),
            "ingestion_time": utc_time(f"0{rng.randrange(4, 8)} 00:00"),
        }
        for row in rng.sample(bronze_rows, 60)
    ]
    return rows + rows[:5]


def _generate_item(rng: Random) -> dict | None:
    video_index = rng.randrange(16)
    snippet = {
        "title": _maybe_edge_case(rng, _TITLES[video_index % len(_TITLES)], [None]),
        "channelTitle": _maybe_edge_case(rng, _CHANNELS[video_index // 3], [None]),
        "publishedAt": _maybe_edge_case(
            rng, "2024-03-01T08:59:59Z", _INVALID_PUBLISHED_AT
        ),
        "channelId": _maybe_edge_case(rng, _CHANNELS[video_index // 2], [None]),
        "categoryId": _maybe_edge_case(
            rng, str(video_index % 3), [None, "unknown", ""]
        ),
        "tags": _maybe_edge_case(
            rng, rng.choices([None, "\tb", " B ", "É", *_CHANNELS], k=3), [None, []]
        ),
    }
    statistics = {
        "viewCount": rng.choice(_COUNTER_TEXTS),
        "likeCount": rng.choice(_COUNTER_TEXTS),
    }
    fields = {"id": _VIDEOS[video_index], "snippet": snippet, "statistics": statistics}
    return _maybe_edge_case(
        rng,
        {key: value for key, value in fields.items() if rng.random() > 0.05},
        [None],
        0.03,
    )


def _lowercase_keys(value):
    return (
        {key.lower(): _lowercase_keys(child) for key, child in value.items()}
        if isinstance(value, dict)
        else value
    )


def _random_fetch_time(rng: Random, start: str) -> datetime:
    return _random_time_near_hour(rng, utc_time(start), 50) + timedelta(
        microseconds=rng.choice([0, 1, 999_999])
    )


def _generate_polls(rng: Random) -> list[tuple]:
    polls = []
    for _ in range(150):
        items = [_lowercase_keys(_generate_item(rng)) for _ in range(rng.randrange(7))]
        poll = (
            rng.randrange(4),
            _random_fetch_time(rng, "03 20:00"),
            _maybe_edge_case(rng, items, [None]),
        )
        polls += [poll] * _maybe_edge_case(rng, 1, [2])
    return [(poll_id, *poll) for poll_id, poll in enumerate(polls)]


def _generate_responses(
    rng: Random,
) -> tuple[list[tuple], list[tuple[bytes, datetime]]]:
    """Generate API responses and messages for most of their items, timestamped inside and outside the delivery window."""
    responses, sent_messages = [], []
    for response_id in range(150):
        fetched_at, items = _random_fetch_time(rng, "14 20:00"), [
            _generate_item(rng) for _ in range(rng.randrange(5))
        ]
        body = json.dumps(
            {
                "items": items
                + _maybe_edge_case(
                    rng, [], [[5], ["text"], [{"id": "v1", "snippet": 3}]]
                )
            }
        )
        body = _maybe_edge_case(
            rng,
            body,
            [None, "", "<html>", body[:-2], body + "x", "{}", '{"items":null}', "[]"],
            0.25,
        )
        responses.append(
            (
                response_id,
                rng.randrange(3),
                fetched_at,
                _maybe_edge_case(rng, 200, [None, 403, 500], 0.3),
                body,
            )
        )
        for item in filter(None, items):
            payload = json.dumps(
                {
                    "video_id": item.get("id"),
                    "ingested_at": str(fetched_at.replace(microsecond=0)),
                }
            )
            delays = rng.sample(
                [0, 3600, 3600.000001, -3600, -3600.000001, 90_000], rng.randrange(3)
            )
            sent_messages += [
                (payload.encode(), fetched_at + timedelta(seconds=delay))
                for delay in delays
            ]
    return responses, sent_messages


def _generate_messages(
    rng: Random, bronze_rows: list[dict], sent_messages: list[tuple[bytes, datetime]]
) -> list[tuple]:
    sent_messages = sent_messages + [
        (make_message(row), utc_time("14 12:00")) for row in rng.sample(bronze_rows, 80)
    ]
    for _ in range(400):
        row, observed_at = _generate_observation(rng, utc_time("14 21:00"))
        row["video_id"] = _maybe_edge_case(rng, row["video_id"], ["new", "NEW", "v1 "])
        payload = make_message(
            row,
            **_maybe_edge_case(
                rng, {"commentCount": 4, "chart_id": 2}, _SCHEMA_DRIFT_FIELDS, 0.3
            ),
        )
        payload = _maybe_edge_case(
            rng,
            payload,
            [
                *_MALFORMED_PAYLOADS,
                payload[:-1],
                payload + b" x",
                payload * 2,
                b"[" + payload + b"]",
            ],
            0.2,
        )
        sent_messages += [
            (
                payload,
                observed_at
                + timedelta(hours=_maybe_edge_case(rng, 0, [1, 2, 30], 0.2)),
            )
        ] * _maybe_edge_case(rng, 1, [2])
    offsets = {0: 65_400, 1: 5, 7: 131_000}
    messages = []
    for payload, timestamp in sorted(
        sent_messages,
        key=lambda pair: pair[1] + timedelta(hours=_maybe_edge_case(rng, 0, [-3])),
    ):
        partition = rng.choice(
            [0, 0, 1, 7] if timestamp >= utc_time("15 00:00") else [0, 1]
        )
        offsets[partition] += _maybe_edge_case(rng, 1, [2, 9, 70_000], 0.04)
        messages.append(
            (partition, offsets[partition], "charts", None, payload, timestamp, 1)
        )
    return messages


def _generate_commits(rng: Random, messages: list[tuple]) -> list[tuple]:
    partitions_by_group = {"console": (0, 7), "Console": (1,), "archiver": (0, 1, 7)}
    commits = [
        (group, partition, offset + rng.choice([0, 1]))
        for group, partitions in partitions_by_group.items()
        for partition, offset, *_ in rng.sample(messages, 12)
        if partition in partitions
    ]
    commits += [("elsewhere", 99, 5), ("archiver", 1, 0), ("ahead", 0, 10**9)]
    return [
        (commit_id, *commit, utc_time("15 00:00"))
        for commit_id, commit in enumerate(commits)
    ]


def write_export(output_dir: Path, **tables: list) -> None:
    """Write an export with the given rows. Omitted tables are written empty."""
    for name, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def write_edge_case_export(output_dir: Path, seed: int = 1) -> None:
    """Write the edge-case export. Output is deterministic for a given seed."""
    rng = Random(seed)
    bronze_rows = _generate_bronze_rows(rng)
    responses, sent_messages = _generate_responses(rng)
    messages = _generate_messages(rng, bronze_rows, sent_messages)
    write_export(
        output_dir,
        api_responses=responses,
        chart_polls=_generate_polls(rng),
        topic_messages=messages,
        consumer_commits=_generate_commits(rng, messages),
        bronze_observations=bronze_rows,
        silver_videos=_generate_silver_rows(rng, bronze_rows),
    )
