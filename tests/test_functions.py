"""Tests for column expressions on typical and edge-case values. Malformed messages are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import (
    utc_time,
    make_envelopes_df,
    make_df,
    make_message,
    make_bronze_row,
)
from tests.comparing import collect_rows
from trendlake.functions import times
from trendlake.functions.counters import (
    cast_counter,
    counter_or_zero,
    overflow_safe_sum,
)
from trendlake.functions.json import parse_message
from trendlake.functions.text import normalise_tag, title_terms
from trendlake.schemas import MESSAGE
from trendlake.sources.messages import decode_messages, encode_messages


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type, cases):
        input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
        assert dict(collect_rows(input_df.select("value", column_fn("value")))) == cases

    return check_cases


def test_parse_ingested_at_requires_exact_format(check):
    invalid = [
        *(
            None,
            "",
            "2024-03-01",
            "2024-3-01 10:20:30",
            "2024-03-01T10:20:30",
            "2024-03-01 10:20:30.1",
        ),
        *(
            " 2024-03-01 10:20:30",
            "2024-03-01 10:20:30\n",
            "2024-03-01 24:00:00",
            "2024-03-01 10:20:60",
        ),
        *(
            "2023-02-29 00:00:00",
            "0000-01-01 00:00:00",
            "+12024-03-01 10:20:30",
            "٢٠٢٤-03-01 10:20:30",
        ),
    ]
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ]
    check(
        times.parse_ingested_at,
        "STRING",
        {text: datetime.fromisoformat(text) for text in valid},
    )
    check(times.parse_ingested_at, "STRING", dict.fromkeys(invalid))


def test_parse_published_at_requires_exact_format(check):
    invalid = [
        "2024-03-01T10:20:30.123Z",
        "2024-03-01T10:20:30+02:00",
        "2024-03-01T10:20:30",
        "junk",
        None,
    ]
    check(
        times.parse_published_at,
        "STRING",
        {"2024-03-01T10:20:30Z": utc_time("01 10:20:30"), **dict.fromkeys(invalid)},
    )


def test_timestamps_are_truncated_in_utc(check):
    before_midnight = utc_time("09 23:59:59.999999")
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    check(
        times.format_ingested_at,
        "TIMESTAMP",
        {
            before_midnight: "2024-03-09 23:59:59",
            before_epoch: "1969-12-31 23:59:59",
            None: None,
        },
    )
    check(
        times.format_ingested_at,
        "TIMESTAMP",
        {datetime(2100, 3, 10, 2, 30): "2100-03-10 02:30:00"},
    )
    check(
        times.hour_bucket,
        "TIMESTAMP",
        {
            before_midnight: utc_time("09 23:00"),
            before_epoch: datetime(1969, 12, 31, 23),
            None: None,
        },
    )
    check(
        times.utc_date,
        "TIMESTAMP",
        {utc_time("10 00:00"): date(2024, 3, 10), before_epoch: date(1969, 12, 31)},
    )
    check(
        times.end_of_day,
        "TIMESTAMP",
        {
            before_midnight: utc_time("10 00:00"),
            utc_time("10 00:00"): utc_time("11 00:00"),
        },
    )


def test_naive_run_timestamp_is_treated_as_utc(spark):
    aware_timestamp = utc_time("02 12:00").replace(tzinfo=timezone(timedelta(hours=2)))
    timestamped_df = times.with_run_timestamp(
        times.with_run_timestamp(spark.range(1), "plain", utc_time("02 10:00")),
        "zoned",
        aware_timestamp,
    )
    assert collect_rows(timestamped_df) == [
        (0, utc_time("02 10:00"), utc_time("02 10:00"))
    ]


def test_counter_casts_handle_invalid_and_null_values(check):
    cases = {
        "12": 12,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "n/a", "1,204", "3.5", "1e3", ""]),
    }
    check(cast_counter, "STRING", {**cases, None: None})
    check(counter_or_zero, "STRING", {**cases, None: 0})


def test_overflow_safe_sum_handles_totals_beyond_bigint(spark):
    assert collect_rows(
        make_df(spark, [(2**63 - 1,)] * 4, "n BIGINT").select(overflow_safe_sum("n"))
    ) == [(2.0**65,)]


def test_extracts_title_terms_and_normalises_tags(check):
    check(
        title_terms,
        "STRING",
        {
            "Red RED crêpe's 4K 動画": ["red", "crêpe", "s", "k", "動画"],
            "12 🎉": [],
            None: None,
        },
    )
    check(title_terms, "STRING", {"word " * 20_000 + "last": ["word", "last"]})
    check(
        normalise_tag,
        "STRING",
        {" CRÊPE ": "crêpe", "\ta": "\ta", "  ": None, None: None},
    )


def test_invalid_field_does_not_affect_other_fields(check):
    cases = {
        b'{"id": "a", "n": 1, "other": [{}]}': {"id": "a", "n": 1},
        b' {"id": "\\u00e9\\ud83c\\udf89"}\n': {"id": "é🎉", "n": None},
        b'{"ID": "a", "n": -1}': {"id": None, "n": -1},
        b'{"id": [1, true], "n": null}': {"id": "[1,true]", "n": None},
        b'{"id": "a", "n": "5", "x": 1, "x": 2}': {"id": "a", "n": None},
        b'{"id": 12345678901234567890.123, "n": 2}': {
            "id": "12345678901234567890.123",
            "n": 2,
        },
        b'{"id": [1e2, -0.10, {"a": "b:1.50"}]}': {
            "id": '[1e2,-0.10,{"a":"b:1.50"}]',
            "n": None,
        },
        b'{"id": "\\", 1.50", "x": 2.5}': {"id": '", 1.50', "n": None},
        b"{}": {"id": None, "n": None},
    }
    for invalid_value in (
        b'"12"',
        b'""',
        b"1.5",
        b"9223372036854775808",
        b'{"n": 1}',
        b"[1]",
        b"true",
    ):
        cases[b'{"n": %s, "id": "a"}' % invalid_value] = {"id": "a", "n": None}
    check(lambda value: parse_message(value, "id STRING, n BIGINT"), "BINARY", cases)


def test_parse_message_requires_single_valid_json_object(check):
    valid_payload = make_message(
        make_bronze_row("a", "02 10:00", 5, title='}] "x" \\'),
        nested={"list": [1, {"b": None}]},
    )
    malformed_payloads = [
        *(valid_payload[:length] for length in range(len(valid_payload))),
        *(
            valid_payload + suffix
            for suffix in (
                b"x",
                b"}",
                b"]",
                b",",
                b",null",
                valid_payload,
                b"," + valid_payload + b"]",
            )
        ),
        *(
            valid_payload + suffix
            for suffix in (
                b",null]} junk",
                b',null],"x":[1',
                b",{}]} junk",
                b'],"list":[{}',
            )
        ),
        *(
            b'{"a": 1, 1.5: 2}',
            b'{"a": 1.}',
            b'{"a": 01.5}',
            b'{"a": 1.5.5}',
            b'{"a": 1e}',
        ),
        *(
            None,
            b"null",
            b"7",
            b'""',
            b"[" + valid_payload + b"]",
            b'{"title": "\xff"}',
            b"{'title': 'a'}",
            b'{"a": NaN}',
        ),
        *(
            b'{"title": "a",}',
            b'{"title": "a\tb"}',
            b'{"title": "\\x"}',
            b'{"viewCount": 01}',
        ),
        *(b'{"title": "a\n, "video_id": "b"}', b'{"title": {]}, "video_id": "b"}'),
    ]
    check(parse_message, "BINARY", dict.fromkeys(malformed_payloads))


_TEXT = st.none() | st.text()
_COUNTER = st.none() | st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(_TEXT, _TEXT, _TEXT, _TEXT, _COUNTER, _COUNTER, _TEXT), min_size=10
    )
)
def test_message_encode_decode_round_trip(spark, rows):
    payloads = [
        payload
        for (payload,) in collect_rows(
            encode_messages(make_df(spark, rows, MESSAGE.lower()))
        )
    ]
    keys = [
        "video_id",
        "title",
        "channel",
        "published_at",
        "viewCount",
        "likeCount",
        "ingested_at",
    ]
    assert [json.loads(payload) for payload in payloads] == [
        dict(zip(keys, row)) for row in rows
    ]
    assert collect_rows(decode_messages(make_envelopes_df(spark, payloads))) == rows
