"""Tests for publishing to and consuming from topics. The malformed responses and messages are synthetic."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.building import (
    utc_time,
    make_bronze_df,
    make_envelopes_df,
    make_df,
    make_message,
    make_bronze_row,
)
from tests.comparing import assert_rows, collect_records, collect_rows
from tests.failing import SimulatedInterruption, interrupted_before_write
from trendlake import FolderTopic, KafkaTopic
from trendlake.jobs.publish import (
    load_response_files,
    publish_messages,
    publish_responses,
)
from trendlake.jobs.replay import (
    backfill_bronze,
    consume,
    quarantine_messages,
    replay_messages,
)
from trendlake.monitoring.recovery import recovered_messages
from trendlake.monitoring.topic import message_schema_drift
from trendlake.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS, RESPONSE
from trendlake.sources import scratch
from trendlake.sources.responses import explode_body_items, read_bodies
from trendlake.sources.topics import open_topic
from trendlake.streaming.ingest import ingest_bronze

A, B, C = (make_bronze_row(video_id, "02 10:00", 5) for video_id in "abc")


def test_malformed_item_does_not_affect_other_items(spark, topic):
    items = [
        {"id": "a", "statistics": {"viewCount": "n/a", "likeCount": None}},
        7,
        {"id": "b", "snippet": [1], "statistics": {"viewCount": "3"}},
        {"snippet": {"title": ' "é"\n'}},
    ]
    body = json.dumps({"items": items})
    responses = [
        (200, body),
        (500, body),
        (None, body),
        (200, body[:-1]),
        (200, '{"items": {"id": "c"}}'),
    ]
    publish_responses(
        make_df(
            spark,
            [
                (1, 1, utc_time("02 10:00:00.900000"), *response)
                for response in responses
            ],
            RESPONSE,
        ),
        topic,
    )
    published_df = replay_messages(topic)
    assert_rows(
        published_df.select("video_id", "title", "viewcount", "likecount"),
        [
            ("a", None, None, 0),
            (None, None, 0, 0),
            ("b", None, 3, 0),
            (None, ' "é"\n', 0, 0),
        ],
    )
    assert_rows(
        published_df.select("ingested_at").distinct(), [("2024-03-02 10:00:00",)]
    )


def test_repeated_publish_advances_offsets_without_reading_topic(
    spark, topic, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    with patch.object(
        DataFrameReader,
        "parquet",
        side_effect=AssertionError("nothing needs to be read"),
    ):
        for index, num_partitions in enumerate((2, 3, 1)):
            publish_messages(
                make_bronze_df(spark, *[{**A, "viewcount": index}] * 9).repartition(
                    num_partitions
                ),
                topic,
            )
    assert not (tmp_path / "scratch").exists()
    published = sorted(
        collect_rows(
            replay_messages(topic, POSITION_COLUMNS).select(
                *POSITION_COLUMNS, "viewcount"
            )
        )
    )
    assert len({row[:2] for row in published}) == 27
    assert published == sorted(published, key=lambda row: (row[0], row[2]))
    assert_rows(topic.read().select("topic", "msg_key").distinct(), [("charts", None)])


def test_loads_response_files_in_all_json_layouts(spark, lake, tmp_path):
    def make_body(video_id, **json_options):
        items = [
            {
                "id": video_id,
                "snippet": {"channelTitle": "north"},
                "statistics": {"viewCount": " +7 "},
            },
            [{"id": "x"}],
        ]
        return json.dumps({"kind": "list", "items": items}, **json_options)

    html_page = "<html>\n<p>Busy</p>\n</html>"
    truncated_json = make_body("lost", indent=1)[:-9]
    response_files = {
        "one line.json": make_body("a"),
        "indented.json": "\N{BYTE ORDER MARK}"
        + make_body("b", indent=2).replace("\n", "\r\n"),
        "item on a line.json": '{"items": [\n{"id": "c"}\n]}',
        "more/lines.jsonl": "\n".join(
            ['{"items": [', make_body("d"), "", '{"error": 403}', make_body("d"), ""]
        ),
        "page.json": html_page,
        "cut off.json": truncated_json,
        "empty.json": "",
    }
    (tmp_path / "saved" / "more").mkdir(parents=True)
    for filename, text in response_files.items():
        (tmp_path / "saved" / filename).write_bytes(text.encode())
    items = lake.table("bronze", "items")
    rejects = lake.table("bronze", "rejects")
    load_response_files(str(tmp_path / "saved"), items, rejects)

    expected = [
        *((1, video_id, "north", 7) for video_id in "abdd"),
        *[(2, None, None, 0)] * 4,
        (1, "c", None, 0),
    ]
    assert_rows(
        items.read().select("chart_position", "video_id", "channel", "viewcount"),
        expected,
    )
    assert_rows(
        rejects.read().select("response_body"),
        [(html_page,), (truncated_json.rstrip("\n"),), ('{"items": [',)],
    )
    jsonl_dir = str(tmp_path / "saved" / "more")
    assert_rows(
        read_bodies(spark, jsonl_dir, max_body_bytes=10),
        collect_rows(read_bodies(spark, jsonl_dir)),
    )


def test_read_bodies_is_independent_of_file_size(spark, tmp_path):
    # Both the valid and the malformed responses are synthetic.
    response_files = {
        "indented file.json": json.dumps({"items": [{"id": "a"}]}, indent=2),
        "items.json": '{"items": [\n{"id": "b"}\n,\n{"id": "c"}\n\n ,\n{"id": "d"}\n]}',
        "many lines.jsonl": '{"items": [\n' + '{"items": [{"id": "e"}]}\n' * 3,
        "broken.jsonl": ']}\n{"items": [{"id": "f"}]}\n]}',
        "page.json": "<html>\n<p>Busy</p>\n</html>",
    }
    for filename, text in response_files.items():
        (tmp_path / filename).write_text(text)
    large_file_df = read_bodies(spark, str(tmp_path), max_body_bytes=10)
    assert_rows(
        explode_body_items(large_file_df).select("item.id"),
        [(video_id,) for video_id in "abcdeeef"],
    )
    assert_rows(large_file_df, collect_rows(read_bodies(spark, str(tmp_path))))


def test_topics_can_share_a_folder(spark, topic):
    publish_messages(make_bronze_df(spark, A), topic)
    publish_messages(make_bronze_df(spark, B), FolderTopic(spark, topic.path, "other"))
    assert_rows(replay_messages(topic).select("video_id"), [("a",)])


def test_consumer_group_processes_each_message_exactly_once(spark, topic, lake):
    commits, output, archive = (
        lake.table("state", name) for name in ("commits", "output", "other")
    )
    topic.mirror(make_envelopes_df(spark, [make_message(A), b"junk"], first=10))
    with interrupted_before_write(2), pytest.raises(SimulatedInterruption):
        consume(topic, "console", commits, output)
    assert not commits.exists()

    topic.mirror(
        make_envelopes_df(spark, [make_message(B)], first=12).union(
            make_envelopes_df(spark, [make_message(C)], partition=3)
        )
    )
    assert consume(topic, "archiver", commits, archive)
    while consume(topic, "console", commits, output):
        pass
    expected = [(0, 10, "a"), (0, 11, None), (0, 12, "b"), (3, 0, "c")]
    assert_rows(
        output.read().select("msg_partition", "msg_offset", "video_id"), expected
    )
    assert_rows(
        archive.read().select("msg_partition", "msg_offset", "video_id"), expected
    )
    assert (
        commits.read().select("commit_id").distinct().count() == commits.read().count()
    )


def test_backfill_inserts_messages_skipped_by_stream(spark, topic, lake):
    null_timestamp_row = {**A, "ingested_at": None}
    topic.mirror(
        make_envelopes_df(
            spark,
            [
                make_message(A),
                make_message(A),
                make_message(null_timestamp_row),
                b"junk",
                make_message(B),
            ],
        )
    )
    ingest_bronze(topic, lake, start={0: 4}).awaitTermination()
    assert backfill_bronze(topic, lake).count() == 2
    assert backfill_bronze(topic, lake).isEmpty()

    topic.mirror(make_envelopes_df(spark, [make_message(C)], first=5))
    ingest_bronze(topic, lake).awaitTermination()
    ingested_df = lake.bronze.read().filter("processing_time IS NOT NULL")
    assert_rows(ingested_df.select("video_id"), [("a",), ("a",), ("b",), ("c",)])


def test_quarantine_preserves_raw_bytes(spark, topic, lake):
    accepted = lake.table("bronze", "good")
    quarantine = lake.table("bronze", "bad")
    invalid_message = make_message(B, likeCount=-1, ingested_at="junk")
    topic.mirror(
        make_envelopes_df(
            spark,
            [
                make_message(A),
                make_message(A, unknown=1),
                b"\x80\x00",
                invalid_message,
                None,
            ],
        )
    )
    quarantine_messages(topic, accepted, quarantine)
    assert_rows(
        accepted.read().select("msg_offset", "video_id", "viewcount"),
        [(0, "a", 5), (1, "a", 5)],
    )
    assert_rows(
        quarantine.read().select("reason", "msg_value"),
        [("malformed", b"\x80\x00"), ("bad_counter", invalid_message), ("empty", None)],
    )


def test_schema_drift_handles_duplicate_keys_and_large_numbers(spark):
    payloads = [
        b'{"a": 1, "a": 2, "b": {"c": 1, "c": 2}, "d": "1"}',
        b'{"a": 1e400, "d": %s, "e": null}' % (b"9" * 50),
    ]
    assert_rows(
        message_schema_drift(make_envelopes_df(spark, payloads)).select(
            "json_key", "json_type", "messages"
        ),
        [
            ("a", "number", 2),
            ("b", "object", 1),
            ("d", "string", 1),
            ("d", "number", 1),
            ("e", "null", 1),
        ],
    )


def test_recovery_repairs_only_unambiguous_errors(spark):
    payloads = [
        make_message(A),
        make_message(A).replace(b"viewCount", b"ViewCount"),
        make_message(A, viewCount="5", likeCount=1.0),
        make_message(A, ingested_at="2024-03-02T10:00:00"),
        make_message(A, published_at="2024-03-01T10:15:00.250+02:00"),
        make_message(A, published_at="2024-03-01T08:15:00"),
        make_message(A, likeCount=None),
        make_message(A, likeCount=-0.5),
        make_message(A, likeCount=1.5),
        make_message(A)[:-1],
    ]
    reasons = ["bad_counter", "bad_counter", "bad_ingested_at", "bad_published_at"]
    expected_values = [A[column] for column in MESSAGE_COLUMNS]
    expected = [
        (0, offset, reason, *expected_values)
        for offset, reason in enumerate(reasons, 1)
    ]
    assert_rows(recovered_messages(make_envelopes_df(spark, payloads)), expected)


class TestKafka:
    """Tests for calls to Spark's Kafka connector, which is mocked because no broker is available."""

    CONNECTION = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    RECORD = """
        key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT
    """

    @pytest.fixture
    def kafka(self, spark):
        return open_topic(
            spark, "kafka://broker.invalid:9092?kafka.security.protocol=SSL", "charts"
        )

    @staticmethod
    def recording_options(builder):
        return patch.object(
            builder, "options", autospec=True, side_effect=builder.options
        )

    @pytest.mark.parametrize(
        ("reader", "read", "offsets"),
        [
            (DataFrameReader, lambda kafka: kafka.read(), "earliest"),
            (
                DataStreamReader,
                lambda kafka: kafka.stream("checkpoint", "latest"),
                "latest",
            ),
            (
                DataStreamReader,
                lambda kafka: kafka.stream("checkpoint", {0: 7}),
                '{"charts": {"0": 7}}',
            ),
        ],
    )
    def test_maps_records_to_envelope_schema(self, spark, kafka, reader, read, offsets):
        records_df = make_df(
            spark, [(None, b"{}", "charts", 2, 7, utc_time("02 10:00"), 1)], self.RECORD
        )
        with (
            self.recording_options(reader) as mock_options,
            patch.object(reader, "load", return_value=records_df),
        ):
            messages_df = read(kafka)
        read_options = {
            "subscribe": "charts",
            "startingOffsets": offsets,
            "maxRecordsPerPartition": "2000000",
        }
        assert mock_options.call_args.kwargs == {**self.CONNECTION, **read_options}
        expected_df = make_envelopes_df(spark, [b"{}"], partition=2, first=7)
        assert (messages_df.dtypes, collect_records(messages_df)) == (
            expected_df.dtypes,
            collect_records(expected_df),
        )

    def test_consumer_group_resumes_from_committed_offsets(self, spark, kafka):
        offsets_df = make_df(
            spark, [(0, 70), (1, 3)], "msg_partition BIGINT, next_offset BIGINT"
        )
        with (
            self.recording_options(DataFrameReader) as mock_options,
            patch.object(
                DataFrameReader, "load", return_value=make_df(spark, [], self.RECORD)
            ),
            patch.object(
                KafkaTopic, "oldest_offsets", return_value={0: 10, 1: 10, 2: 10}
            ),
        ):
            kafka.read(offsets_df)
        assert json.loads(mock_options.call_args.kwargs["startingOffsets"]) == {
            "charts": {"0": 70, "1": -2, "2": -2}
        }

    def test_publish_writes_only_value_column(self, spark, kafka):
        with (
            self.recording_options(DataFrameWriter) as mock_options,
            patch.object(DataFrameWriter, "save", autospec=True) as mock_save,
        ):
            kafka.publish(make_envelopes_df(spark, [b"{}"]))
        published_df = mock_save.call_args.args[0]._df
        assert mock_options.call_args.kwargs == {**self.CONNECTION, "topic": "charts"}
        assert (published_df.columns, collect_rows(published_df)) == (
            ["value"],
            [(b"{}",)],
        )
