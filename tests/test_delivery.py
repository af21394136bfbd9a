"""Tests for message delivery using stub endpoints. All messages are synthetic."""

import http.client
import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from logloom.sinks.endpoints import function_endpoint, http_endpoint
from logloom.sinks.journal import DeliveryJournal
from logloom.sources.logs import ParquetLog
from logloom.sources.registry import Registry
from logloom.streaming.delivery import post_messages
from logloom.streaming.runner import await_queries
from tests.support import wire
from tests.support.samples import SCHEMAS_BY_ID, REGISTRY, land, message, record
from tests.support.tables import collect_sorted_rows


class DeliveryHarness:
    """Runs the delivery job against a stub endpoint that records received IDs per partition."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.journal = DeliveryJournal(f"{folder}/journal")

    def land(self, records):
        land(self.folder / "source", records)

    def run(self, responses, registry=REGISTRY, **job_options):
        """Run the job. ``responses`` maps each ID to a status, or a list with one per task attempt."""
        folder = self.folder

        def send(call):
            msg_id = json.loads(call["body"])["id"]
            with open(
                folder / f"received-{call['partition_no']}", "a"
            ) as received_file:
                received_file.write(msg_id)
            response = responses.get(msg_id, 201)
            if isinstance(response, list):
                response = response[TaskContext.get().attemptNumber()]
            if response == "crash":
                raise RuntimeError("made-up crash")
            return response

        source = ParquetLog(f"{folder}/source", options={"maxFilesPerTrigger": "1"})
        paths = (self.journal.path, f"{folder}/checkpoint")
        await_queries(
            post_messages(
                self.spark,
                source,
                registry,
                function_endpoint(send),
                *paths,
                **job_options,
            )
        )

    def received(self, partition=0):
        return Path(self.folder, f"received-{partition}").read_text()

    def failures(self):
        return collect_sorted_rows(
            self.journal.failures(self.spark), "partition_no", "offset_no", "cause"
        )


@pytest.fixture
def delivery(spark, tmp_path):
    return DeliveryHarness(spark, tmp_path)


def messages(ids, first_offset=0, partition=0):
    """Build one message per character of ``ids``, reversed to verify that delivery orders by offset."""
    return [
        message(offset, msg_id, partition=partition)
        for offset, msg_id in enumerate(ids, first_offset)
    ][::-1]


def test_partition_halts_on_failure_and_resumes_at_failed_offset(delivery):
    delivery.land(messages("abcd") + messages("uvw", partition=1))
    delivery.land(
        messages("e", first_offset=4) + messages("x", first_offset=2**33, partition=1)
    )
    delivery.run({"b": 200}, wave_size=2)
    assert (delivery.received(0), delivery.received(1)) == ("ab", "uvwx")
    assert delivery.failures() == [(0, 1, "status_200")]

    delivery.land(messages("f", first_offset=5))
    delivery.run({})
    assert (delivery.received(0), delivery.received(1)) == ("ab" + "bcdef", "uvwx")


def test_undecodable_record_blocks_partition_until_schema_is_registered(delivery):
    unknown_schema_record = record(
        2, "b", wire.encode_avro_frame(77, "b", "from", "to", "text")
    )
    delivery.land(
        [message(0, "a"), record(1, "a", None), unknown_schema_record, message(3, "c")]
    )
    delivery.run({})
    assert (delivery.received(), delivery.failures()) == (
        "a",
        [(0, 2, "unknown_schema")],
    )

    delivery.run({}, Registry({**SCHEMAS_BY_ID, 77: wire.MESSAGE}))
    assert delivery.received() == "abc"


def test_crash_recovery_redelivers_only_in_flight_messages_and_skips_their_conflicts(
    spark, delivery
):
    delivery.land(messages("abcdef"))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        delivery.run({"d": "crash"}, wave_size=2)
    delivery.run({"c": 409, "e": 409}, on_conflict="skip_repeats")

    assert delivery.received() == "abcd" + "cd" + "cde"
    calls = collect_sorted_rows(
        delivery.journal.calls(spark), "offset_no", "status_code", "possible_repeat"
    )
    assert calls == [
        (0, 201, False),
        (1, 201, False),
        (2, 409, True),
        (3, 201, True),
        (4, 409, False),
    ]
    assert delivery.failures() == [(0, 4, "status_409")]


def test_calls_from_failed_task_remain_possible_duplicates_on_next_run(delivery):
    delivery.land(messages("abc"))
    delivery.run({"a": [201, 409], "c": ["crash"]})
    assert (delivery.received(), delivery.failures()) == (
        "abc" + "a",
        [(0, 0, "status_409")],
    )

    delivery.run({"a": 409, "b": 409}, on_conflict="skip_repeats")
    assert (delivery.received(), delivery.failures()) == (
        "abca" + "abc",
        [(0, 0, "status_409")],
    )


def test_skip_policy_skips_conflicts_but_halts_on_missing_response(delivery):
    delivery.land(messages("abc"))
    delivery.run({"a": 409, "b": None}, on_conflict="skip")
    assert (delivery.received(), delivery.failures()) == ("ab", [(0, 1, "no_reply")])


def test_fail_on_halt_raises_after_recording_rejected_call(delivery):
    delivery.land(messages("abc"))
    with pytest.raises(StreamingQueryException, match="halted at offset 1: status_409"):
        delivery.run({"b": 409}, fail_on_halt=True)
    assert (delivery.received(), delivery.failures()) == ("ab", [(0, 1, "status_409")])

    delivery.run({}, fail_on_halt=True)
    assert delivery.received() == "ab" + "bc"
    assert not delivery.journal.open_backlog(delivery.spark)


def test_late_record_below_committed_offset_is_reported_and_stored(spark, delivery):
    delivery.land(messages("b", first_offset=5))
    delivery.run({})
    delivery.land(messages("a") + messages("c", first_offset=6))
    with pytest.raises(
        StreamingQueryException, match="offset 0 landed behind the mark"
    ):
        delivery.run({})

    delivery.run({}, on_late="go_on")
    assert delivery.received() == "bc"
    assert collect_sorted_rows(
        delivery.journal.late.read(spark), "offset_no", "rec_key"
    ) == [(0, b"a")]


def test_http_calls_share_one_connection(monkeypatch):
    mock_connection_cls = Mock()
    monkeypatch.setattr(http.client, "HTTPConnection", mock_connection_cls)
    connection = mock_connection_cls.return_value
    connection.getresponse.side_effect = [Mock(status=201), ConnectionResetError()]

    call = {
        "topic": "messages",
        "partition_no": 2,
        "offset_no": 5,
        "body": '{"text":"é"}',
    }
    with http_endpoint("http://store.invalid:3000/messages?v=1").connect() as send:
        assert [send(call), send(call)] == [201, None]

    mock_connection_cls.assert_called_once_with("store.invalid", 3000, timeout=30.0)
    method, target, body, headers = connection.request.call_args.args
    assert (method, target, body) == ("POST", "/messages?v=1", '{"text":"é"}'.encode())
    assert headers["Idempotency-Key"] == "messages-2-5"
    assert connection.close.called
