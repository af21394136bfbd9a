"""Executor-side logic for sending calls to an endpoint."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from http import HTTPStatus
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from logloom.schemas import POSITION_COLUMNS
from logloom.sinks.endpoints import SendFunction
from logloom.sinks.journal import OUTCOME_ARROW_SCHEMA

# How to handle a 409: stop the partition, skip if the call may be a duplicate, or always skip.
OnConflict = Literal["stop", "skip_repeats", "skip"]

# How to handle an undecodable record: stop its partition, or skip it and journal only its fault.
OnFault = Literal["stop", "skip"]

CALL_COLUMNS = (
    "topic",
    *POSITION_COLUMNS,
    "msg_id",
    "body",
    "verdict",
    "possible_repeat",
)

_EVENTS_PER_BATCH = 10_000


def send_calls(
    connect: Callable[[], AbstractContextManager[SendFunction]],
    on_conflict: OnConflict,
    on_fault: OnFault,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send calls and yield the resulting journal events. Input must be sorted by position.

    Once a partition stops, its remaining Arrow batches are not converted to Python objects.
    """
    chunks = (
        (partition.as_py(), batch.filter(pc.equal(batch["partition_no"], partition)))
        for batch in batches
        for partition in batch["partition_no"].unique()
    )
    with connect() as send:
        for _, partition_chunks in groupby(chunks, itemgetter(0)):
            calls = (
                call for _, chunk in partition_chunks for call in chunk.to_pylist()
            )
            outcomes = _send_partition(calls, send, on_conflict, on_fault)
            for events in batched(outcomes, _EVENTS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(events, OUTCOME_ARROW_SCHEMA)


def _send_partition(
    calls: Iterable[Mapping[str, Any]],
    send: SendFunction,
    on_conflict: OnConflict,
    on_fault: OnFault,
) -> Iterator[dict[str, Any]]:
    """Send one partition's calls, stopping at the first failure. ``calls`` must not be empty."""
    is_retry = TaskContext.get().attemptNumber() > 0
    for call in calls:
        base_event = {
            **{col: call[col] for col in POSITION_COLUMNS},
            "possible_repeat": is_retry,
        }
        if call["verdict"] != "ok" and on_fault == "skip":
            yield {**base_event, "event": "skipped", "cause": call["verdict"]}
            continue
        if call["verdict"] != "ok":
            yield {**base_event, "event": "stopped", "cause": call["verdict"]}
            return
        status = send(call)
        maybe_duplicate = is_retry or call["possible_repeat"]
        yield {
            **call,
            "event": "call",
            "status_code": status,
            "possible_repeat": maybe_duplicate,
        }

        skip_conflict = on_conflict == "skip" or (
            on_conflict == "skip_repeats" and maybe_duplicate
        )
        if status != HTTPStatus.CREATED and not (
            status == HTTPStatus.CONFLICT and skip_conflict
        ):
            cause = f"status_{status}" if status else "no_reply"
            yield {**base_event, "event": "stopped", "cause": cause}
            return
    yield {**base_event, "event": "reached", "offset_no": base_event["offset_no"] + 1}
