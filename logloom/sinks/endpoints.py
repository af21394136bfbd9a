"""Endpoints that receive JSON messages."""

import http.client
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any
from urllib.parse import urlsplit, urlunsplit

from pyspark.sql import DataFrame

from logloom.operators.joins import lookup_join
from logloom.schemas import POSITION_COLUMNS

# Sends one call (body, topic and position). Returns the status code, or None on no response.
SendFunction = Callable[[Mapping[str, Any]], int | None]


@dataclass(frozen=True)
class Endpoint:
    """A destination for messages.

    ``connect`` runs once per sending task. ``prepare`` may add columns that the sender needs.
    """

    connect: Callable[[], AbstractContextManager[SendFunction]]
    prepare: Callable[[DataFrame], DataFrame] = lambda calls_df: calls_df


def function_endpoint(send: SendFunction) -> Endpoint:
    """Create an endpoint from a send function that needs no connection."""
    return Endpoint(lambda: nullcontext(send))


def http_endpoint(url: str, timeout_seconds: float = 30.0) -> Endpoint:
    """Create an endpoint that POSTs each body to ``url``, using one connection per task.

    The record's position is sent as ``Idempotency-Key`` so the receiver can detect duplicates.
    """
    parts = urlsplit(url)
    if parts.scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP URL: {url}")
    target = urlunsplit(("", "", parts.path or "/", parts.query, ""))

    @contextmanager
    def connect() -> Iterator[SendFunction]:
        is_https = parts.scheme == "https"
        conn_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        with closing(
            conn_cls(parts.hostname, parts.port, timeout=timeout_seconds)
        ) as connection:
            yield lambda call: _post(connection, target, call)

    return Endpoint(connect)


def dry_run_endpoint(store_df: DataFrame) -> Endpoint:
    """Create a stateless endpoint that returns 409 for ids in ``store_df`` and 201 otherwise.

    Ids are looked up with a join, so the store can be any size.
    """
    stored_df = store_df.selectExpr("msg_id", "true AS is_stored")

    def send(call: Mapping[str, Any]) -> int:
        return (HTTPStatus.CONFLICT if call["is_stored"] else HTTPStatus.CREATED).value

    return Endpoint(
        connect=lambda: nullcontext(send),
        prepare=lambda df: lookup_join(
            df, stored_df, ["msg_id"], "left", POSITION_COLUMNS
        ),
    )


def _post(
    connection: http.client.HTTPConnection, target: str, call: Mapping[str, Any]
) -> int | None:
    headers = {
        "Content-Type": "application/json; charset=utf-8",
        "Accept": "application/json",
        "Idempotency-Key": f"{call['topic']}-{call['partition_no']}-{call['offset_no']}",
    }
    try:
        connection.request("POST", target, call["body"].encode(), headers)
        response = connection.getresponse()
        response.read()
    except (OSError, http.client.HTTPException):
        connection.close()
        return None
    return response.status
