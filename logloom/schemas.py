"""The raw log schema and the Avro record types of its values."""

from collections.abc import Hashable
from dataclasses import dataclass

LOG_SCHEMA = (
    "topic STRING, partition_no BIGINT, offset_no BIGINT, created_at TIMESTAMP, "
    "rec_key BINARY, rec_value BINARY"
)
LOG_COLUMNS = (
    "topic",
    "partition_no",
    "offset_no",
    "created_at",
    "rec_key",
    "rec_value",
)

# A position uniquely identifies a record within a log. Ascending positions define "log order".
POSITION_COLUMNS = ("partition_no", "offset_no")

MESSAGE_SCHEMA = "msg_id STRING, msg_from STRING, msg_to STRING, msg_text STRING"
MESSAGE_CONTENT_COLUMNS = ("msg_from", "msg_to", "msg_text")

# The topic that accepted messages are published to.
MESSAGE_TOPIC = "events-message-v1"

REQUEST_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, client_app STRING, body STRING"
)

# The (name, type) of each field in a writer schema, in serialization order.
Layout = tuple[tuple[str, Hashable], ...]


@dataclass(frozen=True)
class Field:
    """A field of a flat Avro record and the column it maps to.

    Fields with a default may be absent from the writer schema; all others are required.
    """

    name: str
    kind: str
    column: str
    default: str | int | bool | None = None


@dataclass(frozen=True)
class RecordType:
    """The fields a job reads or writes, and the schema id used when writing them."""

    schema_id: int
    fields: tuple[Field, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.column for field in self.fields)

    @property
    def layout(self) -> Layout:
        return tuple((field.name, field.kind) for field in self.fields)


# Log record types, each with its registered schema id and its fields in serialization order.
PERSON = RecordType(
    1,
    (
        Field("id", "string", "person_id"),
        Field("name", "string", "person_name"),
        Field("lastname", "string", "lastname"),
    ),
)

DETAILED_PERSON = RecordType(
    389,
    (
        Field("id", "string", "person_id"),
        Field("name", "string", "person_name"),
        Field("middlename", "string", "middlename", default=""),
        Field("lastname", "string", "lastname"),
        Field("birth_year", "int", "birth_year", default=-1),
        Field("verified", "boolean", "verified", default=False),
    ),
)

SUBSCRIBER = RecordType(
    2,
    (
        Field("id", "string", "subscriber_id"),
        Field("name", "string", "subscriber_name"),
        Field("age", "int", "age"),
        Field("is_qa_automation", "boolean", "is_qa_automation"),
    ),
)

MESSAGE = RecordType(
    3,
    (
        Field("id", "string", "msg_id"),
        Field("from", "string", "msg_from"),
        Field("to", "string", "msg_to"),
        Field("text", "string", "msg_text"),
    ),
)

PRIORITY_MESSAGE = RecordType(
    70001,
    (
        Field("id", "string", "msg_id"),
        Field("from", "string", "msg_from"),
        Field("to", "string", "msg_to"),
        Field("priority", "int", "priority", default=3),
        Field("text", "string", "msg_text"),
        Field("urgent", "boolean", "urgent", default=False),
    ),
)

RECORD_TYPES = {
    "person": PERSON,
    "detailed_person": DETAILED_PERSON,
    "subscriber": SUBSCRIBER,
    "message": MESSAGE,
    "priority_message": PRIORITY_MESSAGE,
}
