"""Row-level transformations on decoded logs. All are shuffle-free and run in batch or streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import anagram_key, upper_case
from logloom.schemas import MESSAGE, PERSON, POSITION_COLUMNS, RecordType

# Matches decoded person records whose key equals their id. A null key or value never matches.
KEY_MATCHES_ID = "key_text = person_id"


def upper_values(df: DataFrame) -> DataFrame:
    """Uppercase ``value_text``, leaving the key unchanged."""
    return df.withColumn("value_text", upper_case("value_text"))


def upper_fields(df: DataFrame, record_type: RecordType = PERSON) -> DataFrame:
    """Uppercase every string field of a record, leaving the key unchanged."""
    string_cols = [
        field.column for field in record_type.fields if field.kind == "string"
    ]
    return df.withColumns({column: upper_case(column) for column in string_cols})


def key_by_anagram(df: DataFrame) -> DataFrame:
    """Drop tombstones and key each text by its sorted letters, so that anagrams share a key."""
    # The fallback is never used. It marks the key as non-nullable for the optimizer, so downstream
    # null checks do not sort the letters again.
    key = F.coalesce(anagram_key("value_text"), F.lit(""))
    return df.filter("value_text IS NOT NULL").withColumn("key_text", key)


def key_by_name(people: DataFrame) -> DataFrame:
    """Key each person record by name."""
    return people.withColumn("key_text", F.col("person_name"))


def key_by_id(df: DataFrame, record_type: RecordType = MESSAGE) -> DataFrame:
    """Key each record by its ``id`` field."""
    (id_column,) = (field.column for field in record_type.fields if field.name == "id")
    return df.withColumn("key_text", F.col(id_column))


def filter_key_matches_id(people: DataFrame) -> DataFrame:
    """Keep person records whose key equals their id."""
    return people.filter(KEY_MATCHES_ID)


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Select the decoded message fields and the position columns that define their order."""
    return messages.select(*POSITION_COLUMNS, *MESSAGE.columns)


def with_audit_line(people: DataFrame) -> DataFrame:
    """Add an ``audit_line`` column formatted as 'id name lastname'."""
    return people.withColumn("audit_line", F.concat_ws(" ", *PERSON.columns))
