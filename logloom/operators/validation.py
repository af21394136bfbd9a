"""Parse JSON request bodies and store dumps into messages, and validate required fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import strict_json
from logloom.operators.barrier import with_struct_fields
from logloom.schemas import MESSAGE, RecordType

# HTTP status codes returned for a posted message.
ACCEPTED_STATUS = 202
REJECTED_STATUS = 400

# Filter conditions for validated requests and dump entries.
ACCEPTED_CONDITION = "reason IS NULL"
REJECTED_CONDITION = "reason IS NOT NULL"


def validate_messages(requests: DataFrame) -> DataFrame:
    """Validate each JSON ``body`` and add the message fields, ``status_code`` and ``reason``.

    A valid body is a single strict JSON object with exactly the four message fields. Numbers and
    booleans keep their literal text, and duplicate keys use the last value. For an invalid body,
    ``reason`` is the first match among ``malformed``, ``unknown_field``, ``bad_type`` and
    ``missing_<name>``.
    """
    field_names = tuple(field.name for field in MESSAGE.fields)
    has_nested_value = F.greatest(
        *(strict_json.is_nested(f"_given_{name}") for name in field_names)
    )
    reason = (
        F.when(F.col("_members").isNull(), "malformed")
        .when(strict_json.has_other_members("_members", field_names), "unknown_field")
        .when(has_nested_value, "bad_type")
        .otherwise(F.concat(F.lit("missing_"), first_missing_field(MESSAGE)))
    )
    parsed_df = _with_message_fields(requests, strict_json.parse_object("body"))
    validated_df = with_struct_fields(parsed_df, F.struct(reason.alias("reason")))
    status_expr = (
        f"if({ACCEPTED_CONDITION}, {ACCEPTED_STATUS}, {REJECTED_STATUS}) AS status_code"
    )
    return validated_df.select(
        *requests.columns, *MESSAGE.columns, F.expr(status_expr), "reason"
    )


def get_accepted_messages(requests: DataFrame) -> DataFrame:
    """Return the valid requests with their parsed message fields."""
    return (
        validate_messages(requests)
        .filter(ACCEPTED_CONDITION)
        .drop("status_code", "reason")
    )


def explode_dump_entries(dumps: DataFrame) -> DataFrame:
    """Explode the ``{"messages": [...]}`` documents in ``dump_json`` into one row per entry.

    Rows have ``dump_id``, a zero-based ``entry_no``, the message fields and, if rejected, a
    ``reason``: ``not_an_object``, ``missing_id`` or ``unusable_dump`` (one row per document without
    a messages array). Parsing is lenient: nested values become null and unknown fields are ignored.
    """
    entries_array = strict_json.parse_nested_array(F.col("_list"))
    entries = (
        dumps.select("dump_id", strict_json.parse_object("dump_json").alias("_members"))
        .select(
            "dump_id", strict_json.get_member("_members", "messages").alias("_list")
        )
        .select("dump_id", entries_array.alias("_entries"))
        .selectExpr(
            "dump_id",
            "_entries IS NOT NULL AS _usable",
            "coalesce(_entries, array(NULL)) AS _entries",
        )
        .selectExpr("dump_id", "_usable", "posexplode(_entries) AS (_place, _entry)")
    )
    reason = (
        F.when(~F.col("_usable"), "unusable_dump")
        .when(F.col("_members").isNull(), "not_an_object")
        .when(F.col("msg_id").isNull(), "missing_id")
    )
    parsed_df = _with_message_fields(
        entries, strict_json.parse_nested_object(F.col("_entry"))
    )
    return with_struct_fields(parsed_df, F.struct(reason.alias("reason"))).selectExpr(
        "dump_id", "if(_usable, _place, NULL) AS entry_no", *MESSAGE.columns, "reason"
    )


def first_missing_field(record_type: RecordType) -> Column:
    """Return the name of a record's first null field, or null if the record is complete."""
    when_clauses = " ".join(
        f"WHEN {field.column} IS NULL THEN '{field.name}'"
        for field in record_type.fields
    )
    return F.expr(f"CASE {when_clauses} END")


def require_complete(df: DataFrame, record_type: RecordType) -> DataFrame:
    """Return all rows unchanged, failing the job if any required field is null."""
    missing_field = first_missing_field(record_type)
    error_message = F.concat(F.lit("required field is null: "), missing_field)
    return df.filter(F.assert_true(missing_field.isNull(), error_message).isNull())


def _with_message_fields(df: DataFrame, members: Column) -> DataFrame:
    fields_by_raw_col = {f"_given_{field.name}": field for field in MESSAGE.fields}
    raw_values = {
        raw_col: strict_json.get_member("_members", field.name)
        for raw_col, field in fields_by_raw_col.items()
    }
    text_values = {
        field.column: strict_json.scalar_text(raw_col)
        for raw_col, field in fields_by_raw_col.items()
    }
    return (
        df.withColumn("_members", members)
        .withColumns(raw_values)
        .withColumns(text_values)
    )
