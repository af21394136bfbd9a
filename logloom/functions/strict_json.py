"""Strict JSON (RFC 8259) parsing for documents of any size and depth, built on ``from_json``.

On its own, ``from_json`` ignores trailing characters, normalizes numbers (``1.50`` becomes ``1.5``)
and cannot distinguish a nested object from a string that looks like one. To work around this, a
regex first converts every string, number and boolean to a string prefixed with a tag. A parsed
member is then a tagged scalar, the JSON text of a nested object or array, or null.

The parser also rejects very long member names and deeply nested values. No job reads either, so
they are fully validated and then emptied, leaving all other members unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = "="
_STRING = r'"((?:[^"\\]+|\\.?)*+)"?+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_LONG_NAME = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){1000,}+"(?=\s*+:)'
# Unquoted member names are left unquoted so they still fail to parse.
_SCALAR = rf"(?s){_LONG_NAME}|{_STRING}|({_NUMBER}|true|false)(?!\s*+:)"

_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = rf"(?=\\u.[89abAB]..\\u.[c-fC-F]){_SURROGATE}{_SURROGATE}"
_UP_TO_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)

_UNLIMITED = str(2**31 - 1)
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
_OPTIONS_SQL = f"map{sum(_OPTIONS.items(), ())}"

# The parser can skip values of any depth, but can only serialize up to 1,000 nesting levels.
_MAX_PRESERVED_DEPTH = 500
_BRACKET_OR_REST = r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++|.'


def parse_object(json_column: str) -> Column:
    """Parse a JSON column into a map, or return null unless it holds exactly one JSON object.

    The document is parsed as the first item of an array. The second item is a sentinel with an
    untagged member, which no document can contain, so finding it rules out trailing content.
    Unpaired surrogate escapes are replaced with U+FFFD.
    """
    sanitized_sql = (
        f"regexp_replace({json_column}, r'{_UP_TO_LONE_SURROGATE}', '$1\ufffd')"
    )
    tagged_sql = f"""regexp_replace({sanitized_sql}, r'{_SCALAR}', '"{_TAG}$1$2"')"""
    map_type = "MAP<STRING, STRING>"
    validation_type = "STRUCT<end: STRING>"
    parsed_sql = f"""coalesce(
        {_first_item_sql("pair", map_type)},
        CASE WHEN octet_length(pair) > {_MAX_PRESERVED_DEPTH}
            AND {_first_item_sql("pair", validation_type)} IS NOT NULL
            THEN {_first_item_sql(_truncate_nesting_sql(_MAX_PRESERVED_DEPTH, "pair"), map_type)} END)"""
    return F.expr(
        _let_sql("pair", f"""concat('[', {tagged_sql}, ',{{"end":""}}]')""", parsed_sql)
    )


def parse_nested_object(item: Column) -> Column:
    """Parse a member or array item into a map, or return null if it is not an object."""
    return F.when(
        item.startswith("{"), F.from_json(item, "MAP<STRING, STRING>", _OPTIONS)
    )


def parse_nested_array(item: Column) -> Column:
    """Parse a member or array item into an array, or return null if it is not an array."""
    return F.when(item.startswith("["), F.from_json(item, "ARRAY<STRING>", _OPTIONS))


def get_member(members: str, name: str) -> Column:
    """Return the last value for ``name``. Parsed maps keep duplicate keys in document order."""
    reverse_position = f"array_position(reverse(map_keys({members})), '{_TAG}{name}')"
    return F.expr(f"get(reverse(map_values({members})), int({reverse_position}) - 1)")


def has_other_members(members: str, allowed_names: tuple[str, ...]) -> Column:
    """Check whether an object has any member not in ``allowed_names``."""
    allowed_sql = ", ".join(f"'{_TAG}{name}'" for name in allowed_names)
    return F.expr(f"size(array_except(map_keys({members}), array({allowed_sql}))) > 0")


def scalar_text(item: str) -> Column:
    """Return a string's value or the original text of a number or boolean, otherwise null."""
    return F.expr(f"if(startswith({item}, '{_TAG}'), substr({item}, 2), NULL)")


def is_nested(item: str) -> Column:
    """Check whether a member is an object or array. Null input returns null."""
    return F.expr(f"NOT startswith({item}, '{_TAG}')")


def _first_item_sql(pair_sql: str, item_type: str) -> str:
    items_sql = f"from_json({pair_sql}, 'ARRAY<{item_type}>', {_OPTIONS_SQL})"
    return _let_sql(
        "items", items_sql, "if(get(items, 1)['end'] IS NULL, NULL, get(items, 0))"
    )


def _truncate_nesting_sql(depth: int, json_sql: str) -> str:
    """Build SQL that empties the objects and arrays at ``depth`` while keeping the JSON valid."""
    depth_delta_sql = "CASE WHEN piece IN ('[', '{') THEN 1 WHEN piece IN (']', '}') THEN -1 ELSE 0 END"
    boundaries_sql = f"""aggregate(
        transform(pieces, piece -> {depth_delta_sql}),
        struct(0 AS depth, 1 AS place, array(1) AS edges),
        (walk, change) -> struct(
            walk.depth + change AS depth,
            walk.place + 1 AS place,
            if(change != 0 AND walk.depth + greatest(change, 0) = {depth},
                concat(walk.edges, array(walk.place)), walk.edges) AS edges),
        walk -> concat(walk.edges, array(size(pieces))))"""
    truncated_sql = """array_join(flatten(transform(
        sequence(0, size(edges) - 1, 2), n -> slice(pieces, edges[n], edges[n + 1] - edges[n] + 1)
    )), '')"""
    tokens_sql = f"regexp_extract_all({json_sql}, r'{_BRACKET_OR_REST}', 0)"
    return _let_sql(
        "pieces", tokens_sql, _let_sql("edges", boundaries_sql, truncated_sql)
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
