"""Strict parsing of lines that should each contain exactly one JSON object."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    btrim,
    concat,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from stargrove.functions.numbers import as_column, once

FIELD_TYPE = "struct<field_name: string, json_type: string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
# Matches values that ``from_json`` may have reserialized from a number, an array or an object.
_RESERIALIZED_PATTERN = r'\A(?:[\[{].*[\]}]|-?[0-9][0-9.E+-]*+|"?-?Infinity"?)\z'


def parse_object(line: Column | str, schema: str, sentinel_field: str) -> Column:
    """Parse a line into a struct or map of strings; return null unless it is one JSON object.

    ``from_json`` stops after the first value and so accepts trailing garbage. To detect this, the
    line is wrapped in an array, followed by a sentinel object with the line's hash under
    ``sentinel_field``. The sentinel is the second element only if the line has no trailing content.
    """

    def parse(text: Column) -> Column:
        sentinel = xxhash64(text).cast("string")
        wrapped = concat(
            lit("["), text, lit(f',{{"{sentinel_field}":"'), sentinel, lit('"}]')
        )
        return once(
            from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS),
            lambda values: when(
                get(values, 1)[sentinel_field] == sentinel, get(values, 0)
            ),
        )

    return once(as_column(line), parse)


def raw_field_value(line: Column | str, name: str, parsed: Column) -> Column:
    """Return a field from :func:`parse_object`, using the original JSON text for non-strings.

    The parser reserializes such values, which would make the ids ``1.50`` and ``1.5`` collide. A
    line is rescanned only if its value may have been reserialized.
    """

    def matches_name(member: Column) -> Column:
        return array_contains(
            json_object_keys(concat(lit("{"), member, lit("}"))), name
        )

    last_match = try_element_at(F.filter(_object_members(line), matches_name), lit(-1))
    value_text = regexp_replace(last_match, rf"\A\s*+{_STRING_LITERAL}\s*+:", "")
    raw_value = once(
        btrim(value_text, lit(" \t\r\n")),
        lambda text: when(text.startswith('"'), parsed).otherwise(text),
    )
    return when(parsed.rlike(f"(?s){_RESERIALIZED_PATTERN}"), raw_value).otherwise(
        parsed
    )


def field_types(line: Column | str) -> Column:
    """Return the name and JSON type of each top-level field, or null if the line is not an object.

    Parsing into strings loses the difference between ``5`` and ``"5"``, so every string literal
    is first prefixed with a marker that no other JSON value starts with.
    """
    marked = regexp_replace(line, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    fields = once(
        parse_object(marked, "map<string,string>", "end"), _deduplicate_fields
    )
    return transform(
        fields,
        lambda field: struct(substr(field["key"], lit(2)), _json_type(field["value"])),
    ).cast(f"array<{FIELD_TYPE}>")


def _object_members(line: Column | str) -> Column:
    """Split a well-formed JSON object into its raw top-level ``"name": value`` members."""

    def consume_token(state: Column, token: Column) -> Column:
        depth, member, members = (
            state[name] for name in ("depth", "member", "members")
        )
        next_depth = (
            depth + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
        )
        is_member_end = (depth == 1) & token.isin(",", "}")
        return struct(
            next_depth.alias("depth"),
            when(is_member_end | (depth == 0), "")
            .otherwise(concat(member, token))
            .alias("member"),
            when(is_member_end, array_append(members, member))
            .otherwise(members)
            .alias("members"),
        )

    token_pattern = rf'{_STRING_LITERAL}|[\[\]{{}},]|[^"\[\]{{}},]++'
    initial_state = expr(
        "struct(0 AS depth, '' AS member, CAST(array() AS array<string>) AS members)"
    )
    return aggregate(
        regexp_extract_all(line, lit(token_pattern), 0), initial_state, consume_token
    )["members"]


def _deduplicate_fields(fields: Column) -> Column:
    names = map_keys(fields)
    entries = map_entries(fields)
    last_entries = F.filter(
        reverse(entries),
        lambda entry, index: array_position(reverse(names), entry["key"]) == index + 1,
    )
    return when(size(array_distinct(names)) == size(names), entries).otherwise(
        last_entries
    )


def _json_type(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    return (
        when(marked_value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
