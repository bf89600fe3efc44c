"""Strict parsing of flat JSON row images.

A field that is missing or doesn't match its type becomes null without affecting the other fields. The whole
row is null when the text isn't exactly one well-formed JSON object.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    btrim,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode_outer,
    expr,
    from_json,
    get,
    get_json_object,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from forecourt.schemas import DATE, INT, TEXT, columns

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# The parser rejects any input containing a 1,000-digit number. A 300-digit number is already out of range.
_LONG_DIGITS = r"\d{300}"

# The sentinel is random so that a message cannot spoof the end of the input.
_END_SENTINEL = uuid4().hex

# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def parse_json_row(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct of ``schema``, with dates left as epoch days; see ``row_fields``.

    ``from_json`` alone ignores trailing content and can't distinguish ``{}`` from malformed input. The text is
    therefore wrapped in an array with a trailing sentinel, and is valid only if the parser reaches the sentinel.

    The result is a generator that emits exactly one row. Spark doesn't push filters through a generator, so the
    text is parsed once, regardless of how many predicates are later applied to its fields.
    """
    wire_types = {
        field.name: INT if field.dataType == DATE else field.dataType
        for field in schema
    }
    truncated = regexp_replace(text, rf"({_LONG_DIGITS})\d+", "$1")
    sanitized = when(octet_length(text) < 1000, text).otherwise(truncated)
    wrapped = concat(lit("["), sanitized, lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
    parsed = from_json(
        wrapped, ArrayType(columns(**wire_types, _end=TEXT)), _STRICT_JSON_OPTIONS
    )

    def extract_valid_row(elements: Column) -> Column:
        row = _preserve_raw_text(
            get(elements, 0),
            text,
            [field.name for field in schema if field.dataType == TEXT],
        )
        return when(
            (size(elements) == 2) & (get(elements, 1)["_end"] == _END_SENTINEL), row
        )

    return explode_outer(transform(array(parsed), extract_valid_row))


def parse_json_members(text: Column) -> Column:
    """Return the ``name`` and raw ``value`` of each top-level member of a well-formed JSON object, in order."""
    tokens = regexp_extract_all(
        text, lit(rf'[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++'), 0
    )

    # Delimit members with the null character, which JSON allows only in escaped form.
    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        delimited = regexp_replace(token, rf'\G((?:{_STRING}|[^",]++)*+),', "$1\x00")
        fragment = (
            when(least(depth, acc["depth"]) == 0, "")
            .when(depth == 1, delimited)
            .otherwise(token)
        )
        return struct(
            depth.alias("depth"), concat(acc["members"], fragment).alias("members")
        )

    def parse_member(member: Column) -> Column:
        value = regexp_replace(btrim(member, lit(" \t\r\n")), rf"^{_STRING}\s*:\s*", "")
        return struct(
            _decode_json_string(regexp_extract(member, _STRING, 0)).alias("name"),
            value.alias("value"),
        )

    members = aggregate(
        tokens, expr("named_struct('depth', 0, 'members', '')"), consume_token
    )["members"]
    return transform(regexp_extract_all(members, lit(r'"[^\x00]++'), 0), parse_member)


def row_fields(row: str, schema: StructType) -> list[Column]:
    """Return the typed columns of a struct produced by ``parse_json_row``."""
    return [
        (
            _as_date(col(row)[field.name])
            if field.dataType == DATE
            else col(row)[field.name]
        ).alias(field.name)
        for field in schema
    ]


def _as_date(days: Column) -> Column:
    return when(days.between(_FIRST_DAY, _LAST_DAY), date_from_unix_date(days))


def _preserve_raw_text(row: Column, text: Column, names: list[str]) -> Column:
    """Preserve the raw JSON of numbers, arrays and objects in text fields; the parser turns ``1.50`` into ``1.5``.

    Only rows with a text field that looks like one of these values are parsed a second time.
    """
    if not names:
        return row

    def restore_raw_values(members: Column) -> Column:
        restored = row
        for name in names:
            raw = get(
                members["value"],
                (array_position(members["name"], name) - 1).cast("int"),
            )
            value = when(raw.startswith('"'), _decode_json_string(raw)).when(
                raw != "null", raw
            )
            restored = restored.withField(name, value)
        return restored

    needs_reparse = concat_ws("\x00", *(row[name] for name in names)).rlike(
        rf'(?:^|\x00)[-\d\[{{"]|{_LONG_DIGITS}'
    )
    return when(
        needs_reparse,
        transform(array(reverse(parse_json_members(text))), restore_raw_values)[0],
    ).otherwise(row)


def _decode_json_string(string: Column) -> Column:
    return get_json_object(concat(lit("["), string, lit("]")), "$[0]")
