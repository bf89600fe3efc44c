"""Strict positional parsing of a single CSV line.

``from_csv`` tolerates malformed quoting and parses numbers and dates leniently. A loader that commits whole files
must reject such input, so fields are extracted and validated with regular expressions. The patterns use possessive
quantifiers, which keeps matching linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, replace
from pyspark.sql.types import DataType, StructType

from forecourt.schemas import DATE, TEXT

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"\A-?[0-9]+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_carriage_return(line: Column | str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return regexp_replace(line, r"\r\z", "")


def has_valid_quoting(line: Column) -> Column:
    """Check that every field either contains no quotes or is quoted with its inner quotes doubled."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def parse_csv_fields(line: Column, schema: StructType) -> list[Column]:
    """Parse the line's leading fields into the columns of ``schema``. Missing, empty or invalid values become null."""
    return [
        strict_cast(_extract_field(line, position), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a string to an in-range integer (optional minus and digits) or a valid ``yyyy-MM-dd`` date, else null."""
    if data_type == TEXT:
        return value
    return regexp_extract(
        value, _ISO_DATE if data_type == DATE else _INTEGER, 0
    ).try_cast(data_type)


def _extract_field(line: Column, position: int) -> Column:
    raw = regexp_extract(line, rf"\A(?:{_FIELD},){{{position}}}({_FIELD})(?:,|\z)", 1)
    unquoted = replace(regexp_replace(raw, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(unquoted, lit(""))
