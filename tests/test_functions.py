"""Tests for column expressions. The malformed JSON and CSV inputs are synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from forecourt.functions.clock import (
    day_suffix,
    month_label,
    time_bucket_start,
    utc_date,
)
from forecourt.functions.csv_fields import (
    parse_csv_fields,
    has_valid_quoting,
    strip_carriage_return,
)
from forecourt.functions.json_rows import parse_json_row, row_fields
from forecourt.functions.sales import full_name, remaining_stock
from forecourt.schemas import BIGINT, DATE, INT, TEXT, columns
from tests.comparison import to_sorted_rows
from tests.tables import make_df

JSON_SCHEMA = columns(id=BIGINT, count=INT, label=TEXT, day=DATE)


def parse_json(spark, texts):
    parsed_df = make_df(spark, [(text,) for text in texts], "text string").withColumn(
        "row", parse_json_row(col("text"), JSON_SCHEMA)
    )
    rows = parsed_df.select(
        "text", col("row").isNotNull(), *row_fields("row", JSON_SCHEMA)
    ).collect()
    return {
        text: tuple(fields) if is_object else None for text, is_object, *fields in rows
    }


def test_invalid_json_field_is_null_and_valid_fields_are_preserved(spark):
    expected = {
        '{"id":9007199254740993,"count":-2,"label":"a\\u00e9\\n ","day":19904}': (
            2**53 + 1,
            -2,
            "aé\n ",
            date(2024, 6, 30),
        ),
        '{\n "other": {"id": 5},\n "count": 2,\n "id": 1\n}': (1, 2, None, None),
        '{"id":"1","count":2}': (None, 2, None, None),
        '{"id":1.0,"count":1e2,"label":"x"}': (None, None, "x", None),
        '{"count":2147483648,"id":1}': (1, None, None, None),
        '{"count":[1,{"id":3}],"id":1}': (1, None, None, None),
        '{"ID":1,"day":2147483647}': (None, None, None, None),
        "{}": (None, None, None, None),
        '{"other":{"label":"a"},"label":1.50,"more":[{"label":2}]}': (
            None,
            None,
            "1.50",
            None,
        ),
        '{"label":1.0,"l\\u0061bel" : 2.50 }': (None, None, "2.50", None),
        '{"label":"007\\t\\"x\\", y"}': (None, None, '007\t"x", y', None),
        f'{{"id":1,"count":{"9" * 1200},"label":"x{"8" * 1200}"}}': (
            1,
            None,
            "x" + "8" * 1200,
            None,
        ),
    }
    assert parse_json(spark, expected) == expected


def test_string_field_preserves_raw_json_of_non_string_values(spark):
    values = ["1.50", "1e3", "-0", "123456789012345678901234567890", "true", "[1,2]"]
    values += [
        "[1.50, 2]",
        '{"label":7}',
        '[ "],{\\"", {"a": [1e999, {}]} ]',
        "9" * 1200,
    ]
    parsed = parse_json(spark, [f'{{"label": {value}}}' for value in values])
    assert [fields[2] for fields in parsed.values()] == values


def test_row_is_null_unless_input_is_single_json_object(spark):
    texts = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        '[{"id":1}]',
        '{"id":1',
        '{"id":1,"label":"ca',
        "{'id':1}",
    ]
    texts += [
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        '{"id":1,}',
        '{"id":01}',
        '{"id":NaN}',
        '{"id":1},{"_end":true}] junk',
    ]
    assert parse_json(spark, texts) == dict.fromkeys(texts)


def test_csv_fields_are_parsed_strictly_by_position(spark):
    expected = {
        "1,-02,plain ,2024-02-29\r": (True, 1, -2, "plain ", date(2024, 2, 29)),
        '"1","2","a, ""b""","2024-06-30",extra': (
            True,
            1,
            2,
            'a, "b"',
            date(2024, 6, 30),
        ),
        ' 1,+2,"",2023-02-29': (True, None, None, None, None),
        "1.0,2147483648,,2024-6-3": (True, None, None, None, None),
        "١,2": (True, None, 2, None, None),
        "": (True, None, None, None, None),
        '1,2,a"b,2024-06-30': (False, 1, 2, None, None),
        '1,"2': (False, 1, None, None, None),
        '1,2,"' + '""' * 50_000 + '"' + ",x" * 50_000: (True, 1, 2, '"' * 50_000, None),
    }
    line = strip_carriage_return("text")
    parsed_df = make_df(spark, [(text,) for text in expected], "text string").select(
        "text", has_valid_quoting(line), *parse_csv_fields(line, JSON_SCHEMA)
    )
    assert {text: tuple(fields) for text, *fields in parsed_df.collect()} == expected


def test_dates_and_time_buckets_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 6, 3, 0, 0, 5, tzinfo=UTC),
    ]
    day = utc_date("ts")
    df = make_df(spark, [(timestamp,) for timestamp in timestamps], "ts timestamp")
    assert to_sorted_rows(
        df.select(day, time_bucket_start("ts", 5), day_suffix(day), month_label(day))
    ) == [
        (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, 59, 55),
            "31_12_1969",
            "1969-12",
        ),
        (date(2024, 6, 3), datetime(2024, 6, 3, 0, 0, 5), "3_6_2024", "2024-06"),
    ]


def test_full_name_and_remaining_stock_propagate_nulls(spark):
    df = make_df(
        spark,
        [("Ada ", "Quill", -(2**31), 1), ("Bo", None, None, 1)],
        "a string, b string, stock int, sold int",
    )
    assert to_sorted_rows(
        df.select(full_name("a", "b"), remaining_stock("stock", "sold"))
    ) == [
        (None, None),
        ("Ada  Quill", -(2**31) - 1),
    ]
