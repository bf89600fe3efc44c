"""Test physical plan properties whose effects are only noticeable at scale."""

import pytest

from forecourt.operators.keyed import filter_by_ids
from forecourt.operators.messages import decode_detail_messages
from forecourt.session import session_settings
from forecourt.sources.topics import DETAIL_TOPIC, read_topic
from tests.comparison import to_sorted_rows
from tests.tables import make_df


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        with session_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_filters_do_not_duplicate_json_parsing(spark, small_dir, plan_of):
    details = (
        decode_detail_messages(read_topic(spark, small_dir, DETAIL_TOPIC))
        .dropna()
        .filter("total > 0")
    )
    assert plan_of(details).count("from_json") == 1


def test_outlier_id_does_not_cause_full_table_scan(spark, tmp_path, plan_of):
    spark.range(1_000_000).write.parquet(f"{tmp_path}/rows")
    ids = [(5,), *((i,) for i in range(999_000, 999_010))]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = filter_by_ids(
            spark.read.parquet(f"{tmp_path}/rows"),
            "id",
            make_df(spark, [*ids, (None,)], "id long"),
        )
    plan = plan_of(result)
    assert "LessThanOrEqual(id,5)" in plan and "GreaterThanOrEqual(id,999000)" in plan
    assert to_sorted_rows(result) == ids
