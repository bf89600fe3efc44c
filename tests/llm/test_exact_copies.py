import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.exact_copies import find_exact_copies
from forecourt.llm.queries import exact_copy_groups
from forecourt.llm.quotient_filter import QuotientFilter
from forecourt.plain_sql import load_sql
from forecourt.session import session_settings
from tests.comparison import assert_matches_sql
from tests.llm.samples import make_text_df, generate_text, collect_records, write_corpus


def test_duplicate_groups_match_reference_sql(spark, corpus):
    assert_matches_sql(
        exact_copy_groups(spark, corpus), corpus, load_sql("exact_copy_groups")
    )


def test_handles_fingerprint_collisions_and_skew(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, "hot" + " " * (n % 7) + "text" if n % 3 == 0 else generate_text(rng, 2))
        for n in range(900)
    ]
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        result_df = find_exact_copies(
            make_text_df(spark, rows), fingerprint_bits=6
        ).drop("text")
        assert_matches_sql(
            result_df, write_corpus(tmp_path, rows), load_sql("exact_copy_groups")
        )


def test_keeps_one_row_per_group_by_longest_text_then_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\nb"),
        (None, "a\tb"),
        (5, "x"),
        (5, "x"),
        (None, None),
        (7, "a b"),
    ]
    actual = collect_records(find_exact_copies(make_text_df(spark, rows)))
    assert Counter(
        (row["doc_id"], row["keep_id"], row["group_size"], row["kept"])
        for row in actual
    ) == Counter(
        [
            (1, 2, 4, False),
            (3, 2, 4, False),
            (2, 2, 4, True),
            (None, 2, 4, False),
            (5, 5, 2, True),
            (5, 5, 2, False),
        ]
        + [(None, None, 1, True), (7, 7, 1, True)]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.data(), st.sampled_from([2, 5, 12, 32, 63]))
def test_quotient_filter_merge_is_lossless(data, bits):
    value_counts_strategy = st.lists(
        st.tuples(
            st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 256, 5_000])
        ),
        max_size=60,
    )
    parts = [
        [value for value, n in part for _ in range(n)]
        for part in data.draw(st.lists(value_counts_strategy, min_size=1))
    ]
    filters = [
        QuotientFilter.of(np.array(part, np.int64), bits).to_bytes() for part in parts
    ]
    values, counts = QuotientFilter.merged(
        map(QuotientFilter.from_bytes, filters), bits
    ).entries()
    assert list(zip(values.tolist(), counts.tolist())) == sorted(
        Counter(sum(parts, [])).items()
    )


def test_quotient_filter_stores_duplicates_as_counts():
    assert len(QuotientFilter.of(np.full(1_000_000, 12_345), 32).to_bytes()) < 30
