import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.queries import passage_removals
from forecourt.llm.repeated_passages import SortBudget, remove_repeated_passages
from forecourt.llm.snippets import UNDECIDED, Snippets, WindowConfig
from forecourt.llm.suffix_sort import equal_prefix_groups
from tests.comparison import to_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_text_df,
    generate_text,
    collect_records,
    read_texts,
)


def remove_by_brute_force(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple[list, bytes]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + length] = b"x" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def get_spans_and_kept_text(row: dict) -> tuple[list, bytes]:
    return [(span["start"], span["end"]) for span in row["spans"]], row["kept"]


def test_removals_match_brute_force(spark, corpus):
    texts, expected = read_texts(corpus), []
    for doc_id, (spans, kept_text) in remove_by_brute_force(texts).items():
        size = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_text),
                len(spans),
                sha256(kept_text).hexdigest(),
            )
        )
    assert to_sorted_rows(passage_removals(spark, corpus)) == expected


@pytest.mark.parametrize("length", [16, 50, 131])
def test_matches_brute_force_with_multiple_passes_and_skewed_anchors(spark, length):
    rng = random.Random(length)
    base_text = generate_text(rng, 150)
    shared_line = generate_text(rng, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(mutate_text(rng, base_text, 6) for _ in range(40)),
    ]
    texts += [
        f"{generate_text(rng, 10)} {shared_line} {generate_text(rng, 10)} {shared_line}"
        for _ in range(100)
    ]
    texts += [
        generate_text(rng, 3) + "é\x00"[n % 2] * (40 + 9 * n) + (shared_line * n)[n:]
        for n in range(30)
    ]
    texts += ["".join(rng.choices("éè", weights=[30, 1], k=300)) for _ in range(20)]
    rng.shuffle(texts)
    budget = SortBudget(bucket_windows=2_000, fan_out=4, scans=2)
    actual = collect_records(
        remove_repeated_passages(
            make_text_df(spark, list(enumerate(texts))), length, budget
        )
    )
    expected = remove_by_brute_force(dict(enumerate(texts)), length)
    assert {row["doc_id"]: get_spans_and_kept_text(row) for row in actual} == expected


def test_handles_boundary_cases_and_null_or_duplicate_ids(spark):
    rng = random.Random(0)
    a, b, c, d = (rng.randbytes(25).hex() for _ in range(4))
    rows = [
        (1, f"{a}|{b}|{a}"),
        (2, a[:49]),
        (3, a + b),
        (4, c[:25]),
        (5, c[25:]),
        (6, c),
        (6, c),
    ]
    rows += [(None, d), (7, d), (7, "other")]
    actual = [
        (row["doc_id"], *get_spans_and_kept_text(row))
        for row in collect_records(remove_repeated_passages(make_text_df(spark, rows)))
    ]
    assert len(actual) == len(rows)
    assert sorted(row for row in actual if row[1]) == [
        (3, [(0, 100)], b""),
        (7, [(0, 50)], b""),
    ]


def test_scatter_rebalances_skewed_anchor_and_collapse_deduplicates_snippets():
    rng = random.Random(0)
    window_config = WindowConfig(50, 64)
    keys = range(64)
    shared_line = b"a line that all of them share, word for word"
    texts = [rng.randbytes(30) + shared_line + rng.randbytes(30) for _ in range(300)]
    data = np.frombuffer(b"".join(texts * 2), np.uint8)
    doc_offsets = np.arange(0, len(data) + 1, len(texts[0]))
    raw_snippets = Snippets.cut(
        window_config, data, doc_offsets, np.arange(600), range(len(data) - 49), keys
    )

    def get_bucket_loads(snippets: Snippets) -> np.ndarray:
        return np.bincount(snippets.key, snippets.count * (snippets.fate == UNDECIDED))

    before = get_bucket_loads(raw_snippets.collapse())
    after = get_bucket_loads(
        raw_snippets.collapse().scatter(
            np.flatnonzero(before > 2 * before.mean()), keys
        )
    )
    assert before.sum() == after.sum() == get_bucket_loads(raw_snippets).sum() / 2
    assert before.max() > 8 * before.mean() and after.max() < 3 * after.mean()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
)
def test_radix_sort_returns_only_repeated_prefixes_in_order(values, depth):
    data = bytes(values)
    suffixes = np.arange(len(values) - depth + 1)
    order, group_bounds = equal_prefix_groups(
        np.frombuffer(data + b"spare!!", np.uint8), suffixes, suffixes * 0, depth
    )
    prefixes = [data[offset : offset + depth] for offset in suffixes]
    assert [prefixes[offset] for offset in order] == sorted(
        prefix for prefix in prefixes if prefixes.count(prefix) > 1
    )
    assert [prefixes[offset] for offset in order[group_bounds[:-1]]] == sorted(
        {prefixes[offset] for offset in order}
    )
