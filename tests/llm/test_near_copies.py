import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from forecourt.llm import group_links, near_copies
from forecourt.llm.near_copies import SimilarityConfig, find_near_duplicates
from forecourt.llm.prefix_filter import regroup_by_rare_elements
from forecourt.llm.queries import near_copy_components
from forecourt.llm.set_sketch import JointEstimate, merge, compute_sketch
from forecourt.plain_sql import load_sql
from forecourt.session import session_settings
from tests.comparison import assert_matches_sql, to_sorted_rows
from tests.llm.samples import mutate_text, make_text_df, generate_text, read_texts


def components_by_brute_force(
    texts: dict[int, str | None], threshold_percent: int
) -> list[tuple]:
    shingles, roots = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
    for a, b in combinations(texts, 2):
        if (
            shingles[a]
            and roots[a] != roots[b]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_percent * len(shingles[a] | shingles[b])
        ):
            low, high = sorted([roots[a], roots[b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_components_match_brute_force(spark, corpus):
    assert to_sorted_rows(
        near_copy_components(spark, corpus)
    ) == components_by_brute_force(read_texts(corpus), 85)


def test_components_match_reference_sql(spark, small_dir):
    assert_matches_sql(
        near_copy_components(spark, small_dir),
        small_dir,
        load_sql("near_copy_components"),
    )


@pytest.mark.parametrize("few_stray_blocks", [0, 1_000])
def test_splitting_groups_into_blocks_preserves_components(
    spark, monkeypatch, few_stray_blocks
):
    monkeypatch.setattr(group_links, "_FEW_STRAY_BLOCKS", few_stray_blocks)
    monkeypatch.setattr(near_copies, "_SKETCHES_PER_BLOCK", 25)
    monkeypatch.setattr(near_copies, "_TEXTS_PER_BLOCK", 15)
    rng = random.Random(0)
    base_text = generate_text(rng, 130)
    chain = [generate_text(rng, 100)]
    shared_prefix = generate_text(rng, 60)
    while len(chain) < 50:
        chain.append(mutate_text(rng, chain[-1], 1))
    borderline_variants = [
        mutate_text(rng, base_text, rng.randint(0, 4)) for _ in range(120)
    ]
    indirect_variants = [mutate_text(rng, text, 1) for text in borderline_variants[:40]]
    texts = [
        *chain,
        *borderline_variants,
        *indirect_variants,
        *(f"{shared_prefix} {generate_text(rng, 9)}" for _ in range(60)),
    ]
    rng.shuffle(texts)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = to_sorted_rows(
            find_near_duplicates(
                make_text_df(spark, list(enumerate(texts))), SimilarityConfig(85)
            )
        )
    assert actual == components_by_brute_force(dict(enumerate(texts)), 85)


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:89])), (3, " ".join(words[16:]))]
    rows += [
        (None, " ".join(words)),
        (5, "x y"),
        (5, "x y"),
        (5, None),
        (6, "X\ty"),
        (7, "x y x"),
    ]
    assert to_sorted_rows(
        find_near_duplicates(make_text_df(spark, rows), SimilarityConfig(85))
    ) == [
        *[
            (None, 100, None, True),
            (1, 100, 1, True),
            (2, 85, 1, False),
            (3, 84, 3, True),
        ],
        *[
            (5, 0, 5, True),
            (5, 1, 5, True),
            (5, 1, 5, True),
            (6, 1, 5, False),
            (7, 1, 7, True),
        ],
    ]


def test_skewed_doc_id_does_not_overflow_block(spark, monkeypatch):
    def link_with_uniqueness_check(members_df, *args):
        assert (
            members_df.groupBy("group", "doc_id").count().filter("count > 1").isEmpty()
        )
        return group_links.link_within_groups(members_df, *args)

    monkeypatch.setattr(near_copies, "link_within_groups", link_with_uniqueness_check)
    rng = random.Random(0)
    repeated_text, *other_texts = (generate_text(rng, 120) for _ in range(50))
    rows = [(2, text) for text in [repeated_text] * 3_000 + other_texts]
    rows += [
        (1, mutate_text(rng, repeated_text, 1)),
        (3, mutate_text(rng, other_texts[0], 1)),
        (4, generate_text(rng, 120)),
    ]
    counts_df = (
        find_near_duplicates(make_text_df(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert to_sorted_rows(counts_df) == [(1, 1, 1), (2, 1, 3_049), (3, 1, 1), (4, 4, 1)]


def test_large_group_scales_linearly_when_first_member_is_unmatched(spark):
    group_size = 20_000
    block_size = 200
    comparisons = spark.sparkContext.accumulator(0)

    def make_size_matcher(members):
        def match_by_size(index):
            comparisons.add(len(members["size"]))
            return members["size"] == members["size"][index]

        return match_by_size

    members_df = spark.range(group_size).selectExpr(
        "0L AS group", "id AS doc_id", "least(id, 3) AS size", "X'00' AS content"
    )
    members_df = members_df.join(
        members_df.groupBy("group").agg(
            *group_links.group_layout_aggregates(lit(1), block_size)
        ),
        "group",
    )
    num_edges = group_links.link_within_groups(
        members_df, make_size_matcher, lit(1), block_size
    ).count()
    assert group_size - 4 <= num_edges < 1.1 * group_size
    assert comparisons.value < 10 * group_size


def test_prefix_filter_splits_templated_group_and_keeps_true_pairs(spark):
    rows = [
        (row_id, row_id, [*range(90), *range(1_000 * row_id, 1_000 * row_id + 10)])
        for row_id in range(1, 300)
    ]
    # Rows 300 and 1 have a Jaccard similarity of exactly 85%. Row 301 duplicates row 2 and is already linked to it.
    rows += [(300, 300, rows[0][2][15:]), (301, 2, rows[1][2])]
    candidates_df = spark.createDataFrame(
        rows, "row long, label long, elements array<long>"
    )
    assert to_sorted_rows(regroup_by_rare_elements(candidates_df, 85)) == [
        (1, 1),
        (300, 1),
    ]


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 5_000, np.uint64)
    for split in (0, 1, 40, 2_500):
        assert np.array_equal(
            merge(
                compute_sketch(elements[:split], 160),
                compute_sketch(elements[split:], 160),
            ),
            compute_sketch(elements, 160),
        )


@pytest.mark.parametrize(
    "only_first, common, only_second",
    [(3, 17, 0), (75, 850, 75), (300, 400, 300), (9, 0, 9)],
)
def test_joint_estimate_is_accurate_with_no_false_negatives(
    only_first, common, only_second
):
    rng = np.random.default_rng(0)
    true_jaccard = common / (only_first + common + only_second)
    estimates = []
    for _ in range(200):
        elements = rng.integers(0, 2**64, only_first + common + only_second, np.uint64)
        first = elements[: only_first + common]
        second = elements[only_first:]
        estimate = JointEstimate(
            compute_sketch(first, 160),
            len(first),
            compute_sketch(second, 160)[None],
            np.array([len(second)]),
        )
        assert estimate.may_reach(0.85)[0] == (true_jaccard >= 0.85)
        estimates.append(estimate.similarity()[0])
    assert np.mean(estimates) == pytest.approx(true_jaccard, abs=0.01)
    assert np.std(estimates) < 0.045
