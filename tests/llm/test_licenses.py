import random
import re
from re import _parser as regex_syntax

from forecourt.llm.license_rules import BASE_PHRASES, NO_LICENSE, RULES
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.queries import document_licenses
from forecourt.plain_sql import load_sql
from tests.comparison import assert_matches_sql
from tests.llm.samples import make_text_df, get_physical_plan, collect_records

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2,apache-2.0",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa-4.0",
    "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 3": "lgpl-3.0",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "Dual licensed: GPLv2 or the new BSD license. All rights reserved.": "all-rights-reserved,bsd-3-clause,gpl-2.0",
    "See https://www.gnu.org/licenses/agpl-3.0.html": "agpl-3.0",
    "This tool is not licensed under the GPL, but it is compatible with the GNU GPL v3.": "",
    "Der Zug kommt mit der general public by nc": "",
}


def generate_matching_text(pattern: regex_syntax.SubPattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    parts = []
    for opcode, value in pattern:
        if opcode is regex_syntax.LITERAL:
            parts.append(chr(value))
        elif opcode is regex_syntax.NOT_LITERAL:
            parts.append("x")
        elif opcode is regex_syntax.IN:
            kind, member = rng.choice(value)
            parts.append(
                chr(rng.randint(*member) if kind is regex_syntax.RANGE else member)
            )
        elif opcode is regex_syntax.BRANCH:
            parts.append(generate_matching_text(rng.choice(value[1]), rng))
        elif opcode is regex_syntax.SUBPATTERN:
            parts.append(generate_matching_text(value[-1], rng))
        else:
            min_repeats, max_repeats, subpattern = value
            parts += [
                generate_matching_text(subpattern, rng)
                for _ in range(
                    rng.randint(min_repeats, min(max_repeats, min_repeats + 3))
                )
            ]
    return "".join(parts)


def detect_by_brute_force(line: str) -> list[tuple]:
    """Apply every rule to the full line without keyword prefiltering, then resolve overlaps pairwise."""
    detections = []
    for priority, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", f" {line} "):
            start, num_words = match.string.count(" ", 0, match.start()), match[
                0
            ].count(" ")
            detections.append((start, -num_words, priority, start + num_words, rule))
    outermost = [
        detection
        for detection in detections
        if not any(
            other[:3] < detection[:3] and other[3] >= detection[3]
            for other in detections
        )
    ]
    return sorted(
        (start, end, rule.label)
        for start, _, _, end, rule in outermost
        if rule.label != NO_LICENSE
        and not any(
            other[0] < end
            and start < other[3]
            and other[4].confidence > rule.confidence
            for other in outermost
        )
    )


def test_base_phrases_match_reference_sql(spark, corpus):
    result_df = document_licenses(spark, corpus)
    assert_matches_sql(
        result_df.drop("labels", "score"), corpus, load_sql("base_license_phrases")
    )
    for row in collect_records(result_df):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_labels_notices_with_most_specific_rule(spark):
    actual = collect_records(
        scan_licenses(make_text_df(spark, list(enumerate(NOTICES))))
    )
    assert {row["text"]: row["labels"] for row in actual} == NOTICES


def test_keyword_prefilter_and_overlap_resolution_match_brute_force(spark):
    rng = random.Random(0)
    examples = [
        (rule, generate_matching_text(regex_syntax.parse(rule.pattern), rng))
        for rule in RULES
        for _ in range(20)
    ]
    assert len(RULES) > 250
    assert [
        (rule, text)
        for rule, text in examples
        if not set(rule.keywords) & set(text.split())
    ] == []

    phrases = [text for _, text in examples] + [
        "4 0",
        "version 2",
        "license",
        "not",
        *BASE_PHRASES,
    ] * 200
    lines = phrases[: len(examples) : 20] + [
        " ".join(rng.choices(phrases, k=12)) for _ in range(150)
    ]
    for row in collect_records(
        scan_licenses(make_text_df(spark, list(enumerate(lines))))
    ):
        actual = [
            (detection["start"], detection["end"], detection["label"])
            for detection in row["detections"]
        ]
        assert actual == detect_by_brute_force(row["text"]), row["text"]


def test_counts_all_repeated_notices_in_long_text(spark):
    [row] = collect_records(
        scan_licenses(make_text_df(spark, [(1, "CC BY-NC 4.0. " * 20_000)]))
    )
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
        100_000,
        20_000,
        0,
        99_995,
    )
    assert len(row["detections"]) == 20_000


def test_counts_overlapping_matches_of_same_phrase(spark):
    [row] = collect_records(
        scan_licenses(
            make_text_df(spark, [(1, "x La la la")]),
            rules=[],
            base_phrases={"la la": "song"},
        )
    )
    assert (row["n_base"], row["first_word"], row["last_word"], row["labels"]) == (
        2,
        1,
        2,
        "song",
    )


def test_physical_plan_has_no_python_udfs(spark, small_dir):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(document_licenses(spark, small_dir))
    )
