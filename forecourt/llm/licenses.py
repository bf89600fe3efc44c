"""License scanning with prioritized regex rules, using only DataFrame functions and no shuffle.

A keyword prefilter (one hash lookup per word) selects the rules to run on each text, so the cost is nearly
independent of the number of rules. Overlaps are then resolved: a detection contained in another is suppressed, and
when two partially overlap, the one with lower confidence is suppressed.
"""

import json
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from forecourt.llm.license_rules import BASE_PHRASES, NO_LICENSE, RULES, Rule
from forecourt.llm.tasks import let, repartition_if_small, with_struct_fields

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BASE_CONFIDENCE = 0.8
# Marks the start of a match. It is a separator character, so it can't occur inside a word.
_MARK = "<"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan each document's full text and add license detection columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, indexed from 0.

    - ``n_words``: the word count, 0 for null or empty text.
    - ``n_base``: the number of base phrase matches. ``first_word`` and ``last_word`` are the start positions of the
      first and last match (null if there are none), and ``base_labels`` lists the matched labels.
    - ``labels``: the base phrase labels plus the rule labels. Both label lists are deduplicated, sorted and
      comma-separated, and are empty if nothing matched.
    - ``score``: the highest confidence of any reported match, or 0.
    - ``detections``: each rule match, with its ``label`` and word span from ``start`` to ``end`` (exclusive).
    """

    def scan_words(words: Column) -> Column:
        matches = _match_rules(words, rules, base_phrases)
        return let(matches, lambda matches: _summarize_detections(size(words), matches))

    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        repartition_if_small(docs),
        let(array_remove(split(lowercased, _SEPARATORS), ""), scan_words),
    )


def _match_rules(
    words: Column, rules: Sequence[Rule], base_phrases: Mapping[str, str]
) -> Column:
    """Return all matches of the rules and base phrases that pass the keyword prefilter."""
    phrase_rules = [
        Rule(
            label,
            (max(phrase.split(), key=len),),
            f"(?={phrase} )[^ ]+",
            _BASE_CONFIDENCE,
        )
        for phrase, label in base_phrases.items()
    ]
    rule_table, keyword_index = [], {}
    for priority, rule in enumerate([*rules, *phrase_rules]):
        pattern = f" (?:{rule.pattern})(?= )"
        is_base = priority >= len(rules)
        rule_table.append(
            {
                "label": rule.label,
                "pattern": pattern,
                "confidence": rule.confidence,
                "is_base": is_base,
            }
        )
        for keyword in rule.keywords:
            keyword_index.setdefault(keyword, []).append(priority)
    rule_table = _rule_table_literal(
        rule_table,
        "array<struct<label: string, pattern: string, confidence: double, is_base: boolean>>",
    )
    keyword_index = _rule_table_literal(keyword_index, "map<string, array<int>>")

    def match_rule(text: Column, priority: Column) -> Column:
        rule = rule_table[priority]
        marked = regexp_replace(text, rule["pattern"], lit(f"{_MARK}$0"))
        starts = transform(
            split(marked, " "),
            lambda prev_word, index: when(prev_word.endswith(_MARK), index),
        )

        def build_detection(start: Column, match: Column) -> Column:
            length = size(split(match, " ")) - 1
            fields = {
                "start": start,
                "longest_first": -length,
                "priority": priority,
                "end": start + length,
            }
            fields |= {name: rule[name] for name in ("label", "confidence", "is_base")}
            return struct(*(value.alias(name) for name, value in fields.items()))

        def locate_matches(matches: Column) -> Column:
            return when(
                size(matches) > 0,
                zip_with(array_compact(starts), matches, build_detection),
            )

        return let(regexp_extract_all(text, rule["pattern"], 0), locate_matches)

    def apply_rules(candidate_rules: Column) -> Column:
        text = when(
            size(candidate_rules) > 0, concat(lit(" "), concat_ws(" ", words), lit(" "))
        )
        return let(
            text,
            lambda text: transform(
                candidate_rules, lambda priority: match_rule(text, priority)
            ),
        )

    keywords = array_intersect(words, map_keys(keyword_index))
    candidate_rules = array_distinct(
        flatten(transform(keywords, lambda keyword: keyword_index[keyword]))
    )
    return sort_array(flatten(array_compact(let(candidate_rules, apply_rules))))


def _summarize_detections(n_words: Column, matches: Column) -> Column:
    base_matches = F.filter(matches, lambda detection: detection["is_base"])

    def join_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    def build_summary(detections: Column) -> Column:
        reported = concat(base_matches, detections)
        output_detections = transform(
            detections,
            lambda detection: detection.dropFields(
                "longest_first", "priority", "is_base"
            ),
        )
        return struct(
            n_words.cast("long").alias("n_words"),
            size(base_matches).cast("long").alias("n_base"),
            array_min(base_matches["start"]).cast("long").alias("first_word"),
            array_max(base_matches["start"]).cast("long").alias("last_word"),
            join_labels(base_matches["label"]).alias("base_labels"),
            join_labels(reported["label"]).alias("labels"),
            coalesce(array_max(reported["confidence"]), lit(0.0)).alias("score"),
            output_detections.alias("detections"),
        )

    return let(
        _resolve_overlaps(F.filter(matches, lambda detection: ~detection["is_base"])),
        build_summary,
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Drop suppressed and ``NO_LICENSE`` detections. Input must be sorted by start, descending length and priority."""

    def contains(other: Column, detection: Column) -> Column:
        return (other < detection) & (other["end"] >= detection["end"])

    def overlaps_with_higher_confidence(other: Column, detection: Column) -> Column:
        overlaps = (other["start"] < detection["end"]) & (
            detection["start"] < other["end"]
        )
        return overlaps & (other["confidence"] > detection["confidence"])

    unsuppressed = _drop_suppressed(
        _drop_suppressed(detections, contains), overlaps_with_higher_confidence
    )
    return F.filter(unsuppressed, lambda detection: detection["label"] != NO_LICENSE)


def _drop_suppressed(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop detections that are suppressed by an overlapping detection.

    A rule has at most one match per starting word, which bounds how far apart two overlapping detections can be in
    the array. Only that window is searched, so the cost stays linear even for a text with a million notices.
    """

    def filter_candidates(candidates: Column) -> Column:
        def is_unsuppressed(detection: Column, index: Column, radius: Column) -> Column:
            window = F.slice(
                candidates, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return ~exists(window, lambda other: suppresses(other, detection))

        radius = size(array_distinct(candidates["priority"])) * -array_min(
            candidates["longest_first"]
        )
        return let(
            radius,
            lambda radius: F.filter(
                candidates,
                lambda detection, index: is_unsuppressed(detection, index, radius),
            ),
        )

    return let(detections, filter_candidates)


def _rule_table_literal(value: object, schema: str) -> Column:
    """Encode a rule table as a single JSON literal, which Spark parses during query planning."""
    return from_json(lit(json.dumps(value)), schema)
