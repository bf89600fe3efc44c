"""Pseudonymization of personal data (PII) with keyed surrogates, using only DataFrame functions.

A surrogate preserves its entity's kind, script and format, and for names, the gender. For a given key, all mentions of
an entity get the same surrogate throughout the corpus, regardless of spelling. Collisions are checked across the whole
corpus, so distinct entities stay distinct and no surrogate is another entity's real value.

Documents without PII are never shuffled or materialized.
"""

import hashlib
import hmac
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    unhex,
    when,
    zip_with,
)

from forecourt.llm.entities import (
    FAMILY_NAME,
    GIVEN_NAME,
    GIVEN_NAMES,
    KINDS,
    PARTICLE,
    REGEX_KINDS,
    TITLES,
    EntityKind,
)
from forecourt.llm.tasks import (
    repartition_if_small,
    materialize_and_cleanup,
    materialize_with_metrics,
)
from forecourt.operators.keyed import join_dimension

log = logging.getLogger(__name__)

SECRET_KEY_CONF = "spark.forecourt.surrogates.secret"

_DEMO_KEY = "public key for trials"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?!(?<!@)[\p{L}\p{N}])"
# No entity starts mid-word, at whitespace, or at a plain lowercase word. This rules out almost every position.
_NOT_IN_PROSE = r"(?<![a-z])(?![ \n]|\p{Ll}++[.,]?\s[^\s=:])"
_ENTITY_PATTERN = "|".join(kind.pattern for kind in REGEX_KINDS)
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAMES = rf"(?:(?:{GIVEN_NAME.pattern}) ){{1,3}}"
# After a title, the given name doesn't have to be in the list of known names.
_TITLED = rf"(?:{_TITLE}){{1,3}}+(?:{_GIVEN_NAMES}|{FAMILY_NAME.pattern} )?"
_SURNAME = (
    rf"(?:\p{{Lu}}\. ){{0,3}}(?:{PARTICLE}){{0,2}}(?!{_TITLE}){FAMILY_NAME.pattern}"
)
_PERSON = rf"(?=\p{{Lu}})(?:{_TITLED}|{_GIVEN_NAMES}){_SURNAME}"

# After this many collisions a surrogate may grow by one character, so a nearly exhausted format still has free values.
_ATTEMPTS_PER_LENGTH = 4
_MAX_ATTEMPTS = 100


def get_secret_key(spark: SparkSession) -> str:
    """Return the key set in ``SECRET_KEY_CONF``, falling back to a public demo key that is only fit for testing."""
    if secret_key := spark.conf.get(SECRET_KEY_CONF, None):
        return secret_key
    log.warning(
        "%s is not set, so anybody can test guesses of the values behind the surrogates",
        SECRET_KEY_CONF,
    )
    return _DEMO_KEY


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace the PII in ``text`` with surrogates, and add ``n_mentions`` and the sorted distinct ``kinds``.

    Detects email, street and network addresses, labelled secrets, API keys, web tokens, private keys, URL credentials,
    IBANs, card, phone and social security numbers, and names that follow a title or start with a known given name.
    A name detected this way is also replaced where it appears alone in the same document. All other text is preserved
    byte for byte, and null text stays null. Ids don't affect the result, so duplicate rows and rows with null ids are
    processed like any other.

    Anyone with ``secret_key`` can test guesses of the original values, so keep it secret.
    """
    nested = repartition_if_small(docs).select(struct("*").alias("doc"))
    has_pii = coalesce(
        col("doc.text").rlike(_whole_word_pattern(f"{_ENTITY_PATTERN}|{_PERSON}")),
        lit(False),
    )
    clean_docs = _with_findings(
        nested.filter(~has_pii), col("doc.text"), array().cast("array<string>")
    )

    pii_docs = materialize_and_cleanup(_split_at_mentions(nested.filter(has_pii)))
    mentions = materialize_and_cleanup(
        _classify_mentions(
            pii_docs.select("row", posexplode("mentions").alias("place", "mention"))
        )
    )
    surrogates = assign_surrogates(
        mentions.select("kind", "identity").distinct(), secret_key
    )

    rendered = _dispatch_by_kind(lambda kind: kind.render, "value", "surrogate")
    replacement = struct("place", concat("prefix", rendered).alias("text"), "kind")
    replacements = (
        join_dimension(mentions, surrogates, ["kind", "identity"])
        .groupBy("row")
        .agg(sort_array(collect_list(replacement)).alias("replacements"))
    )
    segments = zip_with(
        "between",
        "replacements.text",
        lambda before, surrogate: concat_ws("", before, surrogate),
    )
    pseudonymized_docs = _with_findings(
        pii_docs.join(replacements, "row"),
        array_join(segments, ""),
        col("replacements.kind"),
    )
    return clean_docs.union(pseudonymized_docs).select("doc.*")


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``identity`` a unique ``surrogate`` that is not another entity's identity.

    Candidates are generated from a keyed hash of the entity and retried on collision. Given names are instead
    permuted among names of the same script and gender.
    """
    entities = materialize_and_cleanup(entities)
    is_given_name = col("kind") == GIVEN_NAME.name
    names, mapped_names = zip(*_build_given_name_mapping(secret_key).items())
    name_surrogate = element_at(
        _word_array_literal(mapped_names),
        array_position(_word_array_literal(names), col("identity")).cast("int"),
    )
    assigned = [entities.filter(is_given_name).withColumn("surrogate", name_surrogate)]

    seed = _hmac_sha256(secret_key, concat_ws(":", "kind", "attempt", "identity"))
    extra_length = floor(col("attempt") / _ATTEMPTS_PER_LENGTH).cast("int")
    candidate = _dispatch_by_kind(
        lambda kind: kind.draw, "identity", "seed", "extra"
    ).alias("surrogate")
    # Reserved values have a null identity, so they sort first and take precedence over new candidates.
    is_available = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )
    pending = entities.filter(~is_given_name)
    for attempt in range(_MAX_ATTEMPTS):
        with_attempt = pending.withColumn("attempt", lit(attempt)).withColumn(
            "extra", extra_length
        )
        candidates = with_attempt.withColumn("seed", explode(array(seed))).select(
            "kind", "identity", candidate
        )
        reserved = reduce(
            DataFrame.union, assigned, entities.withColumn("surrogate", col("identity"))
        )
        checked = candidates.union(
            reserved.withColumn("identity", lit(None))
        ).withColumn("granted", is_available)
        checked, metrics = materialize_with_metrics(
            checked.dropna(subset="identity"), collisions=count_if(~col("granted"))
        )
        assigned.append(checked.filter("granted").drop("granted"))
        if not metrics["collisions"]:
            return reduce(DataFrame.union, assigned)
        pending = checked.filter(~col("granted")).select("kind", "identity")
    raise RuntimeError(
        "the corpus holds nearly all possible values of some kind, which leaves none for surrogates"
    )


def _split_at_mentions(nested: DataFrame) -> DataFrame:
    """Add a row id, and split each text into its ``mentions`` and the segments ``between`` them."""
    text = col("doc.text")
    full_names = array_join(
        regexp_extract_all(text, lit(_whole_word_pattern(_PERSON)), 0), " "
    )
    names = regexp_extract_all(
        regexp_replace(full_names, _WORD_START + _TITLE, ""),
        lit(FAMILY_NAME.pattern),
        0,
    )
    prefix, _, suffix = _whole_word_pattern("*").partition("*")
    # Sort descending so the regex tries a compound name before its first part.
    names = sort_array(array_distinct(names), asc=False)
    pattern = concat(
        lit(prefix), concat_ws("|", lit(_ENTITY_PATTERN), names), lit(suffix)
    )
    return nested.withColumn("pattern", pattern).select(
        monotonically_increasing_id().alias("row"),
        col("doc").withField("text", lit("")).alias("doc"),
        regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
        split(text, col("pattern")).alias("between"),
    )


def _classify_mentions(mentions: DataFrame) -> DataFrame:
    """Split each ``mention`` into ``prefix`` and ``value``, and add its entity's ``kind`` and ``identity``."""
    mention = col("mention")
    kind = coalesce(
        *(
            when(mention.rlike(rf"^(?:{kind.pattern})\z"), kind.name)
            for kind in KINDS[:-1]
        )
    )
    prefixes = [
        when(
            col("kind") == kind.name, regexp_extract(mention, f"^(?:{kind.prefix})", 0)
        )
        for kind in KINDS
        if kind.prefix
    ]
    return (
        mentions.withColumn("kind", coalesce(kind, lit(FAMILY_NAME.name)))
        .withColumn("prefix", coalesce(*prefixes, lit("")))
        .withColumn("value", substr(mention, length("prefix") + 1))
        .withColumn("identity", _dispatch_by_kind(lambda kind: kind.identity, "value"))
        .drop("mention")
    )


def _dispatch_by_kind(
    get_handler: Callable[[EntityKind], Callable[..., Column]], *columns: str
) -> Column:
    """Apply the handler for each row's ``kind`` to ``columns``."""
    kinds_by_handler = {
        handler: [kind.name for kind in KINDS if get_handler(kind) is handler]
        for handler in map(get_handler, KINDS)
    }
    return coalesce(
        *(
            when(col("kind").isin(names), handler(*map(col, columns)))
            for handler, names in kinds_by_handler.items()
        )
    )


def _with_findings(nested: DataFrame, text: Column, kinds: Column) -> DataFrame:
    doc = (
        col("doc")
        .withField("text", text)
        .withField("n_mentions", size(kinds).cast("long"))
    )
    return nested.select(
        doc.withField("kinds", sort_array(array_distinct(kinds))).alias("doc")
    )


def _build_given_name_mapping(secret_key: str) -> dict[str, str]:
    """Map each name to the next of the same script and gender in HMAC order, so that no name maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        mapping |= dict(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def _hmac_sha256(secret_key: str, message: Column) -> Column:
    """Compute HMAC-SHA-256, keyed with the SHA-512 digest of ``secret_key``, which is exactly one block long."""
    key_block = hashlib.sha512(secret_key.encode()).digest()
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in key_block)), digest), 256)
        )
    return digest


def _whole_word_pattern(pattern: str) -> str:
    return f"{_NOT_IN_PROSE}{_WORD_START}(?:{pattern}){_WORD_END}"


def _word_array_literal(words: tuple[str, ...]) -> Column:
    return split(lit(" ".join(words)), " ")
