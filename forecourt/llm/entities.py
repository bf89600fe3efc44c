"""PII entity kinds, with their detection patterns, normalization rules and surrogate generators.

All transformations are implemented as column expressions.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.tasks import let

# Common given names that aren't ordinary words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amanda Angela Anna Barbara Brigitte Camille Carmen Caroline Catherine Charlotte Christine Claudia
        Cristina Deborah Dolores Elena Elizabeth Emily Emma Fatima Francesca Gabriele Giulia Helga Ingrid Isabel
        Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucia Margaret Maria Marie Marta Mary Michelle
        Monika Nathalie Nicole Olivia Patricia Petra Pilar Priya Rebecca Sabine Sandra Sarah Sofia Sophie Susan
        Sylvie Ursula""",
    ("Latin", "male"): """
        Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David
        Diego Edward Fernando Francisco François George Giovanni Hans Jacques James Javier John Jorge Joseph José
        Juan Jürgen Kenneth Kevin Klaus Luis Manuel Marco Matthew Michael Miguel Mohammed Nicolas Pablo Paul Pedro
        Peter Philippe Pierre Rafael Rahul Richard Robert Samuel Sebastian Stefan Steven Thomas Timothy Walter
        William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Κωνσταντίνα Μαρία",
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Señorita Sr Sra Srta".split()
# Particles that precede a family name or street name.
PARTICLE = "(?:van|von|der|den|de|del|des|du|da|di|la) "

# Family name suffixes that indicate gender.
_GENDERED_ENDING = (
    r"(?<=\p{L}{2})(?:ova?|eva?|ová|sk[iay]|ова?|ева?|ина?|ская|ский|ος|ου|ης)$"
)

# The replacement alphabet for each character class. The first matching class takes precedence.
_CHARACTER_CLASS_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiou]": "aeiou",
    "[à-åè-ïò-öù-ü]": "áäéèíóöúü",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسشصعفقكلمنهي",
    r"\p{IsHebrew}": "אבגדהזחטילסעקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHiragana}": "かきくけこさしすたちてとなにのはまみもやゆらりる",
    r"\p{IsKatakana}": "カキクケコサシスタチテトナニノハマミモヤユラリル",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEX_ALPHABETS = {"[0-9]": "0123456789", "[a-f]": "abcdef"}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"
_CARD = r"\d{16}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3})|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"
_IBAN = r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){2,6}(?: ?\d{1,3})?"
_SECRET_LABEL = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?"
    r"|Bearer "
)
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[rs]k_(?:live|test)_|sk-"
_JWT = r"eyJ[\w-]{8,2000}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"
_PRIVATE_KEY_HEADER = r"BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY-----"
_URL_SCHEME = r"[a-z][a-z\d+]{1,30}+://"
_URL_CREDENTIALS = (
    r"[\w.~%+-]{0,64}+:(?=[^\s@]{0,127}?\p{Alnum})[\w.~%!$&*+=:^-]{1,128}+@"
)

# Street types in English, French, Spanish and German, each of which has a different position in an address.
_STREET_AFTER_NAME = "Street|Avenue|Road|Boulevard|Lane|St|Ave|Rd|Blvd"
_STREET_AFTER_NUMBER = "rue|avenue|boulevard|impasse|allée"
_STREET_BEFORE_NAME = "Calle|Avenida|Paseo"
_STREET_ENDING = "straße|strasse|gasse|allee"
_PLACE_NAME = rf"(?:{PARTICLE}){{0,2}}\p{{Lu}}\p{{Ll}}{{1,40}}+(?:[ -]\p{{Lu}}\p{{Ll}}{{1,40}}+){{0,2}}"
_HOUSE_NUMBER = rf"(?=[1-9])(?<!\d[.,:])(?!{_CARD})\d{{1,5}}+[A-Za-z]?+(?![.:]\d|-\d{{2,3}}[ .-]\d{{4}}(?!\d))"
_STREET = (
    rf"{_HOUSE_NUMBER}(?: {_PLACE_NAME} (?:{_STREET_AFTER_NAME})|,? (?:{_STREET_AFTER_NUMBER}) {_PLACE_NAME})"
    rf"|(?:{_STREET_BEFORE_NAME}) {_PLACE_NAME},? {_HOUSE_NUMBER}"
    rf"|\p{{Lu}}\p{{Ll}}{{6,40}}+(?= \d)(?<={_STREET_ENDING}) {_HOUSE_NUMBER}"
)
_STREET_WORDS = (
    rf"(?i)(?<!\S)(?:{PARTICLE}|(?:{_STREET_AFTER_NAME}|{_STREET_AFTER_NUMBER}|{_STREET_BEFORE_NAME})(?!\S))"
    rf"|(?:{_STREET_ENDING})(?!\S)"
)


def _substitute_characters(
    value: Column, seed: Column, alphabets: dict[str, str] = _CHARACTER_CLASS_ALPHABETS
) -> Column:
    """Replace each letter and digit with a seeded random character of the same class, preserving other characters."""

    def replace(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(
                when(char.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            )
        )
        sampled = let(
            alphabet,
            lambda letters: _char_at(
                letters, pmod(xxhash64(seed, index), length(letters))
            ),
        )
        return when(char.rlike(r"[\p{L}\p{N}]"), coalesce(sampled, char)).otherwise(
            char
        )

    return array_join(transform(split(value, ""), replace), "")


def _pad_value(value: Column, extra: Column) -> Column:
    return concat(repeat(regexp_extract(value, r"[\p{L}\p{N}]", 0), extra), value)


def _generate_same_format(identity: Column, seed: Column, extra: Column) -> Column:
    return _substitute_characters(_pad_value(identity, extra), seed)


def _make_suffix_preserving_generator(
    suffix_pattern: str,
) -> Callable[[Column, Column, Column], Column]:
    def generate(identity: Column, seed: Column, extra: Column) -> Column:
        stem = regexp_replace(identity, suffix_pattern, "")
        return concat(
            _generate_same_format(stem, seed, extra),
            regexp_extract(identity, suffix_pattern, 0),
        )

    return generate


def _generate_code(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate a surrogate secret or network address. Hexadecimal input produces hexadecimal output."""
    code = _pad_value(lower(identity), extra)
    is_hexadecimal = identity.rlike(r"^[\p{XDigit}:-]++$")
    return when(
        is_hexadecimal, _substitute_characters(code, seed, _HEX_ALPHABETS)
    ).otherwise(_substitute_characters(code, seed))


def _generate_key_block(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate Base64 text of the same length, without preserving the original letter case."""
    return _substitute_characters(
        _pad_value(identity, extra),
        seed,
        {r"\p{Alnum}": string.ascii_letters + string.digits},
    )


def _generate_street_address(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate a surrogate street name and house number, preserving street types and particles."""
    identifying_parts = split(_pad_value(identity, extra), _STREET_WORDS)
    replaced = transform(
        identifying_parts,
        lambda part, index: _substitute_characters(part, xxhash64(seed, index)),
    )
    street_words = regexp_extract_all(
        _pad_value(identity, extra), lit(_STREET_WORDS), 0
    )
    address = array_join(
        zip_with(replaced, street_words, lambda part, word: concat_ws("", part, word)),
        "",
    )
    return regexp_replace(address, r"(?<!\d)0", "1")


def _generate_card_number(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate a card number with the same first digit, which identifies the network, and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            product = digit.cast("int") * (2 - index % 2)
            return when(product > 9, product - 9).otherwise(product)

        total = aggregate(
            transform(split(reverse(payload), ""), apply_luhn_weight),
            lit(0),
            lambda a, b: a + b,
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    middle = substring(identity, 2, length(identity) - 2)
    return let(
        concat(left(identity, lit(1)), _generate_same_format(middle, seed, extra)),
        append_check_digit,
    )


def _generate_iban(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(identity, lit(2))

    def update_mod97(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), update_mod97
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(_generate_same_format(substr(identity, lit(5)), seed, extra), build_iban)


def _generate_ipv4(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate an address with the same digit count per octet, or any address once those run low (``extra`` > 0)."""

    def generate_octet(octet: Column, index: Column) -> Column:
        num_digits = when(extra == 0, length(octet)).otherwise(0)
        min_value = lit([0, 0, 10, 100])[num_digits]
        range_size = lit([256, 10, 90, 156])[num_digits]
        return (min_value + pmod(xxhash64(seed, index), range_size)).cast("string")

    return array_join(transform(split(identity, r"\."), generate_octet), ".")


def _unchanged(value: Column) -> Column:
    return value


def _normalize_alphanumeric(value: Column) -> Column:
    return lower(regexp_replace(value, r"\P{Alnum}", ""))


def _match_case(value: Column, surrogate: Column) -> Column:
    def copy_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    return array_join(zip_with(split(value, ""), split(surrogate, ""), copy_case), "")


def _match_format(value: Column, surrogate: Column) -> Column:
    """Format the surrogate in uppercase with the same spacing and punctuation as ``value``."""

    def replace(char: Column, index: Column) -> Column:
        offset = length(_normalize_alphanumeric(left(value, index)))
        return when(char.rlike(r"\p{Alnum}"), _char_at(surrogate, offset)).otherwise(
            char
        )

    suffix = substr(surrogate, length(_normalize_alphanumeric(value)) + 1)
    return upper(concat(array_join(transform(split(value, ""), replace), ""), suffix))


def _char_at(text: Column, index: Column) -> Column:
    return substring(text, index.cast("int") + 1, 1)


@dataclass(frozen=True)
class EntityKind:
    name: str
    pattern: str
    """Regex for a mention. A match must begin at the start of a word, and end at the end of a word or with "@"."""
    draw: Callable[[Column, Column, Column], Column] = _generate_same_format
    """Generates a surrogate from an identity, a seed and the number of extra characters allowed to avoid collisions."""
    prefix: str = ""
    """Regex for a non-identifying prefix to preserve, such as a country code."""
    identity: Callable[[Column], Column] = lower
    """Normalizes all spellings of an entity to the same canonical form."""
    render: Callable[[Column, Column], Column] = _match_case
    """Formats a surrogate to match the original value."""


def _numeric_entity_kind(name: str, pattern: str, **kwargs) -> EntityKind:
    return EntityKind(
        name, pattern, identity=_normalize_alphanumeric, render=_match_format, **kwargs
    )


# Entity kinds detected by regex alone. If several match, the first takes precedence.
REGEX_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _make_suffix_preserving_generator(r"\.\p{L}+$"),
    ),
    EntityKind(
        "secret",
        rf"(?:{_SECRET_LABEL})(?:(?<=[=\"'])|(?=\S{{0,200}}?\d))[\w+/!@#$%^&*.~-]{{5,}}\p{{Alnum}}"
        rf"|(?:{_KEY_PREFIX})(?=[\w-]{{0,200}}?[\dA-Z])[\w-]{{15,200}}\p{{Alnum}}|{_JWT}",
        _generate_code,
        prefix=f"(?:{_SECRET_LABEL})?(?:(?:{_KEY_PREFIX}|eyJ)(?=.{{16}}))?",
        identity=_unchanged,
    ),
    EntityKind(
        "private_key",
        rf"{_PRIVATE_KEY_HEADER}[\p{{Alnum}}+/\s]{{40,}}\p{{Alnum}}",
        _generate_key_block,
        prefix=_PRIVATE_KEY_HEADER,
        identity=_unchanged,
        render=lambda value, surrogate: surrogate,
    ),
    EntityKind(
        "login", _URL_SCHEME + _URL_CREDENTIALS, prefix=_URL_SCHEME, identity=_unchanged
    ),
    _numeric_entity_kind("iban", _IBAN, draw=_generate_iban),
    _numeric_entity_kind("card", _CARD, draw=_generate_card_number),
    _numeric_entity_kind("ssn", r"\d{3}-\d{2}-\d{4}"),
    EntityKind("ipv4", _IPV4, _generate_ipv4),
    EntityKind(
        "ipv6",
        r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}|\p{XDigit}{4}:(?:\p{XDigit}{1,4}+:){0,5}(?::\p{XDigit}{1,4}){1,6}",
        _generate_code,
    ),
    EntityKind(
        "mac",
        r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?:-\p{XDigit}{2}){5})",
        _generate_code,
    ),
    _numeric_entity_kind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,8}"
        rf"(?:[ .-](?!{_CARD}|{_IPV4})\d{{2,8}}){{0,4}}"
        r"|\+\d{8,15}",
        prefix=r"\+(?:1|\d{1,3}(?=\D))",
    ),
    EntityKind("street", _STREET, _generate_street_address),
)
# Entity kinds detected from the surrounding context.
GIVEN_NAME = EntityKind(
    "given_name",
    "|".join(name for names in GIVEN_NAMES.values() for name in names.split()),
)
FAMILY_NAME = EntityKind(
    "family_name",
    r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,40}(?:-\p{Lu}\p{Ll}{1,40})?",
    _make_suffix_preserving_generator(_GENDERED_ENDING),
)
KINDS = (*REGEX_KINDS, GIVEN_NAME, FAMILY_NAME)
