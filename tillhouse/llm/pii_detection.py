"""Column expressions that detect PII with regular expressions and checksums."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    concat,
    concat_ws,
    conv,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sort_array,
    split,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from tillhouse.llm.person_names import GIVEN_NAMES, TITLES

GIVEN_NAME, SURNAME = "given_name", "surname"

# Entity types in which spaces, dots, dashes and parentheses are only formatting.
FORMATTED_KINDS = ("iban", "card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"

_HOUSE_NUMBER = r"[1-9]\d{0,4}+"
_ENGLISH_WAY = "(?:Street|Road|Avenue|Lane|Boulevard)"
_SPANISH_WAY = "(?:Calle|Avenida)"
_PLACE_WORD = rf"(?!(?:{_ENGLISH_WAY}|{_SPANISH_WAY})\b)\p{{Lu}}\p{{Ll}}{{1,30}}+"
_PLACE = rf"{_PLACE_WORD}(?:[ -]{_PLACE_WORD}){{0,2}}"

# Matches the street name within a street address.
STREET_NAME = rf"^\p{{L}}+(?=straße )|{_PLACE}"

# Java regexes by identifier type. If several match at the same position, the first takes precedence.
_IDENTIFIER_PATTERNS = {
    "email": r"[\p{LC}\d][\p{LC}\d._%+-]{0,255}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}})",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{0,2}\d)?",
    "card": r"\d{4}(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?=[\d+(])(?:(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,11})"
    ),
    "street": (
        rf"{_HOUSE_NUMBER}(?: {_PLACE} {_ENGLISH_WAY}|,? (?:rue|avenue|boulevard) (?:de la |des |d[eu] )?{_PLACE})"
        rf"|(?=\p{{Lu}})(?:{_SPANISH_WAY} (?:del? )?{_PLACE},?|\p{{L}}{{8,36}}+(?<=straße)) {_HOUSE_NUMBER}(?![ .:-]?[\d@])"
    ),
    "secret": r"AKIA[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{30,}+|(?:sk|xox[abp])-(?=[\w-]{0,64}\d)[\w-]{20,}+",
}
# Secrets detectable only from context: values assigned to credential-like names, or long quoted hex strings.
_SECRET_IN_CONTEXT = (
    r"""(?<=[=:"']|[=:] )(?:(?<=(?i:token|key|secret|passw(?:or)?d)["']? ?[=:] ?["']?)"""
    r"""(?=[\w+/-]{0,64}\d)[\w+/-]{8,}+|(?<=["'])[0-9A-Fa-f]{32,}+(?=["']))"""
)

# Caseless scripts are often written without spaces, so their letters count as identifier boundaries.
_START = r"(?<![\p{LC}\w])"
_END = r"(?![\p{LC}\w])"
_NEVER_MATCH = "(?!)"
_ANY_IDENTIFIER = "|".join([*_IDENTIFIER_PATTERNS.values(), _SECRET_IN_CONTEXT])

_KNOWN_GIVEN_NAMES = list(chain.from_iterable(GIVEN_NAMES.values()))
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_NAME = rf"(?!{_TITLE})(?:O'|Ma?c)?\p{{Lu}}\p{{Ll}}{{1,30}}+(?:-\p{{Lu}}\p{{Ll}}{{1,30}}+)?{_END}"
_PERSON = rf"(?=\p{{Lu}})(?:{_TITLE}|(?=(?:{'|'.join(_KNOWN_GIVEN_NAMES)}) {_NAME}))({_NAME}(?: {_NAME}){{0,2}})"


def may_contain_pii(text: Column) -> Column:
    """Return whether any PII pattern matches, without validating checksums. Null input returns false."""
    return text.rlike(f"{_START}(?:{_ANY_IDENTIFIER}|{_PERSON}){_END}").eqNullSafe(True)


def build_mention_pattern(text: Column) -> Column:
    """Build a per-document regex that matches identifiers and each word of the person names in the text.

    A person is detected by a title or a known given name. The words of that name then match anywhere
    in the text, so a standalone surname is found without affecting capitalized words in other texts.
    """
    person_names = regexp_extract_all(text, lit(_START + _PERSON), 1)
    words = array_distinct(
        flatten(transform(person_names, lambda name: split(name, " ")))
    )
    # Bind the words to a lambda argument so they are extracted once, however often they are referenced.
    names_pattern = transform(array(sort_array(words, asc=False)), _build_trie_pattern)[
        0
    ]
    return concat(
        lit(rf"{_START}(?:{_ANY_IDENTIFIER}|(?=\p{{Lu}})(?:"),
        names_pattern,
        lit(f")){_END}"),
    )


def _build_trie_pattern(descending: Column) -> Column:
    """Build a trie regex from distinct words, so that matching cost does not grow with the word count.

    The words are in descending order so that a hyphenated name is tried before its first part.
    """

    def build_branch(prev_word: Column, word: Column) -> Column:
        prefix_length = length(
            regexp_extract(concat_ws(" ", prev_word, word), r"^(\S*)\S* \1", 1)
        )
        closing_parens = repeat(lit(")"), length(prev_word) - prefix_length)
        return concat(
            closing_parens,
            lit("|"),
            regexp_replace(substr(word, prefix_length + 1), ".", "$0(?:"),
        )

    branches = zip_with(
        array_prepend(descending, ""), array_append(descending, ""), build_branch
    )
    return concat_ws("", lit(_NEVER_MATCH), branches, lit(_NEVER_MATCH))


def classify_mention(mention: Column) -> Column:
    """Return a mention's entity type, or null for a card number or IBAN with an invalid checksum."""
    kind = when(mention.isin(_KNOWN_GIVEN_NAMES), GIVEN_NAME).when(
        mention.rlike(f"^{_NAME}$"), SURNAME
    )
    stripped = strip_formatting(mention)
    checksum_valid = {
        "card": luhn_remainder(stripped) == 0,
        "iban": iban_remainder(stripped) == 1,
    }
    for name, pattern in _IDENTIFIER_PATTERNS.items():
        kind = kind.when(
            mention.rlike(f"^(?:{pattern})$"),
            when(checksum_valid.get(name, lit(True)), name),
        )
    return kind.otherwise("secret")


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Normalize a mention to its entity's canonical form, adding the country code to North American phone numbers."""
    stripped = strip_formatting(mention)
    return (
        when(
            (kind == "phone") & ~mention.startswith("+") & (length(stripped) == 10),
            concat(lit("1"), stripped),
        )
        .when(kind.isin(*FORMATTED_KINDS), stripped)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(mention))
        .otherwise(mention)
    )


def strip_formatting(mention: Column) -> Column:
    """Remove everything except digits and uppercase ASCII letters."""
    return regexp_replace(mention, r"[^A-Z\d]", "")


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn sum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the ISO 7064 remainder modulo 97, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(
        split(regexp_replace(iban, "^(.{4})(.*)", "$2$1"), ""), lit(0), update_remainder
    )
