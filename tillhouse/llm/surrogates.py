"""Keyed, format-preserving surrogates for PII, generated using only DataFrame operations."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    length,
    lit,
    lpad,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm import person_names as names
from tillhouse.llm import pii_detection as detection
from tillhouse.runtime import materialize

ENTITY_KEY_COLUMNS = ["scope", "kind", "identity"]

# A character's replacement comes from the first alphabet whose pattern it matches.
_ALPHABETS = {
    r"\d": string.digits,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{L}": string.ascii_lowercase,
}
_MAX_HEX_LENGTH = 1024

# If a format runs out of unused values, later attempts relax it so that every entity gets a surrogate.
_ATTEMPTS_PER_PASS = 8
_FORMAT_PRESERVING_ATTEMPTS = 2 * _ATTEMPTS_PER_PASS


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``scope``, ``kind`` and ``identity``.

    Within a scope, surrogates are unique and never equal a real value. The first candidate depends
    only on the key and the entity. Collisions are retried with several candidates per pass.
    """
    pending = materialize(entities.select(*ENTITY_KEY_COLUMNS).distinct())
    reserved = pending.select("scope", col("identity").alias("surrogate"))
    assignments = []
    for last_attempt in count(0, _ATTEMPTS_PER_PASS):
        attempts = sequence(
            lit(max(0, last_attempt - _ATTEMPTS_PER_PASS + 1)), lit(last_attempt)
        )
        seeded = pending.withColumn("attempt", explode(attempts)).withColumn(
            "seed", _derive_seed(key)
        )
        candidates = materialize(
            seeded.select(
                *ENTITY_KEY_COLUMNS, "attempt", _generate_candidate().alias("surrogate")
            )
        )
        available = candidates.join(reserved, ["scope", "surrogate"], "left_anti")
        deduplicated = available.groupBy("scope", "surrogate").agg(
            F.min(struct("attempt", "kind", "identity")).alias("by")
        )
        unique_candidates = deduplicated.select("scope", "surrogate", "by.*")
        assigned = materialize(
            unique_candidates.groupBy(*ENTITY_KEY_COLUMNS).agg(
                min_by("surrogate", "attempt").alias("surrogate")
            )
        )
        assignments.append(assigned)
        reserved = reserved.union(assigned.select("scope", "surrogate"))
        pending = materialize(pending.join(assigned, ENTITY_KEY_COLUMNS, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def format_surrogate(
    mention: Column, kind: Column, identity: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match the original mention's separators or uppercasing."""

    def substitute_character(character: Column, index: Column) -> Column:
        remaining_length = length(
            detection.strip_formatting(substr(mention, index + 1))
        )
        replacement = substr(surrogate, length(identity) - remaining_length + 1, lit(1))
        return when(character.rlike(r"[A-Z\d]"), replacement).otherwise(character)

    formatted = concat_ws(
        "",
        transform(split(mention, ""), substitute_character),
        substr(surrogate, length(identity) + 1),
    )
    needs_uppercase = kind.isin(*detection.CASE_INSENSITIVE_KINDS) & (
        mention == upper(mention)
    )
    return (
        when(kind.isin(*detection.FORMATTED_KINDS), formatted)
        .when(needs_uppercase, upper(surrogate))
        .otherwise(surrogate)
    )


def _derive_seed(key: str) -> Column:
    """Compute a nested keyed SHA-256 of the entity and attempt. Guessed originals cannot be verified without the key."""
    inner_hash = sha2(
        concat_ws("\n", lit(key), "kind", col("attempt").cast("string"), "identity"),
        256,
    )
    return sha2(concat(lit(key), inner_hash), 256)


def _generate_candidate() -> Column:
    kind, identity = col("kind"), col("identity")
    identifier = (
        when(kind == "email", _scramble_between(identity, "", r"\.[^.]+"))
        .when(kind == "phone", _scramble_between(identity, r"[17]|\d\d", ""))
        .when(kind == "secret", _scramble_between(identity, "AKIA|gh._|sk-|xox.-|", ""))
        .when(kind == "ipv4", _generate_ipv4(identity))
        .when(kind == "card", _generate_card_number(identity))
        .when(kind == "iban", _generate_iban(identity))
        .when(kind == "street", _generate_street_address(identity))
        .otherwise(_scramble(identity))
    )
    extra_digits = greatest(col("attempt") - _FORMAT_PRESERVING_ATTEMPTS, lit(0))
    return (
        when(kind == detection.GIVEN_NAME, _generate_given_name(identity))
        .when(kind == detection.SURNAME, _generate_surname(identity))
        .otherwise(
            concat(
                identifier,
                right(_random_int(lit(-1), 10**18).cast("string"), extra_digits),
            )
        )
    )


def _random_int(index: Column, upper_bound: Column | int) -> Column:
    """Return a pseudo-random integer in ``[0, upper_bound)``, determined by the seed and ``index``."""
    return pmod(xxhash64("seed", index), lit(upper_bound))


def _random_choice(index: Column, choices: Sequence[str]) -> Column:
    return get(
        split(lit(" ".join(choices)), " "), _random_int(index, len(choices)).cast("int")
    )


def _scramble(value: Column) -> Column:
    """Replace each letter and digit with one of the same script and case; hexadecimal stays hexadecimal."""
    # This is evaluated once per character, so the length check avoids quadratic cost on very long secrets.
    is_hex = (octet_length("identity") <= _MAX_HEX_LENGTH) & col("identity").rlike(
        r"^[\p{XDigit}:]+$"
    )

    def scramble_character(character: Column, index: Column) -> Column:
        alphabet = when(character.rlike("[A-Fa-f]") & is_hex, "abcdef")
        for pattern, letters in _ALPHABETS.items():
            alphabet = alphabet.when(character.rlike(pattern), letters)
        replacement = substr(
            alphabet, _random_int(index, length(alphabet)).cast("int") + 1, lit(1)
        )
        return coalesce(
            when(character.rlike(r"\p{Lu}"), upper(replacement)), replacement, character
        )

    return array_join(transform(split(value, ""), scramble_character), "")


def _scramble_between(
    value: Column, prefix_pattern: str, suffix_pattern: str
) -> Column:
    """Scramble a value, preserving the prefix and suffix that match the given patterns."""
    prefix, body, suffix = (
        regexp_extract(value, f"^({prefix_pattern})(.*)({suffix_pattern})$", group)
        for group in (1, 2, 3)
    )
    return concat(prefix, _scramble(body), suffix)


def _generate_ipv4(address: Column) -> Column:
    """Generate a valid IPv4 address. Early attempts preserve the number of digits in each octet."""

    def generate_octet(original: Column, index: Column) -> Column:
        digits = when(col("attempt") <= _ATTEMPTS_PER_PASS, length(original)).otherwise(
            0
        )
        start = get(lit([0, 1, 10, 100]), digits)
        stop = get(lit([256, 10, 100, 256]), digits)
        return (start + _random_int(index, stop - start)).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _generate_card_number(number: Column) -> Column:
    """Generate a card number with the same length and industry digit that passes the Luhn check."""
    body = _scramble_between(regexp_replace(number, ".$", ""), ".", "")
    return concat(
        body,
        ((10 - detection.luhn_remainder(concat(body, lit("0")))) % 10).cast("string"),
    )


def _generate_iban(iban: Column) -> Column:
    """Generate an IBAN with the same country and format, and valid check digits."""
    country = substring(iban, 1, 2)
    body = _scramble(substr(iban, lit(5)))
    check_digits = 98 - detection.iban_remainder(concat(country, lit("00"), body))
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), body)


def _generate_street_address(address: Column) -> Column:
    """Generate a synthetic address with the same street type, language and house number length."""
    min_number = F.pow(10, length(regexp_extract(address, r"\d+", 0)) - 1).cast("long")
    house_number = (min_number + _random_int(lit(-3), 9 * min_number)).cast("string")
    with_new_street = regexp_replace(
        address, detection.STREET_NAME, _generate_surname(address)
    )
    return regexp_replace(with_new_street, r"\d+", house_number)


def _concat_random_choices(choices: Sequence[str], separator: str) -> Column:
    """Concatenate random choices: one initially, plus one for each failed pass of attempts."""
    indices = sequence(lit(0), (col("attempt") / _ATTEMPTS_PER_PASS).cast("int"))
    return array_join(
        transform(indices, lambda index: _random_choice(index, choices)), separator
    )


def _generate_given_name(name: Column) -> Column:
    return coalesce(
        *(
            when(name.isin(pool), _concat_random_choices(pool, "-"))
            for pool in names.GIVEN_NAMES.values()
        )
    )


def _generate_surname(name: Column) -> Column:
    def build_surname(script: str, gender: str) -> Column:
        stem = _random_choice(lit(-1), names.SURNAME_STEMS[script])
        ending = _random_choice(lit(-2), names.SURNAME_ENDINGS[script, gender])
        return concat(
            stem, _concat_random_choices(names.SURNAME_MIDDLES[script], ""), ending
        )

    return coalesce(
        *(
            when(name.rlike(pattern), build_surname(*style))
            for style, pattern in names.SURNAME_PATTERNS.items()
        )
    )
