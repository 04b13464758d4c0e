"""Column expressions that derive a format-preserving surrogate from an entity and a secret key."""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.llm.corpus import bind_once
from farelake.llm.entities import GIVEN_NAMES

# After this many collisions a surrogate grows by one character per attempt, since short formats can run out of values.
FORMAT_PRESERVING_ATTEMPTS = 8

# Replacement alphabet for each class of lowercase character; the first matching class wins. Letters from unlisted
# scripts fall back to Latin so that they are never left unmasked.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωά-ίό-ώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙马朱胡林",
    r"\p{IsHiragana}": "あかさたなはまやらわきしちにひみ",
    r"\p{IsKatakana}": "アカサタナハマヤラワキシチニヒミ",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황",
    r"\p{IsArmenian}": "աբգդեզթիլկմնոպստ",
    r"\p{IsThai}": "กขคงจชดตทนบปมยรส",
    r"\p{L}": "abdeiklmnorstu",
}
# Family name suffixes that indicate gender.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης ας ski ska ová dóttir"

_GROUPED_KINDS = ("phone", "card", "national_id", "iban")
_CASELESS_KINDS = ("email", "ipv6")


def canonical_value(kind: Column, body: Column) -> Column:
    """Normalise an entity by stripping separators from numbers and lowercasing email and IPv6 addresses."""
    stripped = F.when(kind.isin(*_GROUPED_KINDS), F.regexp_replace(body, r"\W", ""))
    return stripped.when(kind.isin(*_CASELESS_KINDS), F.lower(body)).otherwise(body)


def match_format(kind: Column, body: Column, surrogate: Column) -> Column:
    """Apply the separators or casing of the original mention to a canonical surrogate."""
    characters = F.split(surrogate, "")
    grouped = F.zip_with(
        F.split(body, r"\w"),
        characters,
        lambda sep, character: F.concat_ws("", sep, character),
    )
    cased = F.zip_with(F.split(body, ""), characters, _match_case)
    formatted = F.when(kind.isin(*_GROUPED_KINDS), F.array_join(grouped, ""))
    return formatted.when(
        kind.isin(*_CASELESS_KINDS), F.array_join(cased, "")
    ).otherwise(surrogate)


def keyed_seed(key: bytes, *parts: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the parts joined with `|`."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    message = F.concat_ws("|", *parts).cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def propose_surrogate(
    key: bytes, kind: Column, value: Column, attempt: Column, seed: Column
) -> Column:
    """Generate a candidate surrogate from `seed`, preserving the canonical value's kind, script and format.

    Given names are permuted within their script and gender, so they need just one attempt and never collide.
    """
    extra_length = F.greatest(attempt - FORMAT_PRESERVING_ATTEMPTS, F.lit(0))
    padded = (
        F.when(kind == "email", F.concat(F.repeat(F.lit("n"), extra_length), value))
        .when(
            kind == "street_address",
            F.concat(F.repeat(F.lit("1"), extra_length), value),
        )
        .otherwise(F.concat(value, F.repeat(F.right(value, F.lit(1)), extra_length)))
    )
    is_hex = kind.isin("secret", "ipv6") & value.rlike(r"\A[0-9a-fA-F:]+\z")
    gendered_suffix = F.regexp_extract(
        value, rf"(?<=..)(?:{'|'.join(GENDERED_ENDINGS.split())})\z", 0
    )

    def apply_format_rules(candidate: Column) -> Column:
        first_digit = F.when(value.startswith("0"), "0").otherwise(
            _pick_character(F.lit("23456789"), seed, F.lit(-1))
        )
        street_type = F.substring_index(value, " ", -1)
        return (
            F.when(
                kind == "email",
                _replace_suffix(candidate, F.substring_index(value, ".", -1)),
            )
            .when(kind == "family_name", _replace_suffix(candidate, gendered_suffix))
            .when(kind == "phone", F.overlay(candidate, first_digit, 1))
            .when(
                kind == "street_address",
                _replace_suffix(F.overlay(candidate, first_digit, 1), street_type),
            )
            .when(
                kind == "national_id",
                F.overlay(
                    candidate, _pick_character(F.lit("12345"), seed, F.lit(-1)), 1
                ),
            )
            .when(kind == "ipv6", F.overlay(candidate, F.substring(value, 1, 4), 1))
            .when(
                kind == "card",
                _with_luhn_digit(F.overlay(candidate, F.substring(value, 1, 2), 1)),
            )
            .when(
                kind == "iban",
                _build_iban(F.substring(value, 1, 2), F.substr(candidate, F.lit(5))),
            )
            .otherwise(candidate)
        )

    return (
        F.when(kind == "given_name", _given_name_map(key)[value])
        .when(kind == "ipv4", _generate_ipv4(value, seed, extra_length))
        .otherwise(
            bind_once(_randomise_characters(padded, seed, is_hex), apply_format_rules)
        )
    )


def _given_name_map(key: bytes) -> Column:
    """Map each given name to the next one with the same script and gender, cycling in HMAC order."""
    cycles = [
        sorted(
            names.split(), key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        for names in GIVEN_NAMES.values()
    ]
    pairs = (
        f"{name}:{next_name}"
        for cycle in cycles
        for name, next_name in zip(cycle, cycle[1:] + cycle[:1])
    )
    return F.str_to_map(F.lit(",".join(pairs)))


def _randomise_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Randomise each letter and digit within its alphabet, preserving case. Other characters are unchanged."""

    def randomise_character(character: Column, position: Column) -> Column:
        lowercase = F.lower(character)
        alphabet = F.when(lowercase.between("a", "f") & is_hex, "abcdef")
        for pattern, letters in ALPHABETS.items():
            alphabet = alphabet.when(lowercase.rlike(pattern), letters)
        return _match_case(
            character,
            bind_once(
                alphabet.otherwise(character),
                lambda letters: _pick_character(letters, seed, position),
            ),
        )

    return F.array_join(F.transform(F.split(text, ""), randomise_character), "")


def _pick_character(alphabet: Column, seed: Column, position: Column) -> Column:
    return F.substring(
        alphabet, _random_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
    )


def _random_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_choices).cast("int")


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _replace_suffix(text: Column, suffix: Column) -> Column:
    return F.concat(F.left(text, F.length(text) - F.length(suffix)), suffix)


def _generate_ipv4(value: Column, seed: Column, extra_attempts: Column) -> Column:
    """Generate an address with the same octet widths. After repeated collisions, fall back to any width, then IPv6."""

    def generate_octet(original: Column, position: Column) -> Column:
        width = F.when(extra_attempts > 0, 0).otherwise(F.length(original))
        return F.lit([1, 1, 10, 100])[width] + _random_index(
            seed, position, F.lit([254, 9, 90, 155])[width]
        )

    ipv4 = F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")
    ipv6_fallback = F.concat_ws(
        ":",
        F.lit("2001:db8:"),
        *(F.substring(seed, start, 4) for start in (1, 5, 9, 13)),
    )
    return F.when(
        extra_attempts > 2 * FORMAT_PRESERVING_ATTEMPTS, ipv6_fallback
    ).otherwise(ipv4)


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return (
            F.when(position == 0, 0)
            .when(position % 2 == 1, doubled)
            .otherwise(digit.cast("int"))
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(number), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return _replace_suffix(number, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
