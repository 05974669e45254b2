"""Generate keyed surrogates for PII that preserve its entity kind, gender, script and format."""

import hmac
import string
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import count
from typing import TypeVar

from starload.llm.entities import (
    COMPACT_KINDS,
    GIVEN_NAMES,
    NAME_KINDS,
    iban_remainder,
    luhn_sum,
)

T = TypeVar("T")

# Consonants and vowels used to generate pronounceable words, by script.
_LETTERS = {
    "LATIN": ("bdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτ", "αεηιο"),
}

# Name suffixes, by entity kind and script.
_ENDINGS = {
    "female_name": {"LATIN": "na", "CYRILLIC": "на", "GREEK": "να"},
    "male_name": {"LATIN": "rd", "CYRILLIC": "мир", "GREEK": "νος"},
    "given_name": {"LATIN": "n", "CYRILLIC": "ша", "GREEK": "ν"},
    "family_name": {"LATIN": "ler", "CYRILLIC": "нко", "GREEK": "γλου"},
}

# Family name suffixes that indicate gender.
_GENDERED_ENDINGS = "ova ová ska ski ая ева ина ова ев ий ин ов ας ης ος ου".split()

# After this many collisions, the format's value space is nearly exhausted.
_ATTEMPTS_IN_FORMAT = 8


class _KeyedRandom:
    """HMAC-based PRNG that is deterministic per key and message, and unpredictable without the key."""

    def __init__(self, key: bytes, message: str) -> None:
        self._seed = hmac.digest(key, message.encode(), "sha256")
        self._counter = count()

    def choice(self, options: Sequence[T]) -> T:
        digest = hmac.digest(self._seed, str(next(self._counter)).encode(), "sha256")
        return options[int.from_bytes(digest, "big") % len(options)]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for the canonical `value`. Each `attempt` yields a new candidate.

    Later attempts are longer, so an unused value is found even if the format is exhausted.
    """
    rng = _KeyedRandom(key, f"{kind}\n{attempt}\n{value}")
    if kind in NAME_KINDS:
        return _name(rng, kind, value, attempt)
    extra_digits = _randomize_characters(
        rng, "0" * max(attempt - _ATTEMPTS_IN_FORMAT, 0)
    )
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        host = _randomize_characters(_KeyedRandom(key, f"domain\n{domain}"), host)
        return f"{_randomize_characters(rng, local_part)}{extra_digits}@{host}.{tld}"
    if kind == "card":
        body = value[0] + _randomize_characters(rng, value[1:-1]) + extra_digits
        return f"{body}{-luhn_sum(body + '0') % 10}"
    if kind == "iban":
        country = value[:2]
        account = _randomize_characters(rng, value[4:]) + extra_digits
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    if kind == "ipv4":
        octet_ranges = {1: range(1, 10), 2: range(11, 100), 3: range(128, 224)}
        ranges = (
            range(1, 255) if attempt > 2 else octet_ranges[len(part)]
            for part in value.split(".")
        )
        return ".".join(str(rng.choice(options)) for options in ranges) + extra_digits
    if kind == "phone":
        return (
            rng.choice("23456789")
            + _randomize_characters(rng, value[1:])
            + extra_digits
        )
    if kind != "national_id" and not value.strip(f"{string.hexdigits}:"):
        digits = "0123456789ABCDEF" if value.isupper() else "0123456789abcdef"
        return (
            "".join(char if char == ":" else rng.choice(digits) for char in value)
            + extra_digits
        )
    return _randomize_characters(rng, value) + extra_digits


def lay_out(kind: str, written: str, surrogate: str) -> str:
    """Format a canonical `surrogate` to match the case, spacing and punctuation of `written`."""
    if kind == "secret":
        return surrogate
    if kind in NAME_KINDS:
        return surrogate.upper() if written.isupper() else surrogate.title()
    chars, formatted = iter(surrogate), []
    for original in written:
        char = (
            original
            if kind in COMPACT_KINDS and not original.isalnum()
            else next(chars, "")
        )
        formatted.append(char.upper() if original.isupper() else char)
    return "".join([*formatted, *chars])


def _name(rng: _KeyedRandom, kind: str, value: str, attempt: int) -> str:
    """Pick a known given name on early attempts if possible, otherwise build one from syllables."""
    if "-" in value:
        return "-".join(_name(rng, kind, part, attempt) for part in value.split("-"))
    script = _script(value[0])
    if script not in _LETTERS:
        return _randomize_characters(rng, value + value[0] * (attempt // 2))
    known_names = GIVEN_NAMES.get((kind.removesuffix("_name"), script))
    if known_names and attempt < 2:
        return rng.choice(known_names).lower()
    consonants, vowels = _LETTERS[script]
    n_syllables = attempt if known_names else 2 + attempt
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(n_syllables)
    )
    if kind == "family_name":
        for ending in filter(value.endswith, _GENDERED_ENDINGS):
            return stem + rng.choice(consonants) + ending
    return stem + _ENDINGS[kind][script]


def _randomize_characters(rng: _KeyedRandom, text: str) -> str:
    return "".join(rng.choice(_same_class_characters(char)) for char in text)


@cache
def _same_class_characters(sign: str) -> str:
    """Return characters of the same class (digit, vowel or consonant), script and case as `sign`."""
    if not sign.isalnum():
        return sign
    if sign.isalpha() and _script(sign) in _LETTERS:
        consonants, vowels = _LETTERS[_script(sign)]
        letters = (
            vowels
            if unicodedata.normalize("NFD", sign.lower())[0] in vowels
            else consonants
        )
        return letters.upper() if sign.isupper() else letters
    char_class = (_script(sign), unicodedata.category(sign))
    candidates = (chr(ord(sign) & ~0x7F | offset) for offset in range(0x80))
    return "".join(
        char
        for char in candidates
        if (_script(char), unicodedata.category(char)) == char_class
    )


def _script(sign: str) -> str:
    return unicodedata.name(sign, "").partition(" ")[0]
