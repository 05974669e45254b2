"""Detect personally identifiable information (PII) in text and normalize entity mentions."""

import ipaddress
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names, by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "LATIN",
    ): """Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Chloe Claire
        Claudia Elena Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica
        Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary María Monika Nancy Olivia
        Patricia Petra Priya Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "male",
        "LATIN",
    ): """Ahmed Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher
        Daniel David Diego Edward François George Hans Henry Jacques James Javier John Joseph José
        Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Omar Pablo Paul
        Pedro Peter Pierre Rahul Richard Robert Stefan Steven Thomas William""".split(),
    (
        "female",
        "CYRILLIC",
    ): "Анна Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "male",
        "CYRILLIC",
    ): "Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("female", "GREEK"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("male", "GREEK"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys("Frau Madame Miss Mme Mrs Ms Señora Sra".split(), "female"),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr".split(), "male"),
    **dict.fromkeys("Dr Mx Prof".split(), "given"),
}

NAME_KINDS = ("female_name", "male_name", "given_name", "family_name")

# Entity types in which spaces and punctuation are only formatting.
COMPACT_KINDS = ("card", "iban", "mac", "national_id", "phone")

_GENDERS = {
    name: gender for (gender, _), names in GIVEN_NAMES.items() for name in names
}


class Mention(NamedTuple):
    """An entity span in a text, with offsets in code points."""

    start: int
    end: int
    kind: str


def canonicalize(kind: str, value: str) -> str:
    """Normalize a mention so that formatting variants of the same entity compare equal."""
    if kind == "secret":
        return value
    return (
        "".join(filter(str.isalnum, value)) if kind in COMPACT_KINDS else value
    ).lower()


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid payment card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    normalized = canonicalize("iban", iban)
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
    )


def _is_ip_address(text: str) -> bool:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return False
    return not (address.is_loopback or address.is_unspecified) and _has_digit(text)


def _has_digit(text: str) -> bool:
    return any(map(str.isdigit, text))


def _is_card(text: str) -> bool:
    """Accept Luhn-valid or 16-digit numbers, since a mistyped number still leaks most of a card."""
    digits = canonicalize("card", text)
    return len(digits) == 16 or luhn_sum(digits) == 0


@dataclass(frozen=True)
class _Detector:
    """A regex detector. `hint` is a cheap prefilter that passes any text `pattern` could match."""

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[Mention]:
        for match in regex.finditer(self.pattern, text):
            if self.accepts(match[0]):
                yield Mention(*match.span(), self.kind)


_SECRET_ASSIGNMENT = (
    r"""(?i:api[_-]?key|access[_-]?key|secret|token|passw(?:or)?d)["']? ?[:=] ?["']?"""
)
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsru]_|sk-|sk_live_|xox[abp]-|Bearer )"
_NUMBER_START = r"(?<![\w+])(?<![0-9][.,-])"
_NUMBER_END = r"(?!\w|[.,-][0-9])"

# Earlier detectors take precedence when matches overlap. `\K` excludes the prefix from the span.
_DETECTORS = (
    _Detector("email", "@", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}"),
    _Detector(
        "secret", _KEY_PREFIX, rf"\b{_KEY_PREFIX}\K[\w-]{{16,}}(?:\.[\w-]{{8,}})*"
    ),
    _Detector(
        "secret",
        _SECRET_ASSIGNMENT,
        rf"""{_SECRET_ASSIGNMENT}\K[^\s"',;]{{8,}}""",
        _has_digit,
    ),
    _Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        lambda text: iban_remainder(text) == 1,
    ),
    _Detector(
        "card",
        "[0-9]{4}",
        rf"{_NUMBER_START}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}"
        rf"|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}){_NUMBER_END}",
        _is_card,
    ),
    _Detector(
        "national_id",
        "-[0-9]{4}",
        rf"{_NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
    ),
    _Detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<!\w|[0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
        _is_ip_address,
    ),
    _Detector(
        "mac", ":..:..:", r"(?i)(?<![\w:])[0-9a-f]{2}(?::[0-9a-f]{2}){5}(?![\w:])"
    ),
    _Detector(
        "ipv6",
        "(?i):[0-9a-f]*:",
        r"(?i)(?<![\w:])[0-9a-f]{3,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])",
        _is_ip_address,
    ),
    _Detector(
        "phone",
        "[0-9]{4}",
        rf"{_NUMBER_START}(?:\+?1[ .-]?)?\K(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])"
        rf"[0-9]{{3}}[ .-][0-9]{{4}}{_NUMBER_END}",
    ),
    _Detector(
        "phone",
        r"\+[0-9]",
        r"(?<!\w)\+(?:[17]|[0-9]{2,3}(?=[ .(-])|[0-9]{2})[ .-]?\K"
        r"(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ .-]?[0-9]){5,11}(?!\w)",
    ),
)

_NAME_WORD = r"(?:[OD]'|Ma?c)?\p{Lu}[\p{Ll}\p{M}]+(?:-\p{Lu}[\p{Ll}\p{M}]+)?\b"
_NAME_HINT = rf"(?:{'|'.join([*_GENDERS, *TITLES])})\.? [^a-z]"
_PERSON = regex.compile(
    rf"\b(?:(?<title>\L<titles>)\.? )+(?:(?<given>{_NAME_WORD}) )?(?<family>{_NAME_WORD})"
    rf"|\b(?<given>\L<names>) (?:\p{{Lu}}\. |(?<given>\L<names>) )?(?<family>{_NAME_WORD})",
    titles=list(TITLES),
    names=list(_GENDERS),
)


def _find_names(text: str) -> Iterator[Mention]:
    """Yield each part of a titled or full name, including standalone occurrences in the text."""
    kind_by_name: dict[str, str] = {}
    for match in _PERSON.finditer(text):
        if match["given"] == match["family"]:
            continue
        title_gender = next(
            (TITLES[title] for title in match.captures("title")), "given"
        )
        for given_name in match.captures("given"):
            kind_by_name.setdefault(
                given_name, f"{_GENDERS.get(given_name, title_gender)}_name"
            )
        kind_by_name.setdefault(
            match["family"], f"{_GENDERS.get(match['family'], 'family')}_name"
        )
    if kind_by_name:
        kind_by_name |= {name.upper(): kind for name, kind in kind_by_name.items()}
        for word in regex.finditer(rf"\b(?:{_NAME_WORD}|\p{{Lu}}{{2,}}\b)", text):
            if word[0] in kind_by_name:
                yield Mention(*word.span(), kind_by_name[word[0]])


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted mentions for each text that contains PII."""
    finders_by_row = defaultdict(list)
    for hint, find in [
        *((d.hint, d.find) for d in _DETECTORS),
        (_NAME_HINT, _find_names),
    ]:
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, hint)
        ).to_pylist():
            finders_by_row[row_index].append(find)
    for row_index, finders in finders_by_row.items():
        text, mentions = texts[row_index].as_py(), []
        matched_mask = bytearray(len(text))
        for start, end, kind in (mention for find in finders for mention in find(text)):
            if not any(matched_mask[start:end]):
                matched_mask[start:end] = b"\x01" * (end - start)
                mentions.append(Mention(start, end, kind))
        if mentions:
            yield row_index, text, sorted(mentions)
