"""Candidate span generation and feature extraction for PII detection.

The generators are tuned for recall only. They also match dates, order numbers, commit hashes and
multiple groupings of the same digit sequence. Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from itertools import filterfalse
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")
CONTEXT_CHARS = 40
MAX_DIGIT_GROUPS = 6

# Strict formats: any match that passes validation is PII. The lookbehinds only skip start positions that cannot match.
_BASE_FORMATS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_BASE_DIGITS = {"card": range(16, 20), "phone": range(8, 16)}

# Loose formats: matches are classified by the model.
_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_LOOSE_FORMATS = (
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
    (
        "secret",
        re.compile(
            r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+"
        ),
    ),
)
_DIGIT_GROUP = re.compile(r"\+?\(?[0-9](?:[()./-]{0,2}[0-9])*+\)?")
_LOOSE_DIGITS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}

PREFILTER_PATTERN = r"[0-9@]|::|[\[(][Aa][Tt][\])]|[\[( ][Dd][Oo][Tt][\]) ]"
"""Only lines that match this pattern are passed to the generators. Spans never cross line boundaries."""
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "server", "client", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "secret",
        "password",
        "key",
        "api_key",
        "apikey",
        "bearer",
        "passwort",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "ticket",
        "tracking",
        "serial",
        "isbn",
        "version",
        "build",
        "commit",
        "checksum",
    ),
    *("sha1", "md5", "total", "page", "date", "rechnung", "facture", "pedido"),
)
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![^\W_])(?:{'|'.join(keywords)})(?![^\W_])")
    for kind, keywords in {**CONTEXT_KEYWORDS, "harmless": NON_PII_KEYWORDS}.items()
}
_FORMAT_PATTERNS = (
    re.compile(r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
    re.compile(r"\d{3}-\d\d-\d{4}"),
    re.compile(r"\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{4,5})"),
)
_DATE = re.compile(
    r"(?<![\d./-])(?:\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4}|[12]\d{3}-[12]\d{3})(?![./-]?\d)"
)


class Span(NamedTuple):
    """A text span with code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


def generate_candidates(text: str) -> tuple[list[Span], Iterator[Span]]:
    """Return the base spans, which need no model, and the additional candidates, which may overlap.

    Base spans are the leftmost non-overlapping matches of each base format that pass validation.
    A numeric table has more candidates than characters, so candidates are yielded lazily and may include duplicates.
    """
    base_spans = []
    for start, end in _find_candidate_lines(text):
        for kind, pattern in _BASE_FORMATS.items():
            matches = pattern.finditer(text, start, end)
            base_spans += [
                Span(kind, *match.span())
                for match in matches
                if _is_base(kind, match[0])
            ]
    return base_spans, filterfalse(
        set(base_spans).__contains__, _find_loose_spans(text)
    )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing the span's format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    left_context = (
        text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2].lower()
    )
    right_context = text[end : end + 2]
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    format_features = [
        *(kind == known_kind for known_kind in KINDS),
        *(bool(pattern.fullmatch(value)) for pattern in _FORMAT_PATTERNS),
        bool(_DATE.search(value)),
        is_valid_value(kind, value),
        *(
            len(value),
            len(set(value)),
            sum(map(str.isupper, value)),
            sum(map(str.islower, value)),
        ),
        *(
            sum(group_lengths),
            len(group_lengths),
            min(group_lengths),
            max(group_lengths),
            group_lengths[0],
            group_lengths[-1],
        ),
        *(value.count(character) for character in " -./(["),
        *(value.startswith("+"), value.startswith(("0", "(0"))),
    ]
    context_features = [
        _keyword_distance(kind, left_context),
        _keyword_distance("harmless", left_context),
        left_context.rstrip(" \"'").endswith((":", "=")),
        *(left_context[-1:].isalnum(), right_context[:1].isalnum()),
        *(
            left_context.rstrip(")").rstrip(" ).,:-")[-1:].isdigit(),
            right_context[1:].isdigit(),
        ),
    ]
    return [float(feature) for feature in (*format_features, *context_features)]


def is_valid_value(kind: str, value: str) -> bool:
    """Return whether a value passes the checksum, range or format validation for its kind."""
    match kind:
        case "card":
            return luhn_checksum(_extract_digits(value)) % 10 == 0
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ssn":
            return bool(
                re.fullmatch(
                    r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", _extract_digits(value)
                )
            )
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                len(octet) <= 3 and int(octet or 0) <= 255
                for octet in re.split(r"\.0*", value.lstrip("0"))
            )
        case "email":
            return bool(
                re.search(r"\W(?:com|org|net|edu|gov|info|[a-z]{2})$", value.lower())
            )
        case _:
            return value.count("(") == value.count(")")


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_base(kind: str, value: str) -> bool:
    if kind in _BASE_DIGITS and len(_extract_digits(value)) not in _BASE_DIGITS[kind]:
        return False
    return kind in ("email", "phone") or is_valid_value(kind, value)


def _find_loose_spans(text: str) -> Iterator[Span]:
    for start, end in _find_candidate_lines(text):
        for kind, pattern in _LOOSE_FORMATS:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
            )
        yield from _find_digit_spans(text, start, end)


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_REGEX.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def _find_digit_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield spans for every run of adjacent digit groups with a plausible total digit count."""
    runs: list[tuple[int, int]] = []
    previous_end = start
    for group in _DIGIT_GROUP.finditer(text, start, end):
        open_runs = (
            runs[1 - MAX_DIGIT_GROUPS :]
            if text[previous_end : group.start()] == " "
            else []
        )
        n_new_digits = len(_extract_digits(group[0]))
        runs = [
            (span_start, n_digits + n_new_digits)
            for span_start, n_digits in [*open_runs, (group.start(), 0)]
        ]
        previous_end = group.end()
        span_end = group.end() - group[0].endswith(")")
        for span_start, n_digits in runs:
            span_start += (
                text[span_start] == "(" and text.find(")", span_start, span_end) < 0
            )
            yield from (
                Span(kind, span_start, span_end)
                for kind, lengths in _LOOSE_DIGITS.items()
                if n_digits in lengths
            )


def _keyword_distance(kind: str, left_context: str) -> int:
    return min(
        (
            len(left_context) - match.end()
            for match in _KEYWORD_PATTERNS[kind].finditer(left_context)
        ),
        default=CONTEXT_CHARS,
    )


def _extract_digits(value: str) -> str:
    return "".join(character for character in value if character in string.digits)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
