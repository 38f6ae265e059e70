"""Find candidate PII spans. Every search runs in time linear in the text length, regardless of content."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret", "name")

_LOCAL_PART = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r" ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++"
)
# Strict patterns for the numeric base kinds, matched left to right without overlaps.
_BASE_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Looser patterns, whose matches count as PII only if the labeler votes support them.
_OTHER_NUMBERS = {
    "phone": re.compile(
        r"(?<![0-9+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
    ),
    "ssn": re.compile(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
}
_NUMERIC_STRETCH = re.compile(r"[0-9+(][ ()+.0-9-]{6,}")
_IBAN = re.compile(r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?")
_SECRET = re.compile(
    r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+", re.ASCII
)
_NAME = re.compile(r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++(?= ([A-ZÀ-Þ][a-zß-ÿ]++))")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool = False


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate spans. A strict match that fails validation for its kind is yielded with ``base=False``."""
    if "@" in text:
        yield from _find_email_spans(text, _DOMAIN, base=True)
    if "[at]" in text or "(at)" in text:
        yield from _find_email_spans(text, _SPELLED_DOMAIN, base=False)
    if any(map(text.__contains__, digits)):
        for numeric_match in _NUMERIC_STRETCH.finditer(text):
            yield from _find_numeric_spans(text, *numeric_match.span())
        yield from (Span("iban", *match.span()) for match in _IBAN.finditer(text))
        yield from (Span("secret", *match.span()) for match in _SECRET.finditer(text))
    yield from (
        Span("name", match.start(), match.end(1)) for match in _NAME.finditer(text)
    )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def has_valid_octets(address: str) -> bool:
    """Return whether every octet of a dotted-decimal address is at most 255."""
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in address.split(".")
    )


def _find_email_spans(
    text: str, domain_pattern: re.Pattern, base: bool
) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part without overlapping the previous match."""
    min_start = 0
    for domain in domain_pattern.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end(), base)
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_numeric_spans(text: str, start: int, end: int) -> Iterator[Span]:
    for kind, pattern in _BASE_NUMBERS.items():
        for match in pattern.finditer(text, start, end):
            number = extract_digits(match[0])
            if kind == "ip":
                yield Span(kind, *match.span(), has_valid_octets(match[0]))
            elif kind == "card" and 13 <= len(number) <= 19:
                yield Span(
                    kind, *match.span(), len(number) >= 16 and passes_luhn(number)
                )
            elif kind == "phone":
                yield Span(kind, *match.span(), 8 <= len(number) <= 15)
    for kind, pattern in _OTHER_NUMBERS.items():
        yield from (
            Span(kind, *match.span()) for match in pattern.finditer(text, start, end)
        )
