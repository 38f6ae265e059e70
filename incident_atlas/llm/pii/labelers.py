"""Weak supervision labeling functions. Each checks one property and votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from typing import NamedTuple

from incident_atlas.llm.pii.candidates import (
    KINDS,
    Span,
    extract_digits,
    has_valid_octets,
    passes_luhn,
)

_CONTEXT_CHARACTERS = 40

# Common formats for each PII kind.
_FORMAT_PATTERNS = {
    "email": re.compile(r".{1,64}(@|[\[(]at[\])]).{1,255}[A-Za-z]{2}"),
    "ip": re.compile(r"([0-9]{1,3}\.){3}[0-9]{1,3}"),
    "card": re.compile(
        r"[0-9]{4}([ -])([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    ),
    "phone": re.compile(
        r"(\+[0-9]{1,3} ?)?(\([0-9]{2,5}\) ?|[0-9]{3}-)[0-9]{3,4}[ -][0-9]{4}|\+[0-9 ]{8,18}"
    ),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}( [A-Z0-9]{1,4}){3,8}"),
    "ssn": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "secret": re.compile(r"[A-Z0-9]{20}|[a-z]{2,5}[_-][\w-]{20,100}"),
}
# Gazetteers: top-level domains, card issuers, calling codes, IBAN country codes, API key prefixes and given names.
_KNOWN_VALUE_PATTERNS = {
    "email": re.compile(
        r"(?i)\b(com|org|net|edu|gov|io|uk|de|fr|es|it|nl|ch|at|ca|au|br|mx|in|jp|cn)$"
    ),
    "card": re.compile(r"^(4...|5[1-5]..|2[2-7]..|3[457]..|6011|6[25]..)[ -]"),
    "phone": re.compile(
        r"^\+(1|7|27|31|32|33|34|39|41|43|44|46|48|49|52|54|55|61|81|82|86|91)"
    ),
    "iban": re.compile(r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"),
    "secret": re.compile(r"^(AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk-|sk_live_|xox[bp]-)"),
    "name": re.compile(
        "^(Alice|Ana|Andreas|Anna|Antonio|Camille|Carlos|Carmen|Claire|Daniel|David|Elena|Elizabeth|Emma|Fatima"
        "|François|Hans|Isabelle|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia|Jürgen|Laura|Linda|Lucía|Maria"
        "|María|Marie|Mary|Michael|Mohammed|Nicolas|Paul|Peter|Pierre|Priya|Robert|Sabine|Sarah|Sophie|Stefan|Susan"
        "|Thomas|Wei|William) "
    ),
}
# Gazetteers of non-PII values: system addresses, placeholders, organizations and locations.
_NON_PII_VALUE_PATTERNS = {
    "email": re.compile(
        r"(?i)^(no-?reply|mailer-daemon|postmaster)\b|\.(png|jpg|gif|svg)$"
    ),
    "ip": re.compile(r"^(0|127|255)\."),
    "card": re.compile(r"^[01789]|^([0-9])(\1|[ -])*$"),
    "name": re.compile(
        r"\b(Apache|Avenue|Bank|City|Commons|Company|Foundation|General|Institute|License|New|Public|Street|The|United"
        r"|University|Version)\b"
    ),
}
# Context keywords that precede each PII kind or a non-PII number, in English, German, French and Spanish.
_PII_CONTEXT_PATTERNS = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|kontakt|courriel|correo)\b"),
    "ip": re.compile(r"\b(ip|address|client|host|login|adresse|dirección)\b"),
    "card": re.compile(
        r"\b(card|visa|mastercard|amex|credit|kreditkarte|karte|carte|tarjeta)\b"
    ),
    "phone": re.compile(r"\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b"),
    "iban": re.compile(r"\b(iban|account|bank|konto|compte|cuenta)\b"),
    "ssn": re.compile(r"\b(ssn|social security)\b"),
    "secret": re.compile(
        r"(token|secret|password|key|bearer|passwort|mot de passe|contraseña)\W{1,5}$"
    ),
    "name": re.compile(
        r"\b(mr|mrs|ms|dr|dear|name|name is|signed|herr|frau|mme|nom|sr|sra|nombre)\W{1,3}$"
    ),
}
_NON_PII_CONTEXT_PATTERN = re.compile(
    r"\b(version|release|section|order|invoice|isbn|serial|tracking|commit|checksum|sha1|sha256|md5|bestellung|rechnung"
    r"|commande|facture|versión|pedido|factura)\b( no| number| id)?\W{1,4}$"
)


class Mention(NamedTuple):
    """A candidate's text and surrounding context. ``before`` is lowercased."""

    kind: str
    value: str
    before: str
    after: str


def usual_form(mention: Mention) -> int:
    return int(
        mention.kind in _FORMAT_PATTERNS
        and bool(_FORMAT_PATTERNS[mention.kind].fullmatch(mention.value))
    )


def valid_number(mention: Mention) -> int:
    """Validate checksums, ranges and lengths for the kinds that define them."""
    match mention.kind:
        case "ip":
            is_valid = has_valid_octets(mention.value)
        case "card":
            # Only card numbers starting with 3 or 4 can have fewer than 16 digits.
            digits = extract_digits(mention.value)
            is_valid = passes_luhn(digits) and (len(digits) >= 16 or digits[0] in "34")
        case "phone":
            return 0 if 8 <= len(extract_digits(mention.value)) <= 15 else -1
        case "iban":
            rotated = (mention.value[4:] + mention.value[:4]).replace(" ", "")
            is_valid = int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
        case "ssn":
            is_valid = not re.search("^(000|666|9)|-00-|0000$", mention.value)
        case _:
            return 0
    return 1 if is_valid else -1


def part_of_longer_token(mention: Mention) -> int:
    is_embedded = re.search(r"(\w|[0-9][.,-]|/)\Z", mention.before[-2:]) or re.match(
        r"\w|[.,-][0-9]", mention.after
    )
    return -1 if is_embedded else 0


def known_value(mention: Mention) -> int:
    return _matches_kind_pattern(_KNOWN_VALUE_PATTERNS, mention.kind, mention.value)


def impersonal_value(mention: Mention) -> int:
    return -_matches_kind_pattern(_NON_PII_VALUE_PATTERNS, mention.kind, mention.value)


def announced(mention: Mention) -> int:
    return _matches_kind_pattern(_PII_CONTEXT_PATTERNS, mention.kind, mention.before)


def announced_as_harmless(mention: Mention) -> int:
    return -int(bool(_NON_PII_CONTEXT_PATTERN.search(mention.before)))


REGEX_LABELERS = (usual_form, valid_number, part_of_longer_token)
GAZETTEER_LABELERS = (known_value, impersonal_value)
CONTEXT_LABELERS = (announced, announced_as_harmless)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)

# Delimiters preceding a span. No labeler votes on these, but the classifier can learn corpus-specific weights for them.
CONTEXT_FEATURES = (
    re.compile(r"[:=] ?[\"']?\Z"),
    re.compile(r"[\"'<(]\Z"),
    re.compile(r"(\A|\n|[.!?] )\Z"),
)
MAX_PATTERNS = len(KINDS) * 3 ** len(LABELERS) * 2 ** len(CONTEXT_FEATURES)


def extract_feature_pattern(text: str, span: Span) -> tuple[int, ...]:
    """Return the model input for a candidate: its kind index, labeler votes and context features."""
    before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start].lower()
    mention = Mention(
        span.kind, text[span.start : span.end], before, text[span.end : span.end + 2]
    )
    votes = (labeler(mention) for labeler in LABELERS)
    return (
        KINDS.index(span.kind),
        *votes,
        *(int(bool(regex.search(before[-3:]))) for regex in CONTEXT_FEATURES),
    )


def _matches_kind_pattern(patterns: dict[str, re.Pattern], kind: str, text: str) -> int:
    return int(kind in patterns and bool(patterns[kind].search(text)))
