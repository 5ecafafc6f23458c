"""Labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain.

Individual labelers may be noisy. Their accuracies are estimated from the corpus.
"""

from __future__ import annotations

import ipaddress
import re
from dataclasses import dataclass
from functools import cached_property

from brandledger.llm import pii_patterns as patterns

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4

# The typical format of each kind. All patterns here run in linear time on values of any length.
TYPICAL_FORMAT_PATTERNS = {
    "email": r"(?>.+?(?:@|\bat\b)).+(?:\.|\bdot\b\W*)[a-z]{2,}",
    "ip": r"(?:(?:[1-9][0-9]{0,2}|0)(?:\.|$)){4}|(?:[0-9a-f]{1,4}:){7}.+|[0-9a-f]{4}:.*:.*",
    "card": r"[0-9]{4}(?:[ .-][0-9]{4,6}){2,3}",
    "phone": r"\+.*|\([0-9]{3}\).*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}",
    "ssn": r".*",
    "address": r".*(?<! St)",
}
# Known components: top-level domains, card issuer prefixes and lengths, IBAN country codes, and
# the word lists from `pii_patterns`.
KNOWN_PART_PATTERNS = {
    "email": r".*\b(?i:com|org|net|edu|gov|io|info|de|fr|es|uk|ca|eu)",
    "card": r"4.{15}|(?:5[1-5]|2[2-7]|35|62|65).{14}|6011.{12}|3[47].{13}",
    "iban": r"(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE).*",
    "name": f"(?:{'|'.join(patterns.GIVEN_NAMES)})(?: .*)?",
}
# Keys can be any length, so they are matched by prefix only.
SECRET_PREFIXES = (*patterns.KEY_PREFIXES, patterns.PEM_START, patterns.TOKEN_START)
# Common false positives: role mailboxes, reserved addresses, placeholders and place names.
NON_PII_PATTERNS = {
    "email": r"(?:no-?reply|postmaster|webmaster|git)\b.*|.*\.(?:png|jpg|gif|svg)",
    "ip": r"(?:0|127|255)\..*|[0-9]\.[0-9]\.[0-9]\.[0-9]",
    "card": r"([0-9])(?:\W?\1)*",
    "phone": r"([0-9])(?:\W?\1)*",
    "secret": r"[$<{%].*|x+|\*+|changeme|example|required|string|your.*|[^(\[\n]*[(\[].*",
    "name": r".* (?:Street|Avenue|Road|Park|Square|University|College|Hospital|Airport|Inc|Ltd)",
}
# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "mail email contact write reach correo courriel kontakt",
    "ip": "ip address host server client login adresse",
    "card": "card credit debit visa mastercard amex karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon handy téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank konto compte cuenta",
    "secret": "password passwd passwort pwd secret token key apikey bearer credential",
    "name": " ".join(["name", "dear", "signed", "contact", *patterns.TITLES]).lower(),
    "address": "address lives live living resides ship deliver",
}
# Keywords that typically precede a non-PII identifier.
NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "version release build section order invoice tracking serial isbn sku part ref reference "
    "commit sha md hash checksum digest timestamp".split()
)


@dataclass(frozen=True)
class Candidate:
    """A candidate PII span with its surrounding context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str

    @classmethod
    def at(cls, text: str, kind: str, start: int, end: int) -> Candidate:
        """Create a candidate from code point offsets into `text`."""
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        return cls(
            kind,
            start,
            end,
            text[start:end],
            before,
            text[end : end + CONTEXT_CHARACTERS],
        )

    @cached_property
    def words_before(self) -> list[str]:
        """Up to `CONTEXT_WORDS` lowercased words preceding the span."""
        return re.findall(r"[^\W\d_]+", self.before.lower())[-CONTEXT_WORDS:]


def usual_form(span: Candidate) -> int:
    """Regex labeler: vote 1 if the span has the typical format for its kind."""
    return int(
        _matches_kind_pattern(
            TYPICAL_FORMAT_PATTERNS, span.kind, span.value, re.IGNORECASE
        )
    )


def validity(span: Candidate) -> int:
    """Regex and checksum labeler: vote 1 if valid, -1 if not, or 0 if the kind has no validator."""
    validator = _VALIDATORS.get(span.kind)
    return 0 if validator is None else 1 if validator(span.value) else -1


def known_part(span: Candidate) -> int:
    """Gazetteer labeler: vote 1 if the span contains a known component.

    A third of all numbers start with an issuer prefix, so cards get 0 on a match and -1 otherwise.
    """
    if span.kind == "card":
        return (
            _matches_kind_pattern(
                KNOWN_PART_PATTERNS, span.kind, patterns.extract_digits(span.value)
            )
            - 1
        )
    if span.kind == "secret":
        return int(span.value.startswith(SECRET_PREFIXES))
    return int(_matches_kind_pattern(KNOWN_PART_PATTERNS, span.kind, span.value))


def harmless_value(span: Candidate) -> int:
    """Gazetteer labeler: vote -1 if the value is a known false positive."""
    return -_matches_kind_pattern(
        NON_PII_PATTERNS, span.kind, span.value, re.IGNORECASE
    )


def announced(span: Candidate) -> int:
    """Context labeler: vote 1 if the span follows a keyword for its kind."""
    return int(
        not set(CONTEXT_KEYWORDS[span.kind].split()).isdisjoint(span.words_before)
    )


def announced_as_other(span: Candidate) -> int:
    """Context labeler: vote -1 if the span closely follows a keyword like "version" or "order"."""
    return -(not NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(span.words_before[-2:]))


def fragment(span: Candidate) -> int:
    """Context labeler: vote -1 if the span is part of a longer number, path or identifier."""
    continuation = re.search(r"(?:\w[./-]|[$€£#])\Z", span.before) or re.match(
        r"[./-]\w", span.after
    )
    return -bool(continuation)


LABELERS = (
    usual_form,
    validity,
    known_part,
    harmless_value,
    announced,
    announced_as_other,
    fragment,
)
# The prior accuracy of each labeler, in `LABELERS` order.
PRIOR_ACCURACIES = (0.7, 0.85, 0.85, 0.95, 0.9, 0.95, 0.85)


def _matches_kind_pattern(
    table: dict[str, str], kind: str, value: str, flags: int = 0
) -> bool:
    return kind in table and bool(re.fullmatch(table[kind], value, flags))


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        return patterns.is_ipv4(value)
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in compact[4:] + compact[:4])) % 97 == 1


def _is_ssn(value: str) -> bool:
    return not re.match(r"000|666|9|...-00|.*-0000", value)


_VALIDATORS = {
    "ip": _is_ip_address,
    "card": patterns.is_card_number,
    "iban": _is_iban,
    "ssn": _is_ssn,
}
