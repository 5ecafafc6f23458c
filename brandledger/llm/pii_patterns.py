"""PII regex patterns: the base rules, plus looser rules that generate candidates.

All patterns are valid in both Python and RE2, which prefilters whole batches, and they run in
linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Adam Alan Alejandro Alex Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne
    Anthony Antonio Barbara Ben Bob Brian Camille Carlos Carmen Carol Catherine Charles Charlotte
    Chris Christopher Claire Daniel David Diego Edward Elena Elizabeth Emily Emma Eric Francisco
    François George Hannah Hans Helen Isabel Isabelle Jack Jacques James Jane Jason Javier Jean
    Jennifer Jessica John Jonas Jorge José Joseph Juan Julia Julie Jürgen Karen Kevin Klaus Laura
    Linda Lisa Louis Lucas Lucía Luis Lukas Manuel Margaret Maria María Marie Martin Mary Matthew
    Michael Michel Michelle Miguel Monika Nancy Nathalie Nicolas Nicole Oliver Olivia Pablo Patricia
    Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Ryan Sabine Samuel Sandra
    Sarah Sophie Stefan Stephen Steven Susan Thomas Ursula William Wolfgang
""".split()
# Honorifics.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
# Street name suffixes.
STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Terrace".split()
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
# The prefix of a PEM block, and the prefix of a JWT's header and payload segments.
PEM_START, TOKEN_START = "-----BEGIN", "eyJ"
# Variable and config key names that typically hold secrets.
SECRET_NAMES = (
    "password passwd passwort pwd secret token api[_-]?key access[_-]?key".split()
)

_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_NAME = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_URL_SAFE = r"[A-Za-z0-9_-]"
_KEY_LABEL = r" [A-Z ]{0,16}PRIVATE KEY-----"
_OBFUSCATED_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| DOT )"


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub(r"[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Return whether `text` has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def is_ipv4(text: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_phone_length(text: str) -> bool:
    """Return whether `text` has 9 to 15 digits, the length of a full phone number."""
    return 9 <= len(extract_digits(text)) <= 15


@dataclass(frozen=True)
class PatternRule:
    """Finds spans of one `kind` that follow `lead`, match `pattern` and pass `check`.

    After a failed match, `skip` consumes the characters at which no match can start. It doesn't
    affect the results, but avoids retrying from every position of a very long word.
    """

    kind: str
    pattern: str
    check: Callable[[str], bool] = bool
    lead: str = ""
    skip: str = ""

    @property
    def screen(self) -> str:
        """A prefilter regex that matches every text containing a span."""
        return f"{self.lead}(?:{self.pattern})"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield offsets of the leftmost non-overlapping matches, dropping any that fail `check`."""
        regex = f"{self.lead}({self.pattern})" + (f"|{self.skip}" if self.skip else "")
        for match in re.finditer(regex, text, re.ASCII):
            if match[1] and self.check(match[1]):
                yield match.span(1)


# Matches of these rules are always treated as PII, regardless of labeler votes.
BASE_RULES = (
    PatternRule(
        "email",
        rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        skip=f"{_LOCAL_PART}+",
    ),
    PatternRule("ip", r"[0-9]+(?:\.[0-9]+){3}", is_ipv4, skip="[0-9]+"),
    PatternRule("card", r"[0-9](?:[ -]?[0-9])+", is_card_number),
    PatternRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_length),
)
# Looser rules whose matches may be PII.
CANDIDATE_RULES = (
    PatternRule(
        "email",
        rf"\b{_LOCAL_PART}{{1,64}}(?: ?[\[(](?i:at)[\])] ?| @ )"
        rf"[A-Za-z0-9-]{{1,63}}(?:(?:\.|{_OBFUSCATED_DOT})[A-Za-z0-9-]{{2,63}}){{1,4}}",
    ),
    PatternRule(
        "email",
        rf"\b{_LOCAL_PART}{{1,64}}(?i: at [a-z0-9-]+(?: dot [a-z0-9-]+){{1,4}})",
    ),
    PatternRule("ip", r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b"),
    PatternRule("ip", r"(?i:\b[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}\b)"),
    PatternRule(
        "card",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4} [0-9]{6} [0-9]{5})\b",
    ),
    PatternRule(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    ),
    PatternRule(
        "phone",
        r"\b(?:0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}|[0-9]{10,11})\b",
        is_phone_length,
    ),
    PatternRule("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    PatternRule("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    PatternRule("secret", rf"\b{_regex_alternation(KEY_PREFIXES)}{_URL_SAFE}{{16,}}"),
    PatternRule(
        "secret", rf"{PEM_START}{_KEY_LABEL}[A-Za-z0-9+/=\s\\]+-----END{_KEY_LABEL}"
    ),
    PatternRule(
        "secret",
        rf"\b(?:{TOKEN_START}{_URL_SAFE}{{8,}}\.){{2}}{_URL_SAFE}{{8,}}",
        skip=rf"\b{TOKEN_START}{_URL_SAFE}*",
    ),
    PatternRule("secret", r"[A-Za-z0-9._~+/-]{19,}[A-Za-z0-9]=*", lead=r"\bBearer "),
    PatternRule("secret", r"\b[0-9a-fA-F]{32,128}\b"),
    PatternRule(
        "secret",
        r"[^\s\"',;]{6,}",
        lead=rf"(?i:{_regex_alternation(SECRET_NAMES)})[\"']? ?[=:] ?[\"']?",
    ),
    PatternRule(
        "name",
        rf"\b{_regex_alternation(GIVEN_NAMES)}(?: [A-Z]\.)? {_NAME}(?:-{_NAME})?",
    ),
    PatternRule(
        "name",
        rf"{_NAME}(?: {_NAME})?",
        lead=rf"\b(?:{_regex_alternation(TITLES)}\.?|(?i:name is|name:)) ",
    ),
    PatternRule(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_NAME}){{1,3}} {_regex_alternation(STREET_TYPES)}\b",
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in (*BASE_RULES, *CANDIDATE_RULES)))
BASE_KINDS = KINDS[: len(BASE_RULES)]
