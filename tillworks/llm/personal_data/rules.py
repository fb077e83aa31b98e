"""Regex rules for unambiguous PII formats, and data augmentation that teaches the tagger alternative formats."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range in code points, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match[0])
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The pattern and match validator for each kind. All run in linear time: a possible email local part is
# consumed even if no domain follows, and an IP address is only matched from the start of a number.
RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
}

KINDS = tuple(RULES)

# Permissive patterns that a value of each kind must match, whatever its format.
_PLAUSIBILITY_PATTERNS = {
    "email": re.compile(
        r"\S{1,64} ?(?:@|\Wat\W) ?(?=\S*\w\.\w)\S{3,255}", re.IGNORECASE
    ),
    "ip": re.compile(r"\d{1,3}(?:\W?\.\W?\d{1,3}){3}"),
    "card": re.compile(r"\d(?:\W?\d){12,18}"),
    "phone": re.compile(r"(?:\W{0,2}\d){9,15}"),
}

# RE2 may recognize fewer digits than Python. Unicode adds new ones in the supplementary planes, so match those in full.
_DIGIT = r"[\p{Nd}\x{10000}-\x{10FFFF}]"

# Every rule match and every plausible value contains a match for one of these RE2 patterns.
# Widen them whenever RULES or _PLAUSIBILITY_PATTERNS are widened.
_PREFILTER_PATTERNS = (
    r"(?:@|\W[Aa][Tt]\W) ?\S+\.\S",
    rf"{_DIGIT}(?:\W?\.\W?{_DIGIT}+){{3}}",
    rf"{_DIGIT}(?:\W{{0,2}}{_DIGIT}){{8}}",
    r"\+[0-9][ ().0-9-]{9}",
)

# Every valid rule match contains at least one of these characters.
_REQUIRED_CHAR_PATTERN = re.compile("[0-9@]")

# Templates for non-PII text, and the alphabet for each placeholder character.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "99",
        "9999",
        "999999",
        "9.9",
        "9.99.9",
        "$99.99",
        "99%",
        "9,999,999",
        "(9999)",
        "[99]",
        "999-999",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "99:99:99",
        "aaaaaaa",
        "Aaaaaa",
        "aa.aaa",
        "aaaaa.aaaaa",
    ),
    *("f" * 16, "f" * 40, "A" * 20, "A" * 32),
)
_ALPHABETS = {
    "9": string.digits,
    "f": string.hexdigits[:16],
    "a": string.ascii_lowercase,
}
_ALPHABETS["A"] = string.ascii_uppercase + string.digits


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, sorted by start and then kind."""
    if not _REQUIRED_CHAR_PATTERN.search(text):
        return []
    spans = (
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match)
    )
    return sorted(spans, key=lambda span: span.start)


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a tagged value has a plausible format for its kind. Kinds without a rule always pass."""
    return kind not in _PLAUSIBILITY_PATTERNS or bool(
        _PLAUSIBILITY_PATTERNS[kind].fullmatch(value)
    )


def build_prefilter_pattern(kinds: Sequence[str] = KINDS) -> str | None:
    """Build an RE2 pattern that matches every text containing a rule match or a plausible value of these kinds.

    Returns None if any kind has no rule, since every value of that kind is plausible.
    """
    return (
        "|".join(_PREFILTER_PATTERNS)
        if all(kind in _PLAUSIBILITY_PATTERNS for kind in kinds)
        else None
    )


def augment_format(kind: str, value: str, rng: Random) -> str:
    """Rewrite a value in another common format, often one the rules miss. Unknown kinds are left unchanged."""
    digits = _extract_digits(value)
    match kind:
        case "email":
            return value.replace("@", rng.choice(["(at)", "[at]", " [at] ", " (at) "]))
        case "ip":
            return value.replace(".", "[.]")
        case "card":
            return rng.choice(" -").join(
                digits[i : i + 4] for i in range(0, len(digits), 4)
            )
        case "phone":
            template = rng.choice(["({}) {}-{}", "{}-{}-{}"])
            return template.format(
                digits[-10:-7], rng.randrange(200, 1000), digits[-4:]
            )
    return value


def randomize_digits(value: str, rng: Random) -> str:
    """Replace each digit at random, so that the model learns the format instead of memorizing a few examples."""
    return re.sub("[0-9]", lambda _: rng.choice(string.digits), value)


def generate_hard_negative(rng: Random) -> str:
    """Generate a synthetic non-PII value, such as a number, date, version, key or repeated token."""
    text = "".join(
        rng.choice(_ALPHABETS.get(char, char))
        for char in rng.choice(_HARD_NEGATIVE_TEMPLATES)
    )
    return " ".join([text] * rng.choice([1, 1, 1, 8]))
