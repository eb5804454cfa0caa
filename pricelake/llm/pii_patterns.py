"""Pattern-based PII detection for email addresses, IP addresses, payment cards and phone numbers."""

import regex

from pricelake.llm.mentions import Span


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# Maps each PII kind to (prefilter characters, regex, validator). A match needs at least one prefilter character.
# If a run fails to match at its start, it fails at every later offset, so (*SKIP) avoids quadratic time
# without changing the results.
RULES = {
    "email": (
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (
        "0123456789",
        regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"),
        _is_ip,
    ),
    "card": ("0123456789", regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind, then start."""
    return [
        (kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in RULES.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
