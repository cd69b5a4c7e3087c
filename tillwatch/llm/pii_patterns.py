"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re

from tillwatch.llm.segments import Segment


def extract_digits(value: str) -> str:
    """Return the ASCII digits in ``value``."""
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an alphanumeric IBAN, which is 1 for a valid checksum."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def has_byte_parts(address: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(match: str) -> bool:
    return 16 <= len(digits := extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15


# A match counts only if its capture group matched. Optional groups let the regex consume a failed
# candidate in one pass instead of retrying from each of its characters.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        "@",
        bool,
    ),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), ".", has_byte_parts),
    "card": (re.compile(r"([0-9])(?:[ -]?[0-9])++"), "", _is_card),
    "phone": (re.compile(r"(\+)[0-9][ ().0-9-]+[0-9]"), "+", _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def pattern_spans(line: str) -> list[Segment]:
    """Return character spans of each type's leftmost non-overlapping matches that are valid."""
    return [
        Segment(*match.span(), kind)
        for kind, (pattern, required_char, is_valid) in _PATTERNS.items()
        if required_char in line
        for match in pattern.finditer(line)
        if match[1] and is_valid(match[0])
    ]
