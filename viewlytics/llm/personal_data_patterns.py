"""Regex detection and validation of fixed-format PII.

Each kind is matched independently, left to right and without overlaps. A match that fails
validation is discarded, and no part of it is rescanned. Every search is linear in the text length.
"""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")
# Every match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each valid match, in ``PATTERN_KINDS`` order, then by start."""
    for start, end in _find_email_spans(text):
        yield "email", start, end
    for kind, pattern, is_valid in _PATTERN_VALIDATORS:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield kind, match.start(), match.end()


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backward, since trying every start offset is quadratic."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


_PATTERN_VALIDATORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)
