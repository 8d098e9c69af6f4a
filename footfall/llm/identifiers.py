"""Detect candidate identifiers in a text, validate their formats and extract their surrounding context."""

import math
import re
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

# Identifier kinds that can be confirmed by format alone, in the order their spans are returned.
BASE_KINDS = ("email", "ip", "card", "phone")
# Long high-entropy strings. They are used as seeds, but only reported when their context supports it.
SECRET = "secret"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Every identifier contains a match for this pattern.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
# Matches an obfuscated email address, grouped digits, or a token containing a digit or an at sign.
_CANDIDATE = re.compile(
    r"(?<![\w.@%+/-])(?:"
    r"[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++){1,7}(?![\w@])"
    r"|(?=[\w.%+/-]*?[0-9@])[\w.@%+/-]*\w)"
)
_CONTEXT_TOKEN = re.compile(r"\w+|\S")
_CONTEXT_CHARACTERS = 60
_SHORTEST, _LONGEST = 6, 256


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Mention(NamedTuple):
    """A candidate identifier. `seed` is the kind inferred from its format; `fits` lists the compatible base kinds."""

    start: int
    end: int
    value: str
    seed: str | None
    fits: list[str]
    patterns: list[str]


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation.

    All searches run in linear time, even on long runs of letters or digits.
    """
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in detectors:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_mentions(text: str) -> list[Mention]:
    """Return mentions for the base spans, followed by the candidates that do not overlap any base span."""
    spans = find_base_spans(text)
    mentions = [_build_mention(text, span.start, span.end, span.kind) for span in spans]
    intervals = sorted((span.start, span.end) for span in spans)
    running_max_ends = list(accumulate((end for _, end in intervals), max))
    for candidate in _CANDIDATE.finditer(text):
        start, end = candidate.span()
        next_index = bisect_right(running_max_ends, start)
        if _SHORTEST <= end - start <= _LONGEST and (
            next_index == len(intervals) or intervals[next_index][0] >= end
        ):
            mentions.append(
                _build_mention(
                    text, start, end, SECRET if _is_high_entropy(candidate[0]) else None
                )
            )
    return mentions


def _build_mention(text: str, start: int, end: int, seed: str | None) -> Mention:
    """Build a mention with context patterns from up to three tokens before it and two after it on the same line."""
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left = _CONTEXT_TOKEN.findall(before.lower())
    right = _CONTEXT_TOKEN.findall(after.lower())
    contexts = [
        (left[-1:], []),
        (left[-2:], []),
        (left[-3:], []),
        (left[-1:], right[:1]),
        ([], right[:2]),
    ]
    patterns = {
        " ".join([*prefix, "◊", *suffix])
        for prefix, suffix in contexts
        if any(map(str.isalpha, prefix + suffix))
    }
    value = text[start:end]
    return Mention(
        start,
        end,
        value,
        seed,
        [seed] if seed else _compatible_kinds(value),
        sorted(patterns),
    )


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _NOT_DIGITS.sub("", value)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", value)) <= 15


def _is_high_entropy(value: str) -> bool:
    """Check for 16 or more ASCII word characters, including a letter, with entropy above 3 bits per character."""
    if len(value) < 16 or not re.fullmatch(r"(?=.*[A-Za-z])[A-Za-z0-9_]+", value):
        return False
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) > 3 * len(value)


def _compatible_kinds(value: str) -> list[str]:
    num_digits = len(_NOT_DIGITS.sub("", value))
    is_numeric = not any(map(str.isalpha, value))
    is_compatible = {
        "email": bool(re.search(r"\w ?(?:@|[\[(]at[\])])", value)),
        "ip": is_numeric and value.count(".") == 3,
        "card": is_numeric and 12 <= num_digits <= 19,
        "phone": is_numeric and 6 <= num_digits <= 15,
    }
    return [kind for kind in BASE_KINDS if is_compatible[kind]]
