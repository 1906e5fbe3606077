"""Find candidate personal data (PII) spans in text. All searches run in linear time."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spans of these kinds pass strict format validation and are always treated as PII.
BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_DIGITS = re.compile(r"[^0-9]")
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _SpanDetector(NamedTuple):
    """``find`` yields span offsets. ``sign`` is a prefilter regex that any text with a span matches."""

    sign: str
    find: Callable[[str], Iterator[tuple[int, int]]]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _make_regex_matcher(
    pattern: str, is_valid: Callable[[str], object] = bool
) -> Callable:
    """Build a matcher that yields the offsets of leftmost, non-overlapping matches.

    The matcher uses the capture group if one matched, and drops spans that fail ``is_valid``.
    """
    compiled = re.compile(pattern)

    def find(text: str) -> Iterator[tuple[int, int]]:
        bounds = (match.span(match.lastindex or 0) for match in compiled.finditer(text))
        return ((start, end) for start, end in bounds if is_valid(text[start:end]))

    return find


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, matching domains first because a forward scan is quadratic on long words."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start() + 1
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return 13 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


_DETECTORS = {
    "email": _SpanDetector("@", _find_emails),
    "ip": _SpanDetector(
        r"\.[0-9]+\.[0-9]",
        _make_regex_matcher(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    ),
    "card": _SpanDetector(
        r"[0-9]([ -]?[0-9]){12}",
        _make_regex_matcher(r"[0-9]+(?:[ -][0-9]+)*", _is_card),
    ),
    "phone": _SpanDetector(
        r"\+[0-9]",
        _make_regex_matcher(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda text: 9 <= len(extract_digits(text)) <= 15,
        ),
    ),
    "spelled_email": _SpanDetector(
        r"[\[(](at|AT)[\])]",
        _make_regex_matcher(
            r"(?i)\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+"
        ),
    ),
    "iban": _SpanDetector(
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        _make_regex_matcher(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
    ),
    "ipv6": _SpanDetector(
        r":[0-9A-Fa-f]{0,4}:",
        _make_regex_matcher(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
        ),
    ),
    "secret": _SpanDetector(
        r"[A-Za-z][0-9]|[0-9][A-Za-z]|[A-Z]{16}|_|(?i:passw(or)?d|pwd|secret)",
        _make_regex_matcher(
            r"""(?i:passw(?:or)?d|pwd|secret)["']? ?[:=] ?["']?([^\s"',;]{5,}[^\s"',;.])"""
            r"|(?<![\w-])(?=[\w-]*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[A-Z]{16}|_))[A-Za-z0-9_-]{16,}"
        ),
    ),
    "address": _SpanDetector(
        f"[0-9] {_CAPITALISED} [A-Z]",
        _make_regex_matcher(rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,3}}\b"),
    ),
    "number": _SpanDetector(
        r"[0-9]([ ().-]{0,2}[0-9]){6}",
        _make_regex_matcher(
            r"(?<![\w(])\(?[0-9]+(?:[ ().-]{1,2}[0-9]+)*",
            lambda text: 7 <= len(extract_digits(text)) <= 19,
        ),
    ),
    "name": _SpanDetector(
        f"{_CAPITALISED} [A-ZÀ-Þ]",
        _make_regex_matcher(rf"\b(?=({_CAPITALISED} {_CAPITALISED})\b)"),
    ),
}

KINDS = tuple(_DETECTORS)
_PREFILTER_PATTERN = "|".join(detector.sign for detector in _DETECTORS.values())


def find_candidate_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans of each text that has candidate spans.

    Spans are ordered by kind, then by start. Spans of other kinds that overlap a ``BASE_KINDS``
    span are dropped.
    """
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    texts = texts.take(row_indices)
    prefilter_masks = [
        pc.match_substring_regex(texts, detector.sign).to_pylist()
        for detector in _DETECTORS.values()
    ]
    for row_idx, text, *prefilter_hits in zip(
        row_indices.tolist(), texts.to_pylist(), *prefilter_masks
    ):
        spans, base_span_mask = [], bytearray(len(text))
        for (kind, detector), passes_prefilter in zip(
            _DETECTORS.items(), prefilter_hits
        ):
            for start, end in detector.find(text) if passes_prefilter else ():
                if kind in BASE_KINDS:
                    base_span_mask[start:end] = b"\1" * (end - start)
                elif 1 in base_span_mask[start:end]:
                    continue
                spans.append(Span(kind, start, end))
        if spans:
            yield row_idx, text, spans
