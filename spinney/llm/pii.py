"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords that precede an
identifier. A small parser then expands each anchor to the boundaries of its value and validates it. Parsers only
scan runs of characters and never backtrack into text they have consumed, so run time is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from spinney.llm.texts import column, map_texts

# Keywords that precede a value of each PII kind.
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
    "secret_key",
)
ACCOUNT_KEYWORDS = ("account", "acct", "ssn", "social security", "passport", "tax id")
PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class ParseResult(NamedTuple):
    """The span parsed around an anchor. The parser skips anchors before ``end``, even if the span is invalid."""

    start: int
    end: int
    valid: bool


# Arguments: the lowercased text, the anchor's start and end, and the end of this parser's previous result.
Parser = Callable[[str, int, int, int], ParseResult | None]


def find_pii(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's ID and PII ``spans``, with ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are ordered by kind, as in ``PII_DETECTORS``, and then by start. Spans of the same kind never overlap, but
    spans of different kinds may. Each row's full text is scanned independently, so null or duplicate IDs and
    duplicate rows pass through. Null or empty text has no spans.
    """

    def find_spans(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_anchor_automaton()
        for texts in chunks:
            yield pa.array(
                [
                    find_pii_spans(text, automaton)
                    for text in pc.ascii_lower(texts).to_pylist()
                ],
                pa.list_(_SPAN_TYPE),
            )

    spans = map_texts(
        text_column, find_spans, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.select(column(id_column), spans.alias("spans"))


def mask_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII span with its kind, e.g. ``[EMAIL]``. Overlapping spans merge and take the first span's kind.

    All rows and other columns are preserved. Text without PII, including null text, is unchanged.
    """

    def mask_texts(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_anchor_automaton()
        for texts in chunks:
            spans_per_text = (
                find_pii_spans(text, automaton)
                for text in pc.ascii_lower(texts).to_pylist()
            )
            masked = [
                _mask_spans(texts[i].as_py(), spans) if spans else None
                for i, spans in enumerate(spans_per_text)
            ]
            yield pa.array(masked, pa.string())

    return docs.withColumn(
        text_column,
        coalesce(map_texts(text_column, mask_texts, "string"), column(text_column)),
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (anchors, parse) in PII_DETECTORS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_pii_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return the PII spans in ``text``, which must already be ASCII-lowercased."""
    cursors = dict.fromkeys(PII_DETECTORS, 0)
    spans_by_kind = defaultdict(list)
    for last_index, (length, parsers) in automaton.iter(text):
        start = last_index + 1 - length
        for kind, parse in parsers:
            if start >= cursors[kind] and (
                result := parse(text, start, last_index + 1, cursors[kind])
            ):
                cursors[kind] = result.end
                if result.valid:
                    spans_by_kind[kind].append((kind, result.start, result.end))
    return [span for kind in PII_DETECTORS for span in spans_by_kind.get(kind, ())]


class _CharClass:
    """A character class whose runs can be scanned forward or backward."""

    def __init__(self, chars: str):
        self.members = frozenset(chars)
        self._run = re.compile(f"[{re.escape(chars)}]*")

    def at(self, text: str, pos: int) -> bool:
        return 0 <= pos < len(text) and text[pos] in self.members

    def end(self, text: str, start: int) -> int:
        return self._run.match(text, start).end()

    def start(self, text: str, end: int, floor: int) -> int:
        while end > floor and text[end - 1] in self.members:
            end -= 1
        return end


_ALPHANUMERIC = string.ascii_lowercase + string.digits
_DIGITS = _CharClass(string.digits)
_LETTERS = _CharClass(string.ascii_lowercase)
_WORD_CHARS = _CharClass(_ALPHANUMERIC)
_EMAIL_LOCAL_CHARS = _CharClass(_ALPHANUMERIC + "._%+-")
_HOST_LABEL_CHARS = _CharClass(_ALPHANUMERIC + "-")
_PHONE_CHARS = _CharClass(string.digits + " ().-")
_PHONE_SEPARATORS = _CharClass(" ().-")
_IPV6_CHARS = _CharClass(string.digits + "abcdef:")
_USER_INFO_CHARS = _CharClass(_ALPHANUMERIC + "-._~%!$&'()*+,;=:")
_SECRET_CHARS = _CharClass(_ALPHANUMERIC + "-._~+/=!@#$%^&*")
_ASSIGNMENT_CHARS = _CharClass(" \t\"':=")
_LABEL_SEPARATORS = _CharClass(" \t.:#=")


def _scan_groups(
    text: str, start: int, char_class: _CharClass, separators: str, most: int = -1
) -> tuple[int, int]:
    """Scan runs of ``char_class`` joined by single separators from ``start``; return the end offset and run count."""
    end, count = start, 0
    while count != most and char_class.at(text, start):
        end = char_class.end(text, start)
        count = count + 1
        if end == len(text) or text[end] not in separators:
            break
        start = end + 1
    return end, count


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    start, (end, num_labels) = _EMAIL_LOCAL_CHARS.start(text, at, floor), _scan_groups(
        text, after, _HOST_LABEL_CHARS, "."
    )
    return ParseResult(start, end, True) if start < at and num_labels > 1 else None


def _parse_ipv4(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    end, count = _scan_groups(text, start, _DIGITS, ".", most=4)
    octets = (octet.lstrip("0") for octet in text[start:end].split("."))
    return ParseResult(
        start,
        end,
        count == 4
        and all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    end, _ = _scan_groups(text, start, _DIGITS, " -")
    digits = _extract_digits(text[start:end])
    return ParseResult(start, end, 16 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, plus: int, after: int, _floor: int) -> ParseResult:
    end = _PHONE_SEPARATORS.start(text, _PHONE_CHARS.end(text, after), after)
    return ParseResult(plus, end, 8 <= len(_extract_digits(text[plus:end])) <= 15)


def _parse_contiguous_card(
    text: str, start: int, after: int, floor: int
) -> ParseResult:
    """Parse a contiguous card number that ``_parse_card`` misses because it is shorter or next to other numbers."""
    end = _DIGITS.end(text, start)
    if (
        not 14 <= end - start <= 19
        or _WORD_CHARS.at(text, start - 1)
        or _WORD_CHARS.at(text, end)
    ):
        return ParseResult(start, end, False)
    follows_number = _DIGITS.at(text, start - 2) and text[start - 1] in " -"
    missed_by_card_parser = (
        follows_number or not _parse_card(text, start, after, floor).valid
    )
    return ParseResult(
        start, end, missed_by_card_parser and _passes_luhn(text[start:end])
    )


def _parse_ipv6(text: str, colon: int, _after: int, floor: int) -> ParseResult:
    start = _IPV6_CHARS.start(text, colon, floor)
    end = _IPV6_CHARS.end(text, colon)
    num_groups = sum(map(bool, text[start:end].split(":")))
    if num_groups < 3 or _WORD_CHARS.at(text, start - 1) or _WORD_CHARS.at(text, end):
        return ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return ParseResult(start, end, False)
    return ParseResult(start, end, True)


def _parse_iban(text: str, digit: int, after: int, floor: int) -> ParseResult | None:
    """Parse an IBAN, contiguous or in groups of four, and validate its mod-97 checksum.

    An IBAN has two letters, two check digits and 11 to 30 more characters.
    """
    start = digit - 2
    if start < floor or _WORD_CHARS.at(text, start - 1) or not _DIGITS.at(text, after):
        return None
    if not (_LETTERS.at(text, start) and _LETTERS.at(text, start + 1)):
        return None
    iban, pos = "", start
    while _WORD_CHARS.at(text, pos) and len(iban) < 34:
        end = _WORD_CHARS.end(text, pos)
        iban += text[pos:end]
        if (
            15 <= len(iban) <= 34
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return ParseResult(start, end, True)
        if end - pos != 4 or not text.startswith(" ", end):
            break
        pos = end + 1
    return None


def _parse_url_credentials(
    text: str, _scheme: int, after: int, _floor: int
) -> ParseResult:
    """Parse the user and password in ``scheme://user:password@host``."""
    end = _USER_INFO_CHARS.end(text, after)
    return ParseResult(after, end, end > after and text.startswith("@", end))


def _parse_secret(text: str, cue: int, after: int, _floor: int) -> ParseResult | None:
    """Parse a value assigned to a keyword. It must have at least eight characters and be quoted or contain a digit."""
    start = _ASSIGNMENT_CHARS.end(text, after)
    if _LETTERS.at(text, cue - 1) or not {":", "="} & set(text[after:start]):
        return None
    end = _SECRET_CHARS.end(text, start)
    return ParseResult(
        start,
        end,
        end - start >= 8
        and (text[start - 1] in "\"'" or bool(_extract_digits(text[start:end]))),
    )


def _parse_labelled_number(
    text: str, cue: int, after: int, _floor: int
) -> ParseResult | None:
    """Parse a number of 7 to 20 digits following a keyword, e.g. ``account no. 12-345-678``."""
    if _LETTERS.at(text, cue - 1):
        return None
    start = _LABEL_SEPARATORS.end(text, after)
    if text[start : (label_end := _LETTERS.end(text, start))] in ("no", "nr", "number"):
        start = _LABEL_SEPARATORS.end(text, label_end)
    end = _PHONE_SEPARATORS.start(text, _PHONE_CHARS.end(text, start), start)
    return ParseResult(start, end, 7 <= len(_extract_digits(text[start:end])) <= 20)


# Maps each PII kind to its anchors and parser.
PII_DETECTORS: dict[str, tuple[tuple[str, ...], Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (tuple(string.digits), _parse_ipv4),
    "card": (tuple(string.digits), _parse_card),
    "phone": (tuple(f"+{digit}" for digit in string.digits), _parse_phone),
    "other_card": (tuple(string.digits), _parse_contiguous_card),
    "local_phone": (PHONE_KEYWORDS, _parse_labelled_number),
    "ipv6": ((":",), _parse_ipv6),
    "iban": (tuple(string.digits), _parse_iban),
    "account": (ACCOUNT_KEYWORDS, _parse_labelled_number),
    "login": (("://",), _parse_url_credentials),
    "secret": (SECRET_KEYWORDS, _parse_secret),
}
