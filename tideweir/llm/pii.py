"""PII detection and redaction using regex matching, validators and context-based confidence scores.

Both operators run in a single pass without a shuffle, in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tideweir.llm.frames import column, text_or_empty, with_batch_column
from tideweir.llm.spans import replaced

# Context words within CONTEXT_CHARS characters of a match raise or lower its score by the amounts below.
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(number: str) -> bool:
    """Return whether ``number`` has 12 to 19 digits and a valid Luhn checksum."""
    digits = _NON_DIGIT_PATTERN.sub("", number)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether ``account`` has a valid IBAN length and ISO 7064 mod-97 checksum."""
    iban = account.replace(" ", "")
    numeric_iban = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(numeric_iban) % 97 == 1


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return sum(map(bool, address.split(":"))) >= 3


def _has_phone_length(number: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", number)) <= 15


def _is_valid_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Regex-based detector for one PII type.

    A match of ``pattern`` that passes ``is_valid`` gets the base ``score``. ``supporting`` and ``doubting`` are
    space-separated context words that raise and lower it. Two fields are only optimizations: ``clue`` is a cheap
    prefilter regex that every match contains, and ``leading_run`` is the repeated character class at the start
    of ``pattern``.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[str], bool] = bool
    supporting: str = ""
    doubting: str = ""
    clue: str = ""
    leading_run: str = ""

    def find(self, text: str) -> Iterator[Finding]:
        if re.search(self.clue, text):
            for match in self._proposals(text):
                if self.is_valid(match[0]):
                    yield Finding(
                        self.kind,
                        *match.span(),
                        self._score_in_context(text, *match.span()),
                    )

    def _proposals(self, text: str) -> Iterator[re.Match]:
        """Yield leftmost non-overlapping matches, without retrying inside a leading run that failed at its start."""
        pattern = re.compile(self.pattern)
        run_start_pattern = (
            re.compile(f"(?<!{self.leading_run}){self.pattern}")
            if self.leading_run
            else pattern
        )
        pos = 0
        while pos < len(text) and (
            match := pattern.match(text, pos) or run_start_pattern.search(text, pos)
        ):
            yield match
            pos = max(match.end(), pos + 1)

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD_PATTERN.findall(context.lower()))
        has_positive, has_negative = (
            not words.isdisjoint(keywords.split())
            for keywords in (self.supporting, self.doubting)
        )
        return round(
            min(
                max(
                    self.score
                    + POSITIVE_CONTEXT_BOOST * has_positive
                    - NEGATIVE_CONTEXT_PENALTY * has_negative,
                    0.0,
                ),
                1.0,
            ),
            2,
        )


_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell call fax telefon téléphone teléfono"
)
_SERIAL_CONTEXT_WORDS = "order invoice serial tracking isbn sku part"

# A base score of 0.7 or more meets the default threshold in any context; 0.3 requires a positive context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        score=0.8,
        supporting="email mail contact write courriel correo",
        doubting="git ssh scp",
        clue="@",
        leading_run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        score=0.7,
        is_valid=_is_ipv4,
        supporting="ip address host server client",
        doubting="version release build section",
        clue=r"\.[0-9]",
        leading_run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        is_valid=passes_luhn,
        supporting="card credit debit visa mastercard amex karte carte tarjeta",
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _has_phone_length,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})\b",
        score=0.8,
        is_valid=passes_mod_97,
        supporting="iban account bank transfer konto compte cuenta",
        doubting=_SERIAL_CONTEXT_WORDS,
        clue="[0-9][0-9]",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        score=0.6,
        is_valid=_is_ipv6,
        supporting="ip ipv address host server client",
        clue=":[0-9A-Fa-f]{0,4}:",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        is_valid=_is_valid_ssn,
        supporting="ssn social security taxpayer",
        doubting=_SERIAL_CONTEXT_WORDS,
        clue="-[0-9]{2}-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_SERIAL_CONTEXT_WORDS,
        clue="[.-][0-9]{4}",
    ),
)


def find_pii_in_text(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> list[Finding]:
    """Return findings scoring at least ``min_score``, sorted by start offset and then by ``recognizers`` order."""
    findings = (
        finding for recognizer in recognizers for finding in recognizer.find(text)
    )
    return sorted(
        (finding for finding in findings if finding.score >= min_score),
        key=lambda finding: finding.start,
    )


def find_pii(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "pii",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add an array column of (``kind``, ``start``, ``end``, ``score``), ordered as in :func:`find_pii_in_text`.

    Offsets are zero-based code points and ``end`` is exclusive. Spans of different PII types may overlap.
    Null or empty text yields an empty array, and duplicate rows are processed independently.
    Texts are never truncated, empty input returns no rows, and only ``output_col`` is overwritten.
    """

    def detect_batch(texts):
        return [
            find_pii_in_text(text, recognizers, min_score) for text in texts.to_pylist()
        ]

    result_schema = "array<struct<kind: string, start: int, end: int, score: double>>"
    return with_batch_column(
        docs, output_col, result_schema, lambda: detect_batch, text_or_empty(text_col)
    )


def redact_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. Overlapping spans share one placeholder; nulls stay null."""

    def redact_text(text: str) -> str:
        findings = find_pii_in_text(text, recognizers, min_score)
        return replaced(
            text,
            [(start, end, f"[{kind.upper()}]") for kind, start, end, _ in findings],
        )

    def redact_batch(texts):
        return [text and redact_text(text) for text in texts.to_pylist()]

    return with_batch_column(
        docs, text_col, "string", lambda: redact_batch, column(text_col).cast("string")
    )
