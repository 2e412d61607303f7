"""Detect and redact PII using regex matching, checksum validation and context-based scoring."""

import ipaddress
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, inline, struct, when

from gridcarbon.llm.texts import map_texts, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "invoice isbn order serial sku tracking version".split()
)

_DIGITS = "0123456789"
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile("[^0-9]")
# Check letters for Spanish national ID (DNI) numbers, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII type. Texts containing none of the `needs` characters are skipped."""

    kind: str
    pattern: regex.Pattern
    score: float
    context: str
    confirms: Callable[[str], bool] = bool
    needs: str = _DIGITS


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )


def _extract_digits(found: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", found)


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _is_iban(found: str) -> bool:
    account = found.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod_97(account)


def _is_routing_number(found: str) -> bool:
    weighted = (
        int(digit) * weight for digit, weight in zip(found, (3, 7, 1) * 3, strict=True)
    )
    return sum(weighted) % 10 == 0


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_dni(found: str) -> bool:
    return _DNI_LETTERS[int(found[:8]) % 23] == found[-1]


def _is_ipv6(found: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(found)) >= 1 << 124 and found.count(":") >= 3
    except ValueError:
        return False


def _looks_random(found: str) -> bool:
    return 2 <= len(_extract_digits(found)) < len(found) and len(set(found)) >= 10


# These scores stay above `MIN_SCORE` even with the context penalty. The lookbehinds and possessive
# quantifiers do not affect matches; they keep the search linear on long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        score=0.9,
        context="contact correo courriel email kontakt mail",
        needs="@",
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        score=0.75,
        context="address client host ip server",
        confirms=_is_ip,
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
        score=0.8,
        context="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        confirms=_is_card,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        score=0.75,
        context="call fax mobile phone tel telefon telephone teléfono téléphone",
        confirms=_is_phone,
        needs="+",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b"
        ),
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
        confirms=_is_iban,
    ),
    Recognizer(
        "routing_number",
        regex.compile(r"\b[0-9]{9}\b"),
        score=0.2,
        context="aba bank routing",
        confirms=_is_routing_number,
    ),
    Recognizer(
        "ssn",
        regex.compile(r"\b(?<!-)[0-9]{3}-[0-9]{2}-[0-9]{4}\b(?!-)"),
        score=0.5,
        context="security social ssn",
        confirms=_is_ssn,
    ),
    Recognizer(
        "dni",
        regex.compile(r"\b[0-9]{8}-?[A-Z]\b"),
        score=0.4,
        context="dni documento identidad nif",
        confirms=_is_dni,
    ),
    Recognizer(
        "local_phone",
        regex.compile(r"(?:\([0-9]{2,5}\)|\b[0-9]{2,5})(?:[ ./-]?[0-9]{2,8}+){1,4}\b"),
        score=0.3,
        context="call fax mobile phone tel telefon telephone teléfono téléphone",
        confirms=_is_phone,
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"\b(?<!:)[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        score=0.6,
        context="address client host ip server",
        confirms=_is_ipv6,
        needs=":",
    ),
    Recognizer(
        "secret",
        regex.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"),
        score=0.3,
        context="apikey auth bearer credential key passwd password secret token",
        confirms=_looks_random,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return (doc_id, spans) for each row by running `find_spans` on its full text.

    Rows are processed independently, so null ids and duplicate rows pass through. Null and empty
    texts have no spans.
    """
    schema = "spans array<struct<kind: string, start: long, end: long, score: double>>"
    texts = docs.select("doc_id", text_or_empty())
    return map_texts(
        texts, lambda text: [find_spans(text, recognizers, min_score)], schema
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `docs` with a placeholder such as `[EMAIL]`. Nulls are preserved."""

    def redact(text: str) -> list[str]:
        return [mask_spans(text, find_spans(text, recognizers, min_score))]

    empty_or_null = when(col("text").isNotNull(), "")
    nested_docs = docs.select(
        struct("*").withField("text", empty_or_null).alias("document"), text_or_empty()
    )
    redacted_doc = col("document").withField(
        "text", concat("document.text", "redacted")
    )
    return map_texts(nested_docs, redact, "redacted string").select(
        inline(array(redacted_doc))
    )


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return validated matches scoring at least `min_score`, ordered by recognizer and then start.

    Matches are leftmost and non-overlapping within a PII type, and a rejected match is not retried
    in a shorter form. Types that need context to reach `MIN_SCORE` cannot overlap an earlier span.
    """
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        if not any(char in text for char in recognizer.needs):
            continue
        for match in recognizer.pattern.finditer(text):
            start, end = match.span()
            is_suppressed = recognizer.score < MIN_SCORE and any(covered[start:end])
            if is_suppressed or not recognizer.confirms(match[0]):
                continue
            score = _score_in_context(recognizer, text, start, end)
            if score >= min_score:
                spans.append(Span(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with its type label. Overlapping spans are merged under the first label."""
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            pieces += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*pieces, text[cursor:]])


def _score_in_context(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(_CONTEXT_WORD_PATTERN.findall(context_text.lower()))
    boost = 0 if context_words.isdisjoint(recognizer.context.split()) else CONTEXT_BOOST
    penalty = 0 if context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS) else CONTEXT_PENALTY
    return round(min(recognizer.score + boost - penalty, 1.0), 6)
