"""PII detection and masking: match candidate spans by regex, validate them, and score them using context words."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    rebatch_by_text_size,
)

MIN_SCORE = 0.5
# The context window around a span, in characters, and the score boost and penalty for context words inside it.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.35, 0.25

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

_WORD = regex.compile(r"(?<!\p{L})\p{L}+")
_DIGIT = regex.compile("[0-9]")


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float


def digits_of(found: str) -> list[int]:
    """Extract the ASCII digits from a match, ignoring separators."""
    return [int(digit) for digit in _DIGIT.findall(found)]


def passes_luhn(found: str) -> bool:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum is 0 modulo 10."""
    digits = digits_of(found)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(found: str) -> bool:
    """Validate an IBAN: with its first four characters moved to the end and A-Z mapped to 10-35, it is 1 modulo 97."""
    iban = found.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _weighted_sum(found: str, weights: Sequence[int]) -> int:
    return sum(
        digit * weight for digit, weight in zip(digits_of(found), cycle(weights))
    )


def is_routing_number(found: str) -> bool:
    """Validate the checksum of a US bank routing number: weights 3, 7 and 1, modulo 10."""
    return _weighted_sum(found, (3, 7, 1)) % 10 == 0


def is_health_number(found: str) -> bool:
    """Validate the checksum of a UK NHS number: weights 10 down to 1, modulo 11."""
    return _weighted_sum(found, range(10, 0, -1)) % 11 == 0


def is_social_security_number(found: str) -> bool:
    """Check that the area, group and serial of a US Social Security number are in their valid ranges."""
    area, group, serial = map(int, regex.split("[ -]", found))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(found: str) -> bool:
    """Check that every octet is at most 255, allowing any number of leading zeros."""
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(found: str) -> bool:
    """Validate an IPv6 address, requiring at least three groups to rule out slices and scoped names in source code."""
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Leftmost, non-overlapping matches of ``pattern`` are accepted if their digit count is in ``digits`` and they pass
    ``valid``. A failing match is dropped, unless ``shorten`` is set, which retries it with trailing groups removed.
    ``score`` is the base score; ``supporting`` context words raise it and ``doubting`` ones lower it. ``trigger`` is a
    cheap prefilter regex that must match whenever ``pattern`` does. It runs per batch, so most texts skip the search.
    """

    kind: str
    pattern: str
    score: float
    trigger: str = ""
    digits: range | None = None
    valid: Callable[[str], bool] | None = None
    shorten: bool = False
    supporting: str = ""
    doubting: str = ""

    @cached_property
    def _compiled(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    def _confirmed(self, found: str) -> str:
        while found:
            has_valid_digit_count = (
                self.digits is None or len(_DIGIT.findall(found)) in self.digits
            )
            if has_valid_digit_count and (self.valid is None or self.valid(found)):
                break
            found = found.rpartition(" ")[0] if self.shorten else ""
        return found

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated matches in ``text`` in order, each with a score from 0 to 1."""
        position = 0
        while match := self._compiled.search(text, position):
            start = match.start()
            validated = self._confirmed(match.group())
            position = start + max(len(validated or match.group()), 1)
            if validated:
                context = _get_context_words(text, start, position)
                boost, penalize = (
                    not context.isdisjoint(words.split())
                    for words in (self.supporting, self.doubting)
                )
                score = round(self.score + SUPPORT * boost - DOUBT * penalize, 6)
                yield Span(self.kind, start, position, min(max(score, 0.0), 1.0))
            if position >= len(text):
                return


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    """Return the lowercased words that fall entirely within a span's context window."""
    before = _WORD.findall(text, max(start - CONTEXT_BEFORE, 0), start)
    window_end = end + CONTEXT_AFTER
    after = [
        match.group()
        for match in _WORD.finditer(text, end, window_end + 1)
        if match.end() <= window_end
    ]
    return {word.lower() for word in before + after}


# Context words in English, German, French and Spanish.
_CARD_WORDS = (
    "card credit debit visa mastercard amex diners karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = "phone telephone tel mobile cell call fax telefon handy téléphone portable teléfono móvil"
_BANK_WORDS = (
    "iban bank account transfer konto überweisung compte virement banque cuenta banco"
)
_NETWORK_WORDS = "ip ipv address host server client adresse serveur dirección servidor"
_COMMERCE_WORDS = "order invoice serial tracking isbn sku bestellung rechnung commande facture pedido factura"

# PII types identifiable by format alone: context never takes them below MIN_SCORE. If a pattern fails after its leading
# run, it also fails from every position inside that run, so (*SKIP) resumes after the run to keep the search linear.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        trigger="@",
        supporting="mail email contact kontakt courriel correo",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        0.75,
        trigger=r"\.[0-9]+\.[0-9]+\.[0-9]",
        valid=is_ipv4,
        supporting=_NETWORK_WORDS,
        doubting="version release build section versión",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        trigger="([0-9][ -]?){16}",
        digits=range(16, 20),
        valid=passes_luhn,
        supporting=_CARD_WORDS,
        doubting=_COMMERCE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        trigger=r"\+[0-9]",
        digits=range(8, 16),
        supporting=_PHONE_WORDS,
    ),
)

_STANDALONE_TEMPLATE = r"(?<![\w+.-]|[0-9] )(?:{})(?![\w-]|[ .][0-9])"

# PII types that need a strong checksum or a supporting context word to reach MIN_SCORE.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.7,
        trigger="[A-Z]{2}[0-9]{2}",
        valid=passes_mod_97,
        shorten=True,
        supporting=_BANK_WORDS,
        doubting=_COMMERCE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        0.6,
        trigger=":[0-9A-Fa-f]{0,4}:",
        valid=is_ipv6,
        supporting=_NETWORK_WORDS,
    ),
    Recognizer(
        "short_card",
        _STANDALONE_TEMPLATE.format("[3-6](?:[ -]?[0-9]){12,14}"),
        0.3,
        trigger="([0-9][ -]?){13}",
        valid=passes_luhn,
        supporting=_CARD_WORDS,
        doubting=_COMMERCE_WORDS,
    ),
    Recognizer(
        "device",
        _STANDALONE_TEMPLATE.format("[0-9](?:[ -]?[0-9]){14}"),
        0.3,
        trigger="([0-9][ -]?){15}",
        valid=passes_luhn,
        supporting="imei device handset gerät appareil dispositivo",
    ),
    Recognizer(
        "social_security",
        _STANDALONE_TEMPLATE.format(r"[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}"),
        0.4,
        trigger="[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        valid=is_social_security_number,
        supporting="ssn social security taxpayer",
        doubting=_COMMERCE_WORDS,
    ),
    Recognizer(
        "health_number",
        _STANDALONE_TEMPLATE.format("[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"),
        0.25,
        trigger="([0-9][ -]?){10}",
        valid=is_health_number,
        supporting="nhs patient",
    ),
    Recognizer(
        "bank_routing",
        _STANDALONE_TEMPLATE.format("[0-9]{9}"),
        0.25,
        trigger="[0-9]{9}",
        valid=is_routing_number,
        supporting="routing aba",
    ),
    Recognizer(
        "local_phone",
        _STANDALONE_TEMPLATE.format(
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
        ),
        0.3,
        trigger="[0-9][ )./-]+[0-9]",
        digits=range(7, 13),
        supporting=_PHONE_WORDS,
        doubting=_COMMERCE_WORDS,
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    """Return each text's spans that score at least ``min_score``, ordered by recognizer and then by start offset."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    prefilter = "|".join(f"(?:{recognizer.trigger})" for recognizer in recognizers)
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, prefilter))
    candidates = texts.take(row_indices)
    candidate_texts = candidates.to_pylist()
    for recognizer in recognizers:
        for i in np.flatnonzero(
            pc.match_substring_regex(candidates, recognizer.trigger)
        ):
            spans[row_indices[i]] += (
                span
                for span in recognizer.spans(candidate_texts[i])
                if span.score >= min_score
            )
    return spans


def masked(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge and take the kind of the earliest, then longest."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    mask: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (kind, start, end, score) per row, plus masked ``text`` if ``mask`` is set.

    Spans are ordered by recognizer and then by start offset. Spans of different kinds may overlap or tie.
    No shuffle is needed. Null text is treated as empty and has no spans. Null ids and duplicate rows get no special
    handling, other columns are ignored, and empty input returns no rows. Each text is searched in full, in time and
    memory linear in its length.
    """

    def detect_pii(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            spans = find_spans(batch["text"], recognizers, min_score)
            masked_columns = (
                [list(map(masked, batch["text"].to_pylist(), spans))] if mask else []
            )
            yield batch["doc_id"], spans, *masked_columns

    return map_batches(
        select_id_and_text(docs),
        detect_pii,
        f"doc_id bigint, spans {SPANS_TYPE}" + ", text string" * mask,
    )
