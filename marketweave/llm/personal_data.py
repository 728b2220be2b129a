"""Detect and mask personally identifiable information (PII).

Candidate spans are matched by regex, checked by a validator and scored using nearby context words.
All logic is built from per-row column expressions, so there are no shuffles or Python UDFs.
Offsets are zero-based code point positions, and span ends are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from marketweave.llm.checksums import (
    extract_digits,
    is_french_insurance_number,
    is_iban,
    passes_luhn,
)
from marketweave.llm.columns import let, empty_if_null, running, with_text

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.1

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    ``pattern`` is matched left to right without overlap. Matches that fail the ``confirms``
    validator are dropped without retrying a shorter match. Valid matches get the base ``score``,
    which is boosted if a ``context`` word is nearby. ``cue`` is a cheap prefilter regex: texts
    that do not match it are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    cue: str = "[0-9]"


def _is_card(text: Column) -> Column:
    return let(
        extract_digits(text),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _iban_pattern() -> str:
    patterns = (
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(patterns)})\b"


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# in the text length and stack depth constant, even on a run of a million digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        0.9,
        ("contact", "correo", "courriel", "email", "mail", "write"),
        cue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda text: text.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        0.6,
        ("address", "adresse", "client", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        ("amex", "card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: F.length(extract_digits(text)).between(9, 15),
        0.7,
        ("call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"),
        cue=r"\+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        is_iban,
        0.9,
        ("account", "bank", "compte", "iban", "konto"),
    ),
    # The remaining types are prone to false positives, so they need a context word to be reported.
    Recognizer(
        "us_ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda text: ~text.rlike("^000|^666|^9|-00-|0000$"),
        0.3,
        ("social security", "ssn"),
    ),
    Recognizer(
        "fr_nir",
        r"(?<![0-9])[12](?: ?[0-9]){14}(?![0-9])",
        is_french_insurance_number,
        0.4,
        ("insee", "nir", "social security", "sécurité sociale"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9](?:[ .-]?[0-9])++",
        lambda text: F.length(extract_digits(text)).between(9, 11),
        0.2,
        ("call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"),
    ),
)


def _score_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ",
        substring(before, -CONTEXT_BEFORE, CONTEXT_BEFORE),
        after.substr(1, CONTEXT_AFTER),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    adjusted_score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.context)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return least(F.round(adjusted_score, 6), lit(1.0))


def _find_validated_spans(text: Column, rank: int, recognizer: Recognizer) -> Column:
    """Find one recognizer's spans. Offsets are cumulative sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score_context(recognizer, gaps[i], gaps[i + 1])
            fields = (
                end - F.length(matches[i]),
                lit(rank),
                end,
                lit(recognizer.kind),
                score,
            )
            return when(recognizer.confirms(matches[i]), struct(*fields))

        offset_deltas = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(
            running(offset_deltas, lambda acc, x: acc + x), build_span
        ).cast(_SPANS_TYPE)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    spans = when(text.rlike(recognizer.cue), let(candidates, build_spans_if_matched))
    return coalesce(spans, array().cast(_SPANS_TYPE))


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)``, sorted by start, then recognizer order."""
    spans_by_kind = [
        _find_validated_spans(empty_if_null(text), *ranked)
        for ranked in enumerate(recognizers)
    ]
    confident_spans = F.filter(
        concat(*spans_by_kind), lambda span: span["score"] >= min_score
    )
    fields = "kind", "start", "end", "score"
    return transform(
        sort_array(confident_spans),
        lambda span: struct(*[span[name].alias(name) for name in fields]),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``; overlapping spans share the first span's placeholder."""

    def decode_slice(utf32_text: Column, start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan. The decoder strips one leading BOM.
        slice_bytes = utf32_text.substr(4 * start + 1, 4 * (end - start))
        return decode(concat(lit(_UTF32_BOM), slice_bytes), "UTF-32")

    def apply_masks(bound_spans: Column) -> Column:
        def join_segments(utf32_text: Column, max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                prev_end = coalesce(get(max_ends, i - 1), lit(0))
                placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
                prefix = decode_slice(utf32_text, prev_end, span["start"])
                return when(span["start"] >= prev_end, concat(prefix, placeholder))

            tail = decode_slice(utf32_text, element_at(max_ends, -1), F.length(text))
            return concat_ws("", transform(bound_spans, build_segment), tail)

        max_ends = running(bound_spans["end"], greatest)
        masked_text = zip_with(
            array(encode(text, "UTF-32")), array(max_ends), join_segments
        )[0]
        return when(size(bound_spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_masks)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per ``(doc_id, text)`` row, with the ``spans`` from ``find_pii_spans``.

    Null or empty text has no spans. Spans of different types are all returned, even if they overlap
    or share a start. Each row is searched in full and independently, so null ids and duplicate rows
    are preserved.
    """
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return docs.select(col("doc_id").cast("long"), explode(array(spans)).alias("spans"))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in ``text`` with ``mask_spans``, keeping all rows and columns. Nulls stay null."""
    text = col("text")
    return with_text(
        docs, mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )
