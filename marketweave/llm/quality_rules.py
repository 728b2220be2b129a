"""Text quality filtering: remove non-prose lines, then apply document-level checks.

All checks are per-row column expressions, so they need no shuffle and no Python UDFs.
Words are delimited by ASCII whitespace and lines by line feeds.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketweave.llm.columns import let, empty_if_null, total, with_text

# Takes a line and its word count (at least one) and returns true if the line should be removed.
LineRule = Callable[[Column, Column], Column]

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

SENTENCE_END = r"""[.!?…:؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
REPEATED_PUNCTUATION = r"[!?#*$%&@~^=+]{2,}"
MENU_SEPARATOR = r"[|>»›·•]\s"

# Word count range of a hard-wrapped prose line, which need not contain a sentence ending.
WRAPPED_LINE_WORD_RANGE = 8, 30
MAX_WORDS_PER_MENU_ITEM = 4
MAX_LINK_WORDS = 6
MAX_NOTICE_WORDS = 40

# Common link and button labels in English, French, German and Spanish.
LINK_LABELS = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "lire la suite",
    "se connecter",
    "nach oben",
    "weiterlesen",
    "iniciar sesión",
    "leer más",
)

# Common phrases in legal and technical notices, in the same languages.
NOTICE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "mentions légales",
    "tous droits réservés",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "política de privacidad",
    "todos los derechos reservados",
)


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def bad_punctuation(line: Column, words: Column) -> Column:
    """Flag headings and keyword lists with no sentence ending, and excessive ``!!`` or ``##``."""
    is_fragment = ~words.between(*WRAPPED_LINE_WORD_RANGE) & ~line.rlike(SENTENCE_END)
    return is_fragment | (_count(line, REPEATED_PUNCTUATION) * 3 > words)


def navigation(line: Column, words: Column) -> Column:
    """Flag menus and breadcrumbs (short delimited items) and standalone links like "Read more"."""
    is_menu = let(
        _count(line, MENU_SEPARATOR) + 1,
        lambda n_items: (n_items > 2) & (words <= n_items * MAX_WORDS_PER_MENU_ITEM),
    )
    return is_menu | (
        (words <= MAX_LINK_WORDS)
        & line.rlike(rf"(?iu)^\W*+({'|'.join(LINK_LABELS)})\b")
    )


def boilerplate(line: Column, words: Column) -> Column:
    """Flag short legal or technical notices. Long paragraphs on these topics count as prose."""
    return (words <= MAX_NOTICE_WORDS) & lower(line).rlike("|".join(NOTICE_PHRASES))


LINE_RULES = {
    "navigation": navigation,
    "boilerplate": boilerplate,
    "punctuation": bad_punctuation,
}


@dataclass(frozen=True)
class QualityRules:
    """Line-level filter rules and document-level rejection thresholds."""

    line_rules: Mapping[str, LineRule] = field(default_factory=LINE_RULES.copy)
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def _split_lines(text: Column) -> Column:
    """Split into per-line ``(text, words)`` structs so the costly word extraction runs once."""

    def tokenize_line(line: Column) -> Column:
        words = regexp_extract_all(line, lit(WORD), 0)
        return struct(line.alias("text"), words.alias("words"))

    return transform(split(text, "\n"), tokenize_line)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash set check runs first.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before = get(sorted_ngrams, i - 1)
            after = get(sorted_ngrams, i + 1)
            return (ngram["hash"] == before["hash"]) | (ngram["hash"] == after["hash"])

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        gaps = transform(dup_starts, lambda start, i: start - get(dup_starts, i - 1))
        return total(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def count_repeats(hashes: Column) -> Column:
        ngrams = arrays_zip(hashes, starts).cast("array<struct<hash:long,start:int>>")
        count = let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        return when(_count_duplicates(hashes) > 0, count).otherwise(0)

    ngram_hashes = transform(
        starts, lambda i: xxhash64(F.slice(words, i + 1, REPEAT_WINDOW))
    )
    return when(
        size(words) >= REPEAT_WINDOW, let(ngram_hashes, count_repeats)
    ).otherwise(0)


def _text_metrics(text: Column, lines: Column) -> Column:
    non_blank_lines = F.filter(lines, lambda line: size(line["words"]) > 0)["text"]
    return let(
        flatten(lines["words"]),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            _count(text, SYMBOL).cast("long").alias("n_symbols"),
            let(non_blank_lines, _count_duplicates).cast("long").alias("n_dup_lines"),
            _count_repeated_ngram_words(words).alias("n_repeat_words"),
        ),
    )


def _clean_lines(lines: Column, rules: Mapping[str, LineRule]) -> Column:
    """Return a struct of the cleaned ``text`` and ``faults``, one rule name per removed line."""

    def find_first_violation(line: Column) -> Column:
        n_words = size(line["words"])
        violation = when(n_words == 0, lit(None).cast("string"))
        for name, rule in rules.items():
            violation = violation.when(rule(line["text"], n_words), name)
        return violation

    def drop_invalid_lines(faults: Column) -> Column:
        valid_lines = F.filter(lines["text"], lambda _, i: faults[i].isNull())
        return struct(
            array_join(valid_lines, "\n").alias("text"),
            array_compact(faults).alias("faults"),
        )

    return let(transform(lines, find_first_violation), drop_invalid_lines)


def evaluate_text_quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Evaluate a text column into a struct of the fields described in ``evaluate_documents``."""
    raw_text = empty_if_null(text)

    def apply_thresholds(metrics: Column, cleaned: Column) -> Column:
        n_words = metrics["n_words"]
        lost_chars = length(raw_text).cast("long") - length(cleaned["text"])
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        exceeds_max_loss = 100 * lost_chars > rules.max_lost_percent * length(
            raw_text
        ).cast("long")
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *[metrics[name].alias(name) for name in metric_names],
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_max_loss).alias("kept"),
            size(cleaned["faults"]).cast("long").alias("n_removed_lines"),
            lost_chars.alias("lost_chars"),
            concat_ws(",", sort_array(array_distinct(cleaned["faults"]))).alias(
                "faults"
            ),
            cleaned["text"].alias("clean_text"),
        )

    def evaluate_lines(lines: Column) -> Column:
        metrics = _text_metrics(raw_text, lines)
        cleaned = _clean_lines(lines, rules.line_rules)
        return zip_with(array(metrics), array(cleaned), apply_thresholds)[0]

    return let(_split_lines(raw_text), evaluate_lines)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics, cleaned text and a pass/fail flag for each ``(doc_id, text)`` row.

    Metrics are computed before cleaning: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated trigram). ``base_failed`` flags text that is too short or too repetitive.

    ``clean_text`` is the text after removing ``n_removed_lines`` lines and ``lost_chars``
    characters, and ``faults`` lists the rules that removed them. Blank lines are preserved.
    ``kept`` is true unless the document is ``base_failed`` or exceeds ``max_lost_percent``.

    Null text is treated as empty: all its metrics are zero and it is rejected. A value equal to a
    threshold passes. Rows are evaluated independently, so null ids and duplicate rows pass through.
    """
    return docs.select(
        col("doc_id").cast("long"),
        inline(array(evaluate_text_quality(col("text"), rules))),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns and the text cleaned."""
    passed = F.filter(
        array(evaluate_text_quality(col("text"), rules)), lambda result: result["kept"]
    )
    return with_text(docs, explode(passed["clean_text"]))
