"""Secret detection by regex patterns and Shannon entropy, using only native Spark expressions.

In addition to the known patterns, every long run of one character class is a candidate. Its
entropy is computed over a sliding window and updated incrementally from the counts of the incoming
and outgoing characters. Each row is processed independently, so no shuffle is needed.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import let
from straphanger.llm.frames import find_match_spans, to_valid_utf8


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose full match is reported if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` where any ``window`` reaches ``min_entropy`` bits per symbol."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Random windows of 24 symbols average 3.5 bits per symbol in hexadecimal and 4.2 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.9
    ),
)

# High-entropy false positives: numbers, UUIDs, plain words and paths, camel case identifiers,
# documentation placeholders, and alphabet or digit sequences.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?!.*([A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z]))",
    r"^[A-Za-z][a-z]++([A-Z][a-z]{2,}+){1,32}$",
    r"(?i)example|sample|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567",
)

# Sums of c * log2(c) use fixed point to avoid floating-point drift on long candidates.
_SCALE = 1 << 32


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy (bits per symbol) of ``window`` consecutive characters.

    Given counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window, so each step
    updates two counts and two terms of the sum. A candidate shorter than the window yields null.
    """
    terms = [
        round(count * math.log2(count or 1) * _SCALE) for count in range(window + 1)
    ]
    term_lookup = F.lit(terms).cast("array<bigint>")

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        counts = state["counts"]
        count = F.element_at(state["counts"], symbol)
        head = F.slice(counts, 1, symbol - 1)
        tail = F.slice(counts, symbol + 1, len(alphabet))
        total = state["total"] - term_lookup[count] + term_lookup[count + delta]
        return build_state(
            F.concat(head, F.array(count + delta), tail), total, state["least"]
        )

    def find_min_total(symbols: Column) -> Column:
        def advance_window(acc: Column, index: Column) -> Column:
            def update_min(state: Column) -> Column:
                min_total = F.when(
                    index >= window - 1, F.least(state["least"], state["total"])
                )
                return build_state(state["counts"], state["total"], min_total)

            decremented = update_count(acc, symbols[index - window], -1)
            base_state = F.when(index >= window, decremented).otherwise(acc)
            return let(
                let(base_state, lambda state: update_count(state, symbols[index], 1)),
                update_min,
            )

        zero = F.lit(0).cast("bigint")
        null = F.lit(None).cast("bigint")
        initial = build_state(F.array_repeat(F.lit(0), len(alphabet)), zero, null)
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, advance_window
        )["least"]

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(alphabet))
    )
    return math.log2(window) - let(symbols, find_min_total) / float(window * _SCALE)


def _build_span(match: Column, rule_index: int, kind: str, entropy: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rule_index).alias("order"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, rule_index: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = F.regexp_extract(match["text"], rule.pattern, rule.group)
        return F.length(value) >= rule.min_length

    matches = F.filter(find_match_spans(text, F.lit(rule.pattern)), meets_min_length)
    return F.transform(
        matches, lambda match: _build_span(match, rule_index, rule.kind, F.lit(None))
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, rule_index: int, allow_list: Sequence[str]
) -> Column:
    def is_not_allowlisted(match: Column) -> Column:
        condition = F.lit(True)
        for pattern in allow_list:
            condition &= ~match["text"].rlike(pattern)
        return condition

    def score_match(match: Column) -> Column:
        entropy = max_window_entropy(
            match["text"], char_class.alphabet, char_class.window
        )
        return _build_span(match, rule_index, char_class.kind, entropy)

    charset = "".join(
        char if char.isalnum() else f"\\{char}" for char in char_class.alphabet
    )
    candidates = find_match_spans(
        text, F.lit(f"(?<![{charset}])[{charset}]{{{char_class.window},}}")
    )
    spans = F.transform(F.filter(candidates, is_not_allowlisted), score_match)
    return F.filter(spans, lambda span: span["entropy"] >= char_class.min_entropy)


def scan_secrets(
    docs: DataFrame,
    text_column: str = "text",
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``start``, ``end``, ``kind`` and ``entropy``.

    Findings are sorted by start offset, then by the order of ``patterns`` and ``char_classes``.
    Findings of different kinds may overlap. Entropy candidates containing an ``allow_list`` match
    are suppressed; matches of ``patterns`` are never suppressed and have null entropy. Texts are
    scanned in full, and null or empty texts have no findings.
    """
    text = F.coalesce(to_valid_utf8(text_column), F.lit(""))
    spans = [
        _find_pattern_spans(text, rule, rule_index)
        for rule_index, rule in enumerate(patterns)
    ]
    for rule_index, char_class in enumerate(char_classes, len(patterns)):
        spans.append(_find_entropy_spans(text, char_class, rule_index, allow_list))
    findings = F.sort_array(F.concat(*spans))
    return docs.withColumn(
        "secrets", F.transform(findings, lambda span: span.dropFields("order"))
    )
