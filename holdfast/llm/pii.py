"""Detect personally identifiable information (PII) using only built-in Spark functions and no shuffle.

For each kind of PII, a regular expression finds candidate spans, a validator checks them, and nearby context words
raise or lower their score. The patterns are possessive and anchored at the start of a character run, so they take
linear time and avoid stack overflows on inputs such as a million digits.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    concat,
    expr,
    greatest,
    lit,
    struct,
    substr,
    upper,
    when,
)

from holdfast.functions.sql import literal, quoted

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.2
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "test",
    "version",
    "serial",
    "order",
    "invoice",
    "isbn",
    "commit",
)
_SPAN_TYPE = "struct<kind: string, start: int, end: int, score: double>"
_MATCHES_PER_CHUNK = 256


def _extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _weighted_digit_sum(value: str, term: str) -> str:
    """Build SQL that sums ``term`` over each ``digit`` and its ``place`` (zero-based, from the right)."""
    digits = f"cast(split(reverse({_extract_digits(value)}), '') as array<int>)"
    return f"aggregate(transform({digits}, (digit, place) -> {term}), 0, (sum, term) -> sum + term)"


def is_card_number(value: str) -> str:
    """Build a SQL predicate for 13 to 19 digits that pass the Luhn check."""
    luhn_sum = _weighted_digit_sum(
        value, "if(place % 2 = 0, digit, 2 * digit - if(digit > 4, 9, 0))"
    )
    return f"length({_extract_digits(value)}) between 13 and 19 and {luhn_sum} % 10 = 0"


def is_iban(value: str) -> str:
    """Build a SQL predicate for 15 to 34 characters that pass the IBAN mod-97 check."""
    normalized = f"replace({value}, ' ', '')"
    rotated_chars = f"split(substr({normalized}, 5) || left({normalized}, 4), '')"
    mod97_step = "(rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97"
    return f"length({normalized}) between 15 and 34 and aggregate({rotated_chars}, 0, (rest, symbol) -> {mod97_step}) = 1"


def is_routing_number(value: str) -> str:
    """Build a SQL predicate for the 3-7-1 checksum of ABA routing numbers."""
    return f"{_weighted_digit_sum(value, 'digit * array(1, 7, 3)[place % 3]')} % 10 = 0"


def is_ip_address(value: str) -> str:
    """Build a SQL predicate that checks that no octet exceeds 255."""
    return f"forall(split({value}, '[.]'), part -> double(part) <= 255)"


def is_phone_number(value: str) -> str:
    """Build a SQL predicate for values with 9 to 15 digits."""
    return f"length({_extract_digits(value)}) between 9 and 15"


def is_social_security_number(value: str) -> str:
    """Build a SQL predicate that rejects SSN area, group and serial numbers that are never issued."""
    return f"not {value} rlike '^(000|666|9)|-00-|0000$'"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of PII. ``confirm`` maps a match's SQL expression to a validation predicate.

    ``pattern`` is a Java regular expression that must not match the empty string. ``hint`` is a cheaper prefilter:
    texts that do not match it are skipped. ``score`` is the base score of a validated span, and is raised if any
    ``context`` word appears nearby.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    confirm: Callable[[str], str] = lambda value: "true"
    hint: str = "[0-9]"


# Distinctive formats whose score stays at or above MIN_SCORE in any context.
CONTEXT_FREE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "e-mail", "mail", "contact"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        ("ip", "host", "address", "server"),
        is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "visa", "mastercard", "amex", "credit"),
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        ("phone", "tel", "call", "mobile", "fax"),
        is_phone_number,
    ),
)
# Ambiguous formats. Those with a base score below MIN_SCORE are reported only near a context word.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        0.85,
        ("iban", "bank", "account", "transfer"),
        is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.55,
        ("ssn", "social security"),
        is_social_security_number,
    ),
    Recognizer(
        "routing",
        r"[0-9](?<!\w.)[0-9]{8}(?!\w)",
        0.3,
        ("routing", "aba", "bank"),
        is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{32,}+",
        0.3,
        ("token", "secret", "key", "apikey", "password", "bearer"),
    ),
)


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cumulative_sum(numbers: str) -> str:
    """Build SQL for the prefix sums of a non-empty array, computed in chunks because each append copies the array."""

    def prefix_sums(values: str, initial: str) -> str:
        return f"aggregate({values}, array({initial}), (sums, value) -> array_append(sums, element_at(sums, -1) + value))"

    chunk_size = _MATCHES_PER_CHUNK
    chunks = f"transform(sequence(1, size(numbers), {chunk_size}), first -> slice(numbers, first, {chunk_size}))"
    chunk_offsets = prefix_sums(
        "transform(stretches, stretch -> aggregate(stretch, 0, (sum, value) -> sum + value))",
        "0",
    )
    totals = f"flatten(transform(stretches, (stretch, no) -> slice({prefix_sums('stretch', 'carried[no]')}, 2, {chunk_size})))"
    return _let(
        "numbers",
        numbers,
        _let("stretches", chunks, _let("carried", chunk_offsets, totals)),
    )


def _context_contains(words: Sequence[str]) -> str:
    pattern = f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"
    return f"int(nearby rlike {literal(pattern)})" if words else "0"


def _find_spans(recognizer: Recognizer, text: str) -> str:
    """Build SQL for one recognizer's validated spans. Offsets are cumulative sums of the match and gap lengths."""
    pattern = literal(recognizer.pattern)
    context = f"right(gaps[no], {CONTEXT_CHARACTERS}) || ' ' || left(gaps[no + 1], {CONTEXT_CHARACTERS})"
    score = f"{recognizer.score} + {SUPPORT} * {_context_contains(recognizer.context)} - {DOUBT} * {_context_contains(NEGATIVE_CONTEXT_WORDS)}"
    score = _let("nearby", context, f"double(least(1, greatest(0, {score})))")
    span = f"({literal(recognizer.kind)} as kind, ends[no] - length(found) as start, ends[no] as end, {score} as score)"
    spans = f"transform(matches, (found, no) -> if({recognizer.confirm('found')}, {span}, null))"
    end_offsets = _cumulative_sum(
        "transform(matches, (found, no) -> length(gaps[no]) + length(found))"
    )
    spans_with_offsets = _let(
        "gaps", f"split({text}, {pattern})", _let("ends", end_offsets, spans)
    )
    return _let(
        "matches",
        f"regexp_extract_all({text}, {pattern}, 0)",
        f"if(size(matches) > 0, {spans_with_offsets}, array())",
    )


def find_pii_spans(
    text: str = "text",
    recognizers: Sequence[Recognizer] = CONTEXT_FREE_RECOGNIZERS
    + CONTEXTUAL_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in column ``text`` that score at least ``min_score``, ordered by recognizer and position.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``score``. Matches of one
    kind are leftmost and non-overlapping, and a match that fails validation is dropped, not retried. Spans of
    different kinds may overlap. Null and empty texts have no spans, and long texts are not truncated. Rows are
    processed independently, so duplicate rows, ids and other columns have no effect.
    """
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))
    spans_by_kind = ", ".join(
        f"if(hinted[{hints.index(recognizer.hint)}], {_find_spans(recognizer, 'whole')}, array())"
        for recognizer in recognizers
    )
    spans = f"filter(cast(flatten(array({spans_by_kind})) as array<{_SPAN_TYPE}>), span -> span.score >= {min_score})"
    hint_matches = (
        f"array({', '.join(f'whole rlike {literal(hint)}' for hint in hints)})"
    )
    return expr(_let("whole", quoted(text), _let("hinted", hint_matches, spans)))


def redact(documents: DataFrame, **kwargs) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans are merged."""
    text = col("text")

    def replace_span(acc: Column, span: Column) -> Column:
        preceding_text = substr(text, acc["reach"] + 1, span["start"] - acc["reach"])
        with_placeholder = concat(
            acc["text"], preceding_text, lit("["), upper(span["kind"]), lit("]")
        )
        updated_text = when(span["start"] >= acc["reach"], with_placeholder).otherwise(
            acc["text"]
        )
        return struct(
            updated_text.alias("text"),
            greatest(acc["reach"], span["end"]).alias("reach"),
        )

    spans = array_sort(
        find_pii_spans(**kwargs), lambda left, right: left["start"] - right["start"]
    )
    initial = struct(lit("").alias("text"), lit(0).alias("reach"))
    redacted = aggregate(
        spans,
        initial,
        replace_span,
        lambda acc: concat(acc["text"], substr(text, acc["reach"] + 1)),
    )
    return documents.withColumn("text", redacted)
