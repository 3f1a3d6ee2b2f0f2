"""Format conversations for supervised training using only built-in Spark functions.

A template defines a Moore machine whose states are roles. Entering a state emits a header, the escaped text and
a footer, each with a loss flag; the transitions define the allowed role order. A turn's output does not depend on
other turns, so rendering needs no shuffle. Turn order is validated separately, without the text column.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null roles and texts are
treated as empty strings. Each row is one turn, and duplicates are kept. Turns are sorted by ``turn`` with nulls
last, then by role and escaped text. Rows with a null ``conv_id`` form a single conversation, empty input produces
no conversations, and text is never truncated.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
)

from holdfast.functions.sql import literal, string_array

_TURNS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format and allowed role order. Defaults to ChatML.

    ``controls`` are the control tokens, which are escaped in text to prevent injection. Each must have at least two
    characters and no backslash, and the footer must contain one of them. The loss mask covers the text of
    ``trained`` roles, plus their footers if ``train_footer`` is set.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    footer: str = "<|im_end|>\n"
    controls: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    opening: Sequence[str] = ("system", "user")
    transitions: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    closing: Sequence[str] = ("assistant",)
    trained: Sequence[str] = ("assistant",)
    train_footer: bool = False

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two or more characters and no backslash."
            )
        if not (
            self.after_role and any(token in self.footer for token in self.controls)
        ):
            raise ValueError(
                "Turns cannot be told apart without a mark after the role and a control in the footer."
            )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double every backslash and insert a backslash after the first character of each control token."""
    control_pattern = "|".join(map(re.escape, template.controls))
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), f"(?s)(?={control_pattern})(.)", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Restore text that was escaped with ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') as role", "coalesce(text, '') as text"
    )


def build_turn_segments(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and ``segments`` (structs of ``text`` and ``loss``) for each turn."""
    role_delimiter_pattern = (
        rf"(?s)\G((?:\\.|(?!{re.escape(template.after_role)}).)*+)(.)"
    )
    escaped_role = regexp_replace(
        escape(col("role"), template), role_delimiter_pattern, r"$1\\$2"
    )
    is_trained = col("role").isin(*template.trained)
    segment_specs = [
        (
            concat(lit(template.before_role), escaped_role, lit(template.after_role)),
            lit(False),
        ),
        (escape(col("text"), template), is_trained),
        (lit(template.footer), is_trained & lit(template.train_footer)),
    ]
    segments = array(
        *(
            struct(text.alias("text"), loss.alias("loss"))
            for text, loss in segment_specs
        )
    )
    return _normalize_turns(turns_df).select(
        "conv_id", "turn", "role", segments.alias("segments")
    )


def validate_turn_order(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``n_violations`` and ``valid`` (no invalid transitions, and ends on a closing role) per ``conv_id``.

    After an invalid transition, the state machine continues from the role it encountered. A sequence of turns can
    therefore be summarized by its first role, last role and violation count, and these summaries can be merged.
    Each conversation is aggregated in bounded chunks and then across chunks, so it never has to fit in one task.
    """
    transition_cases = " ".join(
        f"when {literal(role)} then {string_array(next_roles)}"
        for role, next_roles in template.transitions.items()
    )

    def build_violation_expr(from_role: str, to_role: str) -> str:
        return f"if(array_contains(case {from_role} {transition_cases} end, {to_role}), 0L, 1L)"

    def merge_summaries(sort_keys: str) -> Column:
        return expr(
            f"""aggregate(
            sort_array(collect_list(({sort_keys}, run))).run,
            cast(null as struct<first: string, last: string, violations: long>),
            (done, next) -> if(done is null, next, (done.first as first, next.last as last,
                done.violations + {build_violation_expr("done.last", "next.first")} + next.violations as violations))) as run"""
        )

    turn_summary = f"(role as first, role as last, (count(*) - 1) * {build_violation_expr('role', 'role')} as violations) as run"
    chunk_id = floor(col("turn") / _TURNS_PER_CHUNK).alias("stretch")
    summary_df = (
        _normalize_turns(turns_df)
        .groupBy("conv_id", "turn", "role")
        .agg(expr(turn_summary))
    )
    summary_df = summary_df.groupBy("conv_id", chunk_id).agg(
        merge_summaries("turn, role")
    )
    summary_df = summary_df.groupBy("conv_id").agg(
        merge_summaries("stretch is null, stretch")
    )
    return summary_df.selectExpr(
        "conv_id",
        f"run.violations + if(array_contains({string_array(template.opening)}, run.first), 0, 1) as n_violations",
        f"n_violations = 0 and array_contains({string_array(template.closing)}, run.last) as valid",
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``conv_id``, with ``segments``, full ``text``, ``n_violations`` and ``valid``.

    Conversations with an invalid turn order are flagged, not dropped. Use ``build_turn_segments`` for
    conversations too large to fit in a single row.
    """
    sorted_segments = """flatten(sort_array(
        collect_list((turn is null, turn, role, segments)) filter (where segments is not null)).segments) as segments"""
    combined_df = build_turn_segments(turns_df, template).unionByName(
        validate_turn_order(turns_df, template), allowMissingColumns=True
    )
    validation_aggs = [F.max(name).alias(name) for name in ("n_violations", "valid")]
    return (
        combined_df.groupBy("conv_id")
        .agg(expr(sorted_segments), *validation_aggs)
        .withColumn("text", array_join("segments.text", ""))
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""
    role_prefix = re.escape(template.before_role)
    role_suffix = re.escape(template.after_role)
    pattern = rf"(?s)^{role_prefix}((?:\\.|(?!{role_suffix}).)*+){role_suffix}(.*)"

    def parse_turn(turn: Column) -> Column:
        role, body = (
            unescape(regexp_extract(turn, pattern, group)) for group in (1, 2)
        )
        return struct(role.alias("role"), body.alias("text"))

    return transform(
        F.filter(split(text, re.escape(template.footer)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the segments covered by the loss mask, in order and without a separator, and unescape the result."""
    return unescape(
        array_join(
            F.filter(segments, lambda segment: segment.loss).getField("text"), ""
        )
    )
