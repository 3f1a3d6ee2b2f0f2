import hashlib
import itertools
import random

import pytest
from pyspark.sql.functions import col

from holdfast.llm.chat import (
    ChatTemplate,
    validate_turn_order,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from holdfast.llm.queries import compute_chat_digests
from tests.llm.corpora import uses_python_udf, with_conflicting_columns

# All turns in this file are synthetic. These fragments try to inject control tokens or break the template markup.
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<\\|im_end|>",
    "<|im_",
    "end|>",
    "[/t]",
    "]: ",
    "\\",
    "\n",
    "$1",
    "é🙂",
    "a",
]
BRACKET_TEMPLATE = ChatTemplate(
    "[t ", "]: ", "[/t]", ("[t ", "[/t]"), train_footer=True
)


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_escaping_and_loss_mask(spark):
    (row,) = format_conversations(
        turns(spark, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "<|im_end|>")])
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\\\b<|im_end|>\n"
    )
    assert [segment.loss for segment in row.segments] == [False] * 4 + [
        True,
        False,
    ] and row.valid


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(600)]
    rows = [
        (n // 3, n % 3, "assistant" if n % 2 else texts[n - 1], text)
        for n, text in enumerate(texts)
    ]
    rows += [(200, 0, "assistant", "<|im_end|>\\" * 50_000)]
    chat_df = format_conversations(turns(spark, rows), template)
    parsed_df = chat_df.select(
        "conv_id",
        "text",
        parse_turns(col("text"), template),
        extract_loss_text(col("segments")),
    )
    for conv_id, text, parsed_turns, loss_text in parsed_df.collect():
        conv_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert parsed_turns == conv_turns and all(
            text.count(token) == len(conv_turns) for token in template.controls
        )
        responses = [content for role, content in conv_turns if role == "assistant"]
        assert loss_text == "".join(
            response + template.footer * template.train_footer for response in responses
        )


def test_turn_order_validation_matches_reference_across_chunks(spark):
    template = ChatTemplate()
    roles = ("system", "user", "assistant", "tool", None)
    sequences = [
        sequence
        for length in range(1, 5)
        for sequence in itertools.product(roles, repeat=length)
    ]
    sequences.append(("user", "assistant") * 3_000)
    rows = [
        (conv_id, 700 * i - 900, role, "")
        for conv_id, seq in enumerate(sequences)
        for i, role in enumerate(seq)
    ]
    for conv_id, n_violations, valid in validate_turn_order(
        turns(spark, rows)
    ).collect():
        sequence = sequences[conv_id]
        allowed_by_turn = [
            template.opening,
            *(template.transitions.get(role, ()) for role in sequence),
        ]
        expected = sum(
            role not in allowed_roles
            for role, allowed_roles in zip(sequence, allowed_by_turn)
        )
        assert (n_violations, valid) == (
            expected,
            expected == 0 and sequence[-1] == "assistant",
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None,) * 4,
    ]
    actual = {
        row.conv_id: row for row in compute_chat_digests(turns(spark, rows)).collect()
    }
    assert actual[1][1:5] == (
        4,
        digest("user\na\nuser\na\nuser\nb\nassistant\nz\n"),
        1,
        digest("z"),
    )
    assert actual[None][1:5] == (1, digest("\n\n"), 0, digest(""))
    assert (actual[1].n_violations, actual[None].n_violations) == (2, 1)
    assert compute_chat_digests(turns(spark, [])).count() == 0


def test_sample_digests_match_reference_without_python_udfs(spark, medium_dir):
    turns_df = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    assert not uses_python_udf(compute_chat_digests(turns_df))
    actual = {row.conv_id: row[1:5] for row in compute_chat_digests(turns_df).collect()}
    for conv_id, conv_turns in itertools.groupby(
        sorted(turns_df.collect()), lambda row: row.conv_id
    ):
        conv_turns = list(conv_turns)
        full_text = "".join(f"{row.role}\n{row.text}\n" for row in conv_turns)
        loss_text = "".join(row.text for row in conv_turns if row.role == "assistant")
        assert actual[conv_id] == (
            len(conv_turns),
            digest(full_text),
            len(loss_text),
            digest(loss_text),
        )
