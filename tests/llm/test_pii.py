import hashlib
import random
import re

from holdfast.llm.pii import CONTEXT_FREE_RECOGNIZERS, find_pii_spans, redact
from holdfast.llm.queries import personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, uses_python_udf

# Every address, number and key in this file is synthetic or a published test value.
FRAGMENTS = [
    "4111 1111 1111 1111",
    "255.",
    "256",
    "10.0.0.1",
    "x@y.z",
    "+1 (555) 010-9999",
    "test ",
]
FRAGMENTS += "0159.. -+()@_aé🙂\n"


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts, **kwargs):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(find_pii_spans(**kwargs))
        .collect()
    ]


def test_context_free_spans_match_regex_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS[:6],
        "a@b.c_d@e.f",
        "0000255.1.1.1",
        "1.2.3.4.5.6.7.8",
        "🙂 1.2.3.4, x@y.z" * 3_000,
    ]
    actual = collect_pii_spans(spark, texts, recognizers=CONTEXT_FREE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(brute_force, texts)
    )


def test_long_inputs_avoid_stack_overflow_and_quadratic_backtracking(spark):
    texts = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + " @ 1",
        "+1" + " " * 500_000,
        "a@" + "b." * 250_000 + "c",
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, texts)] == [0, 0, 0, 0, 1]


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "DE89370400440532013000": ["iban"],
        "it is 078-05-1120": ["ssn"],
        "it is 666-05-1120": [],
        "order 078-05-1120": [],
        "routing no. 110000000": ["routing"],
        "routing no. 110000001": [],
        "about 110000000": [],
        "Call (555) 010-9999": ["local_phone"],
        "recall (555) 010-9999": [],
        f'api_token = "{"0f" * 20}"': ["secret"],
        f"see {'0f' * 20}": [],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_context_keywords_adjust_confidence_score(spark):
    actual = collect_pii_spans(
        spark,
        [
            "version 1.2.3.4",
            "1.2.3.4",
            "1.2.3.4 is the host",
            "host" + " " * 60 + "1.2.3.4",
        ],
    )
    assert [spans[0].score for spans in actual] == [0.55, 0.75, 1.0, 0.75]


def test_redaction_preserves_rows_and_schema(spark):
    rows = [
        (1, "🙂 x@y.z or 1.2.3.4@y.z, at 1.2.3.4!"),
        (2, None),
        (None, ""),
        (None, ""),
    ]
    redacted_df = redact(documents(spark, rows))
    assert (
        redacted_df.dtypes == documents(spark, rows).dtypes
        and redact(documents(spark, [])).count() == 0
    )
    assert [row[:2] for row in redacted_df.collect()] == [
        (1, "🙂 [EMAIL] or [EMAIL], at [IP]!"),
        *rows[1:],
    ]


def test_pii_job_matches_brute_force_without_python_udfs(spark, medium_dir):
    report_df = personal_data(spark, medium_dir)
    assert not uses_python_udf(report_df)
    for row in report_df.join(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "right"
    ).collect():
        spans = brute_force(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.split(",")[: len(serialized_spans)] == serialized_spans
