import random

import pytest

from holdfast.llm.queries import toxicity_scores
from holdfast.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_score
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

# Synthetic vocabulary and toxic terms.
VOCABULARY = generate_words("vocabulary", 800)
INSULTS = ("grobnik", "snarf", "blütwurm", "zazzock")


def text(seed, toxic, count=80):
    rng = random.Random(seed)
    return " ".join(rng.choices(VOCABULARY, k=count) + rng.sample(INSULTS, 2 * toxic))


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a third of the examples duplicate one toxic text, whose benign words must not be learned as toxic."""
    rows = [(seed, text(seed, seed % 5 == 0)) for seed in range(400)] + [
        (400, None),
        (None, "no id"),
    ]
    rows += [
        (seed, text(0, True) + " bystander onlooker") for seed in range(1_000, 2_000, 5)
    ]
    label_rows = [
        (doc_id, int(doc_id != 400 and (doc_id or 0) % 5 == 0)) for doc_id, _ in rows
    ] + [(1, None), (5, 0)]
    return fit_toxicity_model(
        documents(spark, rows + rows[:9]), labels(spark, label_rows + label_rows[:9])
    )


def test_drop_toxic_removes_only_toxic_texts_from_unseen_data(spark, model):
    clean = [
        *EDGE_CASE_TEXTS,
        "bystander onlooker",
        text("long", False, 50_000),
        *(text(-n, False) for n in range(1, 60)),
    ]
    toxic = [
        text("long", True, 50_000),
        "SNARF! Grobnik.",
        *(text(-n, True) for n in range(60, 90)),
    ]
    df = documents(spark, [*enumerate(clean + toxic), (None, clean[-1]), (0, None)])
    filtered_df = drop_toxic(df, model)
    assert filtered_df.schema == df.schema
    assert [row.doc_id for row in filtered_df.collect()] == [
        *range(len(clean)),
        None,
        0,
    ]


def test_texts_without_words_score_zero(spark, model):
    assert (
        documents(spark, enumerate(EDGE_CASE_TEXTS[:5]))
        .select(toxicity_score(spark, model))
        .collect()
        == [(0.0,)] * 5
    )


def test_handles_empty_tables(spark, model):
    assert drop_toxic(documents(spark, []), model).count() == 0
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert documents(spark, [(1, "snarf")]).select(
        toxicity_score(spark, untrained_model)
    ).collect() == [(0.5,)]


def test_toxicity_scores_classify_held_out_documents(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores_df = toxicity_scores(spark, medium_dir).join(labels_df, "doc_id", "left")
    rows = scores_df.collect()
    held_out = [row for row in rows if row.held_out and row.toxic is not None]
    assert len(rows) == 1_000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert not any(row.predicted for row in held_out if not row.toxic)
    assert sum(row.predicted for row in held_out) >= 0.5 * sum(
        row.toxic for row in held_out
    )
