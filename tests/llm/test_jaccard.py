import itertools
from collections import Counter

import pyarrow.parquet as pq
import pytest

from holdfast.llm.jaccard import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from holdfast.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_words,
    find_connected_components,
    documents,
    generate_words,
    words_of,
)


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    shingles.pop(None, None)
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            shingles.items(), 2
        )
        if (overlap := len(left_set & right_set))
        and 5 * overlap >= 4 * (len(left_set) + len(right_set) - overlap)
    ]
    degrees = Counter(itertools.chain(*edges))
    return sorted(
        (doc_id, root, degrees[doc_id])
        for doc_id, root in find_connected_components(shingles, edges).items()
    )


def generate_corpus():
    """Generate a near-duplicate cluster, texts sharing a passage, a chain of overlapping texts, and edge cases."""
    base = generate_words("crowd", 150)
    passage = generate_words("passage", 60)
    long_doc = generate_words("long", 30_000)
    texts = [mutate_words(base, seed, seed % 4) for seed in range(120)]
    texts += [passage + generate_words(seed, 30) for seed in range(80)]
    texts += [long_doc[start : start + 200] for start in range(0, 150, 15)] + [
        long_doc,
        mutate_words(long_doc, 0, 100),
    ]
    rows = list(
        enumerate(
            [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE, two!"],
            start=-5,
        )
    )
    return [*rows, rows[0], rows[130], (None, rows[0][1])]


@pytest.mark.parametrize(
    "settings",
    [ChosenPathConfig(), ChosenPathConfig(small_bucket=4, tile_documents=16)],
)
def test_clusters_and_edge_counts_match_brute_force(spark, settings):
    actual = (
        cluster_near_duplicates(documents(spark, generate_corpus()), settings)
        .drop("n_rows")
        .collect()
    )
    assert sorted(actual) == brute_force_clusters(generate_corpus())


def test_matches_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair_id in range(600):
        words = generate_words(pair_id, 104)
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 84 if pair_id < 500 else 83])),
        ]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    matched_pair_ids = [
        row.doc_id // 2 for row in clusters_df.filter("class_id != doc_id").collect()
    ]
    assert len(matched_pair_ids) >= 497 and max(matched_pair_ids) < 500


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathConfig(threshold=1).runs()
        < ChosenPathConfig(recall=0.9).runs()
        < ChosenPathConfig(recall=0.9999).runs()
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_deduplication_keeps_one_row_per_cluster(spark, nothing_fits_a_broadcast):
    df = documents(spark, generate_corpus())
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {None} | {row[1] for row in brute_force_clusters(generate_corpus())}
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_job_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    actual = near_duplicate_classes(spark, medium_dir).collect()
    assert sorted(actual) == brute_force_clusters(zip(table["doc_id"], table["text"]))
