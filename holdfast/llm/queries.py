"""Predefined jobs that each apply one operator, with default settings, to a full table in a data directory.

The jobs return counts and digests, which are small enough to store and compare between runs. Use the underlying
operators to get the texts, spans and token ids themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from holdfast.llm import (
    chat,
    decontamination,
    embeddings,
    jaccard,
    language,
    packing,
    pii,
    records,
    toxicity,
)
from holdfast.llm.tables import (
    is_in_fold,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from holdfast.llm.tokens import DocumentEncoder
from holdfast.runtime import resolve_output_dir


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with ``benchmark`` 13-grams, its matched items and a contamination flag."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.compute_benchmark_overlap(
        read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(array_sort(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "contaminated",
        "coalesce(array_max(matches.length), 0) as longest_match",
    )


def load_packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    """Load the document encoder used for sequence packing."""
    return DocumentEncoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few 2,048-token sequences as the heuristic finds and return each piece's position."""
    return packing.pack_documents(
        read_documents(spark, data_dir), load_packing_encoder(spark, tokenizer_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.cluster_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus. The rest is marked ``held_out``."""
    documents = read_documents(spark, data_dir)
    is_held_out = is_in_fold(0, 5)
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the parsed turns and the text selected by the loss mask."""
    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_turns(col("text")),
            "loss": chat.extract_loss_text(col("segments")),
        }
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) as n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) as turns_sha256",
        "bigint(length(loss)) as loss_chars",
        "sha2(loss, 256) as loss_sha256",
        "bigint(length(text)) as formatted_chars",
        "n_violations",
        "valid",
    )


def fit_default_toxicity_model(
    documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on two thirds of the ``labels`` table, holding out the other third for evaluation."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity_model(documents, labels.filter(~is_in_fold(1, 3)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. The evaluation fold is marked ``held_out``."""
    documents = read_documents(spark, data_dir)
    score = toxicity.toxicity_score(
        spark, fit_default_toxicity_model(documents, data_dir)
    )
    scored = documents.select(
        "doc_id", is_in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.REJECT_THRESHOLD).cast("int")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine threshold of 0.95, its connected component, and whether to keep it."""
    return embeddings.find_embedding_components(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the context-free kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    context_free_kinds = [
        recognizer.kind for recognizer in pii.CONTEXT_FREE_RECOGNIZERS
    ]
    spans_df = read_documents(spark, data_dir).select(
        "doc_id", pii.find_pii_spans().alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in context_free_kinds
        ),
        sha2(serialize_spans(filter_spans(*context_free_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token records to a new directory, then read back each record's metadata."""
    records_dir = resolve_output_dir(spark, "token_records", output_dir)
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    records.write_records(
        read_corpus_table(spark, data_dir, "documents"), encoder, records_dir
    )
    return records.read_records(spark, records_dir).drop("ids")
