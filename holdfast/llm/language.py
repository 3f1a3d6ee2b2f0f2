"""Language identification with a word model and character n-gram backoff, based on HeLI (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score
of its character n-grams, at the longest length with a match in the training data. Scores are stored as *gains*
relative to the penalty for an unseen word or n-gram, which keeps the tables sparse.

The vocabulary is not sampled or pruned. The most frequent words, up to a size limit, are broadcast and scored
map-side, which also keeps all hot keys out of the shuffle. The remaining words are scored through a join.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    log,
    regexp_extract_all,
    struct,
    xxhash64,
)

from holdfast.functions.sql import string_array
from holdfast.llm.arrays import to_list_array, matrix_to_list_array, split_text_batches
from holdfast.llm.frames import (
    BROADCAST_BYTES,
    prepare_join_side,
    configure_text_session,
    make_text_udf,
)
from holdfast.llm.words import split_letter_words
from holdfast.runtime import collect_bounded, materialize

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 10_000
_BATCH_BYTES = 3 << 20
_SCORED_TYPE = (
    "struct<gains: array<double>, rare: array<struct<unit: string, times: long>>>"
)


@dataclass
class LanguageModel:
    """A fitted model. ``words`` and ``ngrams`` have columns ``unit``, ``count``, ``lang_nos`` and ``gains``."""

    languages: list[str]
    words: DataFrame
    ngrams: DataFrame
    max_ngram: int


def _count_words(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        words = split_letter_words(batch["text"])
        lang_indices = pc.index_in(batch["lang"], pa.array(languages)).take(
            words.owners()
        )
        occurrences = pa.table({"unit": words.spellings(), "lang_no": lang_indices})
        counts = occurrences.group_by(["unit", "lang_no"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _extract_ngrams(word_col: str, min_length: int, max_length: int) -> Column:
    """Extract the longest n-gram within the length limits at each position of the space-padded word."""
    padded = concat(lit(" "), word_col, lit(" "))
    return regexp_extract_all(padded, lit(f"(?=(.{{{min_length},{max_length}}}))."), 1)


def _build_gain_table(counts: DataFrame, kind: Column, num_kinds: int) -> DataFrame:
    """Build a gain table from counts by ``unit`` and ``lang_no``, normalizing frequencies within each ``kind``."""
    counts = counts.withColumn("kind", kind)
    totals = collect_bounded(
        counts.groupBy("lang_no", "kind").sum("count"),
        num_kinds * MAX_LANGUAGES,
        "totals",
    )
    sizes = np.ones((max((row.lang_no for row in totals), default=0) + 1, num_kinds))
    for lang_idx, kind_idx, total in totals:
        sizes[lang_idx, kind_idx] = total
    # The penalty is the log frequency of half an occurrence in the language with the most training data.
    offsets = lit(np.log(2 * sizes.max(axis=0) / sizes).ravel().tolist())
    gain = log("count") + offsets[col("lang_no") * num_kinds + col("kind")]
    entries = collect_list(struct("lang_no", gain.cast("float").alias("gain"))).alias(
        "entries"
    )
    table = counts.groupBy("unit").agg(F.sum("count").alias("count"), entries)
    return materialize(
        table.selectExpr(
            "unit", "count", "entries.lang_no as lang_nos", "entries.gain as gains"
        )
    )


def fit_language_model(documents: DataFrame, max_ngram: int = 5) -> LanguageModel:
    """Fit a model on the ``text`` of all rows with a non-null ``lang``. Duplicate rows are counted each time."""
    configure_text_session(documents.sparkSession)
    examples = documents.select("lang", "text").filter(
        "lang is not null and text is not null"
    )
    language_rows = collect_bounded(
        examples.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in language_rows)
    counts = examples.mapInArrow(
        functools.partial(_count_words, languages),
        "unit string, lang_no int, count long",
    )
    counts = materialize(
        counts.groupBy("unit", "lang_no").agg(F.sum("count").alias("count"))
    )
    # Every n-gram is a prefix of the longest one at its position, so shorter ones are counted from that table.
    longest_ngrams = counts.withColumn(
        "unit", explode(_extract_ngrams("unit", 1, max_ngram))
    )
    longest_ngrams = longest_ngrams.groupBy("unit", "lang_no").agg(
        F.sum("count").alias("count")
    )
    ngrams = longest_ngrams.withColumn(
        "unit",
        expr("explode(transform(sequence(1, length(unit)), n -> left(unit, n)))"),
    )
    ngrams = materialize(
        ngrams.groupBy("unit", "lang_no").agg(F.sum("count").alias("count"))
    )
    return LanguageModel(
        languages,
        _build_gain_table(counts, lit(0), 1),
        _build_gain_table(ngrams, F.length("unit") - 1, max_ngram),
        max_ngram,
    )


def _find_frequency_cutoff(words: DataFrame, max_bytes: int) -> float:
    """Return the smallest power of two such that the words with at least that count fit in ``max_bytes``.

    The cutoff is never 1, since joining a word that occurs once is cheaper than broadcasting it to every executor.
    """
    bands = words.filter("count > 1").groupBy(F.length(F.bin("count")).alias("bits"))
    band_sizes = bands.agg(expr("sum(12 + octet_length(unit) + 8 * size(gains))"))
    cutoff, total_bytes = math.inf, 0
    for bits, size in sorted(
        collect_bounded(band_sizes, 64, "frequency bands"), reverse=True
    ):
        if (total_bytes := total_bytes + size) > max_bytes:
            break
        cutoff = 1 << bits - 1
    return cutoff


def _score_frequent_words(
    frequent: Broadcast, languages: int, texts: pa.Array
) -> pa.Array:
    """Return, for each text, the summed gains of its frequent words and the counts of its remaining words."""
    words = split_letter_words(texts)
    encoded = words.spellings().dictionary_encode()
    text_idx = words.owners()
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    vocab_ids = pc.index_in(frequent.value["unit"], encoded.dictionary)
    matched = frequent.value.filter(vocab_ids.is_valid())
    vocab_ids = vocab_ids.drop_null().to_numpy()
    entry_word = vocab_ids[pc.list_parent_indices(matched["gains"]).to_numpy()]
    entry_language, entry_gain = (
        pc.list_flatten(matched[name]).to_numpy() for name in ("lang_nos", "gains")
    )
    gain_sums = np.zeros((len(texts), languages))
    for language in np.unique(entry_language):
        lang_mask = entry_language == language
        gains = np.bincount(
            entry_word[lang_mask], entry_gain[lang_mask], len(encoded.dictionary)
        )
        gain_sums[:, language] = np.bincount(text_idx, gains[word_ids], len(texts))
    is_rare = (np.bincount(vocab_ids, minlength=len(encoded.dictionary)) == 0)[word_ids]
    pair_keys, counts = np.unique(
        text_idx[is_rare] << 32 | word_ids[is_rare], return_counts=True
    )
    rare_words = pa.StructArray.from_arrays(
        [encoded.dictionary.take(pair_keys & 0xFFFFFFFF), counts], ["unit", "times"]
    )
    rare_words = to_list_array(
        rare_words, np.searchsorted(pair_keys >> 32, np.arange(len(texts) + 1))
    )
    return pa.StructArray.from_arrays(
        [matrix_to_list_array(gain_sums), rare_words], ["gains", "rare"]
    )


def _entries(table: DataFrame, *extra_cols: str) -> DataFrame:
    return table.selectExpr(
        *extra_cols, "inline(arrays_zip(lang_nos, gains)) as (lang_no, gain)"
    )


def _lookup_word_gains(
    query_words: DataFrame, vocabulary: DataFrame, model: LanguageModel
) -> DataFrame:
    """Return ``unit``, ``lang_no`` and ``gain`` for ``query_words``, from ``vocabulary`` or else by n-gram backoff."""
    joined = materialize(query_words.join(vocabulary, "unit", "left"))
    gain_dfs = [_entries(joined, "unit")]
    unmatched = joined.filter("count is null").selectExpr("unit as word")
    for length in range(model.max_ngram, 0, -1):
        if unmatched.isEmpty():
            break
        ngram_table = prepare_join_side(
            model.ngrams.filter(F.length("unit") == length), 96 + 8 * F.size("gains")
        )
        ngrams = unmatched.withColumn(
            "unit", explode(_extract_ngrams("word", length, length))
        ).join(ngram_table, "unit")
        mean_gain = (
            (F.sum("gain") / (F.length("word") + 3 - length))
            .cast("float")
            .alias("gain")
        )
        scored = materialize(
            _entries(ngrams, "word").groupBy("word", "lang_no").agg(mean_gain)
        )
        gain_dfs.append(scored.withColumnRenamed("word", "unit"))
        unmatched = materialize(unmatched.join(scored, "word", "left_anti"))
    return functools.reduce(DataFrame.unionByName, gain_dfs)


def identify_languages(
    documents: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the predicted language's normalized likelihood for the text.

    Null texts, texts without letters, and all texts if the model is empty get ``und`` with score 0. Ties are broken
    alphabetically. Rows are deduplicated on ``doc_id`` and text, treating a null id like any other value. Other
    columns are ignored. ``broadcast_bytes`` shifts work between map-side scoring and the join without affecting
    the results.
    """
    spark = documents.sparkSession
    key_cols = ["doc_id", "text_hash"]
    is_frequent = col("count") >= _find_frequency_cutoff(model.words, broadcast_bytes)
    frequent = spark.sparkContext.broadcast(
        model.words.filter(is_frequent).drop("count").toArrow().combine_chunks()
    )
    score_fn = functools.partial(_score_frequent_words, frequent, len(model.languages))
    scored = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        col("text").rlike(r"\p{L}").alias("has_letter"),
        make_text_udf(spark, score_fn, _SCORED_TYPE, _BATCH_BYTES)("text").alias(
            "words"
        ),
    )
    scored = materialize(
        scored.select(*key_cols, "has_letter", "words.*").dropDuplicates(key_cols)
    )

    rare_df = scored.select(*key_cols, inline("rare"))
    rare_df = rare_df.join(
        _lookup_word_gains(
            rare_df.select("unit").distinct(), model.words.filter(~is_frequent), model
        ),
        "unit",
    )
    rare_df = (
        rare_df.repartition(*key_cols)
        .groupBy(*key_cols, "lang_no")
        .agg(expr("sum(times * double(gain)) as gain"))
    )
    rare_df = rare_df.groupBy(key_cols).agg(
        expr("map_from_entries(collect_list((lang_no, gain))) as rare_gains")
    )
    rare_df = rare_df.toDF("rare_id", "rare_hash", "rare_gains")
    totals_sql = "if(has_letter, transform(gains, (gain, no) -> gain + coalesce(rare_gains[no], 0)), null)"
    return (
        scored.join(
            rare_df, expr("doc_id <=> rare_id and text_hash = rare_hash"), "left"
        )
        .selectExpr("doc_id", f"{totals_sql} as totals", "array_max(totals) as best")
        .selectExpr(
            "doc_id",
            f"coalesce(get({string_array(model.languages)}, int(array_position(totals, best)) - 1), '{UNDETERMINED_LANGUAGE}')",
            "coalesce(try_divide(1, aggregate(totals, 0D, (sum, total) -> sum + exp(total - best))), 0D)",
        )
        .toDF("doc_id", "lang_pred", "score")
    )
