"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, "HeLI", 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words back off to the
largest character n-gram size with at least one match in the model. A text's score is the mean over its words.
A word is a lower-cased run of letters, including their combining marks.
"""

import math
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    length,
    lit,
    sequence,
    substring,
    when,
)

from quotemill.llm.arrays import (
    concat_ranges,
    release_memory,
    find_run_boundaries,
    split_words,
    iter_text_slices,
)
from quotemill.llm.frames import broadcast_model
from quotemill.operators.joins import repartition_for_fanout
from quotemill.sources.tables import save_table
from quotemill.workspace import new_job_folder, pin

UNDETERMINED = "und"
WHOLE_WORD = 0
MAX_KNOWN_WORD_LENGTH = 64
_MAX_BUFFERED_COUNTS = 500_000
_BACKOFF_BATCH_BYTES = 1 << 18


def train_language_model(
    labelled_docs: DataFrame,
    longest_ngram: int = 5,
    max_features: int = 1_200_000,
    max_languages: int = 2_000,
) -> DataFrame:
    """Compute word and n-gram frequencies of `text` per `lang`, returning (lang, size, feature, frequency).

    `size` is the n-gram length, or `WHOLE_WORD`; n-grams may include a word's leading or trailing space.
    `frequency` is relative to all features of that language and size. To keep the model small enough to broadcast,
    each (lang, size) group retains its most frequent features, up to an equal share of `max_features`. Rarer words,
    and words longer than `MAX_KNOWN_WORD_LENGTH`, back off to their n-grams.

    Rows with a null text or language are ignored, duplicate rows are each counted, and empty input produces an
    empty model.
    """
    spark = labelled_docs.sparkSession
    texts = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    word_counts = (
        repartition_for_fanout(partial_counts, "lang", "word")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    features = (
        _extract_features(word_counts, longest_ngram)
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )
    features = save_table(features, new_job_folder(spark, "language-counts"))

    # Compute cutoffs from the small histogram of counts to avoid sorting each language's vocabulary.
    count_histogram = pin(
        features.groupBy("lang", "size", "count").agg(count("*").alias("features"))
    )
    num_languages = count_histogram.select("lang").distinct().count()
    if num_languages > max_languages:
        raise ValueError(
            f"The labels name {num_languages} languages, more than max_languages={max_languages}"
        )
    max_features_per_group = max_features // max(num_languages * (longest_ngram + 1), 1)
    window = Window.partitionBy("lang", "size")
    within_limit = (
        F.sum("features").over(window.orderBy(desc("count"))) <= max_features_per_group
    )
    cutoffs = (
        count_histogram.withColumn("fits", within_limit)
        .groupBy("lang", "size")
        .agg(
            F.min(when(col("fits"), col("count"))).alias("least"),
            F.sum(col("count") * col("features")).alias("total"),
        )
    )
    top_features = features.join(broadcast(cutoffs), ["lang", "size"]).filter(
        col("count") >= col("least")
    )
    return top_features.select(
        "lang", "size", "feature", (col("count") / col("total")).alias("frequency")
    )


def predict_language(text: Column | str, model: DataFrame) -> Column:
    """Predict the language of the full text, returning a (lang_pred, score) struct.

    `score` is the mean per-word log likelihood, softmax-normalized across languages: near 1 for monolingual prose,
    and near 0.5 for an even mix of two languages. Ties go to the first language in code-point order. Null text,
    text without letters, or an empty model produces `UNDETERMINED` with a score of 0.
    """
    scorer = broadcast_model(model.sparkSession, _LanguageScorer(model.toArrow()))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return scorer.value.predict(texts)

    return predict(text)


def filter_by_language(
    docs: DataFrame,
    model: DataFrame,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is in one of `languages` (default: any known language) with at least `min_score`.

    Duplicate rows are kept or dropped together. All columns pass through unchanged, including nulls.
    """
    prediction = predict_language("text", model)
    language = prediction["lang_pred"]
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words in space-separated tokens, and the index of each word's source token."""
    normalized = pc.ascii_trim(pc.utf8_lower(tokens), ".,;:!?")
    is_word = pc.utf8_is_alpha(normalized).to_numpy(zero_copy_only=False)
    alpha_rows = np.flatnonzero(is_word)
    mixed_rows = np.flatnonzero(~is_word)
    # Prepend a space so that combining marks with no preceding letter are treated as separators.
    runs = pc.split_pattern_regex(
        pc.binary_join_element_wise("", normalized.take(mixed_rows), " "),
        r"[^\pL\pM]\PL*",
    )
    non_empty = pc.not_equal(runs.flatten(), "")
    source_rows = mixed_rows[pc.list_parent_indices(runs).filter(non_empty).to_numpy()]
    return pa.concat_arrays(
        [normalized.take(alpha_rows), runs.flatten().filter(non_empty)]
    ), np.concatenate([alpha_rows, source_rows])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts per language within each task, so frequent words add few rows to the shuffle."""

    def aggregate_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        release_memory()
        totals = (
            pa.concat_tables(counts)
            .group_by(["lang", "word"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            totals.rename_columns({"count_sum": "count"})
            .select(["lang", "word", "count"])
            .to_batches(1 << 16)
        )

    buffer = []
    for batch in batches:
        release_memory()
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in iter_text_slices(texts):
                tokens, occurrences, _ = split_words(texts[rows])
                words, token_indices = _extract_words(tokens)
                counts = np.bincount(occurrences, minlength=len(tokens))[token_indices]
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang.as_py(), len(words)),
                            "word": words,
                            "count": counts,
                        }
                    )
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from aggregate_counts(buffer)
                    buffer = []
    if buffer:
        yield from aggregate_counts(buffer)
    buffer.clear()
    release_memory()


def _extract_features(word_counts: DataFrame, longest_ngram: int) -> DataFrame:
    """Explode each word into a whole-word feature and its n-grams, each with the word's count."""
    size = col("size")
    position = col("place")
    chunk = col("piece")
    # Character lookup is linear in the offset, so split very long words into chunks first.
    stride = 1024
    padded = concat(lit(" "), "word", lit(" "))
    return (
        word_counts.withColumn(
            "offset", explode(sequence(lit(1), length(padded), lit(stride)))
        )
        .withColumn(
            "piece", substring(padded, col("offset"), stride + longest_ngram - 1)
        )
        .withColumn("size", explode(lit(list(range(longest_ngram + 1)))))
        .filter(
            when(size == WHOLE_WORD, col("offset") == 1).otherwise(
                size <= length(chunk)
            )
        )
        .withColumn(
            "last",
            when(size == WHOLE_WORD, 1).otherwise(
                least(length(chunk) - size + 1, lit(stride))
            ),
        )
        .withColumn("place", explode(sequence(lit(1), "last")))
        .withColumn(
            "feature",
            when(size == WHOLE_WORD, col("word")).otherwise(
                substring(chunk, position, size)
            ),
        )
        .filter((col("feature") != " ") & (length("feature") <= MAX_KNOWN_WORD_LENGTH))
    )


class _LanguageScorer:
    """Scores texts against a model stored as sorted arrays.

    A feature's gain in a language is its log frequency minus the log frequency assigned to unseen features.
    """

    def __init__(self, model: pa.Table):
        model = model.sort_by(
            [("size", "ascending"), ("feature", "ascending"), ("lang", "ascending")]
        )
        self.languages = sorted(model["lang"].unique().to_pylist())
        self._language = pc.index_in(
            model["lang"], pa.array(self.languages, model["lang"].type)
        ).to_numpy()
        frequencies = model["frequency"].to_numpy()
        sizes = model["size"].to_numpy()
        self._gain = np.log(frequencies) - math.log(frequencies.min(initial=1) / 10)
        # For each size, store the distinct features and the start offset of each feature's per-language rows.
        self._features, self._rows = {}, {}
        for size in sorted({WHOLE_WORD, *np.unique(sizes).tolist()}):
            start, end = np.searchsorted(sizes, [size, size + 1])
            encoded = (
                model["feature"][start:end]
                .combine_chunks()
                .cast(pa.string())
                .dictionary_encode()
            )
            self._rows[size] = start + find_run_boundaries(encoded.indices.to_numpy())
            vocabulary = encoded.dictionary
            self._features[size] = (
                vocabulary
                if size == WHOLE_WORD
                else np.array(vocabulary.to_pylist(), f"<U{size}")
            )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for rows in iter_text_slices(texts) if self.languages else ():
            totals, word_counts = self._text_gains(texts[rows])
            # Round so that floating-point summation order does not affect tie-breaking.
            means = np.round(totals / np.maximum(word_counts, 1), 9)
            lang_indices[rows] = np.where(
                word_counts > 0, means.argmax(axis=0), len(self.languages)
            )
            scores[rows] = (word_counts > 0) / np.exp(means - means.max(axis=0)).sum(
                axis=0
            )
        release_memory()
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def _text_gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total gains as a (languages, texts) array, and the word count of each text."""
        tokens, occurrences, token_counts = split_words(texts)
        words, token_indices = _extract_words(tokens)
        occurrences, text_starts = (
            occurrences.astype(np.intp),
            np.cumsum(token_counts) - token_counts,
        )

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.bincount(token_indices, word_values, len(tokens)).take(occurrences),
                text_starts,
            )

        return np.array(
            [sum_by_text(gains) for gains in self._word_gains(words)]
        ), sum_by_text(np.ones(len(words)))

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        feature_indices = (
            pc.index_in(words, self._features[WHOLE_WORD]).fill_null(-1).to_numpy()
        )
        known_rows = np.flatnonzero(feature_indices >= 0)
        unseen_rows = np.flatnonzero(feature_indices < 0)
        gains = self._summed_gains(
            WHOLE_WORD, feature_indices[known_rows], known_rows, len(words)
        )
        unseen_words = words.take(unseen_rows)
        for rows in iter_text_slices(unseen_words, _BACKOFF_BATCH_BYTES):
            gains[:, unseen_rows[rows]] = self._backed_off_gains(unseen_words[rows])
        return gains

    def _backed_off_gains(self, words: pa.Array) -> np.ndarray:
        """Return the mean gain of each word's known n-grams, using the largest size with at least one match."""
        padded = f" {' '.join(words.to_numpy(zero_copy_only=False))} "
        characters = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(words).to_numpy()
        starts = np.cumsum(lengths + 1) - lengths - 1
        gains = np.zeros((len(self.languages), len(words)))
        is_scored = np.zeros(len(words), bool)
        for size in sorted(self._features.keys() - {WHOLE_WORD}, reverse=True):
            pending = np.flatnonzero(~is_scored & (lengths + 2 >= size))
            if not len(pending):
                continue
            counts = lengths[pending] + 3 - size
            features = self._features[size]
            ngrams = sliding_window_view(characters, size)[
                concat_ranges(starts[pending], counts)
            ].view(features.dtype)[:, 0]
            feature_indices = np.minimum(
                np.searchsorted(features, ngrams), len(features) - 1
            )
            is_known = features[feature_indices] == ngrams
            word_indices = np.repeat(pending, counts)[is_known]
            match_counts = np.bincount(word_indices, minlength=len(words))
            gains += self._summed_gains(
                size, feature_indices[is_known], word_indices, len(words)
            ) / np.maximum(match_counts, 1)
            is_scored |= match_counts > 0
        return gains

    def _summed_gains(
        self,
        size: int,
        feature_indices: np.ndarray,
        word_indices: np.ndarray,
        num_words: int,
    ) -> np.ndarray:
        """Sum feature gains per word, returning a (languages, `num_words`) array."""
        starts = self._rows[size][feature_indices]
        counts = self._rows[size][feature_indices + 1] - starts
        rows = concat_ranges(starts, counts)
        flat_indices = self._language[rows] * np.intp(num_words) + np.repeat(
            word_indices, counts
        )
        sums = np.bincount(
            flat_indices, self._gain[rows], len(self.languages) * num_words
        )
        return sums.astype(float).reshape(len(self.languages), num_words)
