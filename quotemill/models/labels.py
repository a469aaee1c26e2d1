"""Classification of product labels by commodity, for quotes that arrive without a name.

The model is a decision list: each phrase maps to the name it predicts best, and a label is assigned the
name of its highest-scoring phrase. Keeping one rule per phrase prevents join fan-out on common words.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from quotemill.functions.text import normalize_text
from quotemill.operators.cleaning import filter_labelled
from quotemill.operators.joins import prepare_lookup
from quotemill.operators.selection import filter_not_null
from quotemill.workspace import pin

log = logging.getLogger(__name__)

MAX_PHRASE_WORDS = 4

# Labels whose length is a multiple of this value (about 20%) are held out as the test set.
HELD_OUT_LENGTH_MODULUS = 5

_LABEL_START = "^"


class Classification(NamedTuple):
    """All labels with their predictions, and the accuracy on held-out labels of names seen in training."""

    rows: DataFrame
    tested_labels: int
    accuracy: float | None


def get_most_frequent_names(quotes: DataFrame) -> DataFrame:
    """Return each label's most frequent name, if any, as `known_name`, ignoring case and surrounding spaces."""
    name_counts = (
        filter_labelled(quotes)
        .groupBy("name_original", normalize_text("name").alias("name"))
        .count()
    )
    most_frequent = min_by("name", struct(isnull("name"), -col("count"), "name"))
    return name_counts.groupBy("name_original").agg(most_frequent.alias("known_name"))


def learn_rules(training: DataFrame) -> DataFrame:
    """Learn (phrase, predicted_name, strength) rules from labels with a `known_name`.

    Strength is a smoothed F-measure: near 1 if the phrase occurs in most labels of the name and in few
    others. An exact match with the name adds 1 per word, so a rare 'sweet potato' outranks 'potato'.
    """
    cooccurrences = pin(
        _extract_phrases(training)
        .groupBy("phrase", "known_name")
        .agg(count("*").alias("hits"))
    )
    phrase_counts = prepare_lookup(
        cooccurrences.groupBy("phrase").agg(F.sum("hits").alias("with_phrase"))
    )
    name_counts = prepare_lookup(
        training.groupBy("known_name").agg(count("*").alias("with_name"))
    )
    name_words = _words("known_name")
    exact_match_bonus = when(
        col("phrase") == array_join(name_words, " "), size(name_words)
    ).otherwise(0)
    strength = exact_match_bonus + 2 * col("hits") / (
        col("with_phrase") + col("with_name") + 1
    )
    candidates = cooccurrences.join(phrase_counts, "phrase").join(
        name_counts, "known_name"
    )
    best_rules = candidates.groupBy("phrase").agg(
        F.max(
            struct(
                strength.alias("strength"), col("known_name").alias("predicted_name")
            )
        ).alias("rule")
    )
    return best_rules.select("phrase", "rule.predicted_name", "rule.strength")


def predict_names(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted_name` to distinct labels. Labels with no known word fall back to the most common name."""
    matched = _extract_phrases(labels).join(prepare_lookup(rules), "phrase", "left")
    best_prediction = max_by(
        "predicted_name", struct("strength", F.length("phrase"), "predicted_name")
    )
    return matched.groupBy(*labels.columns).agg(best_prediction.alias("predicted_name"))


def classify_labels(quotes: DataFrame) -> Classification:
    """Train on most of the named labels, predict for all labels, and score the held-out set."""
    is_held_out = col("known_name").isNotNull() & (
        F.length("name_original") % HELD_OUT_LENGTH_MODULUS == 0
    )
    labels = pin(get_most_frequent_names(quotes).withColumn("held_out", is_held_out))
    training = filter_not_null(labels, "known_name").filter(~col("held_out"))
    predictions = pin(predict_names(labels, learn_rules(training)))

    by_name = (
        filter_not_null(predictions, "known_name")
        .groupBy("known_name")
        .agg(
            bool_or(~col("held_out")).alias("trained"),
            count_if("held_out").alias("tested"),
            count_if(
                col("held_out") & (col("predicted_name") == col("known_name"))
            ).alias("right"),
        )
    )
    test_count, correct_count = (
        by_name.filter("trained").agg(F.sum("tested"), F.sum("right")).first()
    )
    classification = Classification(
        predictions, test_count or 0, correct_count / test_count if test_count else None
    )
    log.info(
        "Accuracy on %d held-out labels: %s",
        classification.tested_labels,
        classification.accuracy,
    )
    return classification


def _words(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _extract_phrases(labels: DataFrame) -> DataFrame:
    """Explode each label into its distinct word n-grams. The start-of-label token counts as a word."""

    def build_ngrams(length: int) -> Column:
        return transform(
            "words",
            lambda _, index: array_join(F.slice("words", index + 1, length), " "),
        )

    phrases = array_distinct(
        concat(*[build_ngrams(length) for length in range(1, MAX_PHRASE_WORDS + 1)])
    )
    tokenized = labels.withColumn(
        "words", array_prepend(_words("name_original"), _LABEL_START)
    )
    return tokenized.select(*labels.columns, explode(phrases).alias("phrase"))
