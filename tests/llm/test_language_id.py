import math
import zlib
from collections import Counter

import pandas as pd
import pytest
import regex

from quotemill.llm import queries
from quotemill.llm.language_id import (
    filter_by_language,
    predict_language,
    train_language_model,
)
from quotemill.workspace import pin
from tests.llm.support import documents
from tests.support import assert_rows, collect_rows

TRAINING_ROWS = [
    (1, "The cat and the dog were walking, talking and thinking.", "en"),
    (1, "The cat and the dog were walking, talking and thinking.", "en"),
    (2, "Der Hund und die Katze: Zeitung, Übung & Ordnung! İ e\u0301 \u0301x", "de"),
    (None, "le chat et le chien boivent l'eau du château " + "eau" * 700, "fr"),
    (4, None, "es"),
    (5, "unlabelled words", None),
    (6, "", "en"),
]


def extract_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").replace("İ", "i").lower())


def ngrams(word, size):
    padded = f" {word} " if size > 1 else word
    return (
        [padded[start : start + size] for start in range(len(padded) + 1 - size)]
        if size
        else [word]
    )


def reference_model():
    counts, totals = Counter(), Counter()
    for _, text, lang in TRAINING_ROWS:
        for size in range(6 if lang else 0):
            features = [
                feature
                for word in extract_words(text)
                for feature in ngrams(word, size)
                if len(feature) <= 64
            ]
            counts.update((lang, size, feature) for feature in features)
            totals[lang, size] += len(features)
    return {key: count / totals[key[:2]] for key, count in counts.items()}


def reference_prediction(text, model):
    languages = ["de", "en", "fr"]
    unseen_prob = min(model.values()) / 10
    word_counts = Counter(extract_words(text))
    scores = Counter()
    for word, count in word_counts.items():
        for size in (0, 5, 4, 3, 2, 1):
            if known_features := [
                ngram
                for ngram in ngrams(word, size)
                if any((lang, size, ngram) in model for lang in languages)
            ]:
                for lang in languages:
                    log_probs = [
                        math.log(model.get((lang, size, feature), unseen_prob))
                        for feature in known_features
                    ]
                    scores[lang] += (
                        sum(log_probs) / len(log_probs) * count / word_counts.total()
                    )
                break
    if not word_counts:
        return "und", 0.0
    best_lang = max(languages, key=lambda lang: scores[lang])
    return best_lang, 1 / sum(
        math.exp(scores[lang] - scores[best_lang]) for lang in languages
    )


def collect_predictions(docs_df, model):
    return collect_rows(
        docs_df.select(predict_language("text", model).alias("found")).select("found.*")
    )


@pytest.fixture(scope="module")
def model(spark):
    return pin(train_language_model(documents(spark, TRAINING_ROWS)))


def test_model_contains_all_word_and_ngram_frequencies(model):
    assert_rows(
        model, [(*key, frequency) for key, frequency in reference_model().items()]
    )


def test_predictions_match_reference_backoff_model(spark, model):
    texts = [
        "the DOG",
        "singing",
        "Wohnung",
        "gâteau",
        "日本語",
        None,
        "",
        " 12 + 3 \u0301",
        "und\tthe le.",
    ]
    texts += ["the DOG", "the " * 50_000 + "der Hund " * 400_000]
    predictions = collect_predictions(documents(spark, enumerate(texts)), model)
    assert [lang for lang, _ in predictions[:4]] == ["en", "en", "de", "fr"]
    assert predictions[-1][0] == "de"
    assert predictions == [
        pytest.approx(reference_prediction(text, reference_model())) for text in texts
    ]


def test_filter_keeps_identified_documents_and_preserves_columns(spark, model):
    docs_df = documents(
        spark,
        [
            (1, "the cat"),
            (1, "the cat"),
            (None, "der Hund"),
            (3, "42"),
            (4, None),
            (5, "ωω"),
        ],
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), [(1,), (1,), (None,)])
    assert_rows(
        filter_by_language(docs_df, model, languages=["de"]).select("doc_id"), [(None,)]
    )
    assert filter_by_language(docs_df.limit(0), model).count() == 0


def test_capped_model_keeps_most_frequent_features_and_breaks_ties_alphabetically(
    spark,
):
    docs_df = documents(
        spark, [(1, "aa aa aa bb bb cc dd", "yy"), (2, "aa aa aa bb bb cc dd", "xx")]
    )
    capped_model = pin(train_language_model(docs_df, longest_ngram=1, max_features=8))
    assert capped_model.count() == 8
    assert collect_predictions(docs_df, capped_model) == [("xx", 0.5)] * 2


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = train_language_model(documents(spark, []))
    assert collect_predictions(documents(spark, [(1, "words")]), empty_model) == [
        ("und", 0.0)
    ]


def test_held_out_accuracy(spark, sample_dir):
    predictions = (
        queries.detect_document_languages(spark, sample_dir).toArrow().to_pandas()
    )
    predictions = predictions.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"), how="outer", validate="1:1"
    )
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions["doc_id"]
    ]
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() > 0.97
    assert predictions["score"].between(0, 1).all()
