"""Test language identification against a pure-Python back-off model and on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from floorgauge.llm.language import identify_language, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    words,
)


def generate_labelled_documents(seed, n_docs, n_words):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 2, 1], k=n_docs)
    return [
        (i, generate_text(rng, n_words, lang), lang) for i, lang in enumerate(languages)
    ]


def predict_languages(spark, model, texts):
    rows = (
        identify_language(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score) for row in rows]


def brute_force_language(training_texts, text):
    def extract_features(word, order):
        padded = f" {word} "
        return (
            [padded[k : k + order] for k in range(len(padded) - order + 1)]
            if order
            else [word]
        )

    orders = (0, 5, 4, 3, 2, 1)
    counts = defaultdict(Counter)
    for lang, corpus in training_texts.items():
        for order in orders:
            counts[lang, order].update(
                f for word in corpus.split() for f in extract_features(word, order)
            )
    scores = dict.fromkeys(sorted(training_texts), 0.0)
    for word in text.lower().split():
        for order in orders:
            known_features = [
                f
                for f in extract_features(word, order)
                if any(counts[x, order][f] for x in scores)
            ]
            if known_features:
                break
        for lang in scores:
            probs = (
                counts[lang, order][f] / counts[lang, order].total()
                for f in known_features
            )
            scores[lang] += sum(math.log(prob or 1e-6) for prob in probs) / len(
                known_features
            )
    best_lang = max(scores, key=scores.get)
    return best_lang, pytest.approx(
        1 / sum(math.exp(x - scores[best_lang]) for x in scores.values()), 1e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "unlabelled", None),
        (None, None, "aa"),
        (None, "123", "dd"),
    ]
    return train_language_model(
        create_documents_df(
            spark,
            generate_labelled_documents(1, 200, 60) + edge_case_rows,
            "lang string",
        )
    )


def test_scores_match_reference_backoff_model(spark):
    training_texts = {
        "xx": "the cat the hat a thé cart",
        "yy": "die katze the die hüte a a",
    }
    texts = ["the", "a", "THE die", "carts", "katzen hat", "ht", "q", "hü é", "tze cat"]
    docs_df = create_documents_df(
        spark, [(0, text, lang) for lang, text in training_texts.items()], "lang string"
    )
    expected = [brute_force_language(training_texts, text) for text in texts]
    assert predict_languages(spark, train_language_model(docs_df), texts) == expected


def test_classifies_short_held_out_texts_and_unseen_words(spark, model):
    rng = random.Random(2)
    cases = [(text, lang) for _, text, lang in generate_labelled_documents(3, 300, 3)]
    cases += [
        ("".join(words(rng, 6, lang)).upper(), lang) for lang in list(SYLLABLES) * 20
    ]
    predictions = predict_languages(spark, model, [text for text, _ in cases])
    assert [lang for lang, _ in predictions] == [lang for _, lang in cases]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        (i or None, text, "x") for i, text in enumerate([*EDGE_CASE_TEXTS, "́ — ½"])
    ] * 2
    predictions = identify_language(
        create_documents_df(spark, rows, "score string"), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_ties_max_entries_and_empty_training_data(spark):
    docs_df = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], "lang string"
    )
    assert predict_languages(spark, train_language_model(docs_df), ["same"]) == [
        ("yy", 0.5)
    ]
    assert len(train_language_model(docs_df, max_entries=7).features) == 7
    empty_model = train_language_model(docs_df.limit(0))
    assert predict_languages(spark, empty_model, ["same"]) == [("und", 0)]
    assert predict_languages(spark, empty_model, []) == []
