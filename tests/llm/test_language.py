"""Test language identification accuracy and calibration on unseen texts."""

import zlib

import numpy as np
import pytest

from dutyfree.llm import queries
from dutyfree.llm.language import drop_rejected, identify_language, train_language_model
from tests.llm.corpora import SYLLABLES, make_docs_df, generate_text, read_sample_rows

LANGUAGES = list(SYLLABLES)
TRAINING = [
    (n, generate_text(n, 60, LANGUAGES[n % 4]), LANGUAGES[n % 4]) for n in range(200)
]
TRAINING += [
    (None, None, "en"),
    (300, "123", "digits"),
    (301, generate_text(0, 9), None),
    TRAINING[0],
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_docs_df(spark, TRAINING), steps=4_000)


def predict_languages(spark, model, texts):
    predictions_df = identify_language(make_docs_df(spark, enumerate(texts)), model)
    return [
        tuple(row[1:])
        for row in sorted(
            predictions_df.select("doc_id", "lang_pred", "score", "rejected").collect()
        )
    ]


def test_classifies_short_unseen_texts(spark, model):
    predictions = predict_languages(
        spark,
        model,
        [
            generate_text(1_000 + n, 2 + n % 5, LANGUAGES[n % 4]).upper()
            for n in range(200)
        ],
    )
    assert model.languages == sorted(LANGUAGES)
    assert (
        sum(
            lang == LANGUAGES[n % 4] and not rejected
            for n, (lang, _, rejected) in enumerate(predictions)
        )
        >= 196
    )


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 3!",
        "\U0001f600",
        "天地玄黃宇宙洪荒日月盈昃辰宿列張" * 20,
    ]
    *no_letter_predictions, unknown_script_prediction = predict_languages(
        spark, model, texts
    )
    assert set(no_letter_predictions) == {("und", 0.0, True)}
    assert unknown_script_prediction[0] in LANGUAGES and unknown_script_prediction[2]
    docs_df = make_docs_df(
        spark,
        [*enumerate(texts), (None, generate_text(1, 9)), (None, generate_text(1, 9))],
    )
    assert (
        drop_rejected(docs_df, model).collect()
        == docs_df.filter("doc_id IS NULL").collect()
    )


def test_long_text_is_not_truncated(spark, model):
    ((lang, _, _),) = predict_languages(
        spark, model, [f"{generate_text(1, 10_000)} {generate_text(2, 60_000, 'de')}"]
    )
    assert lang == "de"


def test_scores_are_calibrated_for_indistinguishable_languages(spark):
    rows = [
        (n, generate_text(n, 40, "de" if n % 3 == 0 else "en"), "abc"[n % 3])
        for n in range(600)
    ]
    ambiguous_model = train_language_model(make_docs_df(spark, rows), steps=4_000)
    (_, ambiguous_score, _), (lang, confident_score, _) = predict_languages(
        spark,
        ambiguous_model,
        [generate_text(1_000, 50), generate_text(1_001, 50, "de")],
    )
    assert 0.45 < ambiguous_score < 0.65 and lang == "a" and confident_score > 0.95


def test_training_is_independent_of_row_order(spark):
    first_model, second_model = (
        train_language_model(docs_df, sample_rows=40, steps=200)
        for docs_df in (
            make_docs_df(spark, TRAINING),
            make_docs_df(spark, TRAINING[::-1]).repartition(3),
        )
    )
    assert np.array_equal(first_model.embeddings, second_model.embeddings)


def test_unlabeled_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(make_docs_df(spark, [(1, "words")]))
    assert predict_languages(spark, empty_model, ["words", None]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert predict_languages(spark, model, []) == []


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, columns=("doc_id", "lang")))
    report = queries.languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        >= 0.97
    )
    assert np.mean([row.rejected for row in report]) <= 0.01
