"""Tests for language identification and quality scoring on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridedesk.llm import jobs
from ridedesk.llm.frames import sample_texts_by_label
from ridedesk.llm.language import identify_language, train_language_model
from ridedesk.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    score_quality,
    train_quality_model,
)
from ridedesk.operators.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    WORDS,
    make_documents_df,
    generate_prose,
    sorted_tuples,
)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_prose(rng, lang, 30)) for lang in [*WORDS] * 40 + ["en"] * 300
    ]
    rows += [(None, "no label"), ("xx", None), ("xx", "123")]
    return train_language_model(
        create_small_df(spark, rows, "lang string, text string"), 300
    )


def test_pairwise_classifiers_are_trained_only_within_language_families(language_model):
    assert {
        family.name: (family.languages, len(family.duels)) for family in language_model
    } == {
        "germanic": (["de", "en", "nl"], 3),
        "romance": (["es", "pt"], 1),
        "el": (["el"], 0),
    }


def test_identifies_language_of_unseen_texts(spark, language_model):
    rng, languages = random.Random(1), [*WORDS] * 50
    rows = [(n, generate_prose(rng, lang, 15)) for n, lang in enumerate(languages)]
    predictions = identify_language(
        make_documents_df(spark, rows), language_model
    ).collect()
    assert (
        np.mean([row.lang_pred == languages[row.doc_id] for row in predictions]) >= 0.99
    )
    assert all(0 < row.score <= 1 for row in predictions)


def test_language_id_handles_edge_cases(spark, language_model):
    rng = random.Random(2)
    mostly_dutch = generate_prose(rng, "es", 2_000) + generate_prose(rng, "nl", 300_000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "12 + 3 🙂"),
        (2, mostly_dutch),
        (3, "日本語だけ"),
    ]
    predictions = identify_language(
        make_documents_df(spark, rows), language_model
    ).collect()
    assert sorted_tuples(
        (row.doc_id, row.text) for row in predictions
    ) == sorted_tuples(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
    by_id = {row.doc_id: row for row in predictions}
    assert by_id[2].lang_pred == "nl" and by_id[3].score < 0.4


def test_language_scores_are_independent_of_training_row_order(spark):
    rng = random.Random(4)
    rows = [(lang, generate_prose(rng, lang, 20)) for lang in [*WORDS] * 10]
    docs = make_documents_df(
        spark, [(n, generate_prose(rng, lang, 15)) for n, lang in enumerate(WORDS)]
    )

    def train_and_score(training_rows):
        training_df = create_small_df(spark, training_rows, "lang string, text string")
        return sorted_tuples(
            identify_language(docs, train_language_model(training_df)),
            "doc_id",
            "score",
        )

    assert train_and_score(rows) == train_and_score(rows[::-1])


def test_language_is_undetermined_without_training_labels(spark):
    model = train_language_model(create_small_df(spark, [], "lang string, text string"))
    assert (
        identify_language(make_documents_df(spark, [(1, "words")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_language_job_is_accurate_on_held_out_split(spark, sample):
    held_out_df = jobs.predict_languages(spark, sample).where("held_out")
    pairs_df = held_out_df.join(jobs.read_table(spark, sample), "doc_id").select(
        "lang", "lang_pred"
    )
    assert (
        np.mean([lang == lang_pred for lang, lang_pred in pairs_df.collect()]) >= 0.98
    )


def test_training_sample_is_bounded_and_balanced(spark):
    df = spark.range(9_000).selectExpr(
        "if(id < 1000, 'rare', 'common') AS label", "string(least(id, 6000)) AS text"
    )
    labels = (
        sample_texts_by_label(df, 200, F.length("text")).toArrow()["label"].to_pylist()
    )
    assert (
        len(labels) <= 200
        and labels.count("rare") >= 70
        and labels.count("common") >= 40
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    is_good = rng.random((40_000, 1)) < 0.7
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.8, 0.6])
    accuracy_on_bad = np.array([0.4, 0.9, 0.7, 0.85, 0.5])
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_quality_filter_agrees_with_unseen_labels(spark, sample):
    labels_df = jobs.read_table(spark, sample, "labels")
    labelled_df = jobs.compute_quality_scores(spark, sample).join(labels_df, "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_quality_filter_keeps_clean_documents_and_rejects_blank_texts(spark):
    rng = random.Random(3)
    clean_rows = [
        (n, generate_prose(rng, "en", rng.randrange(5, 120))) for n in range(200)
    ]
    docs = make_documents_df(
        spark, [*clean_rows, *EDGE_CASE_DOCUMENTS, (8000, "$$$ " * 500_000)]
    )
    scored_rows = score_quality(docs, train_quality_model(docs)).collect()
    assert len(scored_rows) == len(clean_rows) + len(EDGE_CASE_DOCUMENTS) + 1
    for row in scored_rows:
        if not (row.text or "").strip():
            assert (row.score, row.weak_label, row.kept) == (0, 0, False)
        elif row.doc_id == 8000:
            assert row.weak_label < 0.01
        elif row.doc_id in range(200):
            assert row.kept


def test_quality_scoring_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert score_quality(docs, train_quality_model(docs)).collect() == []
