"""Tests for each pipeline stage on synthetic cases, and for parity between jobs and their SQL."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridedesk.llm import jobs
from ridedesk.llm.frames import stored
from ridedesk.operators.frames import create_small_df
from tests.helpers import assert_same_rows, run_named_statement
from tests.llm.corpora import CLASHING_NAMES, generate_prose, sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_apply_expected_changes_and_preserve_clean_documents(spark):
    rng = random.Random(0)
    texts = {
        n: (generate_prose(rng, lang, 150), lang)
        for n, lang in enumerate(["en", "de", "es"] * 10)
    }
    passage = " ".join(texts[3][0].split()[20:80])
    unique_text = generate_prose(rng, "en", 100)
    # This credential is fake.
    text_with_secret = (
        'the token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" was there'
    )
    texts |= {
        100: (None, "en"),
        101: ("12345 !!!", None),
        102: texts[0],
        103: (texts[1][0] + " und", "de"),
        104: (f"{unique_text} first {passage} last", "en"),
        105: (passage, "en"),
        106: (text_with_secret, None),
        None: (generate_prose(rng, "es", 30_000), "es"),
    }
    rows = [(n, text, lang, None, len(text or "")) for n, (text, lang) in texts.items()]
    extra_columns = (
        F.lit("extra").alias(name) for name in (*CLASHING_NAMES, "row", "kept_text")
    )
    docs = create_small_df(spark, [*rows, rows[5]], DOCUMENT_SCHEMA).select(
        "*", *extra_columns
    )

    dropped_by_stage = dict(
        language_id=[100, 101], ngram_jaccard_join=[5, 102, 103], substring_dedup=[105]
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_ids = [*texts, 5]
    for name, stage in filter_stages:
        input_df, docs = docs, stored(stage(spark, docs, "unused"))
        for doc_id in dropped_by_stage.get(name, []):
            expected_ids.remove(doc_id)
        assert docs.dtypes == input_df.dtypes
        assert sorted_tuples(docs, "doc_id") == sorted_tuples(zip(expected_ids)), name

    by_id = {row.doc_id: row for row in docs.collect()}
    assert all(
        by_id[n][:5] == rows[n] and set(by_id[n][5:]) == {"extra"} for n in range(30)
    )
    assert by_id[104].text == f"{unique_text} first last"
    assert (by_id[106].text, by_id[106].lang) == (
        'the token = "[SECRET]" was there',
        "en",
    )
    assert all(row.n_chars == len(row.text) for row in by_id.values())
    token_counts = (
        packing_stage(spark, docs, "unused")
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert {
        doc_id for doc_id, expected, packed in token_counts if expected == packed
    } == set(expected_ids)


@pytest.mark.parametrize("stated", [["en"], ["en", "es"]])
def test_drops_unknown_languages_with_single_language_families(spark, stated):
    rng = random.Random(1)
    labelled_texts = [(generate_prose(rng, lang, 80), lang) for lang in stated * 20]
    unknown_texts = [generate_prose(rng, lang, 80) for lang in ("de", "nl", "el")] + [
        "日本語だけ"
    ]
    texts = [
        *labelled_texts,
        *((text, None) for text in (generate_prose(rng, "en", 80), *unknown_texts)),
    ]
    rows = [(n, text, lang, None, len(text)) for n, (text, lang) in enumerate(texts)]
    docs = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "unused")
    assert sorted_tuples(filtered_df, "doc_id", "lang") == sorted_tuples(
        enumerate(stated * 20 + ["en"])
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_small_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.repeated_bytes, jobs.repeated_passages, jobs.near_copies]
)
def test_job_matches_reference_sql(spark, data_folder, job):
    folder = data_folder / "sf0.001"
    assert_same_rows(job(spark, folder), run_named_statement(folder, job.__name__))
