"""Tests comparing byte-level and word-level substring deduplication with brute force."""

import os.path
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridedesk.llm import sorted_runs
from ridedesk.llm.sorted_runs import common_prefix_lengths, merge_runs
from ridedesk.llm.substring_dedup import remove_repeated_passages
from ridedesk.llm.suffix_array_dedup import remove_repeated_bytes
from ridedesk.llm.suffix_tree import Subtree
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_overlapping_documents,
    sorted_tuples,
)

REPETITIVE_DOCUMENTS = [
    (7001, "ab" * 40_000),
    (7002, "x " * 40_000),
    (7003, "x " * 30 + "y"),
]


def covered_spans(starts, length):
    spans = []
    for start in starts:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], start + length)
        else:
            spans.append((start, start + length))
    return spans


def outside(symbols, spans):
    bounds = [0, *(bound for span in spans for bound in span), len(symbols)]
    return [
        symbol
        for start, end in zip(bounds[::2], bounds[1::2])
        for symbol in symbols[start:end]
    ]


def split_words(text):
    return (text or "").encode().split()


def sliding_windows(symbols, length):
    return [symbols[i : i + length] for i in range(len(symbols) - length + 1)]


@pytest.mark.parametrize(
    ("min_bytes", "vocabulary", "range_suffixes"),
    [(200, 500, 100_000), (24, 6, 150), (1, 3, 500)],
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, min_bytes, vocabulary, range_suffixes
):
    rows = (
        generate_overlapping_documents(min_bytes, 150, vocabulary, 90)
        + EDGE_CASE_DOCUMENTS
        + REPETITIVE_DOCUMENTS
    )
    texts = [(i, (text or "").encode()) for i, text in rows]
    window_counts = Counter(
        window for _, text in texts for window in sliding_windows(text, min_bytes)
    )
    expected = []
    for i, text in texts:
        starts = (
            n
            for n, window in enumerate(sliding_windows(text, min_bytes))
            if window_counts[window] > 1
        )
        spans = covered_spans(starts, min_bytes)
        kept_bytes = bytes(outside(text, spans))
        expected.append((i, len(text), len(text) - len(kept_bytes), spans, kept_bytes))

    result = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes, range_suffixes
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            list(map(tuple, r.removed)),
            bytes(r.kept_bytes),
        )
        for r in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert {(r["rank"], r["odd.name"]) for r in result} == {("extra", "extra")}


@pytest.mark.parametrize(
    ("min_words", "vocabulary", "group_suffixes"),
    [(13, 500, 100), (6, 4, 150), (1, 3_000, 10**6)],
)
def test_remove_repeated_passages_matches_brute_force(
    spark, min_words, vocabulary, group_suffixes
):
    rows = (
        generate_overlapping_documents(min_words, 150, vocabulary, 60)
        + EDGE_CASE_DOCUMENTS
        + REPETITIVE_DOCUMENTS
    )
    rows.append((None, rows[0][1]))
    texts = [(i, 2**63 if i is None else i, tuple(split_words(t))) for i, t in rows]
    min_rank_by_window = {}
    for _, rank, words in sorted(texts, key=lambda entry: -entry[1]):
        min_rank_by_window.update(
            dict.fromkeys(sliding_windows(words, min_words), rank)
        )
    expected = []
    for i, rank, words in texts:
        starts = (
            n
            for n, w in enumerate(sliding_windows(words, min_words))
            if min_rank_by_window[w] < rank
        )
        spans = covered_spans(starts, min_words)
        kept_words = outside(words, spans)
        expected.append(
            (i, len(words), len(words) - len(kept_words), spans, kept_words)
        )

    result = remove_repeated_passages(
        make_documents_df(spark, rows), min_words, group_suffixes
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            list(map(tuple, r.removed)),
            split_words(r.kept_text),
        )
        for r in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert all(r.kept_text == r.text for r in result if not r.n_removed)


def test_passage_removal_preserves_surrounding_whitespace(spark):
    docs = make_documents_df(
        spark, [(1, "a b c"), (2, " Title\n\na  b\tc\nThe  end.\n")]
    )
    assert sorted_tuples(remove_repeated_passages(docs, 3), "kept_text") == [
        (" Title\n\nThe  end.\n",),
        ("a b c",),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_substring_dedup_handles_empty_input(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=7
    )
)
def test_merges_front_coded_runs_in_sorted_order(runs):
    encoded_runs = [
        [(n, s[n:]) for n, s in zip(common_prefix_lengths(run), run)] for run in runs
    ]
    iterators = list(map(iter, runs))
    merged = [
        (next(iterators[run_index]), prefix_length)
        for run_index, prefix_length in merge_runs(encoded_runs)
    ]
    sorted_strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert merged == list(zip(sorted_strings, prefix_lengths))


def test_merge_skips_known_common_prefixes(monkeypatch):
    runs = [
        [b"p" * 1_000 + b"%03d" % n for n in range(start, 400, 4)] for start in range(4)
    ]
    encoded_runs = [
        [(n, s[n:]) for n, s in zip(common_prefix_lengths(run), run)] for run in runs
    ]
    original_fn = sorted_runs.common_prefix
    compared_lengths = []

    def spy(left, right, known_length):
        compared_lengths.append(len(left) - known_length)
        return original_fn(left, right, known_length)

    monkeypatch.setattr(sorted_runs, "common_prefix", spy)
    assert len(list(merge_runs(encoded_runs))) == 400
    assert sum(length > 3 for length in compared_lengths) == len(runs) - 1


def test_subtree_lists_internal_nodes():
    suffixes = [b"a b d ", b"a b c ", b"x ", b"a b c ", b"a bb "]
    tree = Subtree.build(pa.array(suffixes))
    nodes = {
        (depth, *sorted(tree.leaves[start : start + count]))
        for depth, starts, counts in tree.internal_nodes(1)
        for start, count in zip(starts, counts)
    }
    assert nodes == {(1, 0, 1, 3, 4), (2, 0, 1, 3), (3, 1, 3)}
