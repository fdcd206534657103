"""Tests comparing the Jaccard join, embedding search and connected components with brute force."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridedesk.llm import embedding_dedup, jaccard_join
from ridedesk.llm.components import connected_components
from ridedesk.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from ridedesk.llm.jaccard_join import find_similar_documents
from ridedesk.operators.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_components,
    sorted_tuples,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_near_duplicates(seed, count):
    """Generate (doc_id, text) rows of varying similarity by editing a few words of earlier texts."""
    rng = random.Random(seed)
    texts = [
        [f"w{rng.randrange(40)}" for _ in range(length)]
        for length in (1, 2, 12, 40, 70, 90)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = [
                f"W{rng.randrange(40)}"
            ] * rng.randrange(2)
        texts.append(words)
    return list(zip(rng.sample(range(5 * count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("words", "percent", "cell_sets"), [(3, 90, 256), (5, 80, 4), (1, 60, 16)]
)
def test_jaccard_join_matches_brute_force(spark, words, percent, cell_sets):
    long_text = " ".join(map(str, range(60_000)))
    rows = generate_near_duplicates(words, 300) + EDGE_CASE_DOCUMENTS
    rows += [(8001, long_text), (8000, long_text + " x")]

    def extract_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + words])
            for i in range(max(len(tokens) - words + 1, bool(tokens)))
        }

    shingle_sets = [(i, extract_shingles(text)) for i, text in rows]
    sets_with_id = [(i, shingles) for i, shingles in shingle_sets if i is not None]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(sets_with_id, 2)
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]
    component_by_id = reference_components((i for i, _ in sets_with_id), edges)

    result_df = find_similar_documents(
        make_documents_df(spark, rows), words, percent / 100, cell_sets
    )
    assert sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "rank"
    ) == sorted_tuples(
        (i, len(shingles), component_by_id.get(i), "extra")
        for i, shingles in shingle_sets
    )


def test_jaccard_threshold_is_inclusive(spark):
    rows = [
        (3, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (1, "a b c d e f g h"),
    ]
    result_df = find_similar_documents(
        make_documents_df(spark, rows), shingle_words=1, threshold=0.9
    )
    assert sorted_tuples(result_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_large_cluster_avoids_all_pairs_cell_comparison(spark, monkeypatch):
    base_text = " ".join(f"w{n}" for n in range(100))
    rows = [(i, f"{base_text} own{i}") for i in range(400)]
    original_fn = jaccard_join._meet
    comparison_dfs = []

    def spy(*args):
        comparison_dfs.append(original_fn(*args))
        return comparison_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_meet", spy)
    result_df = find_similar_documents(make_documents_df(spark, rows), cell_sets=4)
    assert set(sorted_tuples(result_df, "component_id")) == {(0,)}
    assert sum(df.count() for df in comparison_dfs) <= 2 * 100


def test_jaccard_join_handles_empty_input(spark):
    assert find_similar_documents(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, i) for i in range(200, 300)), (5, 5)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = reference_components(range(1_000), edges)
    result_df = connected_components(create_small_df(spark, edges, "a long, b long"))
    assert dict(result_df.collect()) == {
        i: min_id for i, min_id in expected.items() if i != min_id
    }


def generate_clustered_vectors(count):
    """Generate random vectors, neighbours above and below the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(count, 32))
    noise = rng.normal(size=(count // 2, 32)) * rng.uniform(0.05, 0.25, (count // 2, 1))
    cluster = base[0] + 0.13 * rng.normal(size=(count // 2, 32))
    vectors = np.vstack([base, base[: count // 2] + noise, cluster, base[:20]]).astype(
        np.float32
    )
    ids = rng.permutation(len(vectors))
    return ids, vectors, (rng.random(len(ids)) < 0.1).astype(int)


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(shard_rows=100, fan_out=12, sample_rows=300)],
)
def test_vector_search_approximates_brute_force(spark, search):
    ids, vectors, labels = generate_clustered_vectors(800)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    true_degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1)))
    component_by_id = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )

    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    result = find_near_duplicate_vectors(
        create_small_df(spark, rows, VECTOR_SCHEMA), search
    ).collect()
    assert sorted(row.vec_id for row in result) == sorted(ids)
    assert all(row.n_links <= true_degrees[row.vec_id] for row in result)
    assert all(
        component_by_id[row.component_id] == component_by_id[row.vec_id]
        for row in result
    )
    recall = np.mean(
        [r.n_links / true_degrees[r.vec_id] for r in result if true_degrees[r.vec_id]]
    )
    assert recall >= 0.95
    assert result[0].audited_recall == pytest.approx(recall, abs=0.02)
    assert (
        np.mean([row.component_id == component_by_id[row.vec_id] for row in result])
        >= 0.97
    )


def test_recall_estimate_samples_until_rare_missed_edge_is_found(spark):
    vectors = np.random.default_rng(0).normal(size=(3_500, 32))
    vectors[-1] = vectors[-2] + 0.01
    rows = [(point, 0, 1, 0, vector) for point, vector in enumerate(vectors.tolist())]
    schema = "point long, shard long, copies long, others long, vector array<double>"
    assert (
        embedding_dedup._estimate_recall(
            create_small_df(spark, rows, schema), SearchConfig()
        )
        == 0
    )


def test_recall_is_null_without_true_duplicates(spark):
    vectors_df = create_small_df(
        spark, [(1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)], VECTOR_SCHEMA
    )
    result_df = find_near_duplicate_vectors(vectors_df)
    assert sorted_tuples(result_df, "audited_recall") == [(None,), (None,)]
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_edge_found_only_in_later_shard_is_counted_once(monkeypatch):
    def search_shard(shard, is_reachable):
        monkeypatch.setattr(embedding_dedup, "range_search", lambda *_: is_reachable)
        common_fields = dict(
            shard=shard, shards=[1, 2], part=0, low=0, high=0, copies=1
        )
        rows = [
            dict(
                point=n,
                node=n,
                vector=[1.0, n / 100],
                neighbours=[1 - n],
                **common_fields,
            )
            for n in (0, 1)
        ]
        return embedding_dedup._search_shard(
            SearchConfig(), pa.Table.from_pylist(rows)
        ).to_pylist()

    result = search_shard(1, False) + search_shard(2, True)
    assert [(row["node"], row["others"], row["root"]) for row in result] == [
        (0, 1, 0),
        (1, 1, 0),
    ]


def test_vector_search_handles_edge_cases(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [3e30, 1e28], 1),
        (2, [3e30, 1e28], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], 1),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
    ]
    rows += [(10 + n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    vectors_df = create_small_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"shard": F.lit(0), "kept": F.lit("no")}
    )
    singletons = [(i, 0, i, True) for i, _, _ in rows if i not in (1, 2)]
    result_df = find_near_duplicate_vectors(vectors_df)
    assert sorted_tuples(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == sorted_tuples(
        [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *singletons]
    )


def test_vector_search_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_small_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
