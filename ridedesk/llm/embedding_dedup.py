"""Near-duplicate detection for embeddings using a sharded proximity graph.

The distinct vectors of each label are partitioned into overlapping shards with k-means. A graph is
built per shard with robust pruning, and each vector's adjacency lists are merged across shards.
Every vector is then used as a range query in its shards, and candidates are verified in double
precision. Finally, a brute-force audit estimates recall. If it is too low, the search is retried
with more overlap and a wider beam.

A shard that k-means can't split, such as a dense cluster of near duplicates, is hash-partitioned
and searched one partition pair at a time. Tasks return counts and a spanning forest instead of all
matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ridedesk.llm.arrays import (
    to_list_array,
    from_lists,
    mix64,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    label_components,
)
from ridedesk.llm.components import connected_components
from ridedesk.llm.frames import (
    stored,
    materialize_with_metric,
    temp_column_name,
    with_group_total,
)
from ridedesk.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    fit_spherical_kmeans,
    paired_dots,
    range_search,
    normalize_vectors,
)
from ridedesk.operators.joins import lookup_join
from ridedesk.runtime.session import parallelism

_CENTROIDS_SCHEMA = "shard long, size long, centres array<double>"
_MAX_ATTEMPTS = 3
_RECALL_BLOCK_PAIRS = 2**21
_RECALL_SAMPLE_BYTES = 2**23


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the approximate search.

    A shard holds up to roughly ``shard_rows`` vectors. Each split fits centroids on about
    ``sample_rows`` vectors, creates up to ``fan_out`` shards and assigns a vector to at most
    ``overlap`` of them. The recall audit compares ``audit_rows`` vectors with all others, and keeps
    sampling until ``audit_linked_rows`` of them have a true match or the data is exhausted.
    """

    threshold: float = 0.98
    shard_rows: int = 1_024
    fan_out: int = 256
    sample_rows: int = 8_192
    overlap: int = 2
    degree: int = 16
    beam: int = 16
    audit_rows: int = 1_000
    min_recall: float = 0.95
    audit_linked_rows: int = 100

    @property
    def radius(self) -> float:
        """Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def wide_cosine(self) -> float:
        """Cosine similarity at twice the radius, with a tolerance for single-precision error."""
        return 1 - 2 * self.radius**2 - 1e-4


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``embedding`` and ``label`` by a cosine similarity threshold.

    Adds ``n_links`` (number of other rows matched directly), ``component_id`` (minimum id in the
    connected component), ``kept`` (whether the row has that id) and ``audited_recall`` (the same
    for all rows). There are no false positives, but matches may be missed. Recall is null if no two
    distinct vectors match.

    Only vectors with the same label and dimension can match. A row never matches if its id, label
    or vector is null, or its vector is zero or contains a null or non-finite value. Rows with a
    null id have no component and are kept. Duplicate rows match each other. Empty input gives empty
    output, and other columns are preserved unless an output column has the same name.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    is_valid &= is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.concat_ws(
        " ", *(F.xxhash64(F.lit(seed), "label", vector) for seed in (0, 1))
    )
    points = stored(
        embeddings.where(is_valid)
        .groupBy(digest.alias("digest"))
        .agg(
            F.min(F.col("vec_id").cast("long")).alias("node"),
            F.count("*").alias("copies"),
            F.first(vector).alias("vector"),
            F.first(F.xxhash64("label", F.size(vector))).alias("shard"),
        )
        .withColumn("point", F.xxhash64("digest", "node"))
    )

    for _ in range(_MAX_ATTEMPTS):
        graph = _build_merged_graph(
            _assign_shards(points.drop("digest"), config), config
        )
        matches = _search_shards(graph, config)
        match_counts = matches.groupBy("point").agg(F.sum("others").alias("others"))
        points_with_counts = stored(
            points.join(match_counts, "point", "left").fillna({"others": 0})
        )
        recall = _estimate_recall(points_with_counts, config)
        if recall is None or recall >= config.min_recall:
            break
        config = replace(config, overlap=config.overlap + 1, beam=2 * config.beam)

    result_col = temp_column_name(embeddings)
    join_key = f"{result_col}key"
    n_links = (F.col("others") + F.col("copies") - 1).alias("n_links")
    results = points_with_counts.join(
        connected_components(matches.select("node", "root")), "node", "left"
    ).select(
        F.col("digest").alias(join_key),
        F.struct(n_links, F.coalesce("component_id", "node").alias("id")).alias(
            result_col
        ),
    )
    joined = lookup_join(
        embeddings.withColumn(join_key, F.when(is_valid, digest)),
        stored(results),
        join_key,
    )
    component_id = F.coalesce(F.col(result_col)["id"], F.col("vec_id").cast("long"))
    return joined.withColumns(
        {
            "n_links": F.coalesce(F.col(result_col)["n_links"], F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
            "audited_recall": F.lit(recall).cast("double"),
        }
    ).drop(join_key, result_col)


def _assign_shards(points: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per point and ``shard``, with partition index ``part`` and count ``parts``."""

    def with_shard_size(rows: DataFrame) -> DataFrame:
        return with_group_total(rows, "shard", "point", F.lit(1), "size")

    schema = points.schema.toNullable()
    points, expected_size = materialize_with_metric(
        with_shard_size(points), F.max("size")
    )
    # Bound the depth by the expected size, since a dense cluster of near duplicates never shrinks.
    while expected_size > config.shard_rows:
        num_blocks = F.ceil(F.col("size") / config.sample_rows)
        blocked = points.withColumn(
            "block", F.pmod(F.xxhash64("point", "shard"), num_blocks)
        )
        centroids = stored(
            blocked.where((F.col("block") == 0) & (F.col("size") > config.shard_rows))
            .groupBy("shard")
            .applyInArrow(
                lambda sample: _fit_centroids(config, sample), _CENTROIDS_SCHEMA
            )
        ).withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        cogrouped = blocked.groupBy("shard", "block").cogroup(
            centroids.groupBy("shard", "block")
        )
        assigned = cogrouped.applyInArrow(
            lambda rows, centroid_table: _assign_to_centroids(
                config, rows, centroid_table
            ),
            schema,
        )
        points = stored(with_shard_size(stored(assigned)))
        expected_size /= max(config.fan_out / config.overlap, 2)
    num_partitions = F.ceil(F.col("size") / config.shard_rows)
    partition_id = F.pmod(F.xxhash64("shard", "point"), num_partitions)
    return points.withColumns({"parts": num_partitions, "part": partition_id}).drop(
        "size"
    )


def _build_merged_graph(points: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per point with its shard assignments (``places``) and merged ``neighbours``."""
    schema = points.withColumn("neighbours", F.array("point")).schema.toNullable()
    grouped = _repartition_and_group(points, "shard", "part")
    shard_graphs = grouped.applyInArrow(
        lambda rows: _build_shard_graph(config, rows), schema
    )
    return shard_graphs.groupBy("point").agg(
        *(F.first(name).alias(name) for name in ("node", "copies", "vector")),
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_list(F.struct("shard", "part", "parts")).alias("places"),
    )


def _search_shards(graph: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the match count (``others``) and component ``root`` per point and partition pair."""
    replicated = (
        graph.select("*", F.col("places.shard").alias("shards"), F.inline("places"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("places", "parts", "other")
    )
    return stored(
        _repartition_and_group(replicated, "shard", "low", "high").applyInArrow(
            lambda rows: _search_shard(config, rows),
            "point long, node long, others long, root long",
        )
    )


def _estimate_recall(points: DataFrame, config: SearchConfig) -> float | None:
    """Return the mean recall over sampled points, or None if none has a true match.

    Points are sampled in bounded batches. The rarer the matches, the more points are sampled.
    """
    recalls = []
    remaining = points
    batch_size = config.audit_rows
    while len(sample := remaining.orderBy("point").limit(batch_size).toArrow()):
        recalls += _compute_sample_recalls(sample, points, config)
        if len(recalls) >= config.audit_linked_rows or len(sample) < batch_size:
            break
        remaining = points.where(F.col("point") > sample["point"][-1].as_py())
        if 2 * sample.nbytes <= _RECALL_SAMPLE_BYTES:
            batch_size *= 2
    return math.fsum(recalls) / len(recalls) if recalls else None


def _compute_sample_recalls(
    sample: pa.Table, points: DataFrame, config: SearchConfig
) -> list[float]:
    """Compute recall against a brute-force search for each sampled point with true matches."""
    block_rows = max(_RECALL_BLOCK_PAIRS // len(sample), 1)

    def count_true_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sample), np.int64)
        sampled_shards = sample["shard"].to_numpy()
        queries_by_shard = {}
        query_ids = sample["point"].to_numpy()
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch[start : start + block_rows]
                for shard in np.intersect1d(block["shard"], sampled_shards):
                    query_mask = sampled_shards == shard
                    rows = block.filter(block["shard"].to_numpy() == shard)
                    if shard not in queries_by_shard:
                        queries_by_shard[shard] = _get_unit_vectors(
                            sample.filter(query_mask)
                        )
                    is_match = (
                        queries_by_shard[shard] @ _get_unit_vectors(rows).T
                        >= config.threshold
                    )
                    is_match &= np.not_equal.outer(query_ids[query_mask], rows["point"])
                    counts[query_mask] += is_match @ rows["copies"].to_numpy()
        yield pa.record_batch(
            {"query": np.flatnonzero(counts), "links": counts[counts > 0]}
        )

    true_counts = (
        points.mapInArrow(count_true_matches, "query long, links long")
        .groupBy("query")
        .sum("links")
    )
    found_counts = sample["others"].to_pylist()
    return [
        min(found_counts[query] / true_count, 1)
        for query, true_count in true_counts.collect()
    ]


def _fit_centroids(config: SearchConfig, sample: pa.Table) -> pa.Table:
    # Target half-full shards, since cluster sizes vary.
    num_clusters = math.ceil(
        2 * config.overlap * sample["size"][0].as_py() / config.shard_rows
    )
    centroids = fit_spherical_kmeans(
        _get_unit_vectors(sample.sort_by("point")),
        min(num_clusters, config.fan_out),
        config.wide_cosine,
    )
    flattened = to_list_array(centroids.ravel(), [0, centroids.size])
    return sample.select(["shard", "size"])[:1].append_column("centres", flattened)


def _assign_to_centroids(
    config: SearchConfig, rows: pa.Table, centroid_table: pa.Table
) -> pa.Table:
    """Assign each row to its nearest cluster, and to the next nearest whose boundary is in range."""
    rows = rows.drop_columns(["size", "block"])
    if not len(centroid_table) or not len(rows):
        return rows
    vectors = _get_unit_vectors(rows)
    centroids = from_lists(centroid_table["centres"])[0].reshape(-1, vectors.shape[1])
    cosines = vectors @ centroids.T
    nearest = np.argsort(-cosines, axis=1)[:, : config.overlap]
    margins = cosines.max(axis=1, keepdims=True) - np.take_along_axis(
        cosines, nearest, axis=1
    )
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
        nearest[:, :1], nearest
    ]
    row_idx, rank = np.nonzero(margins <= config.radius * centroid_distances)
    child_shards = mix64(
        mix64(rows["shard"].to_numpy()[row_idx])
        + nearest[row_idx, rank].astype(np.uint64)
    )
    shard_col_idx = rows.schema.get_field_index("shard")
    return rows.take(row_idx).set_column(
        shard_col_idx, "shard", pa.array(child_shards.view(np.int64))
    )


def _build_shard_graph(config: SearchConfig, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("point")
    graph = build_graph(_get_unit_vectors(rows), config.degree)
    is_edge = graph != NO_NODE
    neighbours = to_list_array(
        rows["point"].to_numpy()[graph[is_edge]], counts_to_offsets(is_edge.sum(axis=1))
    )
    return rows.append_column("neighbours", neighbours)


def _search_shard(config: SearchConfig, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("point")
    partition_ids = rows["part"].to_numpy()
    unit_vectors = _get_unit_vectors(rows).astype(np.float32)
    low_idx, high_idx = (
        np.flatnonzero(partition_ids == rows[side][0].as_py())
        for side in ("low", "high")
    )
    candidates, pair_mask = np.zeros((2, len(rows), len(rows)), bool)
    pair_mask[np.ix_(low_idx, high_idx)] = True
    for query_idx, target_idx in [(low_idx, high_idx), (high_idx, low_idx)][
        : 1 + (rows["low"][0] != rows["high"][0])
    ]:
        if len(query_idx) and len(target_idx):
            edges = _get_subgraph_edges(rows.take(target_idx))
            candidates[np.ix_(query_idx, target_idx)] = range_search(
                unit_vectors[target_idx],
                edges,
                unit_vectors[query_idx],
                config.wide_cosine,
                config.beam,
            )
    # A pair is counted only in the first shard that contains both points. If they also share a
    # later shard, compare them directly here so that no match it could have found is lost.
    candidates |= (
        _share_other_shard(rows, np.greater)
        & pair_mask
        & (unit_vectors @ unit_vectors.T >= config.wide_cosine)
    )
    src, dst = np.nonzero(
        np.triu(candidates | candidates.T, 1) & ~_share_other_shard(rows, np.less)
    )

    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = _get_vectors(rows)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    verified = (
        paired_dots(vectors, vectors, src, dst) / (norms[src] * norms[dst])
        >= config.threshold
    )
    src, dst = src[verified], dst[verified]

    ids = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    match_counts = np.bincount(src, copies[dst], len(rows)) + np.bincount(
        dst, copies[src], len(rows)
    )
    components = label_components(len(rows), src, dst)
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    columns = [rows["point"], ids, match_counts.astype(np.int64), min_ids[components]]
    return pa.table(columns, ["point", "node", "others", "root"]).filter(
        match_counts > 0
    )


def _get_subgraph_edges(rows: pa.Table) -> np.ndarray:
    """Return adjacency lists of the subgraph induced by ``rows``, which must be sorted by point."""
    points, (neighbours, offsets) = rows["point"].to_numpy(), from_lists(
        rows["neighbours"]
    )
    target = np.minimum(np.searchsorted(points, neighbours), len(points) - 1)
    in_subgraph = points[target] == neighbours
    source = segment_ids(np.diff(offsets))[in_subgraph]
    degrees = np.bincount(source, minlength=len(points))
    graph = np.full((len(points), degrees.max()), NO_NODE)
    graph[source, concat_ranges(0, degrees)] = target[in_subgraph]
    return np.sort(graph, axis=1)


def _share_other_shard(rows: pa.Table, side: np.ufunc) -> np.ndarray:
    """Return a mask of point pairs that share a shard satisfying ``side(shard, current_shard)``."""
    shards, offsets = from_lists(rows["shards"])
    shard_mask = side(shards, rows["shard"][0].as_py())
    unique_shards, col_idx = np.unique(shards[shard_mask], return_inverse=True)
    incidence = np.zeros((len(rows), len(unique_shards)), np.float32)
    incidence[segment_ids(np.diff(offsets))[shard_mask], col_idx] = 1
    return incidence @ incidence.T > 0


def _get_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_lists(rows["vector"])[0].reshape(len(rows), -1)


def _get_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_vectors(_get_vectors(rows))


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Repartition before grouping, as Spark would use too few tasks for small, CPU-heavy groups."""
    return rows.repartition(parallelism(rows.sparkSession), *keys).groupBy(*keys)
