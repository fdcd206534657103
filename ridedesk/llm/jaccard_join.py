"""An exact Jaccard self-join on word shingles using grouped prefix filtering.

Documents with the same prefix and size get the same result from every filter, so they are grouped.
Filters run on pairs of groups, and only the remaining pairs are expanded to members and verified.

To keep tasks small, distinct sets are bucketed into cells of bounded size, with near duplicates
usually in the same cell. Two cells are compared only if their prefixes share a shingle, and each
comparison returns a spanning forest instead of all matching pairs. For each shingle, cells are
first compared with its largest cell, the hub. Cells whose members all connect to the hub need not
be compared with each other, so the cost of a large near-duplicate cluster is linear rather than
quadratic in its size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.llm.arrays import (
    to_list_array,
    mark_run_starts,
    from_lists,
    segment_ids,
    iter_runs,
    label_components,
)
from ridedesk.llm.components import connected_components
from ridedesk.llm.frames import (
    DOCUMENT_KEY,
    stored,
    join_document_results,
    with_group_total,
)
from ridedesk.llm.shingle_sets import build_shingle_sets
from ridedesk.operators.joins import HOT_KEY_ROWS_SETTING, lookup_join
from ridedesk.runtime.scratch import release
from ridedesk.runtime.session import overridden, parallelism

_CELL_SHINGLES = 250_000
# Cells are large, so replicating one for this many comparisons already overloads a single task.
_HOT_CELL_COMPARISONS = 256
_MATRIX_COLUMNS = 4_096
_CELL_COMPARISON_SCHEMA = (
    "cell long, hub long, absorbed boolean, nodes array<long>, roots array<long>"
)


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_sets: int = 256,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (minimum id in the connected component) and ``kept``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Text is split on ASCII whitespace and A to Z are lowercased; a text with too few words becomes a
    single shingle. Shingles are compared by 64-bit hash. A null text or one without words has no
    shingles and never matches. A row with a null id never matches either, and has a null component.
    A row is kept if its id equals its component id, but only once per id and text. Texts are never
    truncated, empty input gives empty output, and other columns are preserved unless an output
    column has the same name.

    A task compares two cells of about ``cell_sets`` sets at a time; this doesn't affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "expected a threshold above 0 and up to 1, and shingles of a word or more"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = build_shingle_sets(docs, shingle_words, exact_threshold)
    cells = _build_cells(shingle_sets, cell_sets)
    components = connected_components(_find_edges(cells, exact_threshold))

    representatives = cells.select(
        F.inline(F.arrays_zip("members.digest", "members.node"))
    )
    min_id = F.coalesce("component_id", "node").alias("component_id")
    set_components = stored(
        representatives.join(components, "node", "left").select("digest", min_id)
    )
    labelled = lookup_join(
        shingle_sets.select(*DOCUMENT_KEY, "n_shingles", "digest"),
        set_components,
        "digest",
    )
    labelled = stored(labelled.drop("digest").distinct())
    release(shingle_sets, cells, set_components)

    def add_result_columns(df: DataFrame, result: Column) -> DataFrame:
        doc_id = F.col("doc_id").cast("long")
        component_id = F.when(
            doc_id.isNotNull(), F.coalesce(result["component_id"], doc_id)
        )
        is_canonical = component_id.eqNullSafe(doc_id) & (result["copy"] == 1)
        return df.withColumns(
            {
                "n_shingles": result["n_shingles"],
                "component_id": component_id,
                "kept": is_canonical,
            }
        )

    return join_document_results(docs, labelled, add_result_columns, number_copies=True)


def _build_cells(shingle_sets: DataFrame, cell_sets: int) -> DataFrame:
    """Deduplicate sets, keeping the minimum id, and bucket them as ``members`` of each ``cell``."""
    columns = ("home", "n_shingles", "prefix", "shared")
    distinct_sets = stored(
        shingle_sets.where(F.col("home").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("rank").alias("node"),
            *(F.first(name).alias(name) for name in columns),
        )
    )
    cell_fraction = F.greatest(F.size("shared") / _CELL_SHINGLES, F.lit(1 / cell_sets))
    # Use integers so that the total doesn't depend on summation order.
    sized_sets = with_group_total(
        distinct_sets, "home", "digest", F.ceil(cell_fraction * 2**16), "room"
    )
    cell_id = F.xxhash64(
        "home", F.pmod(F.hash("digest"), F.ceil(F.col("room") / 2**16))
    )
    member = F.struct("node", "digest", "n_shingles", "prefix", "shared")
    members = F.sort_array(F.collect_list(member)).alias("members")
    cells = stored(sized_sets.groupBy(cell_id.alias("cell")).agg(members))
    release(distinct_sets)
    return cells


def _find_edges(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough edges to span each connected component of the similarity graph."""
    sizes = F.col("members.n_shingles")
    postings = cells.select(
        "cell",
        F.explode(F.array_distinct(F.flatten("members.prefix"))).alias("shingle"),
        F.size(sizes).alias("sets"),
        F.array_min(sizes).alias("smallest"),
        F.array_max(sizes).alias("largest"),
    )
    hubs = postings.groupBy("shingle").agg(
        F.max(F.struct("sets", "cell"))["cell"].alias("hub")
    )
    postings = stored(
        lookup_join(postings, stored(hubs), "shingle").where("cell != hub")
    )

    self_pairs = cells.where(F.size(sizes) > 1).select(
        "cell", F.col("cell").alias("hub")
    )
    first_pass = _meet(
        cells, postings.select("cell", "hub").union(self_pairs).distinct(), threshold
    )

    postings = postings.join(
        first_pass.select("cell", "hub", "absorbed"), ["cell", "hub"]
    )
    unmerged = postings.where(~F.col("absorbed")).select(
        "shingle", "cell", "smallest", "largest"
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    remaining_pairs = (
        postings.join(unmerged.toDF("shingle", "loose", "least", "most"), "shingle")
        .where(f"cell != loose AND {denominator} * most >= {numerator} * smallest")
        .where(f"{denominator} * largest >= {numerator} * least")
        .select(
            F.least("cell", "loose").alias("cell"),
            F.greatest("cell", "loose").alias("hub"),
        )
        .subtract(first_pass.select(F.least("cell", "hub"), F.greatest("cell", "hub")))
    )
    comparisons = first_pass.union(_meet(cells, remaining_pairs, threshold))
    return comparisons.select(F.inline(F.arrays_zip("nodes", "roots")))


def _meet(cells: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Run a similarity join on each ``cell`` and ``hub`` pair, or a self-join if they are equal."""

    def compare_cells(sides: pa.Table) -> pa.Table:
        sides = sides.sort_by("is_hub")
        members = sides["members"].combine_chunks().flatten()
        cell_size, hub_size = (len(sides["members"][side]) for side in (0, -1))
        components = label_components(
            len(members), *np.nonzero(_match_members(members, threshold))
        )
        # Represent the hub by its member with the fewest unshared shingles, likely the original.
        unshared_counts = (
            members.field("n_shingles").to_numpy()
            - members.field("shared").value_lengths()
        )
        representative = (
            len(members) - hub_size + np.argmin(unshared_counts[-hub_size:])
        )
        ids = members.field("node").to_numpy()
        min_ids = ids.copy()
        np.minimum.at(min_ids, components, ids)
        is_non_root = min_ids[components] != ids
        return pa.table(
            {
                "cell": sides["cell"][:1],
                "hub": sides["hub"][:1],
                "absorbed": [
                    bool((components[:cell_size] == components[representative]).all())
                ],
                "nodes": to_list_array(ids[is_non_root], [0, is_non_root.sum()]),
                "roots": to_list_array(
                    min_ids[components][is_non_root], [0, is_non_root.sum()]
                ),
            }
        )

    sides = stored(pairs).withColumn(
        "side", F.explode(F.array_distinct(F.array("cell", "hub")))
    )
    with overridden(
        cells.sparkSession, {HOT_KEY_ROWS_SETTING: str(_HOT_CELL_COMPARISONS)}
    ):
        sides = lookup_join(
            sides, cells.toDF("side", "members"), "side", "inner", row_id="cell"
        )
    return stored(
        sides.withColumn("is_hub", F.col("side") == F.col("hub"))
        .repartition(parallelism(cells.sparkSession), "cell", "hub")
        .groupBy("cell", "hub")
        .applyInArrow(compare_cells, _CELL_COMPARISON_SCHEMA)
    )


def _match_members(members: pa.StructArray, threshold: Fraction) -> np.ndarray:
    """Build the match matrix by filtering group pairs, then verifying their members."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes = members.field("n_shingles").to_numpy()
    prefixes = members.field("prefix")
    representatives: dict[tuple, int] = {}
    representative_idx = [
        representatives.setdefault(
            (size, prefix.values.to_numpy().tobytes()), member_idx
        )
        for member_idx, (size, prefix) in enumerate(zip(sizes, prefixes))
    ]
    representatives, group_ids = np.unique(representative_idx, return_inverse=True)

    # Size and prefix determine a group's shared shingle count, an upper bound on any overlap.
    shared_counts = members.field("shared").value_lengths().to_numpy()[representatives]
    group_size_sums = np.add.outer(sizes[representatives], sizes[representatives])
    can_match = (numerator + denominator) * np.minimum.outer(
        shared_counts, shared_counts
    ).astype(np.int64) >= numerator * group_size_sums
    candidate_groups = can_match & (
        _intersection_sizes(prefixes.take(representatives)) > 0
    )

    matches = np.triu(candidate_groups[np.ix_(group_ids, group_ids)], 1)
    candidates = np.flatnonzero(matches.any(axis=0) | matches.any(axis=1))
    overlap = _intersection_sizes(members.field("shared").take(candidates))
    size_sums = np.add.outer(sizes[candidates], sizes[candidates])
    matches[np.ix_(candidates, candidates)] &= (
        numerator + denominator
    ) * overlap >= numerator * size_sums
    return matches


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes, processing the incidence matrix in column blocks."""
    values, offsets = from_lists(sets)
    order = np.argsort(values)
    row_idx = segment_ids(np.diff(offsets))[order]
    col_idx = np.cumsum(mark_run_starts(values[order])) - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for _, block in iter_runs(col_idx // _MATRIX_COLUMNS):
        block_cols = col_idx[block] % _MATRIX_COLUMNS
        incidence = np.zeros((len(sets), block_cols[-1] + 1), np.float32)
        incidence[row_idx[block], block_cols] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
