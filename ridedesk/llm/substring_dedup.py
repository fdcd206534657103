"""Remove passages duplicated from earlier documents using a partitioned word-level suffix tree.

Suffixes are partitioned by their shortest infrequent prefix: usually one word, or more when the
leading words are frequent. Each group therefore fits in memory and holds complete subtrees. An
internal node at least ``min_words`` deep whose leaves have different preceding words is a maximal
repeat, and is removed from all documents but the earliest. Trees are truncated a few words past
that depth, and longer repeats are reassembled from the nodes at the maximum depth.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk.llm.arrays import (
    isin_sorted,
    mix64,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    iter_runs,
    stable_argsort,
    value_counts,
)
from ridedesk.llm.frames import (
    get_partition_count,
    make_text_udf,
    with_struct_fields,
    join_document_results,
)
from ridedesk.llm.repeats import (
    LOCATION_FIELDS,
    SPAN_DTYPE,
    SPANS_TYPE,
    Block,
    WindowConfig,
    make_batch_mapper,
    find_candidate_passages,
    shuffle_and_resolve_spans,
    build_location_records,
    read_spans,
    sample_windows,
    make_resolved_block,
    to_span_column,
    build_spans,
)
from ridedesk.llm.suffix_tree import Subtree
from ridedesk.llm.texts import Texts, Words
from ridedesk.runtime.scratch import release

# Leaf record: "size" is the suffix length in bytes, "before" is the hash of the preceding word.
_LEAF_DTYPE = np.dtype([*LOCATION_FIELDS, ("size", "<i4"), ("before", "<u8")])
_NO_WORD = 0
_EXTRA_DEPTH = 3
_SAMPLES_PER_GROUP = 64
_HOT_PREFIX_SAMPLES = 16


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, group_suffixes: int = 250_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``,
    ``removed`` (maximal word spans, end-exclusive) and ``kept_text``, which preserves the layout of
    the remaining text. A null text has no words and stays null. Rows with the same id, including
    duplicate rows, are not deduplicated against each other, and a null id sorts last. Texts are
    never truncated, empty input gives empty output, and other columns are preserved unless an
    output column has the same name.

    Each task builds trees of about ``group_suffixes`` leaves; this does not affect the result.
    """
    windows = WindowConfig(_extract_words, min_words, seed=max(1, min_words // 2))
    passages, suffix_count = find_candidate_passages(docs, windows)
    groups = get_partition_count(passages, suffix_count, group_suffixes)
    sample_rate = _SAMPLES_PER_GROUP * groups / max(suffix_count, 1)
    hot_prefixes = _find_hot_prefixes(passages, min_words, sample_rate)
    spans = shuffle_and_resolve_spans(
        passages,
        partial(_group_suffixes, min_words, hot_prefixes, groups),
        _LEAF_DTYPE,
        partial(_find_repeats_in_group, min_words),
    )
    release(passages)
    remove_spans_udf = make_text_udf(
        lambda: _cut,
        f"struct<n_words: long, n_removed: long, removed: {SPANS_TYPE}, kept_text: string>",
    )
    return join_document_results(
        docs,
        spans,
        lambda rows, results: with_struct_fields(
            rows, remove_spans_udf("text", results["spans"])
        ),
    )


def _extract_words(column: pa.Array) -> Words:
    return Texts.of(column).words()


def _find_hot_prefixes(
    passages: DataFrame, min_words: int, sample_rate: float
) -> np.ndarray:
    """Return hashes of the prefixes estimated, by sampling, to fill at least a quarter of a group.

    There are at most four such prefixes per group for each prefix length.
    """

    def sample_prefixes(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = _extract_words(rows["text"])
        positions = sample_windows(rows, words.offsets, sample_rate)
        hashes = words.hashes()
        prefixes = [np.zeros(len(positions), np.uint64)]
        for depth in range(min_words):
            prefixes.append(mix64(prefixes[-1] + hashes[positions + depth]))
        unique_prefixes, counts = value_counts(np.concatenate(prefixes[1:]))
        return pa.record_batch(
            {"prefix": unique_prefixes.view(np.int64), "uses": counts}
        )

    sampled_df = passages.mapInArrow(
        make_batch_mapper(sample_prefixes), "prefix long, uses long"
    )
    counts_df = sampled_df.groupBy("prefix").agg(F.sum("uses").alias("uses"))
    hot_prefixes_df = counts_df.where(F.col("uses") >= _HOT_PREFIX_SAMPLES)
    return np.sort(hot_prefixes_df.toArrow()["prefix"].to_numpy().view(np.uint64))


def _group_suffixes(
    min_words: int, common: np.ndarray, groups: int, rows: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, bytes]]:
    normalized = [
        b" ".join([*passage.split(), b""]) for passage in rows["text"].to_pylist()
    ]
    texts = Texts.of(pa.array(normalized))
    words = texts.words()
    counts = rows["windows"].to_numpy()
    hashes = words.hashes()
    positions = concat_ranges(words.offsets[:-1], counts)

    # Extend each prefix while it is hot. A suffix is hot if its entire window is a hot prefix.
    prefixes = np.zeros(len(positions), np.uint64)
    hot_idx = np.arange(len(positions))
    for depth in range(min_words):
        prefixes[hot_idx] = mix64(
            prefixes[hot_idx] + hashes[positions[hot_idx] + depth]
        )
        hot_idx = hot_idx[isin_sorted(prefixes[hot_idx], common)]

    last_word = (
        np.minimum(
            positions + min_words + _EXTRA_DEPTH, np.repeat(words.offsets[1:], counts)
        )
        - 1
    )
    start = words.starts[positions]
    end = words.ends[last_word] + 1
    # Defer a repeat to the preceding suffix only if that suffix is compared with all of its
    # duplicates, which is not the case for hot suffixes.
    prev_hashes = np.insert(hashes, 0, _NO_WORD)
    prev_hashes[words.offsets] = prev_hashes[positions[hot_idx] + 1] = _NO_WORD
    leaves = build_location_records(rows, words.offsets, positions, _LEAF_DTYPE)
    leaves["size"], leaves["before"] = end - start, prev_hashes[positions]

    # Resolve duplicate suffixes from later documents map-side to avoid shuffling them. Hot
    # suffixes only need to match on their window.
    tree = Subtree.build(pa.array(texts.slices(start, end)))
    match_depths = np.full(len(positions), min_words + _EXTRA_DEPTH)
    match_depths[hot_idx] = min_words
    match_offsets = tree.ranges_below(match_depths[tree.leaves])
    is_duplicate = _has_earlier_document(leaves["rank"][tree.leaves], match_offsets)
    duplicate_idx = tree.leaves[is_duplicate]
    shuffle_idx = tree.leaves[~is_duplicate]
    yield make_resolved_block(
        build_spans(leaves[duplicate_idx], 0, match_depths[duplicate_idx])
    )

    group_ids = (prefixes % groups).astype(np.int64)
    order = shuffle_idx[stable_argsort(group_ids[shuffle_idx])]
    for group_id, group_slice in iter_runs(group_ids[order]):
        leaf_idx = order[group_slice]
        yield group_id, leaves[leaf_idx], texts.joined(start[leaf_idx], end[leaf_idx])


def _find_repeats_in_group(min_words: int, blocks: list[Block]) -> np.ndarray:
    leaves = np.concatenate([records for records, _ in blocks])
    data = np.frombuffer(b"".join(text for _, text in blocks), np.uint8)
    tree = Subtree.build(Texts(data, counts_to_offsets(leaves["size"])).to_arrow())
    return _find_duplicate_spans(tree, leaves[tree.leaves], min_words)


def _find_duplicate_spans(
    tree: Subtree, leaves: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the spans of the tree's maximal repeats, excluding each one's earliest document."""
    spans = [np.zeros(0, SPAN_DTYPE)]
    for depth, first_leaf, leaf_counts in tree.internal_nodes(min_words):
        node_leaves, offsets = leaves[
            concat_ranges(first_leaf, leaf_counts)
        ], counts_to_offsets(leaf_counts)
        min_hash, max_hash = (
            f.reduceat(node_leaves["before"], offsets[:-1])
            for f in (np.minimum, np.maximum)
        )
        is_maximal = (
            (min_hash != max_hash)
            | (min_hash == _NO_WORD)
            | (depth == min_words + _EXTRA_DEPTH)
        )
        is_duplicate = (
            _has_earlier_document(node_leaves["rank"], offsets)
            & is_maximal[segment_ids(leaf_counts)]
        )
        spans.append(build_spans(node_leaves[is_duplicate], 0, depth))
    return np.concatenate(spans)


def _has_earlier_document(ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return ranks > np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets))


def _cut(column: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove the words in each span along with their trailing whitespace."""
    texts = Texts.of(column)
    words = texts.words()
    row, start, end = read_spans(spans)
    next_start = np.append(words.starts, len(texts.data))[words.offsets[row] + end]
    kept_texts = texts.without(
        words.starts[words.offsets[row] + start],
        np.minimum(next_start, texts.offsets[row + 1]),
    )
    nullable_idx = pa.array(
        np.arange(len(texts)), mask=column.is_null().to_numpy(zero_copy_only=False)
    )
    fields = {
        "n_words": words.counts,
        "n_removed": np.bincount(row, end - start, len(texts)).astype(np.int64),
        "removed": to_span_column(len(texts), row, start, end),
        "kept_text": kept_texts.to_arrow()
        .cast(pa.binary())
        .view(pa.string())
        .take(nullable_idx),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
