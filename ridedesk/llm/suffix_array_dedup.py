"""Remove repeated byte strings using a sparse suffix array built by a distributed merge sort.

Each window selects a content-defined anchor, so identical windows are anchored at the same offset
and only the suffixes at anchors (about one in seventy) need sorting. Each suffix is truncated at
the end of its last window and stores its left context back to the start of its first window.

Tasks sort runs of suffixes, range-partition them by shared splitters and shuffle them front-coded.
A loser tree merges the runs of each range and yields the longest common prefix (LCP) lengths as a
by-product. A window is repeated if another suffix matches its anchor's suffix far enough both
forwards and backwards.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk.llm.arrays import (
    isin_sorted,
    mark_run_starts,
    counts_to_offsets,
    iter_runs,
    stable_argsort,
    window_hashes,
)
from ridedesk.llm.frames import (
    get_partition_count,
    make_text_udf,
    with_struct_fields,
    join_document_results,
)
from ridedesk.llm.repeats import (
    LOCATION_FIELDS,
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
from ridedesk.llm.sorted_runs import common_prefix_lengths, merge_runs
from ridedesk.llm.texts import Texts
from ridedesk.runtime.scratch import release

# Suffix record: "ahead" and "behind" are the byte counts after and before the anchor, and "shared"
# is the length of the prefix omitted by front coding.
_SUFFIX_DTYPE = np.dtype(
    [*LOCATION_FIELDS, ("ahead", "<i4"), ("behind", "<i4"), ("shared", "<i4")]
)
_RUN_SUFFIXES = 2**16
_SAMPLES_PER_SPLITTER = 32
_HOT_SEED_SAMPLES = 4


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, range_suffixes: int = 100_000
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at any other position.

    All occurrences are removed, including overlapping ones within a document; matches never span
    document boundaries. Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal byte spans,
    end-exclusive) and ``kept_bytes``, which is binary because a span may split a character. A null
    text is treated as empty. Each row is a separate document regardless of id, so duplicate rows
    count as repeated text. Texts are never truncated, empty input gives empty output, and other
    columns are preserved unless an output column has the same name.

    Each task merges about ``range_suffixes`` suffixes at a time; this does not affect the result.
    """
    windows = WindowConfig(Texts.of, min_bytes, seed=-(-min_bytes // 3))
    passages, window_count = find_candidate_passages(docs, windows)
    hot_seeds, splitters = _plan_ranges(passages, window_count, windows, range_suffixes)
    spans = shuffle_and_resolve_spans(
        passages,
        partial(_build_sorted_runs, windows, hot_seeds, splitters),
        _SUFFIX_DTYPE,
        partial(_merge_range, windows),
    )
    release(passages)
    remove_spans_udf = make_text_udf(
        lambda: _cut,
        f"struct<n_bytes: long, n_removed: long, removed: {SPANS_TYPE}, kept_bytes: binary>",
    )
    return join_document_results(
        docs,
        spans,
        lambda rows, results: with_struct_fields(
            rows, remove_spans_udf("text", results["spans"])
        ),
    )


def _plan_ranges(
    passages: DataFrame, window_count: int, windows: WindowConfig, range_suffixes: int
) -> tuple[np.ndarray, list[bytes]]:
    """Sample the passages and return the hot seed hashes and the range splitters.

    A seed is hot if it could fill half a range by itself. Both results have a bounded size per
    range. Splitters are seeds, so suffixes with the same seed always fall in the same range.
    """
    windows_per_anchor = (windows.length - windows.seed) // 2 + 1
    range_count = get_partition_count(
        passages, window_count / windows_per_anchor, range_suffixes
    )
    samples_per_range = 2 * _HOT_SEED_SAMPLES * windows_per_anchor
    sample_rate = samples_per_range * range_count / max(window_count, 1)
    downsample_factor = max(1, samples_per_range // _SAMPLES_PER_SPLITTER)

    def sample_seeds(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts.of(rows["text"])
        positions = sample_windows(rows, texts.offsets, sample_rate)
        counts = Counter(texts.slices(positions, positions + windows.seed))
        columns = [
            pa.array(list(counts), pa.binary()),
            pa.array(list(counts.values()), pa.int64()),
        ]
        return pa.record_batch(columns, ["seed", "uses"])

    seeds = (
        passages.mapInArrow(make_batch_mapper(sample_seeds), "seed binary, uses long")
        .groupBy("seed")
        .agg((F.sum("uses") >= _HOT_SEED_SAMPLES).alias("hot"))
        .where(F.col("hot") | (F.xxhash64("seed") % downsample_factor == 0))
        .collect()
    )
    hot_bytes = np.frombuffer(b"".join(row.seed for row in seeds if row.hot), np.uint8)
    candidates = sorted(bytes(row.seed) for row in seeds if not row.hot)
    step = len(candidates) // range_count + 1
    return (
        np.sort(window_hashes(hot_bytes, windows.seed)[:: windows.seed]),
        candidates[step::step],
    )


def _build_sorted_runs(
    windows: WindowConfig,
    hot_seeds: np.ndarray,
    splitters: list[bytes],
    rows: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, bytes]]:
    texts = Texts.of(rows["text"])
    seeds = window_hashes(texts.data, windows.seed)
    # Hot seeds rank last, so they become anchors only in hot passages, whose suffixes are all equal.
    seeds = seeds >> 1 | isin_sorted(seeds, hot_seeds).astype(np.uint64) << 63
    anchors = np.array(windows.anchors(seeds, texts.offsets))

    for run_start in range(0, anchors.shape[1], _RUN_SUFFIXES):
        anchor, start, end = anchors[:, run_start : run_start + _RUN_SUFFIXES]
        end = end - 1 + windows.length
        records = build_location_records(rows, texts.offsets, anchor, _SUFFIX_DTYPE)
        records["ahead"], records["behind"] = end - anchor, anchor - start
        suffixes, contexts = texts.slices(anchor, end), texts.slices(start, anchor)
        entries = sorted(zip(suffixes, contexts, range(len(records))))
        suffixes, contexts, order = (
            np.array(column, object) for column in zip(*entries)
        )
        records = records[order.astype(np.int64)]

        # Identical entries are known repeats; only one needs to be compared with the other runs.
        is_first = mark_run_starts(suffixes, contexts)
        duplicates = records[_in_duplicate_run(is_first)]
        yield make_resolved_block(
            build_spans(duplicates, -duplicates["behind"], duplicates["ahead"])
        )
        records, suffixes, contexts = (
            records[is_first],
            suffixes[is_first].tolist(),
            contexts[is_first].tolist(),
        )

        for range_id, range_slice in iter_runs(
            np.array([bisect_right(splitters, suffix) for suffix in suffixes])
        ):
            records["shared"][range_slice] = lcp = common_prefix_lengths(
                suffixes[range_slice]
            )
            tails = (
                suffix[prefix_len:]
                for suffix, prefix_len in zip(suffixes[range_slice], lcp)
            )
            yield range_id, records[range_slice], b"".join(
                chain(tails, contexts[range_slice])
            )


def _merge_range(windows: WindowConfig, blocks: list[Block]) -> np.ndarray:
    """Merge the runs of one range of the suffix array, and return its repeated windows as spans."""
    encoded_runs, contexts = [], []
    for records, text in blocks:
        sizes = np.concatenate(
            [records["ahead"] - records["shared"], records["behind"]]
        )
        strings = [
            text[start:end]
            for start, end in pairwise(counts_to_offsets(sizes).tolist())
        ]
        encoded_runs.append(zip(records["shared"].tolist(), strings))
        contexts += strings[len(records) :]
    run_ids, lcp = np.fromiter(merge_runs(encoded_runs), np.dtype((np.int64, 2))).T
    order = np.empty(len(run_ids), np.int64)
    order[stable_argsort(run_ids)] = np.arange(len(run_ids))

    # Only suffixes that share a whole seed with a neighbour can be in a repeat.
    shares_seed = _in_duplicate_run(lcp < windows.seed)
    order, lcp = order[shares_seed], lcp[shares_seed]
    reversed_contexts = [contexts[i][::-1] for i in order.tolist()]
    suffix_idx, min_lookback, max_lookback = _find_repeated_windows(
        windows, lcp, reversed_contexts
    )
    records = np.concatenate([records for records, _ in blocks])[order[suffix_idx]]
    return build_spans(records, -max_lookback, windows.length - min_lookback)


def _find_repeated_windows(
    windows: WindowConfig, lcp: np.ndarray, reversed_contexts: list[bytes]
) -> tuple[np.ndarray, ...]:
    """Return the suffix index and the minimum and maximum lookback of each run of repeated windows.

    The lookback is the number of bytes from the start of a window to the start of the suffix.
    """
    seed_ids = np.cumsum(lcp < windows.seed).tolist()
    context_order = sorted(
        range(len(lcp)), key=lambda i: (seed_ids[i], reversed_contexts[i])
    )
    context_lcp = np.array(
        common_prefix_lengths([reversed_contexts[i] for i in context_order])
    )
    context_rank = np.argsort(context_order)

    lookback_count = windows.length - windows.seed + 1
    is_repeated = np.zeros((len(lcp), lookback_count + 2), np.int8)
    for lookback in range(lookback_count):
        is_new_suffix = lcp < windows.length - lookback
        is_new_context = context_lcp < lookback
        candidates = np.flatnonzero(
            _in_duplicate_run(is_new_suffix)
            & _in_duplicate_run(is_new_context)[context_rank]
        )
        suffix_group = np.cumsum(is_new_suffix)[candidates]
        context_group = np.cumsum(is_new_context)[context_rank[candidates]]
        order = stable_argsort(suffix_group * (len(lcp) + 1) + context_group)
        is_repeated[
            candidates[order][
                _in_duplicate_run(
                    mark_run_starts(suffix_group[order], context_group[order])
                )
            ],
            lookback + 1,
        ] = 1
    suffix_idx, bounds = np.nonzero(np.diff(is_repeated, axis=1))
    return suffix_idx[::2], bounds[::2], bounds[1::2] - 1


def _in_duplicate_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run of length two or more."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _cut(column: pa.Array, spans: pa.ListArray) -> pa.Array:
    texts = Texts.of(column)
    row, start, end = read_spans(spans)
    kept_texts = texts.without(texts.offsets[row] + start, texts.offsets[row] + end)
    fields = {
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - kept_texts.lengths,
        "removed": to_span_column(len(texts), row, start, end),
        "kept_bytes": kept_texts.to_arrow().cast(pa.binary()),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
