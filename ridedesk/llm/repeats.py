"""Shared utilities for the two suffix-based duplicate passage searches.

Sorting every suffix would shuffle many times the corpus size, although most of the text is unique.
A prefilter therefore drops windows that provably occur once: each window selects a short seed
(a minimizer) from its content alone, so equal windows select equal seeds. The remaining passages
are shuffled as compressed blocks of suffixes, and the receiving tasks confirm duplicates by
comparing the actual bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedesk.llm.arrays import (
    to_list_array,
    mark_run_starts,
    mix64,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from ridedesk.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    stored,
    materialize_with_metric,
)
from ridedesk.llm.texts import Texts, Words, split_by_bytes
from ridedesk.runtime.scratch import release
from ridedesk.runtime.session import parallelism

SPANS_TYPE = "array<struct<start: int, end: int>>"
LOCATION_FIELDS = [("rank", "<i8"), ("row_hash", "<i8"), ("start", "<i4")]
SPAN_DTYPE = np.dtype([*LOCATION_FIELDS, ("end", "<i4")])

_RESOLVED_PARTITION = -1
_BATCH_BYTES = 2**21
_PASSAGE_WINDOWS = 2**15
_LOW_32_MASK = 2**32 - 1
_BLOCK_SCHEMA = pa.schema(
    {"part": pa.int64(), "records": pa.binary(), "text": pa.binary()}
)

Block = tuple[np.ndarray, bytes]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window ``length`` and ``seed`` length, both in symbols (bytes or words)."""

    read: Callable[[pa.Array], Texts | Words]
    length: int
    seed: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.length:
            raise ValueError("a seed must have at least one symbol and fit in a window")

    def anchors(
        self, seed_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Select each window's minimizer: the seed with the smallest hash, leftmost on ties.

        Adjacent windows usually share a minimizer. Returns the position of each selected seed, and
        the start and end of the range of windows that selected it.
        """
        minima = seed_hashes >> 32 << 32 | np.arange(len(seed_hashes), dtype=np.uint64)
        seeds_per_window = self.length - self.seed + 1
        covered = 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        remaining = np.repeat(offsets[1:], np.diff(offsets))[: len(minima)] - np.arange(
            len(minima)
        )
        selected = np.where(
            remaining >= self.length, (minima & _LOW_32_MASK).view(np.int64), -1
        )
        bounds = run_offsets(mark_run_starts(selected))
        is_valid = selected[bounds[:-1]] >= 0
        return (
            selected[bounds[:-1]][is_valid],
            bounds[:-1][is_valid],
            bounds[1:][is_valid],
        )


def build_location_records(
    batch: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Map positions in a batch of passages to records of document key and document offset."""
    row_ids = np.searchsorted(offsets, positions, "right") - 1
    records = np.zeros(len(positions), dtype)
    for name, _ in LOCATION_FIELDS:
        records[name] = batch[name].to_numpy()[row_ids]
    records["start"] += positions - offsets[row_ids]
    return records


def build_spans(
    records: np.ndarray, start: np.ndarray | int, end: np.ndarray | int
) -> np.ndarray:
    """Build spans from ``start`` and ``end`` offsets relative to each record's location."""
    spans = np.zeros(len(records), SPAN_DTYPE)
    for name in DOCUMENT_KEY:
        spans[name] = records[name]
    spans["start"], spans["end"] = records["start"] + start, records["start"] + end
    return spans


def sample_windows(
    batch: pa.RecordBatch, offsets: np.ndarray, fraction: float
) -> np.ndarray:
    """Return the positions of a deterministic sample of the windows in a batch of passages."""
    counts = batch["windows"].to_numpy()
    hashes = mix64(
        concat_ranges(batch["row_hash"].to_numpy() + batch["start"].to_numpy(), counts)
    )
    return concat_ranges(offsets[:-1], counts)[hashes >> 11 < fraction * 2**53]


def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to limit task memory use."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in split_by_bytes(batch["text"], _BATCH_BYTES)
    )


def make_batch_mapper(
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Callable:
    """Return a ``mapInArrow`` function that rebatches its input and transforms each batch."""
    return lambda batches: map(transform, rebatch(batches))


def make_resolved_block(spans: np.ndarray) -> tuple[int, np.ndarray, bytes]:
    """Build a pass-through shuffle block for spans already resolved on the map side."""
    return _RESOLVED_PARTITION, _merge_document_spans(spans), b""


def merge_intervals(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals within each group and return them sorted."""
    start = np.sort(group_ids << 32 | start)
    end = np.sort(group_ids << 32 | end)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] > end[:-1]
    start = start[is_boundary[:-1]]
    end = end[is_boundary[1:]]
    return start >> 32, start & _LOW_32_MASK, end & _LOW_32_MASK


def read_spans(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row index, start and end of the merged spans in a ``SPANS_TYPE`` column."""
    start, end = (bound.to_numpy() for bound in column.flatten().flatten())
    return merge_intervals(
        segment_ids(column.value_lengths().fill_null(0).to_numpy()), start, end
    )


def to_span_column(
    num_rows: int, row_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.ListArray:
    """Convert sorted spans to a ``SPANS_TYPE`` column."""
    bounds = pa.StructArray.from_arrays(
        [start.astype("i4"), end.astype("i4")], ["start", "end"]
    )
    return to_list_array(bounds, np.searchsorted(row_ids, np.arange(num_rows + 1)))


def find_candidate_passages(
    docs: DataFrame, config: WindowConfig
) -> tuple[DataFrame, int]:
    """Return passages covering every potentially duplicated window, and their total window count.

    Each passage has the document key, its ``start`` in symbols, its ``windows`` count, its ``text``
    and the ``least_hash`` of its windows, which overlapping passages tend to share.
    """
    texts = select_keyed_texts(docs)
    seeds = texts.withColumn("start", F.lit(0)).mapInArrow(
        make_batch_mapper(lambda batch: _select_seeds(batch, config)),
        "seed long, rank long, row_hash long, start int, end int, repeats boolean",
    )
    seed_count = F.count("*").over(Window.partitionBy("seed"))
    candidates = stored(
        seeds.withColumn("repeats", F.col("repeats") | (seed_count > 1))
        .where("repeats")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    passages = texts.join(
        candidates.hint("shuffle_hash"), list(DOCUMENT_KEY)
    ).mapInArrow(
        make_batch_mapper(lambda batch: _extract_passages(batch, config)),
        "rank long, row_hash long, start long, windows long, text binary, least_hash long",
    )
    passages, window_count = materialize_with_metric(passages, F.sum("windows"))
    release(candidates)
    return passages, window_count


def shuffle_and_resolve_spans(
    passages: DataFrame,
    partitioner: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray, bytes]]],
    dtype: np.dtype,
    resolver: Callable[[list[Block]], np.ndarray],
) -> DataFrame:
    """Partition passages, resolve each partition, and aggregate the ``spans`` per document.

    ``partitioner`` yields a partition id, records of ``dtype`` and their text. ``resolver`` turns
    all blocks of one partition into a ``SPAN_DTYPE`` array.
    """
    num_tasks = parallelism(passages.sparkSession)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in rebatch(batches):
            blocks = [
                {
                    # Resolved spans only pass through, so they can be routed to any task.
                    "part": (
                        partition
                        if partition != _RESOLVED_PARTITION
                        else ~(int(records["row_hash"][0]) % num_tasks)
                    ),
                    "records": compress(records.tobytes()),
                    "text": compress(text),
                }
                for partition, records, text in partitioner(batch)
                if len(records)
            ]
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)

    def resolve_partition(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        records = map(zstandard.decompress, table["records"].to_pylist())
        texts = map(zstandard.decompress, table["text"].to_pylist())
        if key[0].as_py() < 0:
            spans = np.frombuffer(b"".join(records), SPAN_DTYPE)
        else:
            spans = resolver(
                [(np.frombuffer(r, dtype), text) for r, text in zip(records, texts)]
            )
        spans = _merge_document_spans(spans)
        is_first = mark_run_starts(*(spans[name] for name in DOCUMENT_KEY))
        column = to_span_column(
            is_first.sum(), np.cumsum(is_first) - 1, spans["start"], spans["end"]
        )
        return pa.table(
            {name: spans[name][is_first] for name in DOCUMENT_KEY} | {"spans": column}
        )

    # Co-locate duplicate passages first so that they can be resolved on the map side.
    return stored(
        passages.repartitionByRange(num_tasks, "least_hash", "row_hash")
        .sortWithinPartitions("least_hash")
        .mapInArrow(serialize_blocks, "part long, records binary, text binary")
        .repartition(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(
            resolve_partition, f"rank long, row_hash long, spans {SPANS_TYPE}"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.flatten(F.collect_set("spans")).alias("spans"))
    )


def _merge_document_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans[np.argsort(spans["row_hash"])]
    is_first = mark_run_starts(*(spans[name] for name in DOCUMENT_KEY))
    doc_indices, start, end = merge_intervals(
        np.cumsum(is_first) - 1, spans["start"], spans["end"]
    )
    merged = spans[is_first][doc_indices]
    merged["start"], merged["end"] = start, end
    return merged


def _select_seeds(batch: pa.RecordBatch, config: WindowConfig) -> pa.RecordBatch:
    symbols = config.read(batch["text"])
    seed_hashes = window_hashes(symbols.hashes(), config.seed)
    positions, start, end = config.anchors(seed_hashes, symbols.offsets)
    spans = build_spans(
        build_location_records(batch, symbols.offsets, start, SPAN_DTYPE),
        0,
        end - start,
    )

    # A seed repeated within the batch is shuffled under its own key only once. Other occurrences
    # are flagged and given arbitrary keys, so a seed found in every document is not a hot key.
    seeds = seed_hashes[positions]
    order = np.argsort(seeds)
    duplicates = np.flatnonzero(~mark_run_starts(seeds[order]))
    is_repeated = np.zeros(len(seeds), bool)
    is_repeated[order[duplicates]] = is_repeated[order[duplicates - 1]] = True
    seeds[order[duplicates]] = (spans["row_hash"] + spans["start"])[order[duplicates]]
    columns = {name: spans[name] for name in SPAN_DTYPE.names}
    return pa.record_batch(
        {"seed": seeds.view(np.int64), **columns, "repeats": is_repeated}
    )


def _extract_passages(batch: pa.RecordBatch, config: WindowConfig) -> pa.RecordBatch:
    """Extract the candidate windows, splitting long spans into overlapping passages."""
    symbols = config.read(batch["text"])
    row_ids, start, end = read_spans(batch["spans"])
    chunk_counts = -((start - end) // _PASSAGE_WINDOWS)
    row_ids, end = np.repeat(row_ids, chunk_counts), np.repeat(end, chunk_counts)
    start = np.repeat(start, chunk_counts) + _PASSAGE_WINDOWS * concat_ranges(
        0, chunk_counts
    )
    counts = np.minimum(end - start, _PASSAGE_WINDOWS)
    positions = symbols.offsets[row_ids] + start
    text = pa.array(
        symbols.slices(positions, positions + counts + config.length - 1), pa.binary()
    )

    passages = config.read(text)
    hashes = window_hashes(passages.hashes(), config.length)[
        concat_ranges(passages.offsets[:-1], counts)
    ]
    # Rehash the minimum: long passages have the smallest hashes and would otherwise sort together.
    min_hashes = mix64(
        np.minimum.reduceat(hashes, counts_to_offsets(counts)[:-1])
    ).view(np.int64)
    columns = {
        "start": start,
        "windows": counts,
        "text": text,
        "least_hash": min_hashes,
    }
    return pa.record_batch(
        {name: batch[name].take(row_ids) for name in DOCUMENT_KEY} | columns
    )
