"""Build each document's word shingle set, ordered by exact corpus frequency.

Counting with one row per shingle would shuffle several times the corpus size. Instead, documents
are stored in blocks. Each block sends its distinct shingles to the counting tasks as arrays of
32-bit hash tags, and receives the totals in the same order. A tag collision only overestimates
frequencies, which may slightly weaken the prefix filter but cannot change the result.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridedesk.llm.arrays import (
    to_list_array,
    mark_run_starts,
    from_lists,
    counts_to_offsets,
    run_offsets,
    stable_argsort,
    value_counts,
    window_hashes,
)
from ridedesk.llm.frames import (
    MAX_RANK,
    select_keyed_texts,
    get_partition_count,
    stored,
    materialize_with_metric,
)
from ridedesk.llm.texts import Texts, split_by_bytes
from ridedesk.runtime.scratch import release
from ridedesk.runtime.session import overridden

_BLOCK_BYTES = 2**22
_TEXT_BYTES_PER_COUNTER = 2**23
# Each stored row is a whole block, so a scan must not buffer thousands of them.
_SMALL_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "4"}

_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "row_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.string(),
        "home": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Materialize one row per document with its key, ``n_shingles`` and shingle set ``digest``.

    With shingles ordered rarest first, the prefixes of two similar sets must overlap. A document
    whose prefix contains only shingles unique to it cannot match another. The remaining documents
    also get ``shared`` (shingles that occur in other documents), ``prefix`` (the shared part of the
    prefix) and ``home`` (a representative shingle that is usually the same for near-duplicates).
    """
    blocks = select_keyed_texts(docs).mapInArrow(
        _iter_blocks,
        "rank array<long>, row_hash array<long>, text array<string>, bytes long",
    )
    blocks, total_bytes = materialize_with_metric(
        blocks.withColumn("block", F.monotonically_increasing_id()), F.sum("bytes")
    )
    num_partitions = get_partition_count(docs, total_bytes, _TEXT_BYTES_PER_COUNTER)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["text"]):
                shingles, counts = value_counts(
                    np.concatenate(_hash_shingles(texts.values, shingle_size))
                )
                partition_ids = ((shingles >> 32) * num_partitions >> 32).view(np.int64)
                offsets = run_offsets(mark_run_starts(partition_ids))
                yield pa.record_batch(
                    {
                        "counter": partition_ids[offsets[:-1]],
                        "block": np.full(len(offsets) - 1, block_id),
                        "tags": to_list_array(shingles.astype(np.int32), offsets),
                        "counts": to_list_array(counts.astype(np.int32), offsets),
                    }
                )

    def build_document_rows(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        ranks, row_hashes, texts = (
            block[name][0].values for name in ("rank", "row_hash", "text")
        )
        shingle_sets = _hash_shingles(texts, shingle_size)
        shingles = np.concatenate(shingle_sets)
        totals, _ = from_lists(block_totals.sort_by("counter")["totals"])
        order, frequencies = np.argsort(shingles), np.empty(len(shingles), np.int64)
        frequencies[order] = totals[np.cumsum(mark_run_starts(shingles[order])) - 1]
        frequencies = np.split(
            frequencies, counts_to_offsets(list(map(len, shingle_sets)))[1:-1]
        )
        rows = [
            {"rank": rank, "row_hash": row_hash, "n_shingles": len(doc_shingles)}
            | {"digest": xxhash.xxh3_128_hexdigest(doc_shingles)}
            | (
                _build_prefix(doc_shingles, counts, threshold)
                if rank != MAX_RANK
                else {}
            )
            for rank, row_hash, doc_shingles, counts in zip(
                ranks.to_pylist(), row_hashes.to_pylist(), shingle_sets, frequencies
            )
        ]
        return pa.Table.from_pylist(rows, _SHINGLE_SETS_SCHEMA)

    with overridden(docs.sparkSession, _SMALL_BATCH_SETTINGS):
        global_counts = stored(
            blocks.select("block", "text")
            .mapInArrow(
                emit_partial_counts,
                "counter long, block long, tags array<int>, counts array<int>",
            )
            .groupBy("counter")
            .applyInArrow(
                _count_shingle_frequencies,
                "counter long, block long, totals array<int>",
            )
        )
        cogrouped = blocks.groupBy("block").cogroup(global_counts.groupBy("block"))
        shingle_sets = stored(
            cogrouped.applyInArrow(
                build_document_rows, from_arrow_schema(_SHINGLE_SETS_SCHEMA)
            )
        )
    release(blocks, global_counts)
    return shingle_sets


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch["text"], _BLOCK_BYTES):
            rows = batch[chunk]
            columns = {
                name: to_list_array(rows[name], [0, len(rows)])
                for name in rows.column_names
            }
            yield pa.record_batch(columns | {"bytes": [rows["text"].nbytes]})


def _hash_shingles(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text."""
    words = Texts.of(pc.ascii_lower(column)).words()
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            doc_shingles = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(doc_shingles[mark_run_starts(doc_shingles)])
        else:
            shingle_sets.append(window_hashes(hashes[start:end], end - start))
    return shingle_sets


def _count_shingle_frequencies(questions: pa.Table) -> pa.Table:
    (tags, offsets), (counts, _) = from_lists(questions["tags"]), from_lists(
        questions["counts"]
    )
    order = stable_argsort(tags.view(np.uint32))
    group_offsets = run_offsets(mark_run_starts(tags[order]))
    sums = np.minimum(
        np.add.reduceat(counts[order], group_offsets[:-1], dtype=np.int64), 2**31 - 1
    )
    totals = np.empty(len(tags), np.int32)
    totals[order] = np.repeat(sums, np.diff(group_offsets))
    return questions.select(["counter", "block"]).append_column(
        "totals", to_list_array(totals, offsets)
    )


def _build_prefix(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    is_shared = frequencies > 1
    prefix_length = (
        np.count_nonzero(is_shared) - math.ceil(threshold * len(shingles)) + 1
    )
    if prefix_length < 1 or not len(shingles):
        return {}
    order = np.argsort(frequencies[is_shared], kind="stable")
    shared = shingles[is_shared][order].view(np.int64)
    frequencies = frequencies[is_shared][order]
    # Use shingles near the median frequency to exclude rare edits and common boilerplate.
    median = frequencies[len(shared) // 2]
    representative = shared[
        (2 * frequencies >= median) & (frequencies <= 2 * median)
    ].min()
    return {"home": representative, "prefix": shared[:prefix_length], "shared": shared}
