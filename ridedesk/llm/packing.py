"""Pack tokenized documents into training sequences using shortest-pack-first histogram packing.

The plan is computed from the length histogram, whose size is bounded by the sequence length
regardless of corpus size. Each piece is then assigned a slot based on its length and rank.
"""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk.llm.arrays import (
    from_lists,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)
from ridedesk.llm.frames import stored
from ridedesk.llm.texts import Texts, split_by_bytes
from ridedesk.llm.token_ids import Encoder, TokenizerFile
from ridedesk.operators.frames import create_small_df
from ridedesk.operators.ordering import with_window_measures, row_number

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_pack long, offset long"
_ID_BYTES = 4
_BATCH_BYTES = 2**23


@dataclass(frozen=True, order=True)
class PackingPattern:
    """A layout of ``(length, copies)`` items shared by ``packs`` sequences of ``used`` tokens."""

    used: int
    items: tuple[tuple[int, int], ...]
    packs: int


def tokenize_and_split(
    docs_df: DataFrame, tokenizer: TokenizerFile, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full pieces and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the latter encoded as
    little-endian 32-bit integers. A null or empty text produces only ``end_id``. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    Texts are never truncated.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        for batch in batches:
            for chunk in split_by_bytes(batch["text"], _BATCH_BYTES):
                ids, offsets = from_lists(encode(batch["text"][chunk]))
                ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                doc_idx = segment_ids(piece_counts)
                start = capacity * concat_ranges(0, piece_counts)
                length = np.minimum(token_counts[doc_idx] - start, capacity)
                payload = Texts(
                    ids.view(np.uint8), _ID_BYTES * counts_to_offsets(length)
                ).to_arrow()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "start": start,
                        "length": length,
                        "doc_tokens": token_counts[doc_idx],
                        "ids": payload.cast(pa.binary()),
                    }
                )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a dense, 0-based ``sequence_id`` and an ``offset`` to rows with ``length <= capacity``.

    Other columns are preserved. Pieces of equal length are ranked by row hash, which also shuffles
    the corpus order. Duplicate rows each get their own slot. Rows with a null or non-positive
    length are dropped. Empty input gives empty output.
    """
    valid_df = stored(
        pieces_df.select(
            F.col("length").cast("long"),
            F.xxhash64("*").alias("draw"),
            F.struct("*").alias("piece"),
        ).where(F.col("length") > 0)
    )
    # Collecting capacity + 1 distinct lengths is enough to detect an oversized piece.
    histogram = dict(valid_df.groupBy("length").count().take(capacity + 1))
    slots_df = create_small_df(
        valid_df.sparkSession,
        list(_iter_slots(plan_packs(histogram, capacity))),
        _SLOTS_SCHEMA,
    )

    ranked_df = with_window_measures(valid_df, ["length"], ["draw"], rank=row_number())
    # Safe to broadcast: with at most three patterns per length, capacity bounds the slot count.
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length")
    assigned_df = assigned_df.where("rank >= first_rank AND rank < end_rank")
    position_cols = {
        "sequence_id": F.expr("first_pack + (rank - first_rank) div copies"),
        "offset": F.expr("offset + (rank - first_rank) % copies * length"),
    }
    piece = F.col("piece")
    for name, value in position_cols.items():
        piece = piece.withField(name, value)
    return assigned_df.select(piece.alias("piece")).select("piece.*")


def build_training_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble packed pieces into rows of ``sequence_id``, ``piece_lengths`` and padded ``ids``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    total_length = F.sum("length")
    padded_length = (
        F.when(F.bit_count(total_length) == 1, total_length)
        .otherwise(capacity)
        .cast("int")
    )
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        pieces["length"].alias("piece_lengths"),
        F.rpad(
            ids, _ID_BYTES * padded_length, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
        ).alias("ids"),
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs with enough remaining capacity."""
    if max(histogram, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    heap: list[PackingPattern] = []

    def push_pattern(
        total_length: int, items: Mapping[int, int], num_packs: int
    ) -> None:
        if num_packs and total_length:
            heapq.heappush(
                heap, PackingPattern(total_length, tuple(items.items()), num_packs)
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0].used + length <= capacity:
            shortest = heapq.heappop(heap)
            items, num_assigned = dict(shortest.items), min(remaining, shortest.packs)
            push_pattern(shortest.used, items, shortest.packs - num_assigned)
            push_pattern(
                shortest.used + length,
                items | {length: items.get(length, 0) + 1},
                num_assigned,
            )
            remaining -= num_assigned
        # No existing pack has room. A new pack stays the shortest until no more copies fit.
        copies = capacity // length
        full_packs, remainder = divmod(remaining, copies)
        push_pattern(copies * length, {length: copies}, full_packs)
        push_pattern(remainder * length, {length: remainder}, 1)
    return sorted(heap, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each pattern item, with the 1-based rank range of its pieces."""
    next_rank: dict[int, int] = {}
    first_pack = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.items:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + copies * pattern.packs
            yield length, first_rank, next_rank[length], copies, first_pack, offset
            offset += copies * length
        first_pack += pattern.packs
