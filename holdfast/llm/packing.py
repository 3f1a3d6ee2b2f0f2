"""Pack tokenized documents into fixed-size training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bins are planned from a histogram of piece lengths. The histogram
has at most ``capacity`` entries regardless of corpus size, and a single plan covers the whole corpus. Spark then
ranks the pieces within each length and joins them to their slots.
"""

import functools
import itertools
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.llm.arrays import to_list_array, concat_ranges, split_text_batches
from holdfast.llm.tokens import BATCH_BYTES, DocumentEncoder, compute_checksums
from holdfast.operators.ordering import with_sorted_positions
from holdfast.runtime import collect_bounded, materialize, create_small_df

MAX_SEQUENCE_LENGTH = 2_048
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, per_bin long, first_bin long, first_offset long"


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Select the lengths with the largest sum up to ``max_sum`` from ``length_counts``, ordered longest first.

    Bit s of ``reachable`` is set if some subset sums to s. The search stops at the first exact fit, which saves
    the short pieces for later bins.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    candidates = (
        itertools.repeat(length, min(count, max_sum // length))
        for length, count in length_counts.items()
        if length <= max_sum
    )
    for length in itertools.chain.from_iterable(candidates):
        steps.append((length, reachable))
        reachable |= (reachable << length) & sum_mask
        if reachable >> max_sum:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) with the number of bins that can be filled using it.

    Every bin starts with the longest remaining piece, since long pieces are the hardest to place.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield ``_SLOT_SCHEMA`` rows that map rank ranges within each piece length to bins."""
    assigned_counts, first_bin = Counter(), 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank_range = {
                "first_rank": assigned_counts[length],
                "end_rank": assigned_counts[length] + num_bins * count,
            }
            yield rank_range | {
                "slot_length": length,
                "per_bin": count,
                "first_bin": first_bin,
                "first_offset": offset,
            }
            assigned_counts[length] += num_bins * count
            offset += length * count
        first_bin += num_bins


def _split_into_pieces(
    encoder: DocumentEncoder, capacity: int, with_ids: bool, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, BATCH_BYTES):
        ids, doc_offsets = encoder.encode(batch["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            concat_ranges(doc_offsets[:-1], piece_counts, capacity), len(ids)
        )
        columns = {
            "doc_id": batch["doc_id"].take(
                np.repeat(np.arange(len(batch)), piece_counts)
            ),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": compute_checksums(ids, piece_offsets),
        }
        yield pa.record_batch(
            columns | ({"ids": to_list_array(ids, piece_offsets)} if with_ids else {})
        )


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = MAX_SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Only documents longer than ``capacity`` tokens are split, into full pieces and a remainder. A null or empty text
    becomes a one-token piece, and empty input produces no sequences. Every row is packed, including duplicates and
    rows with a null id; pieces of equal length are placed in ``doc_id`` order. Other columns are ignored.
    ``with_ids`` adds the token ``ids`` column, which ``assemble_sequences`` requires.
    """
    split_fn = functools.partial(_split_into_pieces, encoder, capacity, with_ids)
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    pieces = materialize(
        documents.selectExpr("bigint(doc_id) as doc_id", "text").mapInArrow(
            split_fn, schema
        )
    )
    histogram = dict(
        collect_bounded(pieces.groupBy("length").count(), capacity, "piece lengths")
    )
    # Each pattern at least halves one length's count, to below ``capacity``, so ``capacity`` alone bounds the slots.
    slots = broadcast(
        create_small_df(
            documents.sparkSession, _plan_slots(histogram, capacity), _SLOT_SCHEMA
        )
    )
    ranked = with_sorted_positions(pieces, ["length"], ["doc_id", "piece", "ids_crc32"])
    join_condition = expr(
        "length = slot_length and position >= first_rank and position < end_rank"
    )
    return ranked.join(slots, join_condition).selectExpr(
        *pieces.columns,
        "first_bin + (position - first_rank) div per_bin as sequence_id",
        "first_offset + (position - first_rank) % per_bin * length as offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for the attention mask."""
    grouped = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list((offset, doc_id, ids))) as parts")
    )
    return grouped.selectExpr(
        "sequence_id",
        "flatten(parts.ids) as ids",
        "parts.doc_id as doc_ids",
        "parts.offset as offsets",
    )
