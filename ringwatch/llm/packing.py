"""Pack document pieces into as few training sequences as possible, without splitting any piece.

Spark computes a histogram of piece lengths, :mod:`packing_plan` turns it into layouts, and each piece is assigned a
slot based on its global rank. The size of the plan scales with the sequence length, not with the corpus.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.errors import InvalidDataError
from ringwatch.execution import ScratchDir, collect_bounded, create_literal_df
from ringwatch.functions.randomness import SEED, lot
from ringwatch.llm.expressions import unique_column_name
from ringwatch.llm.packing_plan import Layout, plan_layouts
from ringwatch.operators.ordering import with_position

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, n_sequences bigint, offset bigint, "
    "from_pattern boolean"
)


def pack_pieces(
    pieces_df: DataFrame, sequence_length: int, seed: int = SEED
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``from_pattern`` to ``pieces_df(doc_id, piece, length)``.

    Sequence ids start at 0, and the pieces of a sequence are contiguous from offset 0. Every row gets its own slot,
    including duplicate rows and null ids. Pieces of equal length are ordered randomly by ``seed``, and range
    partitioning on that order spreads frequent lengths across tasks. A length outside 1 to ``sequence_length``
    raises an error. ``pieces_df`` is materialized and shuffled, so drop unneeded columns first.
    """
    rank_col = unique_column_name(pieces_df, "rank")
    slots_col = unique_column_name(pieces_df, "seats")
    rank = F.col(rank_col)
    slots = F.col(slots_col)
    length = F.col("length")
    with ScratchDir(pieces_df.sparkSession) as scratch:
        staged_df = scratch.table(pieces_df)
        histogram = _compute_length_histogram(staged_df, sequence_length)
        ranked_df = with_position(
            staged_df, [length, lot(seed, "doc_id", "piece")], rank_col
        )

    plan_df = create_literal_df(
        pieces_df.sparkSession, _seats(plan_layouts(histogram), histogram), _SLOT_SCHEMA
    )
    assigned_df = ranked_df.join(
        F.broadcast(plan_df.select(F.struct("*").alias(slots_col))),
        (length == slots.length) & (rank >= slots.first_rank) & (rank < slots.end_rank),
    )
    # Assign round-robin so that adjacent ranks, such as copies of a document, go to different sequences.
    slot_index = rank - slots.first_rank
    return assigned_df.withColumns(
        {
            "sequence_id": slots.first_sequence + slot_index % slots.n_sequences,
            "offset": slots.offset
            + F.call_function("div", slot_index, slots.n_sequences) * length,
            "from_pattern": slots.from_pattern,
        }
    ).drop(rank_col, slots_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one training row per sequence from packed pieces, which must still have their ``ids`` column.

    Each row has the concatenated ``ids`` of its pieces, plus ``doc_ids`` and ``lengths`` for building attention masks.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(parts)
    return sequences_df.select(
        "sequence_id",
        token_ids,
        F.expr("parts.doc_id as doc_ids"),
        F.expr("parts.length as lengths"),
    )


def _compute_length_histogram(pieces_df: DataFrame, sequence_length: int) -> np.ndarray:
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in collect_bounded(
        pieces_df.groupBy("length").count(), sequence_length, "lengths of pieces"
    ):
        if length is None or not 1 <= length <= sequence_length:
            raise InvalidDataError(
                f"A piece of length {length} does not fit a sequence of {sequence_length}."
            )
        histogram[length] = count
    return histogram


def _seats(layouts: list[Layout], histogram: np.ndarray) -> Iterator[tuple]:
    """Yield one row per run in each layout, with the range of piece ranks assigned to it."""
    next_rank = (np.cumsum(histogram) - histogram).tolist()
    first_sequence = 0
    for n_sequences, runs, from_pattern in layouts:
        offset = 0
        for length, n_pieces in runs:
            first_rank = next_rank[length]
            next_rank[length] += n_sequences * n_pieces
            yield length, first_rank, next_rank[
                length
            ], first_sequence, n_sequences, offset, from_pattern
            offset += length * n_pieces
        first_sequence += n_sequences
