"""Compaction of the small folders created by appends, so that read performance does not degrade over time."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

from ringwatch.sources.warehouse import Table, Warehouse, parse_partition_id

MAX_FOLDERS_PER_PARTITION = 24


def compact_tables(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Compact the partitions of ``tables`` that exceed :data:`MAX_FOLDERS_PER_PARTITION`, leaving rows unchanged."""
    for table in tables:
        folders_by_partition = defaultdict(list)
        to_merge = []
        for folder in warehouse.folders(table):
            folders_by_partition[parse_partition_id(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > MAX_FOLDERS_PER_PARTITION:
                to_merge += folders[
                    -count_folders_to_merge(
                        [warehouse.files.size(folder) for folder in folders]
                    ) :
                ]
        if to_merge:
            with warehouse.draft() as draft:
                draft.replace_folders(
                    table, warehouse.read_folders(table, to_merge), to_merge
                )


def count_folders_to_merge(sizes: Sequence[int]) -> int:
    """Return how many of the newest folders to merge, given all folder sizes from oldest to newest.

    The merge starts at the oldest folder that is no larger than all newer folders combined. This limits write
    amplification: a row is rewritten only when its folder roughly doubles in size.
    """
    cumulative_sizes = accumulate(reversed(sizes))
    return max(
        [
            2,
            *(
                count
                for count, total in enumerate(cumulative_sizes, 1)
                if 2 * sizes[-count] <= total
            ),
        ]
    )
