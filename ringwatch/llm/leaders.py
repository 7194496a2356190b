"""Top-k selection per query, first within a task and then across tasks. Ties are broken by the smaller id."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.llm.batches import run_starts

MIN_ID = np.iinfo(np.int64).min


class TopKAccumulator:
    """Track the top ``k`` matches that outrank each query's threshold. Queries are indexed from 0.

    A threshold is a score and a tie-breaking id, for example those of the k-th match from an earlier search.
    """

    def __init__(
        self,
        k: int,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray | None = None,
    ):
        self._floors = threshold_scores[:, None]
        self._floor_ids = (
            np.full(len(threshold_scores), MIN_ID)
            if threshold_ids is None
            else threshold_ids
        )[:, None]
        self._scores, self._ids = self._floors.repeat(
            k, axis=1
        ), self._floor_ids.repeat(k, axis=1)
        self._waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._n_waiting = 0

    @property
    def kth_scores(self) -> np.ndarray:
        """Per query, the score below which a match cannot enter the top k."""
        return self._scores[:, -1]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer candidate matches. The top k and k-th scores update once the buffer size reaches the query count."""
        kth_scores = self.kth_scores[queries]
        accepted = np.flatnonzero(
            (scores > kth_scores)
            | ((scores == kth_scores) & (ids < self._ids[queries, -1]))
        )
        if len(accepted):
            self._waiting.append((queries[accepted], ids[accepted], scores[accepted]))
            self._n_waiting += len(accepted)
            if self._n_waiting >= len(self._scores):
                self._rank()

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of each query's top matches."""
        if self._waiting:
            self._rank()
        is_match = (self._scores != self._floors) | (self._ids != self._floor_ids)
        return np.nonzero(is_match)[0], self._ids[is_match], self._scores[is_match]

    def _rank(self) -> None:
        updated_queries = np.unique(
            np.concatenate([queries for queries, _, _ in self._waiting])
        )
        k = self._scores.shape[1]
        current = (
            updated_queries.repeat(k),
            self._ids[updated_queries].ravel(),
            self._scores[updated_queries].ravel(),
        )
        queries, ids, scores = map(
            np.concatenate, zip(current, *self._waiting, strict=True)
        )
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[run_starts(queries[order])[:, None] + np.arange(k)]
        self._scores[updated_queries], self._ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
        self._waiting, self._n_waiting = [], 0


def select_top_k_matches(
    matches: DataFrame, query_col: str, match_col: str, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches as ``(query_col, rank, match_col, score)``.

    Each partition shuffles at most ``k`` rows per query.
    """
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), match_col)
    )
    return matches.select(query_col, rank.alias("rank"), match_col, "score").where(
        F.col("rank") <= k
    )
