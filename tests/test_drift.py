"""Test drift statistics for high-cardinality features. All data is synthetic."""

import pytest
from pyspark.sql import GroupedData

from ringwatch.operators import statistics
from ringwatch.operators.feature_table import FeatureTable
from tests.support import index_by_key


def test_drift_aggregates_to_one_row_per_feature_and_split(spark, monkeypatch):
    def spy_agg(grouped_data, *exprs):
        summary_dfs.append(original_agg(grouped_data, *exprs))
        return summary_dfs[-1]

    summary_dfs, original_agg = [], GroupedData.agg
    monkeypatch.setattr(GroupedData, "agg", spy_agg)
    df = spark.range(0, 5_000, 1, 4).selectExpr(
        "case when id < 3000 then 'train' when id < 4500 then 'test' end as split",
        "exp(randn(1)) as smooth",
        "if(id % 5 = 0, null, 1e6 + id / 1e3) as gappy",
        "0.1d as constant",
        "if(id < 3000, null, id) as late",
    )
    drift = index_by_key(statistics.compute_drift(FeatureTable.pack(df)), "feature")
    assert max(summary_df.count() for summary_df in summary_dfs) == 2 * len(drift) == 8

    pandas_df = df.toArrow().to_pandas()
    for name in ("smooth", "gappy"):
        train, test = (
            pandas_df[name][pandas_df["split"] == split] for split in ("train", "test")
        )
        shift = (test.mean() - train.mean()) / train.std(ddof=0)
        expected = [
            train.isna().mean(),
            test.isna().mean(),
            train.mean(),
            test.mean(),
            shift,
        ]
        assert list(drift[name].values())[1:] == pytest.approx(expected, rel=1e-9)
    assert drift["constant"]["shift"] is None
    assert list(drift["late"].values()) == ["late", 1, 0, None, 3749.5, None]
