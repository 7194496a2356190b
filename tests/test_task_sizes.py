"""Sort and aggregation stages scale their partition count with input size without changing results. Data is synthetic."""

import re

import pytest
from pyspark.sql import SparkSession

from ringwatch import execution
from ringwatch.operators import cleaning, metrics
from ringwatch.operators.components import compute_component_ids
from ringwatch.operators.matrix import Matrix
from ringwatch.plans.inputs import InputTables
from ringwatch.schema import GRAPH_FEATURES
from ringwatch.sources import catalog
from tests import builders
from tests.support import assert_same_rows, get_query_plan, collect_rows

FIXED_PARTITIONS = 2


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Return a session that uses :data:`FIXED_PARTITIONS` shuffle partitions unless the library requests more."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", FIXED_PARTITIONS)
    return test_session


@pytest.fixture
def task_bytes(monkeypatch):
    return lambda n_bytes: monkeypatch.setattr(
        execution, "SORT_BYTES_PER_TASK", n_bytes
    )


def get_shuffle_partition_counts(*plans: str, by: str = r"\w+") -> list[int]:
    """Return the partition count of each shuffle whose first key matches the regex ``by``."""
    return [
        int(n)
        for n in re.findall(
            rf"Exchange \w+partitioning\((?:{by})#.*, (\d+)\), ", "\n".join(plans)
        )
    ]


def write_skewed_feeds(output_dir, n_payments: int = 200) -> str:
    """Write skewed input tables: half of the payments use one card, and the rest use one card per four payments.

    Every third payment has a shared device.
    """
    return builders.write_tables(
        output_dir,
        raw_transactions=[
            builders.make_payment(n, card=n // 8 if n % 2 else -1, v7=n / 2)
            for n in range(n_payments)
        ],
        raw_identity=[
            builders.device(n, f"phone {n // 12}", id_01=n / 4)
            for n in range(0, n_payments, 3)
        ],
    )


@pytest.mark.parametrize(
    ("n_rows", "wanted"),
    [(1, None), (150, 150), (201, 200), (1_600, 200), (1_601, 1_601)],
)
def test_task_size_grows_eightfold_before_using_buffered_shuffle(
    session, task_bytes, n_rows, wanted
):
    task_bytes(8)
    assert (
        execution.estimate_sort_partitions(session.range(n_rows), n_values=1) == wanted
    )


def test_device_records_are_shuffled_once_to_match_payment_partitions(
    session, tmp_path, task_bytes
):
    task_bytes(4_000)
    candidates_df = (
        InputTables(session, write_skewed_feeds(tmp_path))
        .candidates(only=["v7", "id_01"])
        .rows
    )
    payment_partitions, *device_partitions = get_shuffle_partition_counts(
        get_query_plan(candidates_df)
    )
    assert (
        device_partitions == [payment_partitions]
        and payment_partitions > FIXED_PARTITIONS
    )
    expected = [(n, [n / 2, None if n % 3 else n / 4]) for n in range(200)]
    assert sorted(candidates_df["transactionid", "numbers"].collect()) == expected


@pytest.mark.parametrize(("last_name", "kept"), [("a", [1, 3, 4]), ("b", [1, 3])])
def test_detects_conflicts_in_repartitioned_records_and_skewed_ids(
    session, last_name, kept
):
    device_records = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, None),
        (3, "a"),
        *[(4, "a")] * 50,
        (4, last_name),
    ]
    raw_df = builders.make_df(
        session, "raw_identity", [builders.device(*record) for record in device_records]
    )
    cleaned_df = cleaning.clean_identity(raw_df, n_partitions=5)[
        "transactionid", "deviceinfo"
    ]
    assert "Union" in get_query_plan(cleaned_df)
    assert sorted(cleaned_df.collect()) == [(n, "a") for n in kept]


@pytest.fixture
def stored_plans(session, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame checkpointed in the test session."""

    def checkpoint_spy(df):
        if df.sparkSession is session:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    dataframe_cls = type(session.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


def test_linking_group_partitions_scale_with_payment_volume(
    session, tmp_path, task_bytes, stored_plans
):
    feeds = write_skewed_feeds(tmp_path)
    expected = collect_rows(InputTables(session, feeds).graph.edges())
    stored_plans.clear()
    task_bytes(4_000)
    assert_same_rows(InputTables(session, feeds).graph.edges(), expected)
    assert (
        min(get_shuffle_partition_counts(*stored_plans, by="transactionid"))
        > FIXED_PARTITIONS
    )
    assert (
        min(get_shuffle_partition_counts(*stored_plans, by="entity")) > FIXED_PARTITIONS
    )
    assert "row_number(), 51, Partial" in stored_plans[-1]


def test_graph_feature_join_partitions_scale_with_payment_volume(
    session, tmp_path, task_bytes
):
    feeds = write_skewed_feeds(tmp_path)
    expected = collect_rows(InputTables(session, feeds).graph.with_features())
    task_bytes(4_000)
    features_df = InputTables(session, feeds).graph.with_features()
    assert (
        min(get_shuffle_partition_counts(get_query_plan(features_df), by="groups"))
        > FIXED_PARTITIONS
    )
    assert_same_rows(features_df, expected)


def test_connected_component_partitions_scale_with_edge_count(
    session, task_bytes, stored_plans
):
    task_bytes(4_000)
    components_df = compute_component_ids(
        session.range(300).where("id % 30 > 0").selectExpr("id - 1 as a", "id as b")
    )
    assert (
        min(get_shuffle_partition_counts(*stored_plans, get_query_plan(components_df)))
        > FIXED_PARTITIONS
    )
    assert sorted(components_df.collect()) == [(n, n - n % 30) for n in range(300)]


def test_task_size_estimate_includes_device_features(session, tmp_path, task_bytes):
    task_bytes(4_000)
    inputs = InputTables(session, write_skewed_feeds(tmp_path))
    device_columns = [f"id_{n:02}" for n in range(1, 12)]
    narrow_counts, wide_counts = (
        get_shuffle_partition_counts(get_query_plan(inputs.candidates(columns).rows))
        for columns in (["v7"], ["v7", *device_columns])
    )
    assert min(wide_counts) > max(narrow_counts)


def make_tied_scores(session: SparkSession):
    """Build three weeks of scored payments, some unlabelled, where every second payment has the same score."""
    return session.range(600).selectExpr(
        "id % 21 as transaction_day",
        "if(id % 11 = 0, null, int(id % 5 = 0)) as isfraud",
        "if(id % 2 = 0, 0.25d, id * 37 % 601 / 601) as fraud_probability",
    )


def get_partition_counts_before_ranking(plan: str) -> list[int]:
    """Return the partition counts of the shuffles between the checkpointed scores and the running-sum window."""
    return get_shuffle_partition_counts(
        plan.partition("Window")[2].partition("Scan ExistingRDD")[0]
    )


def test_ranking_partitions_scale_with_score_count(session, task_bytes):
    scored_df = make_tied_scores(session)
    expected = collect_rows(metrics.compute_ranking_metrics(scored_df))
    task_bytes(8_000)
    metrics_df = metrics.compute_ranking_metrics(scored_df)
    assert (
        min(get_partition_counts_before_ranking(get_query_plan(metrics_df)))
        > FIXED_PARTITIONS
    )
    assert_same_rows(metrics_df, expected)


def test_weekly_ranking_partitions_scale_with_score_count(session, task_bytes):
    scored_df = make_tied_scores(session)
    expected = collect_rows(metrics.compute_weekly_metrics(scored_df))
    task_bytes(8_000)
    metrics_df = metrics.compute_weekly_metrics(scored_df)
    assert (
        min(get_partition_counts_before_ranking(get_query_plan(metrics_df)))
        > FIXED_PARTITIONS
    )
    assert_same_rows(metrics_df, expected)


def make_reverse_ordered_payments(session: SparkSession, n_payments: int) -> Matrix:
    """Build test payments whose timestamps decrease as their ids increase, with each amount equal to its timestamp."""
    payments_df = session.range(n_payments).selectExpr(
        "id as transactionid",
        f"{n_payments - 1} - id as transactiondt",
        f"double({n_payments - 1} - id) as transactionamt",
        "int(id % 2) as isfraud",
        *(f"0 as {name}" for name in GRAPH_FEATURES),
        "array(double(id)) as features",
    )
    return Matrix.of_vectors(payments_df, ["v7"])
