"""Builders for small input tables with edge cases. All payments, devices, runs and SQL statements are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringwatch import schema

DAY = 86_400
WEEK = 7 * DAY
NOON = datetime(2025, 3, 1, 12)

# Split features and candidate thresholds for the synthetic forest. v339 has no training values; `gone` is not a column.
SPLIT_THRESHOLDS = {
    "transactionamt": (20.0, 60.0, 150.0),
    "c1": (0.0, 1.0, 2.5),
    "v1": (-0.5, 0.0, 0.7),
    "id_01": (-10.0, -5.0),
    "degree": (0.0, 2.0, 20.0),
    "component_size": (1.0, 10.0),
    "productcd": (-1.0, 1.0, 2.0),
    "v339": (-1.0, 1.0),
    "gone": (0.0,),
}


def get_table_schema(name: str) -> StructType:
    return StructType.fromDDL(schema.to_ddl(schema.INPUT_TABLES[name]))


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the input table ``name`` as an Arrow table, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(get_table_schema(name)))


def make_df(
    spark: SparkSession,
    name: str,
    rows: Iterable[Mapping],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    df_schema = StructType(
        [
            field
            for field in get_table_schema(name)
            if columns is None or field.name in columns
        ]
    )
    return spark.createDataFrame(
        make_arrow_table(name, rows).select(df_schema.names), df_schema
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_payment(
    transactionid: int, event_time: int | None = 0, card: int | None = None, **columns
) -> dict:
    return {
        "transactionid": transactionid,
        "isfraud": 0,
        "transactiondt": event_time,
        "card1": card,
    } | columns


def device(
    transactionid: int, name: str | None, kind: str | None = "mobile", **columns
) -> dict:
    return {
        "transactionid": transactionid,
        "devicetype": kind,
        "deviceinfo": name,
    } | columns


def make_landing_lines(
    name: str, lines: Sequence[str], hour: int = 0, first_line: int = 1
) -> list[dict]:
    """Build the ``landing_lines`` rows for one file."""
    feed = "identity" if "identity" in name else "transaction"
    delivery = {
        "file_name": name,
        "feed": feed,
        "delivered_at": NOON + timedelta(hours=hour),
    }
    return [
        delivery | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first_line)
    ]


def make_metric_point(
    run_id: str, metric: str, step: int, value: float, minute: int = 0
) -> dict:
    logged_at = NOON + timedelta(minutes=minute)
    return {
        "run_id": run_id,
        "metric": metric,
        "step": step,
        "metric_value": value,
        "logged_at": logged_at,
    }


def run(
    run_id: str,
    name: str | None = "trial",
    stage: str | None = "4-gnn",
    hour: int = 0,
    **columns,
) -> dict:
    return {
        "run_id": run_id,
        "experiment": "fraud-detection",
        "run_name": name,
        "stage": stage,
        "run_status": "FINISHED",
        "start_time": NOON + timedelta(hours=hour),
        "params": [],
    } | columns


def make_random_tree(
    tree_id: int, rng: random.Random, depth: int, stop_chance: float = 0.2
) -> dict:
    """Build a ``saved_forest`` row for a random tree in which features can repeat along a path."""
    tree = {
        name: [] for name in schema.INPUT_TABLES["saved_forest"] if name != "tree_id"
    }

    def build_subtree(remaining_depth: int) -> int:
        node = len(tree["left_child"])
        for name, value in zip(
            tree, (-1, -1, "", 0.0, rng.uniform(0.1, 9), rng.uniform(0, 9)), strict=True
        ):
            tree[name].append(value)
        if remaining_depth and (node == 0 or rng.random() > stop_chance):
            feature = rng.choice(sorted(SPLIT_THRESHOLDS))
            tree["split_feature"][node], tree["split_threshold"][node] = (
                feature,
                rng.choice(SPLIT_THRESHOLDS[feature]),
            )
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            tree["left_child"][node], tree["right_child"][node] = left, right
            for weights in (tree["legit_weight"], tree["fraud_weight"]):
                weights[node] = weights[left] + weights[right]
        return node

    build_subtree(depth)
    return {"tree_id": tree_id} | tree


def _make_edge_case_ledger(rng: random.Random) -> tuple[list[dict], list[dict]]:
    # IDs 0-199 share one card. The 50 in week 1 are linked; the 51 in week 2 exceed the group size limit and are not.
    event_times = (
        [WEEK + n for n in range(50)]
        + [2 * WEEK] * 51
        + [rng.randrange(3 * WEEK, 9 * WEEK) for _ in range(99)]
    )
    payments = [
        make_payment(txn_id, event_time, 1)
        for txn_id, event_time in enumerate(event_times)
    ]
    devices = [device(txn_id, "Till") for txn_id in (0, 1, 2, 50, 51)]

    # IDs 200-259 form a single path with alternating card and device edges.
    path = rng.sample(range(200, 260), 60)
    payments += [
        make_payment(txn_id, 4 * WEEK + pos, 100 + pos // 2)
        for pos, txn_id in enumerate(path)
    ]
    devices += [
        device(txn_id, f"Link {(pos + 1) // 2}") for pos, txn_id in enumerate(path)
    ]

    boundary_times = [
        None,
        -1,
        0,
        -DAY,
        -WEEK,
        -WEEK - 1,
        WEEK - 1,
        WEEK,
        6 * WEEK,
        7 * WEEK,
        7 * WEEK + 1,
    ]
    device_names = [
        None,
        "",
        "Slate",
        "slate",
        "Slate ",
        'Tab, 10"',
        "星砂",
        "x" * 3_000,
    ]
    for txn_id in range(300, 620):
        event_time = (
            rng.choice(boundary_times)
            if rng.random() < 0.4
            else rng.randrange(9 * WEEK)
        )
        payments.append(
            make_payment(
                txn_id, event_time, rng.choice([None, -5, 2**40, *range(2, 20)])
            )
        )
        if rng.random() < 0.5:
            devices.append(
                device(
                    txn_id,
                    rng.choice(device_names),
                    rng.choice([None, "", "mobile", "desktop"]),
                )
            )

    for row in payments:
        label = rng.choices([0, 1, None], [15, 4, 1])[0]
        is_late = row["transactiondt"] is None or row["transactiondt"] > 8 * WEEK
        row |= {
            "isfraud": label,
            "transactionamt": rng.choice(
                [
                    None,
                    0.0,
                    60.0,
                    1e9,
                    *(round(rng.uniform(1, 300), 2) for _ in range(12)),
                ]
            ),
            "productcd": rng.choice(
                [None, "W", "w", "nan", "missing", "Ｗ", "😀", *["New"] * is_late]
            ),
            "card2": rng.choice([None, 111.0, 222.0]),
            "card4": rng.choice([None, "aurelia", ""]),
            "addr1": rng.choice([None, *map(float, range(1, 9))]),
            "p_emaildomain": rng.choice(
                [None, "", "a.example", "A.Example", " a.example", "MÖWE.example"]
            ),
            "c1": rng.choice([None, 0.0, 1.0, 2.0, 3.0]),
            "m1": rng.choice([None, "T"]),
            "v1": rng.gauss(2.0 * (label or 0), 1),
            "v2": 0.1,
            "v3": 1e9 + rng.randrange(4),
            "v339": 5.0 if is_late else None,
        }
    for row in devices:
        row["id_01"] = rng.choice([None, -20.0, -10.0, -5.0, 0.0])

    payments += [
        make_payment(700, 5, 2, addr2=87.5),
        make_payment(701, 9 * WEEK + 30 * DAY, 2, isfraud=1, card5=-0.25),
    ]
    payments += rng.sample(payments, 30) + [payments[7]] * 40 + payments[-1:]
    devices += [device(900, "Orphan"), device(700, "Of a dropped payment")]
    devices += (
        rng.sample(devices, 15)
        + [devices[70] | {"id_38": "T"}, devices[71] | {"deviceinfo": "Other"}] * 2
    )
    return rng.sample(payments, len(payments)), rng.sample(devices, len(devices))


def _make_edge_case_deliveries() -> list[dict]:
    header = "TransactionID,isFraud,TransactionDT,TransactionAmt,card1,P_emaildomain,C1,V1,M1"
    first_file_lines = [
        header,
        f"1000,1,{WEEK + 60},12.5,1.0,NEW.example,2,0.3,T",
        f"50,0,{5 * WEEK},1e2,1,,oops,1e999,",
        f'1001,,{20 * WEEK},"7",3,"a,b",NA,-1,"say ""no"""',
        "",
        header,
        "1002,2,0,1,1,,,,",
        "1003,0,0.5,1,1,,,,",
        ",0,0,1,1,,,,",
        "1004,0,0,1,1,,,",
        '1005,0,0,1,1,"open,,,',
        "1006,0,,,,,,,",
    ]
    return [
        *make_landing_lines("transaction_a.csv", first_file_lines),
        *make_landing_lines(
            "transaction_b.csv",
            ["card1,Note,TRANSACTIONID", "4,x,1001", "5,y,1001", "9,z,210"],
        ),
        *make_landing_lines(
            "transaction_c.csv",
            [header, "1000,0,1,1,1,,,,", "1007,0,-1,1,2,,,,"],
            hour=-1,
        ),
        *make_landing_lines(
            "transaction_headless.csv", ["1008,0,0,1,1,,,,", ""], first_line=2
        ),
        *make_landing_lines("transaction_empty.csv", [header]),
        *make_landing_lines(
            "identity_a.csv",
            [
                "DeviceInfo,transactionid,id_01,DeviceType",
                '"Tab, 10""",1001,-7,mobile',
                "Till,52,,mobile",
                ",230,x,",
            ],
        ),
    ]


def _make_edge_case_runs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    names = [None, "rf_with_graph_features", "RF_with_graph_features", "gnn_v2_tuned"]
    values = [
        math.nan,
        -2.0,
        -0.5,
        0.0,
        0.3,
        0.30002,
        0.30004,
        0.5,
        0.78125,
        0.84375,
        0.1234567,
    ]
    runs, points = [], []
    for run_index in range(60):
        run_id = f"run{run_index:02d}"
        if run_index < 55:
            overrides = {
                "experiment": rng.choice(["fraud-detection", "study"]),
                "params": [
                    {"param_name": f"p{n}", "param_value": None}
                    for n in range(run_index % 3)
                ],
            }
            runs.append(
                run(
                    run_id,
                    rng.choice(names),
                    rng.choice([None, "3-baseline", "4-gnn"]),
                    run_index % 5,
                    **overrides,
                )
            )
        for _ in range(rng.choice([0, 5, 40])):
            metric = rng.choice(
                ["train_loss", "val_auc", "val_pr_auc", "val_pr_auc", "lr", "other"]
            )
            points.append(
                make_metric_point(
                    run_id,
                    metric,
                    rng.randrange(1, 12),
                    rng.choice(values),
                    rng.randrange(2),
                )
            )
        for metric in rng.choices(["test_auc", "test_pr_auc"], k=run_index % 6):
            points.append(
                make_metric_point(
                    run_id,
                    metric,
                    rng.randrange(2),
                    rng.choice(values),
                    rng.randrange(2),
                )
            )
    points += [
        make_metric_point("run03", "val_pr_auc", step, 0.25) for step in range(20, 90)
    ]
    return runs, points + rng.sample(points, 50)


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    prefixes = [
        "SELECT 1",
        " (select a",
        "with t as (select 1) select",
        "selected",
        "",
        "/* x */SeLeCt",
        "-- y\n",
        ";",
    ]
    fragments = [
        "'",
        '"',
        "'a;b'",
        '"drop"',
        "--",
        "\n",
        "/*",
        "*/",
        ";",
        " into ",
        " drop_it ",
        "copy ",
        "é",
        "\\",
        " / - ",
    ]
    requests = []
    for request_id in range(400):
        text = rng.choice(prefixes) + "".join(
            rng.choices(fragments, k=rng.randrange(5))
        )
        requests.append(
            {
                "request_id": request_id,
                "asked_at": NOON + timedelta(hours=rng.choice([0, 11.99, 12, 24 * 40])),
                "analyst": rng.choice([None, "kim", "Kim", "sam"]),
                "question": rng.choice([None, "", "How many?"]),
                "sql_text": None if request_id % 50 == 0 else text,
            }
        )
    requests[1]["sql_text"] = (
        "SELECT 1 WHERE a IN (" + "'v', /* c */ " * 5_000 + "0); DROP TABLE t"
    )
    return requests + rng.sample(requests, 40)
