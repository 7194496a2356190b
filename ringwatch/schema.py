"""Column names and SQL types of the input tables."""

# The core columns describe who paid what and when. Linking, lookups and analyst queries need only these.
CORE_TRANSACTION = {
    "transactionid": "bigint",
    "isfraud": "int",
    "transactiondt": "bigint",
    "transactionamt": "double",
    "productcd": "string",
    "card1": "bigint",
    "card2": "bigint",
    "card3": "bigint",
    "card4": "string",
    "card5": "bigint",
    "card6": "string",
    "addr1": "bigint",
    "addr2": "bigint",
    "dist1": "double",
    "dist2": "double",
    "p_emaildomain": "string",
    "r_emaildomain": "string",
}
CORE_IDENTITY = {
    "transactionid": "bigint",
    "devicetype": "string",
    "deviceinfo": "string",
}

# Schema of the cleaned core transaction table.
LEDGER_COLUMNS = CORE_TRANSACTION | {"transaction_day": "bigint"}

# Integer codes that the raw feed delivers as doubles.
CODE_COLUMNS = ("card2", "card3", "card5", "addr1", "addr2")
EMAIL_COLUMNS = ("p_emaildomain", "r_emaildomain")
DEVICE_COLUMNS = ("devicetype", "deviceinfo")
# Appended to an identity column whose name collides with a transaction column.
IDENTITY_SUFFIX = "_id"

# Per-transaction counts, time deltas in days, match flags and vendor features.
TRANSACTION_FEATURES = {
    f"{prefix}{number}": sql_type
    for prefix, count, sql_type in (
        ("c", 14, "double"),
        ("d", 15, "double"),
        ("m", 9, "string"),
        ("v", 339, "double"),
    )
    for number in range(1, count + 1)
}

_TEXT_SESSION_FEATURES = {12, 15, 16, 23, *range(27, 32), *range(33, 39)}
IDENTITY_FEATURES = {
    f"id_{number:02d}": "string" if number in _TEXT_SESSION_FEATURES else "double"
    for number in range(1, 39)
}

# Graph-derived features, and the string columns that are encoded as categorical model inputs.
GRAPH_FEATURES = ("degree", "clustering_coeff", "component_size")
CATEGORICAL_FEATURES = (
    "productcd",
    "card4",
    "card6",
    "devicetype",
    "p_emaildomain",
    "r_emaildomain",
)

NETWORK_PARAMETERS = (
    "own_1",
    "neighbor_1",
    "bias_1",
    "own_2",
    "neighbor_2",
    "bias_2",
    "head_weight",
    "head_bias",
)

RAW_CORE_TRANSACTION = CORE_TRANSACTION | dict.fromkeys(CODE_COLUMNS, "double")

INPUT_TABLES = {
    "raw_transactions": RAW_CORE_TRANSACTION | TRANSACTION_FEATURES,
    "raw_identity": {"transactionid": "bigint"} | IDENTITY_FEATURES | CORE_IDENTITY,
    "landing_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "delivered_at": "timestamp_ntz",
        "line_text": "string",
    },
    "saved_forest": {
        "tree_id": "bigint",
        "left_child": "array<int>",
        "right_child": "array<int>",
        "split_feature": "array<string>",
        "split_threshold": "array<double>",
        "legit_weight": "array<double>",
        "fraud_weight": "array<double>",
    },
    "saved_network": {"model_version": "bigint", "input_names": "array<string>"}
    | dict.fromkeys(NETWORK_PARAMETERS, "array<double>"),
    "experiment_runs": {
        "run_id": "string",
        "experiment": "string",
        "run_name": "string",
        "stage": "string",
        "run_status": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "params": "array<struct<param_name:string,param_value:string>>",
        "notes": "string",
    },
    "run_metrics": {
        "run_id": "string",
        "metric": "string",
        "step": "bigint",
        "metric_value": "double",
        "logged_at": "timestamp_ntz",
    },
    "sql_requests": {
        "request_id": "bigint",
        "asked_at": "timestamp_ntz",
        "analyst": "string",
        "question": "string",
        "sql_text": "string",
    },
    "saved_queries": {"query_id": "bigint", "title": "string", "sql_text": "string"},
    "analyst_questions": {"question_id": "bigint", "question": "string"},
    "checked_questions": {
        "example_id": "bigint",
        "question": "string",
        "checked_sql": "string",
    },
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())
