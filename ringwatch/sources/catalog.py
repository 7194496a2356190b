"""Definitions of the warehouse tables written by the batch jobs."""

from ringwatch.functions.periods import DAYS_PER_WEEK
from ringwatch.sources.warehouse import Table

WEEK_EXPR = f"floor(transaction_day / {DAYS_PER_WEEK})"

TRANSACTIONS = Table(
    "transactions",
    "ingest",
    period=WEEK_EXPR,
    lookups=("card1", "addr1", "p_emaildomain"),
)
IDENTITY = Table(
    "identity", "ingest", key=("transactionid",), lookups=("transactionid",)
)
TRANSACTIONS_FULL = Table(
    "transactions_full", "ingest", key=("transactionid",), rarely_changed=True
)
IDENTITY_FULL = Table(
    "identity_full", "ingest", key=("transactionid",), rarely_changed=True
)
QUARANTINED_TRANSACTIONS = Table("quarantined_transactions", "ingest")
QUARANTINED_IDENTITY = Table("quarantined_identity", "ingest")
QUARANTINED_LINES = Table(
    "quarantined_lines", "ingest-files", key=("file_name", "line_no", "delivered_at")
)

# Per feed, the latest delivered line for each ID and column layout. Retained when the raw feeds are re-ingested.
DELIVERED_LINES_BY_FEED = {
    feed: Table(f"delivered_{feed}_lines", "merge", key=("transactionid", "layout"))
    for feed in ("transaction", "identity")
}
# Days for which the graph is out of date relative to the ledger.
STALE_DAYS = Table("stale_days", "merge")

GRAPH_NODES = Table("graph_nodes", "graph", period="time_bucket")
GRAPH_EDGES = Table("graph_edges", "graph", period="time_bucket")
GRAPH_FEATURES = Table("graph_features", "graph", period="time_bucket")

CARD_NODES = Table("card_nodes", "cards")
CARD_EDGES = Table("card_edges", "cards")
CARD_FEATURES = Table("card_features", "cards")

# These four tables store every saved forest, identified by model_version.
FOREST = Table("forest", "baseline")
FOREST_INPUTS = Table("forest_inputs", "baseline")
FOREST_CODES = Table("forest_codes", "baseline")
FOREST_BACKGROUND = Table("forest_background", "baseline")

FOREST_COMPARISON = Table("forest_comparison", "baseline")
# Imputed vectors repeat long sequences of medians, which zstd compresses much better than Snappy.
FOREST_MATRIX = Table("forest_matrix", "baseline", compression="zstd")
TRAIN_MATRIX = Table("train_matrix", "baseline")
TEST_MATRIX = Table("test_matrix", "baseline")
FRAUD_SCORES = Table("fraud_scores", "scores")
PROMOTION = Table("promotion", "promote")

NETWORK = Table("network", "network")
NETWORK_INPUTS = Table("network_inputs", "network")
NETWORK_CODES = Table("network_codes", "network")
NETWORK_CHECKPOINT = Table("network_checkpoint", "network")
NETWORK_SCORES = Table("network_scores", "network")

RUNS = Table("runs", "runs", key=("run_id",))
METRIC_HISTORY = Table("metric_history", "runs")
UNMATCHED_POINTS = Table("unmatched_points", "runs")

FEATURE_IMPORTANCE = Table("feature_importance", "explain")
EXPLAINED_CASES = Table("explained_cases", "explain")
CASE_EXPLANATIONS = Table("case_explanations", "explain")

QUERY_RESULTS = Table("query_results", "saved-queries")
QUERY_REFUSALS = Table("query_refusals", "saved-queries")
ANSWERS = Table("answers", "questions")
QUESTION_LOG = Table("question_log", "questions")
