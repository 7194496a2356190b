"""Score incoming payments with a forest model and raise fraud alerts."""

from pyspark.sql import DataFrame

from ringwatch.functions.measures import predicted_fraud
from ringwatch.models.forest import Forest
from ringwatch.operators import cleaning
from ringwatch.operators.feature_table import FeatureTable
from ringwatch.operators.features import Preparation
from ringwatch.operators.forest import score
from ringwatch.schema import GRAPH_FEATURES
from ringwatch.sources.warehouse import Table, Warehouse
from ringwatch.streaming.base import PAYMENT_BUCKET, StreamJob

ALERTS = Table(
    "alerts", "stream alerts", period=PAYMENT_BUCKET, lookups=("transactionid",)
)
DEVICE_LOOKUP = Table(
    "alert_devices", "stream alerts", period=PAYMENT_BUCKET, lookups=("transactionid",)
)
GRAPH_LOOKUP = Table(
    "alert_graph_features",
    "stream alerts",
    period=PAYMENT_BUCKET,
    lookups=("transactionid",),
)


class AlertStream(StreamJob):
    """Raises one alert for each payment that the forest classifies as fraud."""

    name = "alerts"

    def __init__(
        self,
        warehouse: Warehouse,
        forest: Forest,
        preparation: Preparation,
        identity: DataFrame,
        graph_features: DataFrame,
    ):
        """Write model inputs from the cleaned ``identity`` and ``graph_features``, partitioned by ID range."""
        super().__init__(warehouse)
        self._forest = forest
        self._preparation = preparation
        identity_columns = [
            name
            for name in identity.columns
            if name in ("transactionid", *preparation.names)
        ]
        graph_lookup = graph_features.select("transactionid", *GRAPH_FEATURES)
        with warehouse.draft() as draft:
            draft.replace_all(
                {
                    DEVICE_LOOKUP: identity.select(*identity_columns),
                    GRAPH_LOOKUP: graph_lookup,
                }
            )

    def changes(self, batch: DataFrame) -> dict[Table, DataFrame]:
        keys = ["transactionid"]
        feature_names = self._preparation.names
        cleaned = FeatureTable.pack(batch, feature_names).transform(
            cleaning.clean_transactions
        )
        payments = cleaned.transform(lambda df: self.unseen(ALERTS, df, keys))
        identity, graph_features = (
            self.stored_matches(table, payments.rows, keys)
            for table in (DEVICE_LOOKUP, GRAPH_LOOKUP)
        )
        inputs = payments.with_identity(
            FeatureTable.pack(identity, feature_names)
        ).with_graph_features(graph_features)
        matrix = self._preparation.apply(inputs).keeping(
            "transactionid", "card1", "transactionamt"
        )
        return {ALERTS: score(matrix, self._forest).where(predicted_fraud() == 1)}
