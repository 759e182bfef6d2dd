"""Streaming aggregation of weekly interest signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.signals import (
    SERVICE,
    SIGNAL_KEYS,
    ActivityLogs,
    Catalogs,
    categorize_logs,
)
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.versions import VersionedTable
from footfall.streaming.runtime import start_micro_batches, upsert_batch


class LiveInterestSignals:
    """Maintains ``interest_signals`` in ``<output>/signals`` from three log streams and static catalogs.

    A single stateful aggregation tracks each signal's running total and the distinct ads or product groups counted
    for its category. There is no watermark because late data is always accepted. Only changed signals are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        catalogs: Catalogs,
        rules: InterestRules = DEFAULT_INTEREST_RULES,
    ) -> None:
        self._output = output
        self._catalogs = catalogs
        self._rules = rules
        self._table = VersionedTable(
            spark,
            f"{output}/signals",
            "week date, uida string, category string, type string, ck bigint",
            keys=SIGNAL_KEYS,
        )

    def start(
        self, logs: ActivityLogs, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the three log streams. Without ``trigger_interval``, process available data and stop."""
        categorized_logs = categorize_logs(logs, self._catalogs, self._rules)
        activity_df = categorized_logs.service.withColumn(
            "item", F.lit(None).cast("string")
        )
        for clicks_df in (categorized_logs.shopping, categorized_logs.ads):
            activity_df = activity_df.unionByName(
                clicks_df.withColumn("item", F.to_json(F.struct("item")))
            )

        weighted_distinct_count = F.size(F.collect_set("item")) * F.max("amount")
        signal_value = F.when(F.col("type") == SERVICE, F.sum("amount")).otherwise(
            weighted_distinct_count
        )
        signals_df = activity_df.groupBy(*SIGNAL_KEYS).agg(signal_value.alias("ck"))
        return start_micro_batches(
            signals_df, self.process, self._output, trigger_interval, mode="update"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self._table, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()
