"""Per-batch metrics for streaming jobs: throughput, state size, and invalid or dropped rows."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress


def with_tick_metrics(ticks: DataFrame) -> DataFrame:
    """Attach data quality metrics to decoded ticks, since the jobs skip invalid ticks without failing."""
    return ticks.observe(
        "ticks",
        F.count_if("is_malformed").alias("malformed"),
        F.count_if(F.isnull("timestamp")).alias("without_time"),
        F.count_if(F.isnull("price")).alias("without_price"),
    )


def build_batch_report(progress: StreamingQueryProgress) -> dict[str, Any]:
    """Return a batch's metrics as a flat dict for logging or export to a metrics system.

    ``dropped_as_late`` is counted at the stateful operators, after duplicates and windows have been pre-aggregated.
    """
    observed_metrics = {
        f"{group}_{name}": value
        for group, metrics in progress.observedMetrics.items()
        for name, value in metrics.asDict().items()
    }
    return {
        "job": progress.name,
        "batch": progress.batchId,
        "seconds": progress.batchDuration / 1000,
        "input_rows": progress.numInputRows,
        "watermark": progress.eventTime.get("watermark"),
        "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
        "dropped_as_late": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
        **observed_metrics,
    }
