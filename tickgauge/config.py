"""TOML configuration for jobs and their sources, sinks and checkpoints.

``[topics.NAME]`` and ``[stores.NAME]`` define connections. ``[jobs.NAME]`` defines a job: its ``kind`` and the
arguments for the function registered in ``JOBS``. ``[spark]`` holds session settings. ``${NAME}`` in a string
value is expanded from the environment, which keeps credentials out of the file.
"""

import inspect
import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tickgauge.jobs import cleanup, compaction, scores, stats, ticks
from tickgauge.models import (
    backtest,
    bad_ticks,
    forecast,
    joint_outliers,
    regimes,
    trading,
    value_at_risk,
)
from tickgauge.models.base import ModelParameters
from tickgauge.operators import anomalies
from tickgauge.operators.ingest import archive_to_ticks, filter_valid_ticks
from tickgauge.sources import schemas
from tickgauge.sources.stores import FolderStore, MongoStore, Store
from tickgauge.sources.topics import FolderTopic, KafkaTopic, ResponseLog, Topic
from tickgauge.streaming import (
    alerts,
    bars,
    last_closed,
    late_ticks,
    live_tables,
    monitors,
    polling,
    screening,
    stages,
    waits,
)
from tickgauge.streaming.runner import Run

JOBS: dict[str, Callable[..., Any]] = {
    "poll": polling.start_polling,
    "extract": stages.start_extract,
    "moving_stats": stages.start_moving_stats,
    "zscores": stages.start_zscores,
    "load": stages.start_load,
    "all_stages": stages.start_all_stages,
    "tail": stages.start_tail,
    "last_closed_zscores": last_closed.start_last_closed_zscores,
    "last_closed_messages": last_closed.start_last_closed_messages,
    "stats_with_late_ticks": late_ticks.start_stats_with_late_ticks,
    "dedup": monitors.start_dedup,
    "sliding_stats": monitors.start_sliding_stats,
    "sessions": monitors.start_sessions,
    "bars": bars.start_bars,
    "drift_signals": bars.start_drift_signals,
    "latest_prices": live_tables.start_latest_prices,
    "open_windows": live_tables.start_open_windows,
    "cardinality": live_tables.start_cardinality,
    "import_scores": live_tables.import_scores,
    "score_upserts": live_tables.start_score_upserts,
    "compact_live_table": live_tables.compact_live_table,
    "alerts": alerts.start_alerts,
    "waits": waits.start_waits,
    "train_screen": screening.train_screen,
    "screening": screening.start_screening,
    "land_ticks": ticks.land_ticks,
    "validate_ticks": ticks.validate_ticks,
    "import_archive": ticks.import_archive,
    "merge_into_archive": ticks.merge_into_archive,
    "clean_archive": cleanup.clean_archive,
    "backfill_stats": stats.backfill_stats,
    "refresh_stats": stats.refresh_stats,
    "compact_stats": stats.compact_stats,
    "repack_stats": stats.repack_stats,
    "publish_archived_stats": stats.publish_archived_stats,
    "backfill_scores": scores.backfill_scores,
    "republish_scores": scores.republish_scores,
    "expire_scores": scores.expire_scores,
    "load_documents": compaction.load_documents,
    "compact_documents": compaction.compact_documents,
    "report_alerts": anomalies.multi_window_alerts,
    "report_episodes": anomalies.anomaly_episodes,
    "report_incidents": anomalies.incidents,
    "report_top_anomalies": anomalies.top_anomalies,
    "report_calibration": anomalies.calibration,
    "report_drift": anomalies.score_drift,
    "report_thresholds": anomalies.alert_thresholds,
    "backtest_thresholds": backtest.backtest_thresholds,
    "backtest_trades": trading.backtest_trades,
    "backtest_value_at_risk": value_at_risk.backtest_value_at_risk,
    "train_bad_ticks": bad_ticks.train_and_score,
    "score_bad_ticks": bad_ticks.score_ticks,
    "train_forecast": forecast.train_and_forecast,
    "forecast": forecast.forecast_next,
    "train_regimes": regimes.train_and_assign,
    "assign_regimes": regimes.assign_regimes,
    "train_joint_outliers": joint_outliers.train_and_flag,
    "flag_joint_outliers": joint_outliers.flag_outliers,
}
TOPIC_KINDS = {"folder": FolderTopic, "kafka": KafkaTopic}
STORE_KINDS = {"folder": FolderStore, "mongodb": MongoStore}

# DataFrame arguments are configured as paths, and the parameter name determines the read schema. ``store`` may
# also refer to an entry in [stores].
_TABLE_SCHEMAS = {
    "archive": schemas.ARCHIVED_TICK_SCHEMA,
    "ticks": schemas.ARCHIVED_TICK_SCHEMA,
    "store": schemas.STORED_SCORE_SCHEMA,
    "verdicts": schemas.VERDICT_SCHEMA,
}


class ConfigError(ValueError):
    """Raised when the configuration is unreadable or invalid."""


@dataclass(frozen=True, repr=False)
class Config:
    """A parsed configuration file."""

    document: Mapping[str, Any]

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load the configuration from a TOML file."""
        try:
            return cls(tomllib.loads(Path(path).read_text("utf-8")))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error

    def spark_settings(self) -> dict[str, Any]:
        """Return the ``[spark]`` section with environment variables expanded."""
        return _expand_env_vars(self.document.get("spark", {}))

    def bind(self, spark: SparkSession, job_name: str) -> Callable[[], Any]:
        """Resolve and validate the job's arguments, and return a callable that runs it."""
        settings = self._section("jobs", job_name)
        function = _resolve_choice(JOBS, settings.pop("kind", job_name), "job kind")
        signature = inspect.signature(function)
        for name, parameter in signature.parameters.items():
            if parameter.annotation is SparkSession:
                settings[name] = spark
            elif parameter.annotation is Run:
                run_kwargs = {
                    field.name: settings.pop(field.name)
                    for field in fields(Run)
                    if field.name in settings
                }
                settings[name] = _call_with_config(Run, run_kwargs, f"jobs.{job_name}")
            elif name in settings:
                settings[name] = self._argument(
                    spark, name, parameter.annotation, settings[name]
                )
        _call_with_config(signature.bind, settings, f"jobs.{job_name}")
        return lambda: function(**settings)

    def _argument(
        self, spark: SparkSession, name: str, annotation: Any, value: Any
    ) -> Any:
        if annotation == Topic:
            return self._connection("topics", value, TOPIC_KINDS)
        if annotation == Store:
            return self._connection("stores", value, STORE_KINDS)
        if annotation is ResponseLog:
            return _call_with_config(
                ResponseLog, {"path": value} if isinstance(value, str) else value, name
            )
        if annotation is DataFrame:
            return self._table(spark, name, value)
        if inspect.isclass(annotation) and issubclass(annotation, ModelParameters):
            return annotation.load(spark, value)
        return value

    def _table(self, spark: SparkSession, name: str, source: str) -> DataFrame:
        if name == "store" and source in self.document.get("stores", {}):
            return self._connection("stores", source, STORE_KINDS).history(spark)
        df = spark.read.schema(_TABLE_SCHEMAS[name]).parquet(source)
        return filter_valid_ticks(archive_to_ticks(df)) if name == "ticks" else df

    def _connection(self, group: str, name: str, kinds: Mapping[str, type]) -> Any:
        settings = self._section(group, name)
        return _call_with_config(
            _resolve_choice(kinds, settings.pop("kind", "folder"), "kind"),
            settings,
            f"{group}.{name}",
        )

    def _section(self, group: str, name: str) -> dict[str, Any]:
        return _expand_env_vars(
            _resolve_choice(self.document.get(group, {}), name, f"entry of [{group}]")
        )


def get_job_keys(function: Callable[..., Any]) -> list[str]:
    """Return the config keys accepted by a job function, excluding ``kind``."""
    keys = []
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is Run:
            keys += [field.name for field in fields(Run)]
        elif parameter.annotation is not SparkSession:
            keys.append(name)
    return keys


def _resolve_choice(choices: Mapping[str, Any], name: str, description: str) -> Any:
    if name not in choices:
        raise ConfigError(
            f"{name!r} is no known {description}; choose from: {', '.join(choices) or 'none'}"
        )
    return choices[name]


def _call_with_config(
    function: Callable[..., Any], kwargs: Mapping[str, Any], section: str
) -> Any:
    try:
        return function(**kwargs)
    except (TypeError, ValueError) as error:
        raise ConfigError(f"[{section}]: {error}") from error


def _expand_env_vars(value: Any) -> Any:
    """Return ``value`` with ``${NAME}`` placeholders expanded, without modifying the original."""

    def get_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise ConfigError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", get_env_var, value) if isinstance(value, str) else value
    )
