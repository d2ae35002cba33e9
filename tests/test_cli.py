"""Tests for the CLI and configuration file. All addresses and credentials are fake."""

from pathlib import Path

import pytest
from tickgauge import cli
from tickgauge.config import JOBS, Config, ConfigError
from tickgauge.plans.catalog import QUERIES
from tickgauge.plans.definitions import load_sql_definitions

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_describes_every_query_and_job(capsys):
    cli.main(["list"])
    listed_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    }
    assert listed_names == {*QUERIES, *JOBS}


def test_describe_prints_query_description_and_job_config_keys(capsys):
    cli.main(["describe", "moving_stats"])
    output = capsys.readouterr().out
    assert "One row per symbol and window" in output
    assert (
        "Keys: ticks, stats, checkpoint, drain, interval, lateness, console, packed"
        in output
    )


def test_readme_lists_every_query():
    readme = (EXAMPLES.parent / "README.md").read_text("utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_cluster_example_reads_credentials_from_environment(spark, monkeypatch):
    config = Config.load(EXAMPLES / "cluster.toml")
    monkeypatch.setenv("SHARED", "hdfs://storage.invalid/ticks")
    monkeypatch.setenv("KAFKA_SERVERS", "broker.invalid:9092")
    monkeypatch.setenv("TICKER_URL", "https://ticker.invalid/price?symbol={symbol}")
    monkeypatch.delenv("MONGODB_URI", raising=False)
    with pytest.raises(ConfigError, match="MONGODB_URI is not set"):
        config.bind(spark, "load")
    monkeypatch.setenv("MONGODB_URI", "mongodb://store.invalid")
    assert all(callable(config.bind(spark, job)) for job in config.document["jobs"])


@pytest.mark.parametrize(
    ("job", "topic", "complaint"),
    [
        ({"kind": "trail"}, {}, "no known job kind"),
        ({"ticks": "other", "checkpoint": "c"}, {}, r"no known entry of \[topics\]"),
        ({"ticks": "feed"}, {}, "checkpoint"),
        ({"ticks": "feed", "checkpoint": "c", "colour": 1}, {}, "colour"),
        (
            {"ticks": "feed", "checkpoint": "c"},
            {"start": "newest"},
            "'earliest' or 'latest'",
        ),
    ],
)
def test_invalid_config_raises_before_job_starts(spark, job, topic, complaint):
    config = Config(
        {"topics": {"feed": {"path": "somewhere"} | topic}, "jobs": {"tail": job}}
    )
    with pytest.raises(ConfigError, match=complaint):
        config.bind(spark, "tail")
