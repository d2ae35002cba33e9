"""Test the poller against a file-backed ticker endpoint with synthetic symbols and quotes."""

import io
import json
from datetime import UTC, datetime
from urllib.error import HTTPError

import pytest

from tests.comparison import to_sorted_tuples
from tickgauge.operators.codec import decode_ticks
from tickgauge.sources.topics import FolderTopic, ResponseLog
from tickgauge.streaming import polling, stages


def test_logs_every_poll_and_extracts_ticks_from_quotes(spark, tmp_path, run):
    log = ResponseLog(str(tmp_path / "responses"))
    ticks_topic = FolderTopic(str(tmp_path / "ticks"))
    (tmp_path / "B C.json").write_text("<html>")
    started_at = datetime.now(UTC)
    for price in ("1.5", "2.5"):
        (tmp_path / "A.json").write_text(json.dumps({"symbol": "A", "price": price}))
        polling.start_polling(
            spark,
            f"{tmp_path.as_uri()}/{{symbol}}.json",
            ["A", "B C", "GONE"],
            log,
            run,
            pollers=2,
        )

    polls = log.read(spark).orderBy("poll_id").toArrow().to_pydict()
    assert polls["poll_id"] == list(range(6))
    assert polls["asked_symbol"] == ["A", "B C", "GONE"] * 2
    assert polls["body"][1:3] == ["<html>", None]
    assert len(set(polls["poller_id"])) == 2
    assert all(
        started_at <= fetched_at <= datetime.now(UTC)
        for fetched_at in polls["fetched_at"]
    )

    stages.start_extract(spark, log, ticks_topic, run.stage("extract"))
    assert to_sorted_tuples(
        decode_ticks(ticks_topic.read(spark)), "symbol", "price"
    ) == [("A", 1.5), ("A", 2.5)]


@pytest.mark.parametrize(
    ("failure", "logged"),
    [
        (
            HTTPError(
                "https://ticker.invalid", 429, "slow down", {}, io.BytesIO(b"wait \xff")
            ),
            (429, "wait \ufffd"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_fetch_handles_http_errors_and_timeouts_without_raising(
    monkeypatch, failure, logged
):
    def failing_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(polling, "urlopen", failing_urlopen)
    assert polling.fetch("https://ticker.invalid", 1.0) == logged
