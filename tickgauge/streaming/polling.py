"""Poll a price ticker over HTTP and write to the response log that the extract stage reads.

Each batch sends one request per symbol, distributed over ``pollers`` tasks. Every result is logged, including
errors and timeouts, because the extract stage is responsible for validation. A retried task polls again,
and the log keeps only the committed attempt.
"""

import time
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickgauge.sources.topics import ResponseLog
from tickgauge.streaming.runner import Run, start_query, to_folder

DEFAULT_INTERVAL = "5 seconds"

_RESPONSE_SCHEMA = "poll_id bigint, poller_id bigint, asked_symbol string, fetched_at bigint, http_status int, body string"


def start_polling(
    spark: SparkSession,
    url: str,
    symbols: Sequence[str],
    responses: ResponseLog,
    run: Run,
    pollers: int = 1,
    timeout: float = 4.0,
) -> StreamingQuery:
    """Request each symbol's price from ``url`` on every trigger, and append the responses to the response log.

    ``{symbol}`` in the URL is a placeholder for the symbol. A request times out after ``timeout`` seconds of inactivity.
    """
    if isinstance(symbols, str) or not symbols:
        raise ValueError("symbols must be a list of at least one symbol")

    def build_writer() -> DataStreamWriter:
        rate_stream = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=len(symbols), numPartitions=pollers
        )
        polls = rate_stream.select(
            F.col("value").alias("poll_id"),
            F.spark_partition_id().cast("long").alias("poller_id"),
            F.get(
                F.lit(list(symbols)), (F.col("value") % len(symbols)).cast("int")
            ).alias("asked_symbol"),
        )
        responses_df = polls.mapInPandas(
            partial(_fetch_responses, url=url, timeout=timeout), _RESPONSE_SCHEMA
        )
        return to_folder(
            responses_df.withColumn("fetched_at", F.timestamp_micros("fetched_at")),
            responses.path,
        )

    return start_query(
        spark, replace(run, interval=run.interval or DEFAULT_INTERVAL), [], build_writer
    )


def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the HTTP status and body, including for error responses, or ``(None, None)`` if no response arrives."""
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


def _fetch_responses(
    batches: Iterator[pd.DataFrame], url: str, timeout: float
) -> Iterator[pd.DataFrame]:
    for polls in batches:
        responses = [
            (
                *fetch(url.replace("{symbol}", quote(symbol, safe="")), timeout),
                time.time_ns() // 1000,
            )
            for symbol in polls["asked_symbol"]
        ]
        yield polls.join(
            pd.DataFrame(
                responses,
                index=polls.index,
                columns=["http_status", "body", "fetched_at"],
            )
        )
