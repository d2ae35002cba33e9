"""Epoch-aligned time bins and the six window sizes.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Published window labels and their durations in seconds, shortest first. Each duration evenly divides the next.
WINDOW_SECONDS = {"30s": 30, "1m": 60, "5m": 300, "15m": 900, "30m": 1800, "1h": 3600}
LABELS = tuple(WINDOW_SECONDS)

# A pane is a bin of the shortest window size: every window is a whole number of panes.
PANE_SECONDS = min(WINDOW_SECONDS.values())


def seconds_to_micros(seconds: int | Column) -> Column:
    """Convert seconds to microseconds, as a long column."""
    if isinstance(seconds, Column):
        return seconds.cast("long") * MICROS_PER_SECOND
    return F.expr(f"{seconds * MICROS_PER_SECOND:d}L")


def add_seconds(timestamp: Column | str, seconds: int | Column) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds_to_micros(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def bin_offset(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the offset of ``timestamp`` from the start of its bin, in microseconds."""
    return F.pmod(F.unix_micros(timestamp), seconds_to_micros(seconds))


def bin_start(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the start of the half-open bin ``[start, end)`` containing ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, seconds_to_micros(seconds))
    )


def bin_end(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the end of the half-open bin ``[start, end)`` containing ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    bin_micros = seconds_to_micros(seconds)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, bin_micros) + bin_micros
    )


def generate_bin_starts(
    start: Column | str, span_seconds: int | Column, step_seconds: int
) -> Column:
    """Return an array of timestamps ``step_seconds`` apart, covering ``[start, start + span_seconds)``."""
    stop = F.timestamp_micros(
        F.unix_micros(start) + seconds_to_micros(span_seconds) - 1
    )
    return F.sequence(start, stop, F.make_dt_interval(secs=F.lit(step_seconds)))


def time_id_sort_key(timestamp: Column | str, id_col: str) -> Column:
    """Build a decimal sort key that orders by ``timestamp``, then by the 64-bit ``id_col``.

    ``max_by`` with a struct key forces a sort aggregate, while a numeric key allows a hash aggregate.
    """
    return F.unix_micros(timestamp).cast("decimal(19, 0)") * F.lit(
        Decimal(2**64)
    ) + F.col(id_col)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        (F.unix_seconds(bin_start(timestamp, DAY)) / DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO-8601 in UTC, e.g. ``2025-01-02T03:04:05.000600+00:00``, omitting fractional seconds if zero."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)
    utc_string = (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    with_micros = F.rpad(utc_string, len("yyyy-mm-dd hh:mm:ss.ffffff"), "0")
    formatted = F.when(bin_offset(timestamp, 1) == 0, utc_string).otherwise(with_micros)
    return F.concat(F.replace(formatted, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def explode_windows() -> Column:
    """Generate one row per window size, with columns ``window`` (the label) and ``seconds``."""
    window_structs = ", ".join(
        f"named_struct('window', '{w}', 'seconds', {s})"
        for w, s in WINDOW_SECONDS.items()
    )
    return F.inline(F.expr(f"array({window_structs})"))


def window_seconds(label: Column | str) -> Column:
    """Look up a window's duration in seconds by its exact label; null if there is no match."""
    seconds_by_label = F.map_from_arrays(
        F.lit(list(LABELS)), F.lit(list(WINDOW_SECONDS.values()))
    )
    return F.try_element_at(seconds_by_label, label)


def window_label(seconds: Column | str) -> Column:
    """Look up a window's label by its duration in seconds; null if there is no match."""
    label_by_seconds = F.map_from_arrays(
        F.lit(list(WINDOW_SECONDS.values())), F.lit(list(LABELS))
    )
    return F.try_element_at(label_by_seconds, seconds)
