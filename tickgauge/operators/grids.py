"""Window functions over time series on a regular grid, such as one row per symbol and minute.

Such a series has a bounded number of rows per day, regardless of tick volume. Windows are therefore partitioned by
symbol and day, with just enough rows replicated across partition boundaries to keep the results exact.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickgauge.functions.timebins import DAY, bin_start, add_seconds

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def with_range_window(
    df: DataFrame, seconds: int, build_columns: WindowColumns
) -> DataFrame:
    """Add window columns that look back at most ``seconds`` in each symbol's series, or ahead if negative.

    The window is ordered by ``timestamp`` in epoch seconds, so ``rangeBetween`` takes seconds.
    """
    if abs(seconds) > DAY:
        raise ValueError(f"cannot look further than a day, but got {seconds} seconds")
    row_day = bin_start("timestamp", DAY)
    shifted_day = bin_start(add_seconds("timestamp", seconds), DAY)
    days = F.when(row_day == shifted_day, F.array(row_day)).otherwise(
        F.array(row_day, shifted_day)
    )
    window = Window.partitionBy("symbol", "_day").orderBy(F.unix_seconds("timestamp"))
    replicated = df.select("*", F.posexplode(days).alias("_copy", "_day"))
    return (
        replicated.withColumns(build_columns(window))
        .filter(F.col("_copy") == 0)
        .drop("_copy", "_day")
    )


def with_rows_window(
    df: DataFrame, num_rows: int, build_columns: WindowColumns, chunk: int = 30 * DAY
) -> DataFrame:
    """Add window columns that look back at most ``num_rows`` rows, regardless of time gaps.

    The series is partitioned into chunks of ``chunk`` seconds. A chunk's first ``num_rows`` rows depend on earlier
    chunks, so they are computed in a per-symbol boundary partition of each chunk's first and last ``num_rows`` rows.
    """
    chunked = df.withColumn("_chunk", bin_start("timestamp", chunk))
    chunk_window = Window.partitionBy("symbol", "_chunk").orderBy("timestamp")
    flagged = chunked.withColumns(
        {
            "_head": F.row_number().over(chunk_window) <= num_rows,
            "_tail": F.lead("timestamp", num_rows).over(chunk_window).isNull(),
        }
    )
    boundary_key = F.lit(None)
    partitions = F.when(
        F.col("_head") | F.col("_tail"), F.array("_chunk", boundary_key)
    ).otherwise(F.array("_chunk"))
    window = Window.partitionBy("symbol", "_lane").orderBy("timestamp")
    windowed = flagged.withColumn("_lane", F.explode(partitions)).withColumns(
        build_columns(window)
    )
    return windowed.filter(F.col("_head") == F.col("_lane").isNull()).drop(
        "_chunk", "_head", "_tail", "_lane"
    )
