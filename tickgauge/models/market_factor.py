"""Compute the market factor: the first principal component of all symbols' standardized minute returns.

MLlib's Lanczos solver runs on a cached matrix with one sparse row per minute. Only the loadings vector is collected
to the driver, at eight bytes per symbol.
"""

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgauge.operators.market import (
    summarize_returns,
    standardized,
    materialize_returns,
)
from tickgauge.operators.series import Series, total
from tickgauge.scratch import Scratch, cached, materialize


def compute_market_factor(ticks: DataFrame) -> DataFrame:
    """Return each symbol's factor ``loading`` and the factor's explained variance ratio, ``explained_share``.

    Missing returns are treated as 0. The loadings vector has unit norm and a non-negative sum.
    """
    returns = materialize_returns(ticks)
    symbol_stats = materialize(
        summarize_returns(returns).withColumn("place", F.monotonically_increasing_id()),
        "profiles",
    )
    indexed_stats = materialize(
        Series(symbol_stats, [], ["place"]).scan(before={"index": total(F.lit(1))}),
        "profiles",
    )
    num_symbols, trace = symbol_stats.agg(
        F.count("*"), F.sum(F.col("return_count") - 1)
    ).first()
    eigenvector, eigenvalue = (
        _first_principal_component(standardized(returns, indexed_stats), num_symbols)
        if num_symbols
        else (np.empty(0), 0.0)
    )
    loadings = pa.table(
        {
            "index": np.arange(num_symbols),
            "loading": -eigenvector if eigenvector.sum() < 0 else eigenvector,
        }
    )
    symbol_loadings = indexed_stats.join(
        ticks.sparkSession.createDataFrame(loadings), "index"
    )
    return symbol_loadings.select(
        "symbol",
        "return_count",
        "loading",
        F.lit(eigenvalue / (trace or 1)).alias("explained_share"),
    )


def _first_principal_component(
    scores: DataFrame, num_symbols: int
) -> tuple[np.ndarray, float]:
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("index").cast("int").alias("index"), "score"))
    )
    sparse_vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(num_symbols).alias("size"),
        entries["index"].alias("indices"),
        entries["score"].alias("values"),
    )
    minute_vectors = (
        scores.groupBy("timestamp").agg(sparse_vector.alias("row")).select("row")
    )
    with Scratch() as scratch:
        with cached(
            scratch.materialize(
                minute_vectors, "minutes", read_as=StructType().add("row", VectorUDT())
            )
        ) as rows:
            svd = RowMatrix(rows, numCols=num_symbols).computeSVD(1)
    return svd.V.toArray()[:, 0], float(svd.s[0]) ** 2
