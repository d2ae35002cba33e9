from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tickgauge.llm.bpe import Vocabulary
from tickgauge.scratch import MAX_BROADCAST_ROWS_SETTING
from tickgauge.session import overridden


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the large-table code paths."""
    with overridden(
        spark,
        {
            MAX_BROADCAST_ROWS_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
