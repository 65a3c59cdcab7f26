from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Force multi-task shuffles and tiny Arrow batches so small inputs exercise partition and batch boundaries."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)
