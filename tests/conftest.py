"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from pricelens.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[4]", "pricelens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    # Tests set their own shared folders only where the session names none.
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelens-ckpt-"))
    s.conf.set("pricelens.output.dir", tempfile.mkdtemp(prefix="pricelens-out-"))
    yield s
