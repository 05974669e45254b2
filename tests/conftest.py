"""Shared SparkSession fixtures."""

from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from starload import build_session
from starload.sources.store import BUNDLE_BYTES_SETTING

pytest.register_assert_rewrite("tests.support", "tests.properties")

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            # A zone with daylight saving time exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The tests run thousands of short queries, which the C2 JIT compiler only slows down.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge(spark: SparkSession) -> SparkSession:
    """Return a session that forces small tables through the large-table code paths.

    Nothing is broadcast unless its size is bounded, hot keys are salted, ordered operations are
    split into several ranges, and each table partition is written to its own directory.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(BUNDLE_BYTES_SETTING, "0")
    return session


@pytest.fixture(scope="session", params=["spark", "huge"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the `spark` and `huge` sessions."""
    return request.getfixturevalue(request.param)
