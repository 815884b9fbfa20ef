import os
import threading
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from larder.session import build_session
from larder.settings import (
    BROADCAST_THRESHOLD,
    BUCKET_ROWS,
    INLINE_ENTRIES,
    MIN_PART_ROWS,
    RETRY_DELAY_SECONDS,
)
from larder.sources.deliveries import RawTables
from larder.sources.scratch import materialize
from larder.staging.dictionary import TagDictionary
from larder.staging.views import enriched_foods
from tests.catalogues import TAG_ROWS, AdversarialCatalogue, frame, write_worked_example
from tests.support import configured

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # This zone has a large UTC offset and a DST transition within the test data.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.stage.maxConsecutiveAttempts": "1000",
            RETRY_DELAY_SECONDS.key: "0",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def as_if_large() -> dict[str, str]:
    """Return config overrides that force the large-table code paths on small inputs."""
    return {
        BROADCAST_THRESHOLD.key: "-1",
        BUCKET_ROWS.key: "40",
        INLINE_ENTRIES.key: "0",
        MIN_PART_ROWS.key: "2",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def large(spark, as_if_large) -> Iterator[None]:
    with configured(spark, as_if_large):
        yield


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> str:
    """Write the worked example and return its directory."""
    return write_worked_example(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="session")
def enriched(spark, example) -> DataFrame:
    """Return the materialized enriched foods table for the worked example."""
    return materialize(enriched_foods(RawTables(spark, example)))


@pytest.fixture(scope="session")
def dictionary(spark) -> TagDictionary:
    return TagDictionary(frame(spark, "tag_categories", TAG_ROWS))


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """Write a catalogue with edge-case values and skewed keys, and return its directory."""
    return AdversarialCatalogue(seed=1).write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def vanishing_shuffles(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for iteration in count(1):
            if stop_event.wait(0.03 * iteration):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
