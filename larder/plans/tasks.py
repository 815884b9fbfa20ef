"""Helpers for retrying failed tasks and skipping tasks whose output is up to date."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

import larder
from larder.functions.literals import as_utc
from larder.settings import RETRY_DELAY_SECONDS
from larder.sources.datasets import Dataset, Version
from larder.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

MAX_RETRIES = 2


def retry[Result](spark: SparkSession, name: str, task: Callable[[], Result]) -> Result:
    """Run a task, retrying up to ``MAX_RETRIES`` times on failure."""
    for _ in range(MAX_RETRIES):
        try:
            return task()
        except Exception:
            log.exception("%s failed and will be tried again", name)
            time.sleep(RETRY_DELAY_SECONDS.get(spark))
    return task()


def build_if_stale(
    output: Dataset,
    build: Callable[[Dataset], object],
    force: bool = False,
    **inputs: object,
) -> Version:
    """Call ``build`` to publish ``output``, unless this release built it from the same ``inputs``.

    Inputs (JSON-serializable values or datetimes) are recorded atomically with the data, so an
    interrupted job resumes at its first unfinished task and new input is never treated as
    already processed. Set ``force`` to rebuild unconditionally.
    """
    inputs["release"] = larder.__version__
    fingerprint = json.dumps(
        inputs, sort_keys=True, default=lambda timestamp: str(as_utc(timestamp))
    )
    if (
        not force
        and output.exists()
        and output.current().notes["made_from"] == fingerprint
    ):
        log.info("%s is up to date", output.folder)
        return output.current()

    def run_build() -> None:
        with scratch_scope(output.spark):
            build(replace(output, made_from=fingerprint))

    retry(output.spark, f"Writing {output.folder}", run_build)
    return output.current()
