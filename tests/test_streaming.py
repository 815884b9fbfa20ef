"""Tests for streaming jobs with out-of-order input, restarts and replayed batches."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from larder.settings import BATCH_BYTES, BUCKET_ROWS
from larder.sources.deliveries import RawTables
from larder.staging.releases import find_invalid_documents
from larder.streaming import queries
from larder.streaming.catalogue import CategoryStatisticsJob, GraphUpdateJob
from larder.streaming.cleaning import ProductCleaningJob, ReleaseCleaningJob
from larder.streaming.facts import FactLoadJob
from larder.streaming.monitoring import DailyQualityJob, SodiumChangeJob
from tests.comparison import assert_matches_spec
from tests.support import configured, rows

STREAMS = {
    "stream_clean_products": ("off_products", ProductCleaningJob),
    "stream_usda_releases": ("usda_releases", ReleaseCleaningJob),
    "stream_graph_updates": ("product_edits", GraphUpdateJob),
    "stream_category_stats": ("product_edits", CategoryStatisticsJob),
    "stream_fact_load": ("product_edits", FactLoadJob),
    "stream_daily_quality": ("product_edits", DailyQualityJob),
    "stream_sodium_changes": ("product_edits", SodiumChangeJob),
}
NUM_CHUNKS = 3


def deliver_chunk(source_dir: str, table: str, input_dir: Path, chunk: int) -> None:
    source_table = pq.read_table(f"{source_dir}/{table}.parquet")
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    chunk_table = source_table.take(
        list(range(chunk, source_table.num_rows, NUM_CHUNKS))
    )
    pq.write_table(chunk_table, input_dir / "upload")
    (input_dir / "upload").rename(
        input_dir / f"{table}.parquet" / f"chunk-{chunk}.parquet"
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_spec_after_restart_and_replay(
    spark, hostile, tmp_path, monkeypatch, name
):
    table, job_class = STREAMS[name]
    input_dir = tmp_path / "inbox"
    original_store = job_class.store

    def run_stream():
        with configured(
            spark, {"spark.sql.shuffle.partitions": "2", BUCKET_ROWS.key: "20"}
        ):
            return getattr(queries, name)(
                spark, str(input_dir), str(tmp_path / "output")
            )

    def store_and_crash(self, batch, batch_id):
        original_store(self, batch, batch_id)
        raise OSError("stopped before the batch was acknowledged")

    deliver_chunk(hostile, table, input_dir, 2)
    for static_table in ("tag_categories", "warehouse_foods"):
        shutil.copy(f"{hostile}/{static_table}.parquet", input_dir)
    run_stream()
    deliver_chunk(hostile, table, input_dir, 0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job_class, "store", store_and_crash)
        run_stream()
    deliver_chunk(hostile, table, input_dir, 1)
    assert_matches_spec(run_stream(), hostile, name)


def stream_one_file_per_batch(spark, source_dir, table, input_dir):
    for chunk in range(NUM_CHUNKS):
        deliver_chunk(source_dir, table, input_dir, chunk)
    with configured(spark, {BATCH_BYTES.key: "1"}):
        return RawTables(spark, str(input_dir)).stream(table)


def test_invalid_releases_are_quarantined(spark, hostile, tmp_path):
    job = ReleaseCleaningJob(spark, str(tmp_path / "output"))
    job.catch_up(stream_one_file_per_batch(spark, hostile, "usda_releases", tmp_path))
    invalid_df = find_invalid_documents(RawTables(spark, hostile).read("usda_releases"))
    assert rows(job.quarantine.read()) == rows(invalid_df)
    assert 0 < job.quarantine.read(before=1).count() < invalid_df.count()


def test_edits_of_unknown_products_are_quarantined_once(
    spark, hostile, dictionary, tmp_path
):
    raw_tables = RawTables(spark, hostile)
    foods = raw_tables.read("warehouse_foods")
    job = FactLoadJob(spark, str(tmp_path / "output"), dictionary, foods)
    job.catch_up(stream_one_file_per_batch(spark, hostile, "product_edits", tmp_path))
    edits = (
        raw_tables.read("product_edits")
        .selectExpr("edit_id", "code AS food_id")
        .distinct()
    )
    unmatched = rows(edits.join(foods, "food_id", "anti"), "edit_id", "food_id IS NULL")
    assert (
        rows(job.quarantine.read(), "edit_id", "reason = 'missing code'")
        == unmatched
        != []
    )


def test_running_job_processes_new_files(spark, hostile, tmp_path):
    job = SodiumChangeJob(spark, str(tmp_path / "output"))
    deliver_chunk(hostile, "product_edits", tmp_path, 0)
    query = job.start(
        RawTables(spark, str(tmp_path)).stream("product_edits"), every="1 second"
    )
    try:
        for chunk in range(1, NUM_CHUNKS):
            query.processAllAvailable()
            deliver_chunk(hostile, "product_edits", tmp_path, chunk)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_spec(job.read(), hostile, "stream_sodium_changes")
