"""End-to-end tests for the jobs and CLI, covering reruns, restarts, retries and new input."""

import json
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import larder
from larder import cli
from larder.defaults import RUN_TIME
from larder.plans import ingestion, production, staging
from larder.plans.all_stages import Zones, run_all
from larder.plans.answers import answer
from larder.plans.graph_load import cache_statistics, load_graph
from larder.plans.ingestion import ingest_raw_tables, land_downloads
from larder.plans.tasks import build_if_stale
from larder.sources.datasets import QUARANTINE_TABLE, Dataset
from larder.sources.deliveries import RawTables
from tests.catalogues import arrow_table, listing, write_worked_example
from tests.support import configured, rows


def find_publish_markers(root):
    """Return the marker paths of all versions published under the root directory."""
    return {
        path
        for path in Path(root).rglob("_published/*")
        if not path.name.startswith(".")
    }


def get_dataset_names(markers):
    return sorted(marker.parent.parent.name for marker in markers)


def inject_failures(monkeypatch, module, name, times):
    """Patch a function to raise OSError on its first `times` calls and return its call log."""
    original_func, calls = getattr(module, name), []

    def flaky_func(*args, **kwargs):
        calls.append(name)
        if len(calls) <= times:
            raise OSError("storage is unavailable")
        return original_func(*args, **kwargs)

    monkeypatch.setattr(module, name, flaky_func)
    return calls


def test_ingestion_preserves_values_and_overwrites_previous_load(
    spark, example, hostile, tmp_path
):
    ingest_raw_tables(spark, example, str(tmp_path))
    ingest_raw_tables(spark, hostile, str(tmp_path))
    for table in ("usda_foods", "usda_releases", "off_products"):
        raw_df, landed_df = (
            RawTables(spark, str(path)).read_as_delivered(table)
            for path in (hostile, tmp_path)
        )
        assert landed_df.schema == raw_df.schema
        assert rows(landed_df, "to_json(struct(*))") == rows(
            raw_df, "to_json(struct(*))"
        )


def test_ingestion_fails_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="usda_foods"):
        ingest_raw_tables(spark, str(tmp_path / "nothing"), str(tmp_path / "landing"))


def test_failed_task_is_retried_twice(spark, example, tmp_path, monkeypatch):
    calls = inject_failures(monkeypatch, staging, "publish_products", times=2)
    assert rows(staging.stage(spark, example, str(tmp_path))) == [
        ("OpenFoodFacts", 4, 1, 0, 3, 3, 1),
        ("USDA", 6, 2, 1, 3, 3, 1),
    ]
    assert len(calls) == 3


def test_staging_rebuilds_only_datasets_affected_by_new_input(spark, tmp_path):
    raw_dir = write_worked_example(tmp_path / "raw")
    staging_dir = str(tmp_path / "staging")
    staging.stage(spark, raw_dir, staging_dir)
    markers_before = find_publish_markers(staging_dir)
    pq.write_table(
        arrow_table("off_products", [listing(1, "new")]),
        f"{raw_dir}/off_products.parquet",
    )
    assert rows(staging.stage(spark, raw_dir, staging_dir), "rows_merged") == [
        (1,),
        (3,),
    ]
    assert get_dataset_names(find_publish_markers(staging_dir) - markers_before) == [
        "enriched_food_data",
        "openfoodfacts_cleaned",
    ]


def test_failed_run_resumes_from_first_incomplete_task(
    spark, example, tmp_path, monkeypatch
):
    root = str(tmp_path)
    inject_failures(monkeypatch, staging, "publish_products", times=3)
    inject_failures(monkeypatch, production, "load_star", times=3)

    def run_to_failure_and_list_new_datasets():
        markers_before = find_publish_markers(root)
        with pytest.raises(OSError):
            run_all(spark, example, root, RUN_TIME)
        return get_dataset_names(find_publish_markers(root) - markers_before)

    assert run_to_failure_and_list_new_datasets() == ["landing", "usda_cleaned"]
    assert run_to_failure_and_list_new_datasets() == [
        "category_statistics",
        "enriched_food_data",
        "food_graph",
        "openfoodfacts_cleaned",
        "validation",
    ]
    for run_time in (
        RUN_TIME,
        RUN_TIME.replace(hour=13, tzinfo=timezone(timedelta(hours=1))),
    ):
        assert rows(run_all(spark, example, root, run_time)) == [
            ("OpenFoodFacts", 4, 3, 3, 0, 3, 3),
            ("USDA", 6, 3, 3, 0, 3, 3),
        ]
        assert len(find_publish_markers(root)) == 10

    zones = Zones.under(root)
    production.produce(
        spark, zones.staging, zones.production, RUN_TIME + timedelta(days=1)
    )
    assert len(production.get_snapshots(spark, zones.production).run_times()) == 2


def test_cached_statistics_are_unchanged_without_staged_data(spark, hostile, tmp_path):
    entries = RawTables(spark, hostile).read("cache_entries")
    zones = Zones.under(str(tmp_path))
    unexpired_df = cache_statistics(
        spark, zones.staging, zones.graph, RUN_TIME, entries
    )
    assert rows(unexpired_df, "cache_key") == [
        ("category:dairy:count",),
        ("category:staying:count",),
    ]
    assert not find_publish_markers(tmp_path)


@pytest.fixture
def downloads(tmp_path):
    foods = [{"fdcId": 5, "description": name} for name in ("First", "Second")]
    (tmp_path / "foods.json").write_text(
        json.dumps({"FoundationFoods": foods}, indent=1)
    )
    (tmp_path / "export").mkdir()
    schema = "code string, brands string, categories_tags array<string>"
    parts = {
        "b": [("1", "Late", None)],
        "a": [("2", "Other", None), ("1", "Early", ["en:teas"])],
    }
    for name, listings in parts.items():
        pq.write_table(
            arrow_table(schema, listings), tmp_path / "export" / f"{name}.parquet"
        )
    return str(tmp_path / "foods.json"), str(tmp_path / "export")


def test_cli_runs_end_to_end_from_downloads_to_sql(spark, downloads, tmp_path, capsys):
    root = str(tmp_path / "root")
    result_path = str(tmp_path / "answer")
    cli.main(["land-downloads", *downloads, root])
    cli.main(["stage", root, "--max-products", "1"])
    cli.main(["stage", root])
    cli.main(["produce", root, "--at", "2026-01-25T12:00:00"])
    query = "SELECT food_name, category_name FROM mart_nutrition_overview"
    cli.main(["sql", root, query, "--save", result_path])
    assert rows(spark.read.parquet(result_path)) == [
        ("early", "beverages"),
        ("first", "unknown"),
        ("other", "unknown"),
    ]
    cli.main(["load-graph", root, "--sample", "1", "0"])
    capsys.readouterr()
    cli.main(["graph-sql", root, "SELECT concat('brand ', name) FROM brand_nodes"])
    stdout = capsys.readouterr().out
    assert "brand Other" in stdout and "brand Early" not in stdout
    cli.main(["obsolete", root])
    obsolete_paths = capsys.readouterr().out.split()
    assert [Path(path).parent.name for path in obsolete_paths] == ["enriched_food_data"]


def test_json_lines_order_is_preserved_across_partitions(spark, downloads, tmp_path):
    records = (
        json.dumps({"fdcId": fdc_id, "description": "x"}) for fdc_id in range(300)
    )
    Path(downloads[0]).write_text("\n \n".join(records))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        land_downloads(spark, *downloads, str(tmp_path / "landing"), json_lines=True)
    landed_df = RawTables(spark, str(tmp_path / "landing")).read("usda_foods")
    assert [fdc_id for _, fdc_id in rows(landed_df, "file_pos", "fdc_id")] == list(
        range(300)
    )


def test_malformed_download_is_not_ingested(spark, downloads, tmp_path):
    # Simulate a truncated download.
    Path(downloads[0]).write_text('{"FoundationFoods": [')
    with pytest.raises(ValueError, match="foods.json: malformed JSON"):
        land_downloads(spark, *downloads, str(tmp_path / "landing"))
    assert not find_publish_markers(tmp_path)


def test_cli_lists_and_runs_queries(spark, example, capsys):
    cli.main(["list"])
    assert "fat_gap_by_category: The ten categories" in capsys.readouterr().out
    cli.main(["query", "fat_gap_by_category", example])
    assert "fats and oils" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "fat_gap_by_category", example, "--output-dir", "anywhere"])
    assert "stores no tables" in capsys.readouterr().err


def test_reingestion_recovers_from_corrupt_file(spark, example, tmp_path):
    first_result = rows(ingest_raw_tables(spark, example, str(tmp_path)))
    # Deliberately corrupt a file in the landing zone.
    next(tmp_path.rglob("off_products.parquet/*.parquet")).write_bytes(b"damaged")
    assert rows(ingest_raw_tables(spark, example, str(tmp_path))) == first_result


def test_task_reruns_when_forced_or_package_version_changes(
    spark, tmp_path, monkeypatch
):
    def run(**kwargs):
        build_if_stale(
            Dataset(spark, str(tmp_path)),
            lambda target: target.publish(spark.range(1)),
            **kwargs,
        )
        return len(find_publish_markers(tmp_path))

    assert [run(), run(), run(force=True), run()] == [1, 1, 2, 2]
    monkeypatch.setattr(larder, "__version__", "next")
    assert [run(), run()] == [3, 3]


def test_named_queries_run_on_stored_tables_without_upstream_data(
    spark, example, tmp_path, monkeypatch, capsys
):
    zones = Zones.under(str(tmp_path / "root"))
    external_staging_dir = str(tmp_path / "staging")
    staging.stage(spark, example, external_staging_dir)
    calls = inject_failures(monkeypatch, production, "define_views", times=2)
    production.produce(spark, external_staging_dir, zones.production, RUN_TIME)
    assert len(calls) == 3

    root = str(tmp_path / "root")
    new_session = spark.newSession()
    with pytest.raises(FileNotFoundError, match="food_graph"):
        answer(new_session, root, "top_protein_foods")
    with pytest.raises(LookupError, match="best_cake"):
        answer(new_session, root, "best_cake")
    load_graph(spark, external_staging_dir, zones.graph, RUN_TIME)
    markers_before = find_publish_markers(root)
    results = answer(new_session, root, "fat_gap_by_category", "validate_food_graph")
    assert rows(results["fat_gap_by_category"]) == [("fats and oils", 90, 80, -10)]
    assert ("high_sodium_foods", 2, 500) in rows(results["validate_food_graph"])
    assert all(root in path for df in results.values() for path in df.inputFiles())
    cli.main(["ask", root, "foods_with_category"])
    cli.main(["export-graph", root, str(tmp_path / "import")])
    stdout = capsys.readouterr().out
    assert (
        "olive oil" in stdout
        and "MANUFACTURED_BY" in stdout
        and find_publish_markers(root) == markers_before
    )


def test_ingestion_records_source_files_and_can_quarantine_malformed_files(
    spark, downloads, tmp_path
):
    # Simulate a truncated download.
    (tmp_path / "cut.json").write_text('{"FoundationFoods": [')
    landing_dir = str(tmp_path / "landing")
    land_downloads(
        spark, f"{tmp_path}/*.json", downloads[1], landing_dir, skip_broken=True
    )
    landed_tables = RawTables(spark, landing_dir)
    file_name_expr = "substring_index(source_file, '/', -1)"
    assert (
        rows(landed_tables.read_as_delivered("usda_foods"), file_name_expr)
        == [("foods.json",)] * 2
    )
    assert ("b.parquet", "Late") in rows(
        landed_tables.read_as_delivered("off_products"), file_name_expr, "brands"
    )
    assert rows(Dataset(spark, landing_dir).read(QUARANTINE_TABLE), "file_name") == [
        ("cut.json",)
    ]
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        land_downloads(spark, downloads[0], str(tmp_path / "nothing"), landing_dir)


def test_rejects_document_with_too_many_records(
    spark, downloads, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingestion, "_RECORD_BITS", 1)
    with pytest.raises(PySparkException, match="too many records"):
        land_downloads(spark, *downloads, str(tmp_path / "landing"))
