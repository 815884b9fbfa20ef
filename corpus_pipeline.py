"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER [--work-dir FOLDER]

Each stage reads the full output of the previous one. Every stage except the last returns the same
columns as its input, including any extra columns. Empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import get_output_dataset
from larder.llm import tables
from larder.llm.decontamination import find_contamination
from larder.llm.mixing import plan_mixture
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.quality import apply_quality_rules, learn_quality_rules
from larder.llm.sharding import assign_shards, write_shards
from larder.llm.tables import read_table
from larder.operators.columns import with_columns
from larder.plans.tasks import build_if_stale
from larder.session import build_session
from larder.sources.datasets import Dataset
from larder.sources.deliveries import RawTables
from larder.sources.scratch import releasing_shuffles

log = logging.getLogger("larder.corpus_pipeline")

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_same_columns(stage: Stage) -> Stage:
    """Wrap a stage to return its input columns, aliasing extra ones to avoid name collisions."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        aliases = [
            name if name in COLUMNS else f"other_{i}"
            for i, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), folder)
            .select(aliases)
            .toDF(*docs.columns)
        )

    return run_stage


@with_same_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from ``labels``.

    Null and empty texts are dropped. Nulls in other columns and duplicate rows pass through.
    """
    rules = learn_quality_rules(docs, read_table(spark, folder, "labels"))
    return apply_quality_rules(docs, rules).filter("kept")


@with_same_columns
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicates are reduced to one row. Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


@with_same_columns
def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Rows with no matching passage pass through unchanged, including null texts and duplicates.
    """
    flagged_docs = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return with_columns(
        flagged_docs.filter("NOT contaminated"),
        text="clean_text",
        n_chars="if(n_hit > 0, length(clean_text), n_chars)",
    )


@with_same_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample each source to its target weight, emitting whole documents zero to three times.

    Texts without words are dropped. A null source is treated as its own source, and duplicate rows
    are counted separately.
    """
    return plan_mixture(docs, tables.source_weights).documents()


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to all rows, duplicates included. Null text counts as one byte."""
    return assign_shards(
        docs,
        tables.SHARD_DIMENSIONS,
        size=tables.DOCUMENT_BYTES,
        identity=["doc_id", "text"],
        shards=tables.NUM_SHARDS,
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, checkpointing the output of each.

    A failed stage is retried up to twice, and its scratch tables are deleted when it ends. With a
    ``work_dir`` the outputs persist, so an interrupted run resumes at the first unfinished stage.
    Changed input files, a different library version or ``force`` trigger a full rerun.
    """
    docs = read_table(spark, folder, "documents")
    origin = RawTables(spark, folder).fingerprint("documents", "labels", "benchmark")
    for name, stage in STAGES:
        build = partial(_publish_stage, stage, docs, folder)
        result = build_if_stale(
            get_output_dataset(spark, work_dir, name), build, force, origin=origin
        )
        log.info("%s leaves %d rows", name, result.notes["rows"])
        docs, origin = result.read(), result.path
    return docs


def _publish_stage(stage: Stage, docs: DataFrame, folder: str, target: Dataset) -> None:
    with releasing_shuffles(target.spark), target.publishing() as version:
        version.notes["rows"] = version.write(stage(target.spark, docs, folder)).count()


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--work-dir", help="folder that keeps each stage's result, to resume from"
    )
    parser.add_argument(
        "--force", action="store_true", help="also redo the finished stages"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    sharded_docs = run(build_session(), args.tables, args.work_dir, force=args.force)
    write_shards(sharded_docs, args.output)


if __name__ == "__main__":
    main()
