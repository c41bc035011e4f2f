"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage's output is
materialized in the shared scratch directory, so losing an executor recomputes at most one stage.
With `--work-dir`, an interrupted run resumes after its last completed stage.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from hitmill.llm.decontamination import drop_contaminated, find_leaks
from hitmill.llm.mixing import mix_sources, build_tempered_weights_table
from hitmill.llm.near_duplicates import drop_near_duplicates
from hitmill.llm.quality import drop_low_quality
from hitmill.llm.queries import SHARDS, train_quality_ranker
from hitmill.llm.sharding import assign_stored_shards, write_shards
from hitmill.session import get_or_create_session
from hitmill.sources.files import exists, read_json, write_json
from hitmill.sources.scratch import materialize
from hitmill.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the `labels` table."""
    return drop_low_quality(docs, train_quality_ranker(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the largest to their temperature-scaled weights."""
    return mix_sources(docs, build_tempered_weights_table(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards in stored order, so each shard preserves the source weights."""
    return assign_stored_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their `size`, `shard` and `slot`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def resume_pipeline(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Return the same result as `run`, skipping stages marked as completed in `work_dir`.

    The `<stage>.json` manifest records a stage's `input`, `output` and output row count (`rows`).
    It is written last, so partial output is never read. If it is missing, that stage and all
    downstream stages rerun. Tables are tracked by path only: use a new `work_dir` when they change.
    """
    docs = read_table(spark, data_dir, "documents")
    input_path = data_dir
    for name, stage in STAGES:
        manifest_path = f"{work_dir}/{name}.json"
        if (
            not exists(spark, manifest_path)
            or read_json(spark, manifest_path)["input"] != input_path
        ):
            output_path = f"{work_dir}/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(output_path)
            row_count = spark.read.parquet(output_path).count()
            write_json(
                spark,
                manifest_path,
                {"input": input_path, "output": output_path, "rows": row_count},
            )
        input_path = read_json(spark, manifest_path)["output"]
        docs = spark.read.parquet(input_path)
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--work-dir", help="shared folder that keeps finished stages for a restart"
    )
    args = parser.parse_args()
    spark = get_or_create_session()
    data_dir = args.data_dir
    work_dir = args.work_dir
    sharded_df = (
        resume_pipeline(spark, data_dir, work_dir) if work_dir else run(spark, data_dir)
    )
    write_shards(sharded_df, args.output)


if __name__ == "__main__":
    main()
