"""Build a filtered, deduplicated, decontaminated, mixed and sharded corpus from raw documents.

    python corpus_pipeline.py TABLES OUTPUT [--resume]

TABLES contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output of
the previous one and is checkpointed to Parquet, so losing an executor only recomputes part of one
stage.

Every stage reads untruncated texts, accepts nulls in any column, passes extra columns through
regardless of their names, and returns empty output for empty input.
"""

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession

from shelfwork import files
from shelfwork.llm.columns import read_documents
from shelfwork.llm.decontamination import drop_leaks, find_leaks, read_benchmark
from shelfwork.llm.jaccard_join import drop_near_duplicates
from shelfwork.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from shelfwork.llm.quality import keep_quality
from shelfwork.llm.sharding import assign_shards
from shelfwork.scratch import new_scratch_path
from shelfwork.session import build_session
from shelfwork.sinks.stages import JobFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts count as too short. A null source is never rejected. Duplicate rows are
    preserved.
    """
    return keep_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% Jaccard similarity on 5-word shingles).

    Null ids sort last. Texts with no words match nothing, but duplicate rows are still removed.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item's 5-word shingles.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_leaks(docs, find_leaks(docs, read_benchmark(spark, sf_dir)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or duplicate documents so per-source word counts follow the weights 3, 1, 2, ...

    The null source sorts last. Duplicate rows get the same number of copies, and copies keep the
    original id.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` (one of 40) and a `slot` in it, replacing those columns if present.

    Rows with the same id, including null, go to the same shard and get distinct slots.
    """
    return assign_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage is written to a subdirectory of `output` named after it. `output` defaults to a path
    in the shared scratch directory, and must not exist unless `resume` is set to continue a run
    over the same tables. Completed stages are then read back instead of recomputed.
    """
    description = f"corpus of {files.qualify_path(spark, sf_dir)}"
    job = JobFolder(
        spark, output or new_scratch_path(spark, "corpus"), resume, description
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = job.stage(name, functools.partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the stages")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the finished stages"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    row_count = run(spark, args.tables, args.output, args.resume).count()
    print(f"{row_count} rows in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
