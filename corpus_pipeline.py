"""Five-stage pipeline that turns raw documents into training shards. Each stage consumes the previous output.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory. All stages preserve the
input columns, and the last adds `slot` and `shard`. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dutyfree.llm.decontamination import drop_contaminated
from dutyfree.llm.language import drop_rejected, train_language_model
from dutyfree.llm.mixing import mix_sources
from dutyfree.llm.near_dedup import drop_near_duplicates
from dutyfree.llm.queries import read_table, plan_standard_mix
from dutyfree.llm.scratch import materialize, temporary_tables
from dutyfree.llm.sharding import assign_shards, write_shards
from dutyfree.session import build_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows. Drop texts that are null, have no letters or are ambiguous."""
    return drop_rejected(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, using each row at most twice. Upsampled rows keep their id."""
    return mix_sources(docs, plan_standard_mix(docs))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard by its id, or by its text if the id is null."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as materialize_temp:
        for stage in upstream_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a data folder's documents into training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
