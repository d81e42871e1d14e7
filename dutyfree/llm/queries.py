"""Summary reports that run the corpus operators on the `documents`, `embeddings` and `benchmark` tables."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyfree.llm import (
    decontamination,
    language,
    mixing,
    near_dedup,
    neighbours,
    phrase_dedup,
    pii,
    ppm,
    sharding,
    suffix_dedup,
)

CORE_PII_TYPES = ("email", "ip", "card", "phone")
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Folds are deterministic, and null ids belong to none."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two copies."""
    return mixing.plan_mix(
        docs,
        lambda sources: list(
            itertools.islice(itertools.cycle(SOURCE_WEIGHTS), len(sources))
        ),
        1.5,
        2,
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four core PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in CORE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*CORE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        F.array_max(F.col("pii_spans.score")).alias("top_score"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % 50 == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), query_vectors, k=5, factor=1.5
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and a 0.75 similarity threshold."""
    return near_dedup.find_near_duplicates(read_table(spark, sf_dir, "documents"))


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's log10 probability. The 10% marked `held_out` are excluded from training."""
    return ppm.score_documents(
        read_table(spark, sf_dir, "documents"), is_training=~_in_fold(0, 10)
    )


def recurring_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur at least twice in the corpus."""
    cleaned = phrase_dedup.remove_recurring_passages(
        read_table(spark, sf_dir, "documents")
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a slot and one of 64 shards."""
    return sharding.assign_shards(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    copy_counts = mixing.compute_copy_counts(docs, plan_standard_mix(docs))
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched item ids."""
    contamination = decontamination.find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


REPORTS = (
    personal_data,
    nearest_vectors,
    repeated_bytes,
    near_duplicates,
    model_scores,
    recurring_passages,
    languages,
    shard_placement,
    source_mix,
    benchmark_overlap,
)
