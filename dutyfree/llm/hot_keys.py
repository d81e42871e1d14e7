"""Salted joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each salt bucket is sized to at most 1 / _SALTS_PER_TASK of the average rows per task.
_SALTS_PER_TASK = 4
# Limits the size of the broadcast table, which holds a salt count for each hot key.
MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    counts: DataFrame,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner, left or semi join `df` to a lookup table with unique keys, salting hot keys across tasks.

    `counts` has two columns, the join key and its row count, and may omit rare keys. It is read twice,
    so it should be materialized. Rows with a hot key are salted by hashing the `salt_by` column, and
    the lookup row is replicated for each salt. A key is hot if it holds more than 1/n of the counted
    rows, so there are fewer than n hot keys. The counts only affect partitioning, never the result.
    """
    key, count_col = counts.columns
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (total_rows,) = counts.agg(F.sum(count_col)).first()
    rows_per_salt = (total_rows or 0) // min(
        _SALTS_PER_TASK * num_partitions, MAX_HOT_KEYS
    ) + 1
    hot_keys = counts.filter(F.col(count_col) > rows_per_salt).select(
        key, F.ceil(F.col(count_col) / rows_per_salt).alias("salts")
    )

    df, lookup = (
        side.join(F.broadcast(hot_keys), key, "left") for side in (df, lookup)
    )
    num_salts = F.coalesce("salts", F.lit(1))
    df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), num_salts)).drop("salts")
    lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("salts")
    return df.join(lookup, [key, "salt"], how).drop("salt")
