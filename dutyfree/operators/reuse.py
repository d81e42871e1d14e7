"""Caching, checkpointing and broadcast helpers for reusing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.storage import shared_root

BROADCAST_BYTES = 16 << 20


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage. This truncates lineage and survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def prepare_join_lookup(
    rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Prepare an aggregate for a join with a DataFrame that may have skewed join keys.

    The aggregate is materialized, then broadcast if its estimated size is at most `broadcast_bytes`.
    Otherwise it uses a sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    AQE does not do this when the join reads directly from an unmaterialized aggregate.
    """
    materialized = materialize(rows)
    (estimated_bytes,) = materialized.selectExpr(
        "sum(octet_length(to_json(struct(*))))"
    ).first()
    return (
        F.broadcast(materialized)
        if (estimated_bytes or 0) <= broadcast_bytes
        else materialized.hint("merge")
    )
