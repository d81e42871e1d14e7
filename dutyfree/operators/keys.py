"""Joins and filters on nullable keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.formats import sql_name


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike dropna, this filter is pushed down to the file scan."""
    return df.filter(
        " AND ".join(f"{sql_name(column)} IS NOT NULL" for column in columns)
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return F.expr(
        " OR ".join(f"{sql_name(column)} IS NULL" for column in columns) or "false"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"{sql_name(key)} <=> {sql_name(alias)}"
            for key, alias in right_aliases.items()
        )
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())
