"""Impute missing values in the visit archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.reuse import prepare_join_lookup
from dutyfree.schemas import VISIT
from dutyfree.sinks.tables import Table, TableSpec, Warehouse

REPAIRED_VISITS = TableSpec("repaired_visits", {**VISIT, "outcome": "string"})

_PAGE_KEYS = ["category", "type"]
_OUTCOME_EXPR = """CASE
    WHEN sub_cat IS NOT NULL THEN 'present'
    WHEN lowest = highest THEN 'filled'
    WHEN lowest < highest THEN 'ambiguous'
    ELSE 'unknown'
END"""


def impute_sub_cat(visits: DataFrame) -> DataFrame:
    """Fill a null sub_cat when visits with the same category and type have exactly one distinct non-null value.

    No rows are dropped. `outcome` is present, filled, ambiguous (conflicting values) or unknown (all values null).
    """
    min_max = F.min("sub_cat").alias("lowest"), F.max("sub_cat").alias("highest")
    lookup_df = prepare_join_lookup(
        filter_not_null(visits, *_PAGE_KEYS, "sub_cat")
        .groupBy(*_PAGE_KEYS)
        .agg(*min_max)
    )
    return (
        visits.join(lookup_df, _PAGE_KEYS, "left")
        .withColumn("outcome", F.expr(_OUTCOME_EXPR))
        .withColumn("sub_cat", F.expr("if(outcome = 'filled', lowest, sub_cat)"))
        .select(*REPAIRED_VISITS.schema)
    )


def repair_archive(visits: DataFrame, warehouse: Warehouse) -> Table:
    """Atomically write the repaired visits to a separate table. The archive is not modified."""
    table = warehouse.table(REPAIRED_VISITS)
    table.replace_all(impute_sub_cat(visits))
    return table
