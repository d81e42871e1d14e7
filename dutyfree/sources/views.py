"""Run user-supplied SQL against DataFrames registered as temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(
    spark: SparkSession, views: Mapping[str, DataFrame | str], statement: str
) -> DataFrame:
    """Register temporary views, each defined by a DataFrame or by SQL over earlier views, then run `statement`."""
    for name, definition in views.items():
        view = spark.sql(definition) if isinstance(definition, str) else definition
        view.createOrReplaceTempView(name)
    return spark.sql(statement)
