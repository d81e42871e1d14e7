"""Format names and SQL quoting helpers for Spark readers, writers and DDL."""

# Use the class name because the short name "avro" is only registered by the optional spark-avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def sql_text(value: str | None) -> str:
    """Return an escaped SQL string literal, or NULL for None."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Return a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
