"""Maintain one current profile per visitor, bootstrapped from the archive and updated from the topic.

Profiles are held in keyed streaming state, so a micro-batch looks up only the visitors it contains. It
appends their full updated profiles to a versions table, and the `visitor_profiles` view returns the latest
per visitor. Tiered compaction removes superseded versions, with older layers compacted less and less often.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutyfree.functions.visit_json import parse_visits
from dutyfree.operators.keys import filter_not_null
from dutyfree.sinks.appending import AppendTable
from dutyfree.sinks.files import write_once
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.streaming.runner import (
    DEFAULT_TRIGGER,
    MicroBatchId,
    use_rocksdb_state_store,
    stream_batch_sink,
)
from dutyfree.visits.counts import summed_event_count_aggs

_PROFILE = {
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "browse_count": "bigint",
    "cart_count": "bigint",
    "last_pid": "int",
}
PROFILE_VERSIONS = TableSpec(
    "visitor_profile_versions",
    {"ip_address": "string", **_PROFILE, "layer": "int"},
    ("layer",),
)

# Every update adds events, so the version with the highest event count is the latest.
_LATEST_PROFILE_EXPR = (
    f"max_by(struct({', '.join(_PROFILE)}), browse_count + cart_count) AS latest"
)


def start_visitor_profiles(
    messages: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
    merge_every: int = 16,
) -> StreamingQuery:
    """Maintain visitor profiles, bootstrapped from a snapshot of `history` taken when the checkpoint is new.

    Every `merge_every` loads in a layer are compacted into a single load in the next layer.
    """
    if merge_every < 2:
        raise ValueError("a merge needs at least two loads")
    spark = warehouse.spark
    table = AppendTable(warehouse, PROFILE_VERSIONS)
    _declare_view(warehouse)
    snapshot = _merge_profiles(_events_to_profiles(history))
    snapshot_stream = spark.readStream.schema(snapshot.schema).parquet(
        write_once(snapshot, checkpoint, "history")
    )
    profiles = _merge_profiles(
        snapshot_stream.unionByName(_events_to_profiles(parse_visits(messages)))
    )

    def upsert_batch(updates: DataFrame, batch: MicroBatchId) -> None:
        df = updates.withColumn("last_pid", F.col("last_cart.pid")).drop("last_cart")
        layers = []
        while (batch.number + 1) % merge_every ** (len(layers) + 1) == 0:
            layers.append(str(len(layers)))
        if layers:
            versions = df.unionByName(table.read_where("layer", layers).drop("layer"))
            df = (
                versions.groupBy("ip_address")
                .agg(F.expr(_LATEST_PROFILE_EXPR))
                .select("ip_address", "latest.*")
            )
        table.load(
            df.withColumn("layer", F.lit(len(layers))),
            batch.name,
            replacing=[(layer,) for layer in layers],
        )

    with use_rocksdb_state_store(spark):
        return stream_batch_sink(
            profiles, upsert_batch, checkpoint, trigger, "update", state_partitions
        )


def current_profiles(warehouse: Warehouse) -> DataFrame:
    """Return each visitor's first and last event times, event counts and most recently carted product."""
    return warehouse.spark.table(_declare_view(warehouse))


def _declare_view(warehouse: Warehouse) -> str:
    view_name = f"{warehouse.database}.visitor_profiles"
    subquery = f"SELECT ip_address, {_LATEST_PROFILE_EXPR} FROM {warehouse.table(PROFILE_VERSIONS).name} GROUP BY ip_address"
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT ip_address, latest.* FROM ({subquery})"
    )
    return view_name


def _events_to_profiles(visits: DataFrame) -> DataFrame:
    return filter_not_null(visits, "ip_address", "date_time").selectExpr(
        "ip_address",
        "date_time AS first_seen",
        "date_time AS last_seen",
        "if(pid IS NULL, 1L, 0L) AS browse_count",
        "if(pid IS NULL, 0L, 1L) AS cart_count",
        "if(pid IS NULL, NULL, struct(date_time, pid)) AS last_cart",
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("ip_address").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *summed_event_count_aggs(),
        F.max("last_cart").alias("last_cart"),
    )
