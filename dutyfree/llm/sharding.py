"""Document sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Slot counts differ by at most one between shards. Adding or removing a shard moves few documents
between the other shards, because each shard's slot preference order is fixed.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
# Limits the size of the broadcast table, which stores two integers per slot.
MAX_TABLE_SIZE = 2_000_000


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Return the slots in the shard's preference order. Each appears once, as the prime table size is coprime to the stride."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + step * stride) % table_size for step in range(table_size))


def build_maglev_table(
    shards: Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table by assigning each shard its next preferred free slot, round-robin."""
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"expected at least one shard, a slot for each and at most {MAX_TABLE_SIZE} slots"
        )
    if table_size < 2 or any(
        table_size % factor == 0 for factor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"the table size {table_size} is not prime")
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in shards]
    )
    slot_to_shard: dict[int, int] = {}
    for shard, preferred_slots in itertools.islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int] = range(64),
    table_size: int = TABLE_SIZE,
    key: Column | None = None,
) -> DataFrame:
    """Add the `slot` that each row's key hashes to and the `shard` that owns it, without a shuffle.

    The key defaults to `doc_id`, falling back to the text when the id is null. Rows with equal keys share a
    shard, as do all rows with a null key. All rows are preserved, and empty input produces empty output.
    """
    shard_array = F.split(
        F.lit(",".join(map(str, build_maglev_table(shards, table_size)))), ","
    ).cast("array<int>")
    lookup = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
    if key is None:
        key = F.coalesce(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    docs_with_slot = docs.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    ).drop("shard")
    return docs_with_slot.join(
        F.broadcast(lookup), docs_with_slot["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Large shards are split across multiple tasks and files."""
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
