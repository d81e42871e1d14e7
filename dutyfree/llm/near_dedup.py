"""Cluster near-duplicate documents using LSH banding on HyperMinHash sketches and exact verification.

Two texts are a candidate pair if their sketches share a band and their estimated similarity is high
enough. Only the connected components are needed, so most candidate pairs are never generated:

1. Compare each text with the pivot (smallest text) of each of its buckets. This connects nearly all of a group.
2. In buckets that still contain multiple groups, use shingle counts to prune texts with too many unshared
   shingles to reach the threshold. This eliminates large buckets whose texts only share boilerplate.
3. Compare the remaining texts outside their bucket's largest group (`is_stray`) with texts from other
   groups. The comparisons are split into tiles to distribute skewed buckets across tasks. Each tile compares
   sketches, fetches text for its candidates only, and emits only the edges that merge two groups.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dutyfree.llm import hyperminhash
from dutyfree.llm.arrays import (
    segment_offsets,
    to_list_array,
    segment_ids,
    batch_slices,
    spread,
    segment_sums,
    window_hashes,
)
from dutyfree.llm.corpus import distinct_texts, join_by_text, text_digest
from dutyfree.llm.hot_keys import salted_join
from dutyfree.llm.scratch import Materializer, materialize, temporary_tables
from dutyfree.llm.words import LOWER_CASE, WORD_PATTERN, TokenizedTexts, sliced_udf
from dutyfree.operators.components import connected_components

# Total shingles and registers per side of a tile: a few megabytes of text, or at most 4,096 texts.
TILE_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 13
# Keys with at most this many rows are never worth salting.
_SMALL_ROW_COUNT = 64
_SKETCH_COLUMNS = ("registers", "n_shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their word shingles is at least `min_percent` percent."""

    shingle_words: int = 5
    min_percent: int = 75

    @property
    def threshold(self) -> float:
        return self.min_percent / 100

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Short texts are padded to one shingle."""
        tokens = TokenizedTexts(texts, LOWER_CASE)
        lengths = np.where(
            tokens.counts > 0, np.maximum(tokens.counts, self.shingle_words), 0
        )
        offsets = segment_offsets(lengths)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[spread(offsets[:-1], tokens.counts)] = tokens.hashes()
        hashes = window_hashes(padded, self.shingle_words)
        ends = np.maximum(offsets[1:] - self.shingle_words + 1, offsets[:-1])
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in zip(offsets.tolist(), ends.tolist())
        )
        return [
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
            for shingles in sorted_hashes
        ]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        return hyperminhash.band_keys(
            registers, hyperminhash.band_width(self.threshold)
        )


def _unpack_registers(registers: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(registers), np.uint16).reshape(
        -1, hyperminhash.REGISTERS
    )


def _compute_sketches(
    similarity: SimilarityConfig, texts: list[bytes]
) -> pa.StructArray:
    shingle_sets = similarity.shingle_sets(texts)
    registers = pa.array(
        [row.tobytes() for row in hyperminhash.sketch(shingle_sets)], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [registers, pa.array(map(len, shingle_sets), pa.int64())], _SKETCH_COLUMNS
    )


def _compute_shingles(similarity: SimilarityConfig, texts: list[bytes]) -> pa.ListArray:
    shingle_sets = similarity.shingle_sets(texts)
    return to_list_array(
        segment_offsets([len(shingles) for shingles in shingle_sets]),
        np.concatenate(shingle_sets).view(np.int64),
    )


def _compute_band_keys(
    similarity: SimilarityConfig, registers: list[bytes]
) -> pa.ListArray:
    keys = similarity.band_keys(_unpack_registers(registers))
    return to_list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())


def _is_candidate_pair(
    similarity: SimilarityConfig,
    left: list[bytes],
    left_sizes: pa.Array,
    right: pa.Array,
    right_sizes: pa.Array,
) -> pa.Array:
    sizes = left_sizes.to_numpy(), right_sizes.to_numpy()
    return pa.array(
        hyperminhash.may_reach_threshold(
            similarity.threshold,
            _unpack_registers(left),
            _unpack_registers(right.to_pylist()),
            *sizes,
        )
    )


def _is_similar_pair(
    similarity: SimilarityConfig, left: list[bytes], right: pa.Array
) -> pa.Array:
    right_encoded = right.dictionary_encode()
    right_sets = similarity.shingle_sets(right_encoded.dictionary.to_pylist())
    pairs = zip(similarity.shingle_sets(left), right_encoded.indices.to_pylist())
    return pa.array(
        [
            similarity.links(left_set, right_sets[right_idx])
            for left_set, right_idx in pairs
        ],
        pa.bool_(),
    )


class _TileBatch:
    """A batch of complete tiles. Each tile pairs its `in_rows` entries with its `in_columns` entries."""

    def __init__(self, similarity: SimilarityConfig, tiles: pa.ListArray):
        self._similarity = similarity
        self._entries = pa.RecordBatch.from_struct_array(tiles.flatten())
        self._tile, self._group = (
            segment_ids(tiles.value_lengths().to_numpy()),
            self._column("group").copy(),
        )

    def candidates(self) -> pa.RecordBatch:
        """Return the entries that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(self._entries), bool)
        for pairs in self._likely_pairs():
            is_candidate[pairs] = True
        return self._entries.filter(is_candidate)

    def links(self) -> pa.RecordBatch:
        """Return verified edges (a, b), skipping pairs whose groups have already been merged."""
        shingle_sets = self._similarity.shingle_sets(self._entries["text"].to_pylist())
        group = self._group
        edge_indices = []
        for pairs in self._likely_pairs():
            for a, b in pairs.T.tolist():
                if group[a] != group[b] and self._similarity.links(
                    shingle_sets[a], shingle_sets[b]
                ):
                    group[group == group[b]] = group[a]
                    edge_indices += a, b
        endpoints = self._column("text_no")[edge_indices]
        return pa.record_batch({"a": endpoints[0::2], "b": endpoints[1::2]})

    def _column(self, name: str) -> np.ndarray:
        return self._entries[name].to_numpy(zero_copy_only=False)

    def _likely_pairs(self) -> Iterator[np.ndarray]:
        """Yield cross-group pairs that pass the sketch filter. Each pair is emitted only in its first shared band."""
        similarity, group = self._similarity, self._group
        text_no, band, sizes, outside_largest_group = map(
            self._column, ("text_no", "band", "n_shingles", "is_stray")
        )
        registers = _unpack_registers(self._entries["registers"].to_pylist())
        keys = similarity.band_keys(registers)
        rows, columns = (
            np.flatnonzero(self._column(flag)) for flag in ("in_rows", "in_columns")
        )
        starts, ends = (
            np.searchsorted(self._tile[columns], self._tile[rows], side)
            for side in ("left", "right")
        )
        for batch_slice in batch_slices(ends - starts, _PAIR_BATCH_SIZE):
            pair_counts = ends[batch_slice] - starts[batch_slice]
            a, b = pairs = np.stack(
                [
                    np.repeat(rows[batch_slice], pair_counts),
                    columns[spread(starts[batch_slice], pair_counts)],
                ]
            )
            needs_comparison = (group[a] != group[b]) & (
                ~outside_largest_group[b] | (text_no[a] < text_no[b])
            )
            passes_size_filter = 100 * sizes[pairs].min(
                axis=0
            ) >= similarity.min_percent * sizes[pairs].max(axis=0)
            a, b = pairs = pairs[:, needs_comparison & passes_size_filter]
            pairs = pairs[:, (keys[a] == keys[b]).argmax(axis=1) == band[a]]
            yield pairs[
                :,
                hyperminhash.may_reach_threshold(
                    similarity.threshold, *registers[pairs], *sizes[pairs]
                ),
            ]


def _map_tiles(
    entries: DataFrame,
    similarity: SimilarityConfig,
    func: Callable[[_TileBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Group entries by tile and apply `func`. Most tiles are tiny, so they are processed in batches."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in (batch["entries"] for batch in batches):
            sizes = (
                tiles.flatten().field("n_shingles").to_numpy() + hyperminhash.REGISTERS
            )
            for batch_slice in batch_slices(
                segment_sums(sizes, segment_offsets(tiles.value_lengths().to_numpy())),
                TILE_SIZE,
            ):
                yield func(_TileBatch(similarity, tiles[batch_slice]))

    entries_by_tile = entries.groupBy("bucket", "tile").agg(
        F.collect_list(F.struct("*")).alias("entries")
    )
    return entries_by_tile.select("entries").mapInArrow(process_batches, schema)


def _find_pivot_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return edges (a, b) from bucket members to their pivots, filtered by sketch and then verified on the text."""
    pivot_pairs = keep(
        members.selectExpr("text_no AS a", "pivot AS b").filter("a != b").distinct()
    )
    pivot_counts = keep(pivot_pairs.groupBy("b").count())

    def filter_pairs(
        pairs: DataFrame, columns: tuple[str, ...], predicate: Callable[..., pa.Array]
    ) -> DataFrame:
        a, b = (
            texts.select("text_no", *columns).toDF(
                side, *(f"{side}_{name}" for name in columns)
            )
            for side in "ab"
        )
        is_match = sliced_udf(partial(predicate, similarity), "boolean")(
            *a.columns[1:], *b.columns[1:]
        )
        return (
            salted_join(pairs.join(a, "a"), b, pivot_counts, "a")
            .filter(is_match)
            .select("a", "b")
        )

    return filter_pairs(
        filter_pairs(pivot_pairs, _SKETCH_COLUMNS, _is_candidate_pair),
        ("text",),
        _is_similar_pair,
    )


def _with_groups(texts: DataFrame, components: DataFrame) -> DataFrame:
    labelled = texts.join(
        components.withColumnRenamed("node", "text_no"), "text_no", "left"
    )
    return labelled.withColumn("group", F.coalesce("component", "text_no")).drop(
        "component"
    )


def _filter_multi_group_keys(
    rows: DataFrame, key: str, keep: Materializer
) -> DataFrame:
    """Return the rows whose key occurs in more than one group."""
    key_stats = rows.groupBy(key).agg(
        (F.min("group") < F.max("group")).alias("is_mixed"), F.count("*").alias("size")
    )
    key_stats = keep(
        key_stats.filter(F.col("is_mixed") | (F.col("size") > _SMALL_ROW_COUNT))
    )
    return salted_join(
        rows,
        key_stats.filter("is_mixed"),
        key_stats.select(key, "size"),
        "text_no",
        "semi",
    )


def _find_cross_group_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return the members that could still match a text from another group in their bucket.

    Prunes on an upper bound of the Jaccard similarity. A cross-group intersection contains only shingles
    that occur in multiple groups. The union contains all of the member's shingles, plus at least the
    minimum number of group-exclusive shingles of any text in the bucket.
    """
    multi_group_members = keep(_filter_multi_group_keys(members, "bucket", keep))
    hashes = sliced_udf(partial(_compute_shingles, similarity), "array<long>")(
        "text"
    ).alias("hashes")
    shingle_sets = keep(
        multi_group_members.select("text_no", "group")
        .distinct()
        .join(texts, "text_no")
        .select("text_no", "group", hashes)
    )
    shared_shingles = _filter_multi_group_keys(
        shingle_sets.selectExpr("text_no", "group", "explode(hashes) AS shingle"),
        "shingle",
        keep,
    )
    member_stats = keep(
        multi_group_members.join(
            shared_shingles.groupBy("text_no").agg(F.count("*").alias("n_shared")),
            "text_no",
        )
    )
    min_exclusive = F.min(F.col("n_shingles") - F.col("n_shared")).alias("n_own")
    bucket_stats = keep(
        member_stats.groupBy("bucket").agg(min_exclusive, F.count("*").alias("size"))
    )
    member_stats = salted_join(
        member_stats, bucket_stats.drop("size"), bucket_stats.drop("n_own"), "text_no"
    )
    return member_stats.filter(
        f"100 * n_shared >= {similarity.min_percent} * (n_shingles + n_own)"
    )


def _tile_entries(
    members: DataFrame, sketches: DataFrame, keep: Materializer, tile_size: int
) -> DataFrame:
    """Replicate the members of multi-group buckets across tiles.

    Each text outside its bucket's largest group is paired with every member of the bucket exactly once.
    """
    size = F.sum(F.col("n_shingles") + hyperminhash.REGISTERS).alias("size")
    bucket_stats = members.groupBy("bucket", "group").agg(size).groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.max(F.struct("size", "group")).alias("largest"), F.sum("size").alias("total")
    )
    multi_group_members = members.join(
        keep(bucket_stats.filter("total > largest.size")), "bucket"
    )
    multi_group_members = multi_group_members.join(
        sketches.select("text_no", "registers"), "text_no"
    )

    n_rows, n_columns = (
        F.ceil(F.expr(size_expr) / tile_size)
        for size_expr in ("total - largest.size", "total")
    )
    row, column = (
        F.pmod(F.xxhash64("text_no"), count) for count in (n_rows, n_columns)
    )
    outside_largest_group = F.col("group") != F.col("largest.group")
    tile = F.col("tile")
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    return multi_group_members.withColumn(
        "tile",
        F.explode(
            F.when(
                outside_largest_group, F.array_union(column_tiles, row_tiles)
            ).otherwise(column_tiles)
        ),
    ).select(
        "bucket",
        "band",
        "tile",
        "text_no",
        "group",
        *_SKETCH_COLUMNS,
        outside_largest_group.alias("is_stray"),
        (outside_largest_group & (F.floor(tile / n_columns) == row)).alias("in_rows"),
        (tile % n_columns == column).alias("in_columns"),
    )


def _find_duplicate_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
    tile_size: int,
) -> DataFrame:
    bands = F.posexplode(
        sliced_udf(partial(_compute_band_keys, similarity), "array<long>")("registers")
    )
    banded = sketches.filter("n_shingles > 0").select(
        "text_no", "n_shingles", bands.alias("band", "bucket")
    )
    # Break ties consistently across buckets so that each text is compared with few distinct pivots.
    pivot = F.min_by("text_no", F.shiftleft("n_shingles", 32) + F.hash("text_no"))
    buckets = banded.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = keep(buckets.filter("size > 1"))
    members = keep(
        salted_join(
            banded, shared_buckets.drop("size"), shared_buckets.drop("pivot"), "text_no"
        )
    )
    candidate_texts = sketches.select("text_no", *_SKETCH_COLUMNS).join(
        members.select("text_no").distinct(), "text_no"
    )
    candidate_texts = keep(
        candidate_texts.join(texts.select("text_no", "text"), "text_no")
    )

    pivot_components = keep(
        connected_components(
            _find_pivot_edges(members, candidate_texts, similarity, keep)
        )
    )
    cross_group_candidates = _find_cross_group_candidates(
        keep(_with_groups(members.drop("pivot"), pivot_components)),
        candidate_texts,
        similarity,
        keep,
    )
    entries = _tile_entries(
        keep(cross_group_candidates), candidate_texts, keep, tile_size
    )
    candidate_entries = _map_tiles(
        entries, similarity, _TileBatch.candidates, entries.schema.toNullable()
    )
    entries_with_text = candidate_entries.join(
        candidate_texts.select("text_no", "text"), "text_no"
    )
    cross_group_edges = _map_tiles(
        entries_with_text, similarity, _TileBatch.links, "a long, b long"
    )
    return connected_components(
        cross_group_edges.union(pivot_components.select("node", "component"))
    )


def _groups_by_text(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return each text's `digest`, `copies`, `n_shingles` and group representative, `leader` (first_id, digest)."""
    with temporary_tables(docs.sparkSession) as keep:
        texts = keep(distinct_texts(docs, first_id=F.min("doc_id")))
        sketch = sliced_udf(
            partial(_compute_sketches, similarity),
            "struct<registers: binary, n_shingles: long>",
        )("text")
        sketched = texts.withColumn("sketch", sketch)
        sketches = keep(
            sketched.select("text_no", "digest", "copies", "first_id", "sketch.*")
        )
        components = _find_duplicate_components(
            texts, sketches, similarity, keep, tile_size
        )
        grouped = keep(_with_groups(sketches.drop("registers"), components))
        sort_key = F.struct(
            F.isnull("first_id").alias("is_nameless"), "first_id", "digest"
        )
        representatives = keep(
            grouped.groupBy("group").agg(
                F.min(sort_key).alias("leader"), F.count("*").alias("size")
            )
        )
        with_representative = salted_join(
            grouped,
            representatives.drop("size"),
            representatives.drop("leader"),
            "text_no",
        )
        return materialize(
            with_representative.select("digest", "copies", "n_shingles", "leader")
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row: doc_id, n_shingles, `component_id` (the smallest id in the component)
    and `kept` (whether doc_id equals `component_id`).

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle. Every match is verified on the full shingle sets. The false negative rate is a few per
    million at the threshold, and lower above it.

    Null texts and texts without words never match. Duplicate rows get the same result, and rows that
    share an id are evaluated on their own texts. Null ids sort last. Empty input gives an empty result.
    """
    rows = join_by_text(
        docs.select("doc_id", text_digest()),
        _groups_by_text(docs, similarity, tile_size),
    )
    component = F.when(F.col("n_shingles") > 0, F.col("leader.first_id")).otherwise(
        F.col("doc_id")
    )
    is_representative = component.eqNullSafe(F.col("doc_id"))
    return rows.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def _row_key(digest: Column, id_col: str) -> Column:
    return F.concat(
        digest, F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")
    ).alias("identity")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each `find_near_duplicates` group.

    Ties are broken by text digest and then by the other columns, so exact duplicate rows are kept once.
    """
    representatives = _groups_by_text(docs, similarity, tile_size).filter(
        "digest = leader.digest"
    )
    representatives = representatives.select(
        _row_key(F.col("digest"), "leader.first_id"), F.lit(True).alias("leads")
    )
    rows = docs.select(_row_key(text_digest(), "doc_id"), F.struct("*").alias("row"))
    rows = rows.groupBy("identity").agg(
        F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    )
    is_blank = ~F.col("row.text").cast("string").rlike(WORD_PATTERN).eqNullSafe(True)
    return (
        rows.join(representatives, "identity", "left")
        .filter(F.col("leads") | is_blank)
        .select("row.*")
    )
