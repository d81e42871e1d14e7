"""Tests for warehouse tables, load validation, file sinks and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dutyfree import storage
from dutyfree.sinks.appending import AppendTable
from dutyfree.sinks.files import (
    export_avro,
    write_json_reports,
    write_parquet_snapshot,
    write_once,
)
from dutyfree.sinks.loads import LoadError, load_ignore_unknown, validate_load
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.sources.datasets import read_table
from dutyfree.sources.files import avro_scan, json_glob_scan, parquet_glob_scan
from tests.compare import assert_same_rows
from tests.faults import Stop, stop_after, stop_before
from tests.records import day, make_df, write_parquet

COUNTS_SPEC = TableSpec(
    "counts", {"day": "date", "key": "string", "n": "bigint"}, ("day",)
)
INITIAL_ROWS = [(day(0), "a", 1), (day(1), None, 2), (None, "a", 3)]


@pytest.fixture
def counts(spark):
    return lambda rows: make_df(spark, rows, COUNTS_SPEC.schema)


def test_append_resolves_columns_by_name(warehouse, counts):
    table = warehouse.table(COUNTS_SPEC)
    table.append(counts(INITIAL_ROWS).select("n", "day", "key"))
    assert_same_rows(table.read(), INITIAL_ROWS)
    assert_same_rows(table.read_where("day", [None, str(day(1))]), INITIAL_ROWS[1:])
    with pytest.raises(ValueError, match="has the columns"):
        table.append(counts(INITIAL_ROWS).withColumn("extra", F.lit(1)))


def test_replace_clears_target_partitions_with_no_new_rows(warehouse, counts):
    table = warehouse.table(COUNTS_SPEC)
    table.append(counts(INITIAL_ROWS))
    table.replace_where(counts([(day(2), "b", 4)]), "day", [None, str(day(2))])
    assert_same_rows(table.read(), [*INITIAL_ROWS[:2], (day(2), "b", 4)])
    table.replace_all(counts([(None, "c", 5)]))
    assert_same_rows(table.read(), [(None, "c", 5)])


def test_new_catalog_recovers_table_from_existing_files(spark, counts, tmp_path):
    warehouse_dir = str(tmp_path / "it's a warehouse")
    Warehouse(spark, "first_catalog", warehouse_dir).table(COUNTS_SPEC).append(
        counts(INITIAL_ROWS)
    )
    assert_same_rows(
        Warehouse(spark, "second_catalog", warehouse_dir).table(COUNTS_SPEC).read(),
        INITIAL_ROWS,
    )


def test_failed_append_adds_no_rows(warehouse, counts):
    table = warehouse.table(COUNTS_SPEC)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(
            counts(INITIAL_ROWS).repartition(3).withColumn("n", F.expr("6 div (n - 3)"))
        )
    assert table.row_count() == 0


def test_failed_replace_preserves_existing_rows(spark, warehouse, counts):
    spec = TableSpec("plain", COUNTS_SPEC.schema)
    table = warehouse.table(spec)
    for index, rows in enumerate([INITIAL_ROWS[:1], INITIAL_ROWS[1:], INITIAL_ROWS]):
        table.replace_all(counts(rows))
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            table.replace_all(
                counts(INITIAL_ROWS)
                .repartition(3)
                .withColumn("n", F.expr("6 div (n - 3)"))
            )
        assert_same_rows(spark.table(table.name), rows)
        assert_same_rows(
            Warehouse(spark, f"after_replace_{index}", warehouse.folder)
            .table(spec)
            .read(),
            rows,
        )


@pytest.mark.parametrize(
    ("stop", "owner", "step"),
    [
        (stop_before, storage, "write_json"),
        (stop_after, AppendTable, "_empty"),
        (stop_after, storage, "move"),
    ],
)
def test_interrupted_load_is_applied_once_on_replay(
    warehouse, counts, stop, owner, step
):
    def load_second_batch():
        table = AppendTable(warehouse, COUNTS_SPEC)
        doubled_df = table.read_where("day", [None]).withColumn("n", F.col("n") * 2)
        table.load(
            doubled_df.union(counts([(day(0), "b", 9)])), "two", replacing=[(None,)]
        )
        return table

    AppendTable(warehouse, COUNTS_SPEC).load(counts(INITIAL_ROWS), "one")
    with stop(owner, step), pytest.raises(Stop):
        load_second_batch()
    table = load_second_batch()
    table.load(counts(INITIAL_ROWS), "one")
    assert_same_rows(
        table.read(), [*INITIAL_ROWS[:2], (None, "a", 6), (day(0), "b", 9)]
    )


def test_append_ignores_orphaned_task_output_from_killed_job(warehouse, counts):
    table = warehouse.table(TableSpec("plain", COUNTS_SPEC.schema))
    orphaned_task_dir = (
        Path(table.folder.removeprefix("file:"))
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
    )
    write_parquet(
        orphaned_task_dir / "part-0.parquet", INITIAL_ROWS, COUNTS_SPEC.schema
    )
    table.append(counts(INITIAL_ROWS))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_new_run_recovers_partitions_missing_from_catalog(spark, counts, tmp_path):
    Warehouse(spark, "lasting_catalog", str(tmp_path)).table(COUNTS_SPEC).append(
        counts(INITIAL_ROWS[1:])
    )
    write_parquet(
        tmp_path / "counts" / f"day={day(0)}" / "a.parquet",
        [("a", 1)],
        {"key": "string", "n": "bigint"},
    )
    assert_same_rows(
        Warehouse(spark, "lasting_catalog", str(tmp_path)).table(COUNTS_SPEC).read(),
        INITIAL_ROWS,
    )


def test_registering_same_name_at_different_location_raises(spark, tmp_path):
    for _ in range(2):
        Warehouse(spark, "taken", str(tmp_path / "100% here")).table(COUNTS_SPEC)
    with pytest.raises(ValueError, match="is already declared over"):
        Warehouse(spark, "taken", str(tmp_path / "elsewhere")).table(COUNTS_SPEC)


def test_load_ignore_unknown_drops_extra_columns_and_returns_total_row_count(
    warehouse, counts
):
    table = warehouse.table(COUNTS_SPEC)
    assert (
        load_ignore_unknown(counts(INITIAL_ROWS).withColumn("extra", F.lit(1)), table)
        == 3
    )
    assert load_ignore_unknown(counts(INITIAL_ROWS[:1]).drop("key"), table) == 4
    assert_same_rows(table.read(), [*INITIAL_ROWS, (day(0), None, 1)])


def test_validate_load_enforces_max_bad_records(counts):
    assert_same_rows(
        validate_load(counts(INITIAL_ROWS), COUNTS_SPEC.schema, max_bad_records=2),
        INITIAL_ROWS[:1],
    )
    with pytest.raises(LoadError, match="2 bad records"):
        validate_load(counts(INITIAL_ROWS), COUNTS_SPEC.schema, max_bad_records=1)


def test_add_counts_is_idempotent_and_rewrites_only_affected_partitions(
    warehouse, counts
):
    table = MergeTable(warehouse, COUNTS_SPEC)
    table.add_counts(counts(INITIAL_ROWS), "n", "one")
    unaffected_files = (
        table.rows_in([str(day(0))]).select("_metadata.file_path").collect()
    )
    for _ in range(2):
        assert set(table.add_counts(counts(INITIAL_ROWS[1:]), "n", "two")) == {
            str(day(1)),
            None,
        }
    assert_same_rows(
        table.read(), [(day(0), "a", 1), (day(1), None, 4), (None, "a", 6)]
    )
    assert (
        table.rows_in([str(day(0))]).select("_metadata.file_path").collect()
        == unaffected_files
    )


@pytest.mark.parametrize("stop", [stop_before, stop_after])
@pytest.mark.parametrize(
    "change",
    [INITIAL_ROWS, [(day(5), "new", 7)]],
    ids=["old partitions", "new partition"],
)
def test_interrupted_merge_is_applied_once_on_replay(warehouse, counts, stop, change):
    MergeTable(warehouse, COUNTS_SPEC).fill_if_new(counts(INITIAL_ROWS))
    with stop(MergeTable, "replace_partitions"), pytest.raises(Stop):
        MergeTable(warehouse, COUNTS_SPEC).add_counts(counts(change), "n", "two")
    table = MergeTable(warehouse, COUNTS_SPEC)
    table.add_counts(counts(change), "n", "two")
    assert_same_rows(
        table.read(), counts(INITIAL_ROWS + change).groupBy("day", "key").sum("n")
    )


def test_partition_lost_during_overwrite_is_restored(warehouse, counts):
    table = MergeTable(warehouse, COUNTS_SPEC)
    table.fill_if_new(counts(INITIAL_ROWS))
    with stop_before(MergeTable, "replace_partitions"), pytest.raises(Stop):
        table.add_counts(counts([(day(0), "b", 9)]), "n", "two")
    table.replace_where(counts([]), "day", [str(day(0))])
    assert_same_rows(
        MergeTable(warehouse, COUNTS_SPEC).read(), [*INITIAL_ROWS, (day(0), "b", 9)]
    )


def test_initial_load_reruns_only_after_failure(warehouse, counts):
    with stop_after(MergeTable, "replace_partitions"), pytest.raises(Stop):
        MergeTable(warehouse, COUNTS_SPEC).fill_if_new(counts([(day(9), "partial", 1)]))
    table = MergeTable(warehouse, COUNTS_SPEC)
    table.fill_if_new(counts(INITIAL_ROWS))
    table.fill_if_new(counts([(day(8), "too late", 1)]))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_write_once_is_atomic_and_idempotent(spark, counts, tmp_path):
    with stop_before(storage, "move"), pytest.raises(Stop):
        write_once(counts(INITIAL_ROWS), str(tmp_path), "batch")
    assert parquet_glob_scan(spark, str(tmp_path), COUNTS_SPEC.schema).isEmpty()
    for _ in range(2):
        write_once(counts(INITIAL_ROWS), str(tmp_path), "batch")
    assert_same_rows(parquet_glob_scan(spark, str(tmp_path)), INITIAL_ROWS)


def test_snapshot_is_never_overwritten(spark, counts, tmp_path):
    write_parquet_snapshot(counts(INITIAL_ROWS), str(tmp_path), 17)
    with pytest.raises(FileExistsError):
        write_parquet_snapshot(counts([]), str(tmp_path), 17)
    assert_same_rows(parquet_glob_scan(spark, str(tmp_path)), INITIAL_ROWS)


def test_only_specified_reports_are_overwritten(spark, counts, tmp_path):
    write_json_reports(
        counts(INITIAL_ROWS).withColumn("name", F.explode(F.lit(["a", "b", "c"]))),
        str(tmp_path),
        "abc",
    )
    write_json_reports(
        counts(INITIAL_ROWS[1:]).withColumn("name", F.lit("b")), str(tmp_path), "bcd"
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b", "c", "d"]
    for name, expected in {
        "a": INITIAL_ROWS,
        "b": INITIAL_ROWS[1:],
        "c": [],
        "d": [],
    }.items():
        assert_same_rows(
            json_glob_scan(spark, str(tmp_path / name), COUNTS_SPEC.schema), expected
        )


def test_avro_round_trip_preserves_schema_and_data(spark, odd_dir, tmp_path):
    visits_df = read_table(spark, odd_dir, "visit_archive")
    export_dir = tmp_path / "extract"
    export_avro(visits_df, str(export_dir))
    assert all(
        path.read_bytes().startswith(b"Obj\x01") for path in export_dir.glob("*.avro")
    )
    assert avro_scan(spark, str(export_dir)).dtypes == visits_df.dtypes
    assert_same_rows(avro_scan(spark, str(export_dir)), visits_df)


def test_staging_dir_is_removed_on_success_and_kept_on_failure(spark, tmp_path):
    with storage.staging_folder(spark, str(tmp_path)) as success_dir:
        storage.write_json(spark, f"{success_dir}/note.json", 1)
    with pytest.raises(Stop), storage.staging_folder(
        spark, str(tmp_path)
    ) as failure_dir:
        storage.write_json(spark, f"{failure_dir}/note.json", 2)
        raise Stop
    assert list(tmp_path.iterdir()) == [Path(failure_dir)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_scratch_path(configured_spark).startswith(
        "hdfs:///shared/dutyfree-"
    )
