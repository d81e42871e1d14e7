"""Tests for loads that infer the table schema from the first valid file."""

import pytest

from dutyfree import storage
from dutyfree.plans import queries
from dutyfree.plans.detected_loads import load_with_inferred_schema
from dutyfree.schemas import FLIGHT, FLIGHT_LINE
from dutyfree.sinks.files import export_avro
from dutyfree.sinks.tables import TableSpec
from tests.compare import assert_same_rows
from tests.faults import Stop, stop_after
from tests.records import (
    DAY,
    day,
    make_flight,
    make_flight_line,
    make_df,
    write_daily_file,
    write_parquet,
)


def test_infers_schema_from_first_valid_file_and_rejects_incompatible_files(
    warehouse, tmp_path
):
    def load():
        return load_with_inferred_schema(
            warehouse, str(input_dir), "json", "events", "on"
        )

    input_dir = tmp_path / "new files"
    files = [
        ['{"other": 1}', "junk"],
        ["{}", ""],
        [
            '{"on": "2019-05-20", "n": 1, "N": 0.5, "s": null, "a b": {"k": 1, "k": 2}}',
            " ",
            '{"n": "x", "n": 2}',
        ],
        ['{"n": 3}', '{"n": 3.5}'],
        ['{"N": 4, "s": [1], "new": 1}', "{}"],
    ]
    for offset, lines in enumerate(files):
        write_daily_file(input_dir, day(offset), lines)
    result = load()
    assert result.kinds == {
        "N": "double",
        "a b": "struct",
        "n": "bigint",
        "on": "date",
        "s": "string",
    }
    assert (result.loaded, result.rejected) == tuple(
        [f"{day(n)}.json" for n in offsets] for offsets in ([2, 4], [0, 1, 3])
    )
    assert result.table.read().columns == [
        "N_2",
        "a_b",
        "n",
        "on",
        "s",
    ] and result.table.spec.partition_by == ("on",)

    write_daily_file(input_dir, day(3), ['{"n": 3}', '{"n": 3, "on": "2019-05-21"}'])
    with stop_after(storage, "move"), pytest.raises(Stop):
        load()
    retry_result = load()
    expected = [
        (0.5, '{"k":1,"k":2}', 1, DAY, None),
        (None, None, 2, None, None),
        (4.0, None, None, None, "[1]"),
    ]
    expected += [
        (None,) * 5,
        (None, None, 3, None, None),
        (None, None, 3, day(1), None),
    ]
    assert retry_result.loaded == [] and retry_result.table.latest()["table_rows"] == 6
    assert_same_rows(retry_result.table.read(), expected)


@pytest.mark.parametrize("file_format", ["avro", "parquet"])
def test_table_uses_embedded_file_schema(spark, warehouse, tmp_path, file_format):
    files = {
        "a": ({"n": "int", "s": "string"}, (1, "x")),
        "b": ({"n": "string"}, ("2",)),
    }
    files["c"] = {"extra": "int", "n": "int"}, (0, 3)
    for name, (schema, row) in files.items():
        if file_format == "avro":
            export_avro(make_df(spark, [row], schema), str(tmp_path / name))
        else:
            write_parquet(tmp_path / name, [row], schema)
    (tmp_path / "0").write_text("a made-up damaged file")
    for expected_loaded in (["a", "c"], []):
        result = load_with_inferred_schema(
            warehouse, str(tmp_path), file_format, "numbers", "s"
        )
        assert (result.loaded, result.rejected, result.table.spec.partition_by) == (
            expected_loaded,
            ["0", "b"],
            (),
        )
    assert_same_rows(result.table.read(), [(1, "x"), (3, None)])


def test_existing_table_schema_is_preserved(spark, warehouse, tmp_path):
    warehouse.table(TableSpec("known", {"id": "string"})).append(
        make_df(spark, [("old",)], {"id": "string"})
    )
    write_daily_file(tmp_path, DAY, [make_flight_line()])
    result = load_with_inferred_schema(warehouse, str(tmp_path), "json", "known")
    assert_same_rows(result.table.read(), [("old",), ("1",)])


def test_flight_fields_with_mismatched_inferred_type_are_null(spark, tmp_path):
    lines = [
        (1, day(0), make_flight_line(distance=0.5, gate="G1")),
        (2, day(1), make_flight_line(id=2, airline_code=7)),
    ]
    write_parquet(tmp_path / "flight_lines.parquet", lines, FLIGHT_LINE)
    schema = ",".join(
        map(
            ":".join,
            sorted((FLIGHT | {"distance": "double", "gate": "string"}).items()),
        )
    )
    expected = [
        make_flight(distance=None),
        make_flight(distance=None, id=2, airline_code="7"),
    ]
    assert_same_rows(
        queries.detected_schema_load_job(spark, tmp_path),
        [(*row.values(), schema) for row in expected],
    )
