from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from epiledger.plans.comparison import compare_folders
from epiledger.plans.export import export_sorted_series
from epiledger.plans.file_jobs import OutputLayout, publish, publish_escaped
from epiledger.sinks.folders import UnsafeOutputError, overwrite_table, write_table
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.sources.lines import read_numbered_lines
from epiledger.sources.tables import DAILY_REPORTS
from epiledger.workspace import get_shared_folder
from tests.awkward_tables import NAMES
from tests.helpers import assert_same_rows, settings, read_output_lines


@pytest.mark.parametrize("layout", OutputLayout)
def test_names_and_values_round_trip_in_every_layout(
    spark, as_if_huge, tmp_path, layout
):
    values = [None, 1e-7, -1 / 3, 1.0e21]
    rows = [
        (name, values[n % 4]) for n, name in enumerate([*NAMES, "a,b\t,", "\t", ")"])
    ]
    report = spark.createDataFrame(rows, "location string, rate double")
    assert dict(publish(report, str(tmp_path), layout).collect()) == dict(rows)
    if layout is not OutputLayout.TUPLES:
        names = [line.rpartition("\t")[0] for line in read_output_lines(tmp_path)]
        assert names == sorted(dict(rows), key=str.encode)


def test_publish_preserves_leading_byte_order_mark_in_names(spark, tmp_path):
    rows = [("\ufeffa", 1), ("\ufeffb", 2)]
    report = spark.createDataFrame(rows, "location string, cases bigint")
    assert_same_rows(publish(report, str(tmp_path), OutputLayout.SORTED_FILE), rows)


def test_publish_escapes_line_breaks_in_names(spark, tmp_path):
    report = spark.createDataFrame([("a\r\nb", 1)], "location string, cases bigint")
    publish(report, str(tmp_path), OutputLayout.SORTED_FILE)
    assert read_output_lines(tmp_path) == ["a\\r\\nb\t1"]


@pytest.mark.parametrize("layout", OutputLayout)
def test_escaped_names_round_trip_without_collisions(spark, tmp_path, layout):
    names = ["a\nb", r"a\nb", "a\\\nb", r"a\\nb", "a\r\tb", "\\", "\\\\"]
    rows = [(name, index) for index, name in enumerate(names)]
    report = spark.createDataFrame(rows, "location string, cases bigint")
    assert_same_rows(publish_escaped(report, str(tmp_path), layout), rows)


def test_export_is_sorted_by_position_across_files(
    spark, awkward_dir, as_if_huge, tmp_path
):
    row_count = export_sorted_series(
        DAILY_REPORTS.read(spark, awkward_dir), str(tmp_path)
    ).count()
    fields = [line.split("\t") for line in read_output_lines(tmp_path)]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert [int(position) for _, _, _, _, position in fields] == list(
        range(1, row_count + 1)
    )
    assert (fields[0][0], fields[-1][0]) == ("", "\U0001d538 astral")


def test_compare_folders_detects_all_change_types(spark, tmp_path):
    (tmp_path / "earlier").write_text("a\t1\nb\t2\nc\t3\n")
    (tmp_path / "later").write_text("(b,2)\n(c,-3)\n(d,4)\n")
    result = compare_folders(spark, f"{tmp_path}/earlier", f"{tmp_path}/later")
    statuses = dict(result.select("location", "status").collect())
    assert statuses == {"a": "removed", "b": "same", "c": "changed", "d": "added"}


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(UnsafeOutputError):
            write_table(spark.range(3), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_table_does_not_overwrite_its_own_input(spark, tmp_path):
    folder = str(tmp_path / "a tâble")
    stored_df = overwrite_table(spark.range(3), folder)
    with pytest.raises(UnsafeOutputError):
        write_table(stored_df.filter("id > 0"), folder)
    assert stored_df.count() == 3


def test_lines_are_numbered_across_splits(spark, as_if_huge, tmp_path):
    for name, line_count in {"a": 2000, "b": 1, "c": 700}.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n + 1}\n" for n in range(line_count))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 2701
    assert all(line.line_text == f"{line.file_id[-1]} {line.line_no}" for line in lines)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestKeyedTable:
    SCHEMA = "name string, amount bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), self.SCHEMA, ["name"], snapshot_every=3)

    @pytest.fixture
    def commit(self, spark, table):
        def commit(version, **amounts):
            changes = spark.createDataFrame(list(amounts.items()), self.SCHEMA)
            table.commit(version, changes, delete_if=F.col("amount") < 0)

        return commit

    def test_applies_upserts_and_deletes_across_snapshots(
        self, table, commit, tmp_path
    ):
        batches = [
            dict(a=1, b=1, x=-1),
            dict(a=-1),
            dict(a=2, c=2),
            dict(b=-1),
            {},
            dict(b=3, c=-1),
        ]
        expected = {}
        assert table.read().isEmpty()
        for version, batch in enumerate(batches):
            assert table.next_version() == version
            commit(version, **batch)
            expected = {
                name: amount
                for name, amount in (expected | batch).items()
                if amount >= 0
            }
            assert_same_rows(table.read(), expected.items())
        assert len(list(tmp_path.glob("*-snapshot"))) == 2

    def test_null_delete_condition_keeps_row(self, table, commit):
        commit(0, a=None, b=1)
        commit(1, b=None)
        assert_same_rows(table.read(), [("a", None), ("b", None)])

    def test_incomplete_commit_is_ignored_and_can_be_retried(
        self, table, commit, tmp_path
    ):
        commit(0, a=1)
        commit(1, a=2)
        next(tmp_path.glob("*1-changes/_SUCCESS")).unlink()
        assert_same_rows(table.read(), [("a", 1)])
        for _ in range(2):
            commit(1, a=2)
            assert_same_rows(table.read(), [("a", 2)])

    def test_rejects_stale_version(self, commit):
        commit(0, a=1)
        commit(1, a=2)
        with pytest.raises(ValueError, match="past version 0"):
            commit(0, a=3)
