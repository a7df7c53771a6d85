"""Test failure recovery, reruns and incremental loads of batch jobs."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from epiledger.functions.dates import received_before
from epiledger.ingest import daily_files, population_file, queries
from epiledger.ingest.monthly_totals import update_monthly_totals
from epiledger.ingest.revisions import merge_revisions
from epiledger.plans import combined_run
from epiledger.sinks.folders import UnsafeOutputError
from epiledger.sources import tables
from tests.awkward_tables import write_table
from tests.helpers import (
    assert_same_rows,
    day,
    make_report,
    make_reports_df,
    read_output_lines,
)


def list_data_files(folder: Path) -> set[Path]:
    """Return part file paths. Names are unique per Spark write, so equal sets mean no rewrite."""
    return set(folder.rglob("part-*"))


class TestAllReports:
    @pytest.fixture
    def run(self, spark, tmp_path):
        input_dir = tmp_path / "in"
        report_rows = [
            make_report(88, "b", 4, 1),
            make_report(89, "a", 2, 3),
            make_report(88, "World", 6, 4),
        ]
        write_table(input_dir, tables.DAILY_REPORTS, report_rows)
        population_rows = [
            (1, "a", "a", "North", 2020, 0.0),
            (2, "b", "b", "North", 2020, 2e6),
        ]
        write_table(input_dir, tables.POPULATIONS, population_rows)
        paths = tables.DAILY_REPORTS.path(str(input_dir)), tables.POPULATIONS.path(
            str(input_dir)
        )

        def run(end="2020-03-30"):
            return combined_run.publish_all_reports(
                spark, *paths, False, "2020-03-29", end, f"{tmp_path}/out"
            )

        return run

    def test_restart_writes_only_incomplete_reports(self, run, tmp_path, monkeypatch):
        real_write = combined_run.write_tab_report
        output_dir = tmp_path / "out"

        def interrupt_deaths_write(df, folder, **options):
            if folder.endswith("total_deaths"):
                real_write(df.limit(1), folder, **options)
                raise InterruptedError
            real_write(df, folder, **options)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(combined_run, "write_tab_report", interrupt_deaths_write)
            run()
        completed_files = list_data_files(output_dir / "figures") | list_data_files(
            output_dir / "total_cases"
        )

        assert_same_rows(
            run(), [("a", 2, 3, None), ("b", 4, 1, 2.0), ("World", None, 4, None)]
        )
        assert completed_files <= list_data_files(output_dir)
        assert read_output_lines(output_dir / "total_cases") == ["a\t2", "b\t4"]
        assert read_output_lines(output_dir / "total_deaths") == [
            "World\t4",
            "a\t3",
            "b\t1",
        ]
        assert read_output_lines(output_dir / "cases_per_million") == ["a\t", "b\t2.0"]

    def test_changed_arguments_or_inputs_trigger_recompute(self, run, tmp_path):
        run()
        run(end="2020-03-29")
        assert read_output_lines(tmp_path / "out/total_deaths") == ["World\t4", "b\t1"]
        write_table(tmp_path / "in", tables.DAILY_REPORTS, [make_report(88, "c", 1, 9)])
        run(end="2020-03-29")
        assert read_output_lines(tmp_path / "out/total_deaths") == ["c\t9"]

    def test_invalid_date_range_writes_no_output(self, run, tmp_path):
        with pytest.raises(ValueError):
            run(end="2020-04-09")
        assert not (tmp_path / "out").exists()


def test_reload_stores_each_line_once_in_its_date_partition(spark, tmp_path):
    def load(*texts):
        lines = spark.createDataFrame([(text,) for text in texts], "line_text string")
        return daily_files.load_daily_lines(lines, str(tmp_path))

    load("2020-03-01,a,1,0", "2020-03-02,a,1,0")
    assert load("2020-03-01,a,1,0", "2020-03-01,a,1,0", "someday,a,1,0").count() == 3
    partition_values = {
        folder.name.partition("=")[2] for folder in tmp_path.glob("report_date=*")
    }
    assert partition_values == {"2020-03-01", "__HIVE_DEFAULT_PARTITION__"}


def test_strict_load_stores_each_accepted_file_once(
    spark, awkward_dir, as_if_huge, tmp_path
):
    lines = tables.DAILY_LINES.read(spark, awkward_dir)
    for _ in range(2):
        load_summary_df = daily_files.load_valid_files(lines, str(tmp_path))
    stored_by_file = spark.read.parquet(str(tmp_path)).groupBy("file_id")
    loaded_files_df = load_summary_df.filter("accepted and data_lines > 0")
    assert not load_summary_df.filter("not accepted").isEmpty()
    assert_same_rows(
        stored_by_file.agg(F.count("*"), F.sum("new_cases")),
        loaded_files_df.select("file_id", "data_lines", "loaded_cases"),
    )


def test_rejected_population_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic input with deliberately malformed lines.
    texts = [
        "countriesAndTerritories,x",
        "",
        '"a,b,c,1,2',
        "a,b,c,1",
        "a,b,c,1,2,",
        "a,b,c,1,2",
    ]
    lines = spark.createDataFrame(
        list(enumerate(texts)), tables.POPULATION_LINES.schema
    )
    loaded = population_file.load_population_lines(
        lines, f"{tmp_path}/table", f"{tmp_path}/bad"
    )
    assert_same_rows(loaded, [(5, "a", "b", "c", None, 2.0)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("line_no", "reason"),
        [(2, "bad_quoting"), (3, "too_few_fields"), (4, "too_many_fields")],
    )


def test_revision_merge_is_order_independent_idempotent_and_resumable(
    spark, awkward_dir, tmp_path
):
    reports = tables.DAILY_REPORTS.read(spark, awkward_dir)
    revisions = tables.REPORT_REVISIONS.read(spark, awkward_dir)
    expected = queries.merge_revisions(spark, awkward_dir).collect()
    even_df, odd_df = (
        revisions.filter(F.col("revision_id") % 2 == parity) for parity in (0, 1)
    )

    merge_revisions(reports, odd_df, str(tmp_path))
    merge_revisions(reports, even_df, str(tmp_path))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_same_rows(merge_revisions(reports, even_df, str(tmp_path)), expected)
    assert_same_rows(merge_revisions(reports, odd_df, str(tmp_path)), expected)


def test_monthly_totals_resume_from_first_incomplete_batch(
    spark, awkward_dir, tmp_path
):
    reports = tables.DAILY_REPORTS.read(spark, awkward_dir)
    expected = queries.incremental_totals(spark, awkward_dir).collect()

    update_monthly_totals(
        reports.filter(received_before(date(2020, 4, 1))), str(tmp_path)
    )
    (tmp_path / "batch_month=2020-03-01/_SUCCESS").unlink()
    february_files = list_data_files(tmp_path / "batch_month=2020-02-01")
    reports_since_march = reports.filter(~received_before(date(2020, 3, 1)))
    assert_same_rows(
        update_monthly_totals(reports_since_march, str(tmp_path)), expected
    )
    assert february_files and february_files <= list_data_files(tmp_path)

    files_before_rerun = list_data_files(tmp_path)
    assert_same_rows(update_monthly_totals(reports, str(tmp_path)), expected)
    assert list_data_files(tmp_path) == files_before_rerun


def test_mid_month_run_does_not_lose_data(spark, tmp_path):
    def update_totals(*rows) -> list[tuple]:
        return update_monthly_totals(
            make_reports_df(spark, list(rows)), str(tmp_path)
        ).collect()

    early = make_report(65, "a", 10)
    late = make_report(80, "a", 5)
    april = make_report(93, "a", 1)
    update_totals(early)
    with pytest.raises(UnsafeOutputError, match="lack rows of 2020-03"):
        update_totals(late, april)
    assert_same_rows(
        update_totals(early, late, april),
        [(date(2020, 3, 1), "a", 15, 0), (date(2020, 4, 1), "a", 16, 0)],
    )


def test_revision_merge_picks_up_changed_reports(spark, tmp_path):
    issued_at = make_report(9, "a", 0)[-1]
    revision_rows = [
        (1, day(1), "a", 7, 0, False, issued_at),
        (2, day(2), "a", 8, 0, False, issued_at),
    ]
    revisions = spark.createDataFrame(revision_rows, tables.REPORT_REVISIONS.schema)

    def run_merge(cases: dict[int, int]) -> list[tuple]:
        reports = make_reports_df(
            spark, [make_report(day_offset, "a", n) for day_offset, n in cases.items()]
        )
        merged_df = merge_revisions(reports, revisions, str(tmp_path)).orderBy(
            "report_date"
        )
        return [(row.cases, row.origin) for row in merged_df.collect()]

    run_merge({1: 1, 3: 3, 4: 4})
    expected = [(7, "inserted"), (8, "updated"), (30, "reported"), (5, "reported")]
    assert run_merge({2: 2, 3: 30, 5: 5}) == expected
