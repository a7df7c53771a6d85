"""Tests with hand-computed results on small synthetic inputs, including malformed lines."""

from datetime import date

import pytest

from epiledger.analytics.trends import weekday_adjusted_cases
from epiledger.ingest.consolidation import consolidate_files
from epiledger.ingest.overlaps import find_covered_files
from epiledger.ingest.resends import total_cases_without_resends
from epiledger.ingest.revisions import revised_totals
from epiledger.plans import line_reports, steps
from epiledger.plans.audit import audit_lines
from epiledger.quality.reconciliation import reconcile_feeds
from epiledger.sources.tables import DAILY_LINES, REPORT_REVISIONS
from epiledger.study import DateRange
from tests.helpers import (
    assert_same_rows,
    day,
    make_report,
    make_reports_df,
    make_series,
    read_output_lines,
)

HEADER = "date,location,new_cases,new_deaths"


def make_daily_lines_df(spark, lines_by_file: dict[int, list[str]]):
    rows = [
        (n, *line) for n, lines in lines_by_file.items() for line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, DAILY_LINES.schema)


def test_audit_counts_match_lines_used_by_reports(spark):
    # Every count is 1, so a report's grand total equals the number of lines it aggregated.
    lines = [
        HEADER,
        "",
        "2020-03-01,a,1,1",
        "2020-03-02,a,1,1",
        "2020-03-01,a,1,1,note",
    ]
    lines += [
        "2020-03-01,Candidate,1,1",
        "2020-03-01,a,1.0,x",
        "soon,a,1,1",
        "2020-05-01,a,x,1",
    ]
    lines_df = make_daily_lines_df(spark, {1: lines})
    date_range = DateRange(date(2020, 3, 1), date(2020, 3, 1))
    populations_df = spark.createDataFrame(
        [("a", 1e6)], "location string, population double"
    )
    expected = {
        "total_cases": dict(counted=3, bad_date=1, out_of_range=1, wrong_field_count=1),
        "total_deaths": dict(counted=2, bad_date=1, out_of_range=2, taken_for_header=1),
        "cases_per_million": dict(counted=5, no_population=1),
    }
    common = dict(header_or_blank=2, bad_count=1)
    assert_same_rows(
        audit_lines(lines_df, populations_df, date_range),
        [
            (name, *item)
            for name, counts in expected.items()
            for item in (counts | common).items()
        ],
    )
    report_dfs = [
        line_reports.total_cases(lines_df, include_world=True),
        line_reports.deaths_in_range(lines_df, date_range),
        line_reports.cases_per_million(lines_df, populations_df),
    ]
    grand_totals = [sum(value for _, value in df.collect()) for df in report_dfs]
    assert grand_totals == pytest.approx(
        [counts["counted"] for counts in expected.values()]
    )


def test_revised_totals(spark):
    reports = [
        make_report(1, "a", 10, 1),
        make_report(2, "a", 20, 2),
        make_report(3, "a", 40, 4),
    ]
    earlier_ts, later_ts = (make_report(day_index, "", 0)[-1] for day_index in (5, 6))
    revisions = [
        (2, day(1), "a", 99, 9, False, earlier_ts),
        (1, day(1), "a", 11, None, False, later_ts),
        (3, day(2), "a", 20, 2, True, earlier_ts),
        (4, day(4), "b", 7, 1, False, earlier_ts),
        (5, day(200), "b", 500, 5, False, earlier_ts),
    ]
    revisions = spark.createDataFrame(revisions, REPORT_REVISIONS.schema)
    assert_same_rows(
        revised_totals(make_reports_df(spark, reports), revisions),
        [("a", 2, 70, 7, 51, 4), ("b", 1, 0, 0, 7, 1)],
    )


def test_total_cases_without_resends(spark):
    a, b = "2020-03-01,a,5,0", "2020-03-01,b,3,0"
    lines_df = make_daily_lines_df(spark, {1: [a, a, b], 2: [b, a, a], 3: [a, b]})
    assert_same_rows(
        total_cases_without_resends(lines_df), [("a", 15, 10), ("b", 6, 3)]
    )


def test_totals_are_sorted_by_utf8_bytes(spark, awkward_dir, as_if_huge):
    locations = [
        row.location for row in steps.sort_by_location(spark, awkward_dir).collect()
    ]
    assert len(locations) > 8 and locations == sorted(locations, key=str.encode)


def test_consolidation_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    first_file = [
        HEADER,
        "2020-3-1,a,5,1",
        "2020-03-01,a,-1,0",
        "2020-03-01,World,99,9",
    ]
    third_file = [
        "2020-03-01,,2,0,,",
        "2020-03-01,a,n/a,0",
        "2020-03-02,International,+3,0",
    ]
    input_dir = tmp_path / "raw files"
    input_dir.mkdir()
    for name, lines in {
        "one": first_file,
        "two": first_file[::-1],
        "three": third_file,
    }.items():
        (input_dir / name).write_text("\n".join(lines))
    expected = ["2020-03-01,,2,0", "2020-03-01,World,6,1", "2020-03-01,a,4,1"]
    expected += ["2020-03-02,International,3,0", "2020-03-02,World,3,0"]

    for _ in range(2):
        consolidate_files(spark, str(input_dir), f"{tmp_path}/out")
    assert sorted(read_output_lines(tmp_path / "out/edition")) == expected
    audit_counts = spark.read.parquet(f"{tmp_path}/out/account").first().asDict()
    assert audit_counts == dict(used=4, resent=4, unsound=2, stored_world=1)
    consolidate_files(spark, f"{tmp_path}/out/edition", f"{tmp_path}/again")
    assert sorted(read_output_lines(tmp_path / "again/edition")) == expected


def test_find_covered_files(spark, as_if_huge):
    lines = [f"line {i}" for i in range(30)]
    lines_by_file = {
        1: lines[:20],
        2: [HEADER, "", *lines[:10], lines[0]],
        3: lines[:10],
        4: [*lines[11:20], "its own"],
        5: [*lines[12:20], "one", "two"],
        6: [HEADER],
        7: lines[25:],
        8: lines[25:],
    }
    assert_same_rows(
        find_covered_files(make_daily_lines_df(spark, lines_by_file)),
        [(1, 20, None, None), (2, 10, 1, 10), (3, 10, 1, 10), (4, 10, 1, 9)]
        + [(5, 10, None, None), (6, 0, None, None), (7, 5, 8, 5), (8, 5, 7, 5)],
    )


def test_feed_reconciliation(spark):
    lines = [
        f"{day(1)},{fields}" for fields in ("a,2,0", "a,3,0", "b,1,1", "c,1,0", "d,x,0")
    ]
    reports = [
        make_report(1, "a", 5, None),
        make_report(1, "b", 1, 0),
        make_report(1, "d", None, None),
    ]
    result = reconcile_feeds(
        make_daily_lines_df(spark, {1: lines}), make_reports_df(spark, reports)
    )
    assert_same_rows(
        result.drop("report_date"),
        [("a", 5, 0, 5, 0, "equal"), ("b", 1, 1, 1, 0, "different")]
        + [
            ("c", 1, 0, None, None, "files_only"),
            ("d", None, None, 0, 0, "typed_only"),
        ],
    )


def test_removes_weekly_seasonality_only_with_enough_history(spark):
    pattern = [12, 12, 12, 5, 5, 12, 12]
    reports_df = make_reports_df(
        spark, make_series("long", pattern * 5) + make_series("short", pattern * 3)
    )
    for row in weekday_adjusted_cases(reports_df).collect():
        assert row.adjusted_cases == pytest.approx(
            10 if row.location == "long" else row.cases
        )
