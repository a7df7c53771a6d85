"""End-to-end tests for the report jobs, from input files to written output."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from epiledger import cli
from epiledger.plans.file_jobs import (
    OutputLayout,
    UnparsableLinesError,
    publish_cases_per_million,
    publish_deaths_in_range,
    publish_total_cases,
    read_populations,
)
from epiledger.sinks.folders import UnsafeOutputError
from epiledger.study import DateRange, InvalidDateRangeError
from tests.helpers import assert_same_rows, settings, read_output_lines

# Synthetic test data. The last four lines are deliberately malformed, each in a different way.
FILE_WITH_HEADER = """\
date,location,new_cases,new_deaths
2019-12-31,Alpha,27,1
2020-01-01,Alpha,10,2
2020-02-29,Alpha,5,0
2020-04-08,Alpha,3,4
2020-04-09,Alpha,100,50
not-a-day,Alpha,1000,1000
2020-03-05,Alpha,200,20,extra
2020-03-06,Alpha,x,y
2020-03-07,Alpha,400
"""
FILE_WITHOUT_HEADER = """\
2020-03-03,Gamma,7,1
2020-03-03,Beta,8,0
2020-03-04,Beta,-2,0
2020-03-03,Delta,2,0
2020-03-03,International,6,1
2020-03-03,World,23,2
"""
POPULATION_FILE = """\
countriesAndTerritories,location,continent,population_year,population
Alpha_old,Alpha,Asia,2020,1000000
Álpha,Alpha,Asia,2020,2000000
Alpha_new,Alpha,Asia,,
Beta_Isle,Beta,Oceania,2020,500000
Gamma,Gamma,Europe,2020,0
"Delta, Upper and Lower",Delta,Africa,2020,25000
Omega,Omega,Europe,2020,900
"""
COUNTRY_TOTALS = ["Alpha\t18", "Beta\t6", "Delta\t2", "Gamma\t7"]


@pytest.fixture
def files(tmp_path) -> str:
    input_dir = tmp_path / "report files"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(FILE_WITH_HEADER)
    (input_dir / "second.csv").write_text(FILE_WITHOUT_HEADER, newline="\r\n")
    return str(input_dir)


@pytest.fixture
def populations(tmp_path) -> str:
    (tmp_path / "register.csv").write_text(POPULATION_FILE, encoding="utf-8")
    return str(tmp_path / "register.csv")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "result"


def test_total_cases_writes_single_sorted_file(spark, files, output):
    publish_total_cases(spark, files, True, str(output))
    assert read_output_lines(output) == [
        *COUNTRY_TOTALS,
        "International\t6",
        "World\t23",
    ]
    assert len(list(output.glob("part-*"))) == 1


def test_total_cases_with_single_input_file_and_custom_date_range(spark, files, output):
    window = DateRange(date(2019, 12, 31), date(2020, 1, 1))
    result = publish_total_cases(
        spark, f"{files}/first.csv", True, str(output), window=window
    )
    assert_same_rows(result, [("Alpha", 37)])


def test_rerun_overwrites_committed_and_partial_output(spark, files, output):
    publish_total_cases(spark, files, True, str(output))
    (output / "_temporary").mkdir()
    (output / "part-00007-left-over.txt").write_text("Stale\t1\n")
    publish_total_cases(spark, files, False, str(output))
    assert read_output_lines(output) == COUNTRY_TOTALS


def test_deaths_include_zero_totals_and_lines_with_extra_fields(spark, files, output):
    publish_deaths_in_range(
        spark,
        files,
        "2020-01-01",
        "2020-04-08",
        str(output),
        layout=OutputLayout.TUPLES,
    )
    country_totals = ["(Alpha,26)", "(Beta,0)", "(Delta,0)", "(Gamma,1)"]
    assert sorted(read_output_lines(output)) == [
        *country_totals,
        "(International,1)",
        "(World,2)",
    ]


def test_deaths_for_single_day_and_range_without_data(spark, files, output):
    publish_deaths_in_range(spark, files, "2020-04-08", "2020-04-08", str(output))
    assert read_output_lines(output) == ["Alpha\t4"]
    publish_deaths_in_range(spark, files, "2020-01-02", "2020-01-31", str(output))
    assert read_output_lines(output) == []


def test_invalid_date_range_preserves_existing_output(spark, files, output):
    publish_total_cases(spark, files, False, str(output))
    with pytest.raises(InvalidDateRangeError):
        publish_deaths_in_range(spark, files, "2019-12-31", "2020-04-08", str(output))
    assert read_output_lines(output) == COUNTRY_TOTALS


@pytest.mark.parametrize("rowwise", [False, True])
def test_cases_per_million_ignores_dates_and_drops_unmatched_locations(
    spark, files, populations, output, rowwise
):
    result = publish_cases_per_million(
        spark, files, populations, str(output), rowwise=rowwise
    )
    assert_same_rows(result, [("Alpha", 872.5), ("Beta", 12.0), ("Gamma", None)])
    assert read_output_lines(output)[1:] == ["Beta\t12.0", "Gamma\t"]


def test_quoted_mode_parses_fields_with_embedded_commas(
    spark, files, populations, output
):
    publish_cases_per_million(spark, files, populations, str(output), quoted=True)
    assert "Delta\t80.0" in read_output_lines(output)


def test_read_populations_keeps_last_record_across_splits(spark, tmp_path):
    path = tmp_path / "register.csv"
    path.write_text("".join(f"x,Place {n % 3},North,2020,{n}\n" for n in range(3000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        populations = read_populations(spark, str(path)).collect()
    assert_same_rows(
        populations, [("Place 0", 2997.0), ("Place 1", 2998.0), ("Place 2", 2999.0)]
    )


def test_strict_mode_fails_only_on_malformed_counts_in_selected_rows(
    spark, files, output
):
    with pytest.raises(
        PySparkException, match="unreadable new_cases in line: 2020-03-06"
    ):
        publish_total_cases(spark, files, True, str(output), strict=True)
    with pytest.raises(
        PySparkException, match="unreadable new_deaths in line: 2020-03-07"
    ):
        publish_deaths_in_range(
            spark, files, "2020-03-07", "2020-03-07", str(output), strict=True
        )
    publish_deaths_in_range(
        spark, files, "2020-01-01", "2020-02-29", str(output), strict=True
    )
    assert read_output_lines(output) == ["Alpha\t2"]


def test_strict_cases_per_million_reports_malformed_lines_and_preserves_output(
    spark, files, populations, output
):
    options = {"layout": OutputLayout.TUPLES, "strict": True}
    publish_cases_per_million(
        spark, f"{files}/second.csv", populations, str(output), **options
    )
    with pytest.raises(UnparsableLinesError, match="first.csv, line 9") as exc_info:
        publish_cases_per_million(spark, files, populations, str(output), **options)
    assert [line.line_text for line in exc_info.value.lines.collect()] == [
        "2020-03-06,Alpha,x,y"
    ]
    assert sorted(read_output_lines(output)) == ["(Beta,12.0)", "(Gamma,)"]


def test_rejects_overlapping_input_and_output_paths(spark, files, tmp_path):
    for input_path, output_path in [
        (files, files),
        (files, f"{files}/result"),
        (files, str(tmp_path)),
        (f"{tmp_path}/report*", files),
    ]:
        with pytest.raises(UnsafeOutputError, match="overlaps"):
            publish_total_cases(spark, input_path, True, output_path)


def test_cli_report_commands(spark, files, populations, output, capsys):
    assert cli.main(["total-cases", files, "false", str(output)]) == 0
    assert read_output_lines(output) == COUNTRY_TOTALS
    assert (
        cli.main(["deaths", files, "2020-03-30", "2020-03-29", str(output)])
        == cli.EXIT_REJECTED
    )
    assert "start_after_end" in capsys.readouterr().err
    options = ["--rowwise", "--layout", "tuples"]
    assert (
        cli.main(["cases-per-million", files, populations, str(output), *options]) == 0
    )
    assert sorted(read_output_lines(output)) == [
        "(Alpha,872.5)",
        "(Beta,12.0)",
        "(Gamma,)",
    ]


def test_cli_load_commands(spark, files, populations, tmp_path):
    assert cli.main(["load-files", files, f"{tmp_path}/all"]) == 0
    assert cli.main(["vet-files", files, f"{tmp_path}/vetted"]) == 0
    assert cli.main(["load-populations", populations, f"{tmp_path}/places"]) == 0
    counts = {"all": 15, "vetted/table": 6, "vetted/quarantine": 4, "places/table": 7}
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in counts
    } == counts


def test_cli_refresh_is_idempotent(spark, files, output):
    for _ in range(2):
        assert cli.main(["refresh-total-cases", files, str(output)]) == 0
        assert read_output_lines(output / "report")[:4] == COUNTRY_TOTALS


def test_cli_query_commands(spark, small_dir, output, capsys):
    assert cli.main(["list"]) == 0
    assert "continent_rates: " in capsys.readouterr().out
    assert cli.main(["query", "continent_rates", small_dir, str(output)]) == 0
    assert not spark.read.parquet(str(output)).isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        "all-reports {reports} {data}/populations.parquet true 2020-03-01 2020-03-02",
        "export-series {reports}",
        "compare {here}/earlier {here}/later",
        "merge-revisions {data}",
        "monthly-totals {reports}",
        "catch-up cases-per-million {data}",
    ],
)
def test_cli_table_commands(spark, small_dir, tmp_path, output, command):
    (tmp_path / "earlier").write_text("Alpha\t1\n")
    (tmp_path / "later").write_text("(Alpha,2)\n")
    paths = {
        "data": small_dir,
        "reports": f"{small_dir}/daily_reports.parquet",
        "here": tmp_path,
    }
    assert (
        cli.main([*(arg.format(**paths) for arg in command.split()), str(output)]) == 0
    )
    assert any(output.rglob("part-*"))
