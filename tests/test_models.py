"""Check the models against reference implementations, ground truth and held-out weeks."""

from collections import defaultdict
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiledger.models import forecasting, queries
from epiledger.models.backtest import backtest_forecast
from epiledger.models.logistic import fit_logistic_curves
from epiledger.models.regression import regress_deaths_on_cases
from epiledger.models.undetected import Assumptions, estimate_undetected_cases
from epiledger.models.waves import epidemic_waves
from epiledger.sources.tables import DAILY_REPORTS
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    day,
    make_register_df,
    make_report,
    make_reports_df,
    run_sql,
    make_series,
    settings,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def cases_by_day(data_dir: str, first: int, last: int) -> dict[str, dict[int, int]]:
    """Return daily case counts per location, keyed and sorted by day index."""
    rows = run_sql(
        data_dir,
        f"""SELECT location, report_date - DATE '2020-01-01' AS number, sum(new_cases)
        FROM daily_reports
        WHERE location IS NOT NULL AND new_cases IS NOT NULL AND number BETWEEN {first} AND {last}
        GROUP BY ALL ORDER BY number""",
    )
    cases = defaultdict(dict)
    for location, day_index, count in rows.fetchall():
        cases[location][day_index] = count
    return cases


def all_cases(data_dir: str) -> list[tuple]:
    totals_sql = (
        "SELECT location, sum(new_cases) AS cases FROM daily_reports GROUP BY location"
    )
    return run_sql(
        data_dir, f"{totals_sql} HAVING location NOTNULL AND cases NOTNULL"
    ).fetchall()


def scramble_cases_after(reports_df, cutoff_date: date):
    after_cutoff = F.col("report_date") > cutoff_date
    scrambled = F.when(after_cutoff, F.col("new_cases") * 3 + 11).otherwise(
        F.col("new_cases")
    )
    return reports_df.withColumn("new_cases", scrambled)


def gaussian_curve(
    peak_day: float, amplitude: float, sigma: float, days: int = 150
) -> np.ndarray:
    return amplitude * np.exp(-(((np.arange(days) - peak_day) / sigma) ** 2) / 2)


def test_back_projection_matches_reference(spark, data_dir):
    delay_pmf = dict(zip(range(3, 10), np.array([1, 2, 3, 4, 3, 2, 1]) / 16))
    kernel = {
        s: {s + d: p for d, p in delay_pmf.items() if 0 <= s + d < 99}
        for s in range(-9, 96)
    }
    expected = []
    for location, cases in cases_by_day(data_dir, 0, 98).items():
        observed = {t: count for t, count in cases.items() if count > 0}
        x = dict.fromkeys(kernel, 1.0)
        for _ in range(20):
            ratios = {
                t: y / sum(p * x[t - d] for d, p in delay_pmf.items())
                for t, y in observed.items()
            }
            for s, probs in kernel.items():
                x[s] *= sum(p * ratios.get(t, 0) for t, p in probs.items()) / sum(
                    probs.values()
                )
        expected += [
            (location, day(s), float(value)) for s, value in x.items() if observed
        ]
    assert_same_rows(queries.infection_back_projection(spark, data_dir), expected)


class TestLogisticFit:
    def test_rmse_is_no_worse_than_grid_search(self, spark, data_dir):
        rates, midpoints = np.meshgrid(
            np.geomspace(0.01, 1, 150), np.linspace(0, 200, 801)
        )
        grid = 1 / (
            1
            + np.exp(-rates.reshape(-1, 1) * (np.arange(99) - midpoints.reshape(-1, 1)))
        )
        fits = {
            row.location: row
            for row in queries.logistic_curve_fit(spark, data_dir).collect()
        }
        for location, cases in cases_by_day(data_dir, 0, 98).items():
            t = np.array(list(cases))
            y = np.cumsum(list(cases.values()))
            y_max = y.max()
            if len(t) < 14 or y_max < 100:
                continue
            _, days_used, max_total, size, rate, midpoint, rmse = fits.pop(location)
            assert (days_used, max_total) == (len(t), y_max)
            assert (
                y_max / 2 <= size <= 100 * y_max
                and 0.01 <= rate <= 1
                and 0 <= midpoint <= 200
            )
            fitted = size / (1 + np.exp(-rate * (t - midpoint)))
            assert rmse == pytest.approx(np.sqrt(np.mean((fitted - y) ** 2)), rel=1e-8)
            sigmoids = grid[:, t]
            sizes = (sigmoids @ y / (sigmoids**2).sum(axis=1)).clip(
                y_max / 2, 100 * y_max
            )
            grid_rmse = np.sqrt(
                np.mean((sizes[:, None] * sigmoids - y) ** 2, axis=1).min()
            )
            assert rmse <= 1.01 * grid_rmse + 1e-4 * y_max, location
        assert not fits

    def test_recovers_known_parameters(self, spark):
        totals = np.rint(5e6 / (1 + np.exp(-0.17 * (np.arange(99) - 71.3))))
        reports_df = make_reports_df(
            spark, make_series("a", np.diff(totals, prepend=0))
        )
        fit = fit_logistic_curves(reports_df).first()
        assert fit[3:6] == pytest.approx((5e6, 0.17, 71.3), rel=1e-5)


class TestDeathsFromCases:
    def test_matches_least_squares(self, spark, data_dir):
        samples_by_continent = run_sql(
            data_dir,
            """WITH places AS (
                SELECT * FROM populations WHERE population IS NOT NULL
                QUALIFY row_no = max(row_no) OVER (PARTITION BY location)
            ), weeks AS (
                SELECT coalesce(continent, 'Unknown') AS continent, location,
                    date_trunc('week', report_date)::DATE AS week,
                    sum(coalesce(new_cases, 0) / population * 1e6) AS cases,
                    sum(coalesce(new_deaths, 0) / population * 1e6) AS deaths
                FROM daily_reports JOIN places USING (location) WHERE population > 0 GROUP BY ALL
            )
            SELECT a.continent, list([1, a.cases, b.cases, c.cases]), list(a.deaths)
            FROM weeks a
            JOIN weeks b ON b.location = a.location AND b.week = a.week - 7
            JOIN weeks c ON c.location = a.location AND c.week = a.week - 14
            GROUP BY a.continent""",
        )
        expected = [
            (
                name,
                len(y),
                *(np.linalg.lstsq(x, y)[0].tolist() if len(y) >= 30 else [None] * 4),
            )
            for name, x, y in samples_by_continent.fetchall()
        ]
        assert any(row[-1] is not None for row in expected)
        assert_same_rows(queries.deaths_from_cases_model(spark, data_dir), expected)

    def test_coefficients_are_null_for_collinear_or_insufficient_data(self, spark):
        weekly_cases = {
            "constant": [7] * 40,
            "straight": range(3, 123, 3),
            "alternating": [1, 9] * 20,
            "short": [n * n % 17 for n in range(31)],
        }
        rows = [
            make_report(7 * week, name, cases, week % 5)
            for name, counts in weekly_cases.items()
            for week, cases in enumerate(counts)
        ]
        populations_df = make_register_df(
            spark, [(name, name, 30_007) for name in weekly_cases]
        )
        assert_same_rows(
            regress_deaths_on_cases(make_reports_df(spark, rows), populations_df),
            [
                (name, len(counts) - 2, None, None, None, None)
                for name, counts in weekly_cases.items()
            ],
        )


class TestForecast:
    def test_returns_last_week_and_actual_totals(self, spark, data_dir):
        def sum_week(cases: dict[int, int], horizon: int) -> int:
            return max(sum(cases.get(92 + 7 * horizon + n, 0) for n in range(7)), 0)

        expected = [
            (location, horizon, sum_week(cases, 0), sum_week(cases, horizon))
            for location, cases in cases_by_day(data_dir, 92, 112).items()
            for horizon in (1, 2)
            if min(cases) <= 98
        ]
        result = queries.case_forecast(spark, data_dir).collect()
        assert_same_rows([row[:4] for row in result], expected)
        assert all(0 <= row.forecast_cases < np.inf for row in result)

    @pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
    def test_outperforms_naive_baseline(self, spark, request, folder):
        result = queries.case_forecast(spark, request.getfixturevalue(folder))
        baseline, actual, forecast = np.log1p([row[2:] for row in result.collect()]).T
        assert (
            np.abs(forecast - actual).mean() <= 0.92 * np.abs(baseline - actual).mean()
        )

    def test_no_future_data_leakage(self, spark, small_dir):
        reports_df = DAILY_REPORTS.read(spark, small_dir)
        scrambled_df = scramble_cases_after(reports_df, date(2020, 4, 8))
        assert_same_rows(
            *(
                forecasting.forecast_cases(df).drop("actual_cases")
                for df in (reports_df, scrambled_df)
            )
        )

    @pytest.mark.parametrize("as_of", [date(2020, 2, 26), date(2020, 3, 18)])
    def test_outperforms_naive_baseline_at_earlier_cutoffs(
        self, spark, large_dir, as_of
    ):
        result = forecasting.forecast_cases(DAILY_REPORTS.read(spark, large_dir), as_of)
        baseline, actual, forecast = np.log1p([row[2:] for row in result.collect()]).T
        assert (
            np.abs(forecast - actual).mean() <= 0.95 * np.abs(baseline - actual).mean()
        )

    def test_falls_back_to_naive_forecast_without_history(self, spark):
        result = forecasting.forecast_cases(
            make_reports_df(spark, [make_report(98, "a", 12)])
        )
        assert_same_rows(result, [("a", 1, 12, 0, 12.0), ("a", 2, 12, 0, 12.0)])


class TestBacktest:
    def test_returns_point_in_time_and_actual_totals(self, spark, data_dir):
        expected = run_sql(
            data_dir,
            """WITH rows AS (
                SELECT *, date_trunc('week', report_date)::DATE AS week FROM daily_reports
                WHERE location IS NOT NULL AND new_cases IS NOT NULL
            ), known AS (
                SELECT week + 7 AS cutoff, location, sum(new_cases) AS known FROM rows
                WHERE received_at < week + 7 GROUP BY ALL
            ), actual AS (
                SELECT week AS cutoff, location, sum(new_cases) AS actual FROM rows GROUP BY ALL
            )
            SELECT cutoff, location, greatest(known, 0), greatest(actual, 0)
            FROM known LEFT JOIN actual USING (cutoff, location)
            WHERE cutoff BETWEEN '2020-02-03' AND '2020-05-25'""",
        )
        rows = queries.forecast_backtest(spark, data_dir).collect()
        assert_same_rows([row[:4] for row in rows], expected.fetchall())
        assert all(
            0 <= r.low_cases <= r.forecast_cases <= r.high_cases < np.inf for r in rows
        )

    @pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "odd_dir"])
    def test_outperforms_baseline_with_calibrated_intervals(
        self, spark, request, tmp_path, folder
    ):
        reports_df = DAILY_REPORTS.read(spark, request.getfixturevalue(folder))
        rows = backtest_forecast(reports_df, str(tmp_path)).collect()
        baseline, actual, forecast, low, high = np.log1p([row[2:] for row in rows]).T
        errors = np.abs(forecast - actual).mean(), np.abs(baseline - actual).mean()
        coverage = np.mean((low <= actual) & (actual <= high))
        assert errors[0] <= 0.92 * errors[1] and 0.73 <= coverage <= 0.87
        metrics = np.array(
            [row[1:] for row in spark.read.parquet(str(tmp_path)).collect()]
        )
        assert np.average(metrics[:, 1:], 0, metrics[:, 0]) == pytest.approx(
            [*errors, coverage]
        )

    def test_no_leakage_from_late_arriving_data(self, spark, small_dir, tmp_path):
        def collect_forecasts(df):
            result = backtest_forecast(df, str(tmp_path))
            return (
                result.filter("cutoff_date <= '2020-03-30'")
                .drop("actual_cases")
                .collect()
            )

        reports_df = DAILY_REPORTS.read(spark, small_dir)
        snapshot_df = reports_df.filter(
            "report_date < '2020-03-30' and received_at < '2020-03-30'"
        )
        assert_same_rows(collect_forecasts(snapshot_df), collect_forecasts(reports_df))


class TestSurges:
    def test_labels_every_week_with_next_week_data(self, spark, data_dir):
        expected = run_sql(
            data_dir,
            """WITH weeks AS (
                SELECT location, date_trunc('week', report_date)::DATE AS week, sum(new_cases) AS n
                FROM daily_reports WHERE new_cases IS NOT NULL GROUP BY ALL
            )
            SELECT a.*, b.n >= 10 AND b.n >= 1.5 * a.n
            FROM weeks a JOIN weeks b ON b.location = a.location AND b.week = a.week + 7
            WHERE a.week >= '2020-04-06'""",
        )
        result = queries.surge_classifier(spark, data_dir).collect()
        assert_same_rows([row[:4] for row in result], expected.fetchall())
        assert all(0 <= row.surge_probability <= 1 for row in result)

    @pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
    def test_roc_auc_meets_threshold(self, spark, request, folder):
        result = queries.surge_classifier(
            spark, request.getfixturevalue(folder)
        ).collect()
        positive_scores, negative_scores = (
            np.array([row.surge_probability for row in result if row.surged == label])
            for label in (True, False)
        )
        assert np.mean(positive_scores[:, None] > negative_scores) >= 0.75

    def test_no_future_data_leakage(self, spark, small_dir):
        def score_first_week(df):
            result = forecasting.predict_surge_probabilities(df).filter(
                "week_start = '2020-04-06'"
            )
            return dict(result.select("location", "surge_probability").collect())

        reports_df = DAILY_REPORTS.read(spark, small_dir)
        scrambled_df = scramble_cases_after(reports_df, date(2020, 4, 12))
        assert score_first_week(scrambled_df) == pytest.approx(
            score_first_week(reports_df), abs=1e-9
        )

    def test_roc_auc_meets_threshold_at_earlier_cutoff(self, spark, large_dir):
        reports_df = DAILY_REPORTS.read(spark, large_dir)
        result = forecasting.predict_surge_probabilities(
            reports_df, training_end=date(2020, 3, 1)
        )
        holdout_df = result.filter("week_start < '2020-04-06'").select(
            "surged", "surge_probability"
        )
        labels, scores = np.array(holdout_df.collect()).T
        assert np.mean(scores[labels == 1, None] > scores[labels == 0]) >= 0.7

    @pytest.mark.parametrize("first_day", [60, 96])
    def test_handles_no_positive_training_examples(self, spark, first_day):
        reports_df = make_reports_df(spark, make_series("a", [5] * 60, first_day))
        result = forecasting.predict_surge_probabilities(reports_df).collect()
        assert result and all(0 <= row.surge_probability <= 0.5 for row in result)


class TestWaves:
    def test_detects_synthetic_waves_in_noisy_data(self, spark):
        rng = np.random.default_rng(4)
        seasonality = np.where(np.arange(150) % 7 < 2, 0.6, 1.0)
        curves = {
            "one": gaussian_curve(60, 300, 12),
            "two": gaussian_curve(35, 400, 8) + gaussian_curve(110, 150, 10),
            "shoulder": gaussian_curve(50, 300, 10) + gaussian_curve(75, 200, 10),
            "rising": gaussian_curve(170, 900, 20),
            "falling": gaussian_curve(-5, 500, 15),
            "trickle": np.full(150, 0.2),
        }
        counts = {
            name: rng.poisson(curve * seasonality) for name, curve in curves.items()
        }
        rows = [
            row for name, values in counts.items() for row in make_series(name, values)
        ]
        backlog = (125, "one", 900)
        correction = (58, "one", -700)
        mistyped_year = (360, "two", 80)
        rows += [
            make_report(*anomaly) for anomaly in (backlog, correction, mistyped_year)
        ]

        waves_df = epidemic_waves(make_reports_df(spark, rows), as_of=day(149)).filter(
            "wave > 0"
        )
        waves = {row[:2]: row for row in waves_df.collect()}
        expected_peaks = {
            ("one", 1): 60,
            ("two", 1): 35,
            ("two", 2): 110,
            ("shoulder", 1): 51,
        }
        expected_peaks |= {("rising", 1): 149, ("falling", 1): 0}
        assert waves.keys() == expected_peaks.keys()
        for key, peak_day in expected_peaks.items():
            assert day(peak_day - 5) <= waves[key].peak_date <= day(peak_day + 5)
            assert waves[key].status == ("ongoing" if key == ("rising", 1) else "ended")
        assert waves["two", 1].cases == pytest.approx(
            counts["two"][:70].sum(), rel=0.06
        )

    def test_future_dated_reports_do_not_end_a_wave(self, spark):
        future_rows = [
            make_report(day_index, "a", 0, delay=-366) for day_index in (362, 364)
        ]
        reports_df = make_reports_df(
            spark, make_series("a", gaussian_curve(170, 900, 20)) + future_rows
        )
        assert [
            row.status for row in epidemic_waves(reports_df).collect() if row.wave
        ] == ["ongoing"]

    def test_detection_is_robust_to_reporting_frequency(self, spark):
        counts = np.rint(gaussian_curve(73, 1000, 15, days=147)).astype(int)
        rows = []
        schedules = [
            (1, True),
            (3, True),
            (7, True),
            (7, False),
            (21, True),
            (21, False),
        ]
        for interval, with_zeros in schedules:
            batched = np.zeros_like(counts)
            batched[interval - 1 :: interval] = counts.reshape(-1, interval).sum(axis=1)
            reports = make_series(f"{interval} {with_zeros}", batched)
            rows += reports if with_zeros else reports[interval - 1 :: interval]

        waves = (
            epidemic_waves(make_reports_df(spark, rows)).filter("wave > 0").collect()
        )
        assert [(wave.wave, wave.status) for wave in waves] == [(1, "ended")] * len(
            schedules
        )
        for wave in waves:
            assert wave.peak_level == pytest.approx(1000, rel=0.1)
            assert wave.cases == pytest.approx(counts.sum(), rel=0.06)

    def test_missing_weeks_do_not_split_a_wave(self, spark):
        rows = make_series("a", gaussian_curve(70, 900, 25))
        waves_df = epidemic_waves(make_reports_df(spark, rows[:60] + rows[85:])).filter(
            "wave > 0"
        )
        assert [wave.status for wave in waves_df.collect()] == ["ended"]

    def test_distinguishes_stopped_reporting_from_ongoing(self, spark):
        weekly_cases = np.where(
            np.arange(150) % 7 == 4, 7 * gaussian_curve(170, 900, 20), 0
        )
        rows = make_series("weekly", weekly_cases) + make_series(
            "silent", gaussian_curve(120, 900, 20, days=100)
        )
        waves_df = epidemic_waves(make_reports_df(spark, rows)).filter("wave > 0")
        assert_same_rows(
            waves_df.select("location", "status"),
            [("weekly", "ongoing"), ("silent", "stopped_reporting")],
        )

    def test_case_totals_match_source(self, spark, data_dir):
        totals_df = (
            queries.epidemic_waves(spark, data_dir).groupBy("location").sum("cases")
        )
        expected = [row for row in all_cases(data_dir) if row[1]]
        assert_same_rows([row for row in totals_df.collect() if row[1]], expected)

    def test_location_without_cases_has_no_waves(self, spark):
        assert (
            epidemic_waves(make_reports_df(spark, make_series("a", [0] * 30))).collect()
            == []
        )

    def test_results_are_independent_of_location_batching(self, spark, small_dir):
        expected = queries.epidemic_waves(spark, small_dir).collect()
        with settings(spark, LARGE_SCALE_SETTINGS):
            assert_same_rows(queries.epidemic_waves(spark, small_dir), expected)

    def test_waves_are_sequential_and_do_not_overlap(self, spark, data_dir):
        waves_by_location = defaultdict(list)
        for row in sorted(
            queries.epidemic_waves(spark, data_dir).filter("wave > 0").collect()
        ):
            assert row.onset_date <= row.peak_date <= row.end_date
            waves_by_location[row.location].append(row)
        assert any(len(waves) > 1 for waves in waves_by_location.values())
        for waves in waves_by_location.values():
            assert [row.wave for row in waves] == list(range(1, len(waves) + 1))
            for previous, current in zip(waves, waves[1:]):
                assert (
                    previous.end_date < current.onset_date
                    and previous.status == "ended"
                )


class TestUndetectedCases:
    def test_recovers_simulated_shares_including_growing_outbreak(self, spark):
        rng = np.random.default_rng(6)
        assumptions = Assumptions()
        scenarios = {
            "thorough": (0.1, 60),
            "patchy": (0.8, 60),
            "still growing": (0.8, 165),
        }
        rows = []
        for name, (undetected_share, peak_day) in scenarios.items():
            infections = rng.poisson(gaussian_curve(peak_day, 40_000, 15))
            fatal_infection_days = np.repeat(
                np.arange(150), rng.binomial(infections, assumptions.fatality)
            )
            days_to_death = rng.lognormal(
                np.log(assumptions.median_days_to_death),
                assumptions.days_to_death_spread,
                len(fatal_infection_days),
            )
            deaths = np.bincount(
                fatal_infection_days + np.rint(days_to_death).astype(int), minlength=150
            )
            cases = rng.binomial(infections, 1 - undetected_share)
            rows += [
                make_report(n, name, int(cases[n]), int(deaths[n])) for n in range(150)
            ]

        result = estimate_undetected_cases(
            make_reports_df(spark, rows), make_register_df(spark, [])
        )
        assert result.count() == len(scenarios)
        for row in result.collect():
            undetected_share, _ = scenarios[row.location]
            assert row.undetected_share == pytest.approx(undetected_share, abs=0.03)
            assert (
                row.undetected_share_low
                <= undetected_share
                <= row.undetected_share_high
            )

    def test_reported_cases_match_location_totals(self, spark, data_dir):
        estimates_df = queries.undetected_case_estimate(spark, data_dir)
        expected = [row for row in all_cases(data_dir) if row[1] > 0]
        assert_same_rows(estimates_df.select("location", "reported_cases"), expected)

    def test_counts_undated_and_future_rows_without_changing_case_ages(self, spark):
        undated = (None, *make_report(5, "a", 20, 2)[1:])
        future = make_report(400, "a", 40, 4, delay=-395)
        rows = [make_report(5, "a", 10, 1), undated, future, make_report(5, "b", 70, 7)]
        result = estimate_undetected_cases(
            make_reports_df(spark, rows), make_register_df(spark, [])
        )
        a, b = sorted(result.collect())
        assert (a.reported_cases, a.deaths) == (70, 7)
        assert a.infections == pytest.approx(b.infections)

    def test_delay_cdf_is_not_truncated_for_long_delays(self, spark):
        assumptions = Assumptions(median_days_to_death=150.0)
        ages = range(0, 3000, 37)
        rows = (
            spark.range(0, 3000, 37)
            .select(assumptions.outcome_known(F.col("id")))
            .collect()
        )
        log_delay_dist = NormalDist(np.log(150), assumptions.days_to_death_spread)
        expected = [log_delay_dist.cdf(np.log(age + 0.5)) for age in ages]
        assert [probability for (probability,) in rows] == pytest.approx(
            expected, abs=1e-7
        )

    def test_estimates_are_bounded_by_cases_and_population(self, spark, data_dir):
        rows = queries.undetected_case_estimate(spark, data_dir).collect()
        assert rows
        for row in rows:
            assert (
                row.reported_cases
                <= row.infections_low
                <= row.infections
                <= row.infections_high
            )
            assert 0 <= row.undetected_share_low <= row.undetected_share_high < 1
            if row.population and row.population >= row.reported_cases:
                assert row.infections_high <= row.population
