"""Text export of all daily totals, for consumers that need a global sort order."""

from pyspark.sql import DataFrame

from epiledger.operators.ordering import with_global_row_number
from epiledger.operators.totals import daily_totals
from epiledger.sinks.text import write_tab_rows


def export_sorted_series(reports: DataFrame, output: str) -> DataFrame:
    """Write `location, report_date, cases, deaths, position` lines and return the exported rows.

    Rows are sorted by location (UTF-8 byte order), then date. Files are written in parallel and
    are globally sorted in filename order. Row numbering and writing share one range shuffle.
    """
    series = with_global_row_number(
        daily_totals(reports), ["location", "report_date"], "position"
    )
    write_tab_rows(series, output)
    return series
