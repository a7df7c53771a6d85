"""Text output writers. A report is a DataFrame with two columns: `location` and one value.

Location names are written verbatim, except that line breaks are escaped as `\\n` or `\\r` to keep
each row on one line. For a lossless round trip, apply `escape` before writing and `unescape`
after reading. Null values are written as empty strings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.sinks.folders import safe_overwrite_writer

_LINE_ESCAPES = {"\n": r"\n", "\r": r"\r"}
_FIELD_ESCAPES = {"\\": r"\\", "\t": r"\t", **_LINE_ESCAPES}
_BOM = "\ufeff"
_ROW_IDS_PER_PARTITION = 2**33
_LINES_PER_PART = 4_000_000


def write_tab_report(report: DataFrame, folder: str, single_file: bool = True) -> None:
    """Write `location<TAB>value` lines in ascending UTF-8 byte order of location.

    A single file is written by one task, which receives only the final report rows. With
    `single_file=False`, the report is sorted and written in parallel, and the part files are
    globally sorted when read in filename order.
    """
    if single_file:
        ordered = report.repartition(1).sortWithinPartitions("location")
    else:
        ordered = report.orderBy("location")
    write_lines(ordered, F.concat_ws("\t", *_location_and_value(report)), folder)


def write_tuple_report(report: DataFrame, folder: str) -> None:
    """Write `(location,value)` lines in any order, one file per partition."""
    location, value = _location_and_value(report)
    write_lines(
        report, F.concat(F.lit("("), location, F.lit(","), value, F.lit(")")), folder
    )


def write_tab_rows(rows: DataFrame, folder: str) -> None:
    """Write all columns as TSV, preserving row order, one file per partition.

    Tabs and backslashes within fields are also escaped, so lines can safely be split on tabs.
    """
    fields = [
        escape(_as_text(name)) if data_type == "string" else _as_text(name)
        for name, data_type in rows.dtypes
    ]
    write_lines(rows, F.concat_ws("\t", *fields), folder)


def write_lines(rows: DataFrame, line: Column, folder: str) -> None:
    """Write one line per row, ensuring that the lines read back unchanged.

    Readers strip a file's leading U+FEFF as a byte-order mark (BOM), so an extra BOM is prepended
    when the first line starts with that character.
    """
    is_first_line = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    lines = rows.select(line.alias("line_text"), is_first_line.alias("opens_file"))
    safe_overwrite_writer(lines.select(_line_with_bom_guard()), folder).text(folder)


def write_deliveries(numbered_lines: DataFrame, folder: str) -> None:
    """Write each file's lines in order to its own subfolder, splitting large files into parts."""
    partition_cols = ["file_id", "part"]
    lines = numbered_lines.withColumn(
        "part", F.floor(F.col("line_no") / _LINES_PER_PART)
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy("line_no")
    )
    output_lines = lines.withColumn("opens_file", row_number == 1).select(
        *partition_cols, _line_with_bom_guard()
    )
    safe_overwrite_writer(output_lines, folder).partitionBy(partition_cols).text(folder)


def escape(text: Column) -> Column:
    """Escape backslashes, tabs and line breaks with a backslash. Reversed by `unescape`."""
    return _apply_escapes(text, _FIELD_ESCAPES)


def unescape(text: Column) -> Column:
    """Decode the escape sequences produced by `escape`."""
    unescape_map = {escaped: character for character, escaped in _FIELD_ESCAPES.items()}
    parts = F.split(text, r"\\\\")
    return F.array_join(
        F.transform(parts, lambda part: _apply_escapes(part, unescape_map)), "\\"
    )


def _line_with_bom_guard() -> Column:
    text = F.col("line_text")
    needs_bom = F.col("opens_file") & text.startswith(_BOM)
    return (
        F.when(needs_bom, F.concat(F.lit(_BOM), text))
        .otherwise(text)
        .alias("line_text")
    )


def _location_and_value(report: DataFrame) -> tuple[Column, Column]:
    (measure,) = (name for name in report.columns if name != "location")
    return _apply_escapes(_as_text("location"), _LINE_ESCAPES), _as_text(measure)


def _as_text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _apply_escapes(text: Column, escapes: Mapping[str, str]) -> Column:
    for search, replacement in escapes.items():
        text = F.replace(text, F.lit(search), F.lit(replacement))
    return text
