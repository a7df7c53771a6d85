"""Generate a small dataset of edge cases. All names and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiledger.sources import tables
from tests.helpers import day, make_report

NAMES = [
    "Hotspot",
    "World",
    "International",
    "",
    " padded ",
    "Padded",
    "tab\tbed",
    "(in) brackets)",
    'say "ah"',
    "back\\slash",
    "Candidate Isle",
    "Åland",
    "A\u030aland",
    "Ｎ wide",
    "\U0001d538 astral",
    "next\u0085line\u2028",
    "long " * 60,
]
# The additional names can only be represented in typed tables.
TYPED_NAMES = [*NAMES, "comma, inside", "line\nbreak", "carriage\rreturn", None]

DATE_TEXTS = [
    *("2019-12-31", "2020-01-01", "2020-2-29", "2020-03-29", "2020-3-30", "2020-04-08"),
    *(
        "2020-04-09",
        "2020-02-30",
        "2020-13-01",
        "2020-00-10",
        "0000-01-01",
        "1500-03-01",
    ),
    *(
        "2020-03",
        "2020/03/29",
        "20-03-29",
        "2020-003-29",
        "2020-03-29T00:00",
        " 2020-03-29",
    ),
    *("2020-03-29 ", "2020-03-29\u0085", "٢٠٢٠-03-29", "date", ""),
]
COUNT_TEXTS = [
    *(
        "0",
        "-0",
        "+7",
        "007",
        "-3",
        " 12",
        "12 ",
        "12.0",
        "1.",
        ".5",
        "1e2",
        "-2.5E-1",
        "1e999",
    ),
    *(
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "1_000",
        "\t4",
        "4\u2028",
        "٣",
        "n/a",
        "+",
        ".",
        "",
    ),
]
POPULATION_TEXTS = [
    "countriesAndTerritories,location,continent,population_year,population",
    '"countriesAndTerritories",location,continent,population_year,population',
    "",
    ",,,,",
    '"",,"",,""',
    '"Isle, the ""Far""",Padded,North,2020,500',
    '"unclosed,Padded,North,2020,600',
    'stray"quote,Åland,North,2020,700',
    '"closed"early,Åland,North,2020,800',
    'a,Hotspot,North,"2020","1,234"',
    "a,Hotspot,North,20,1.5E+04,",
    "a,Hotspot,North,2020,9,extra",
    "a,Hotspot,North,2020",
    "a,Hotspot,countriesAndTerritories,2020,3",
    "a,World,North,2020,0",
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    write_table(data_dir, tables.DAILY_LINES, _daily_lines(rng))
    write_table(data_dir, tables.POPULATION_LINES, _population_lines(rng))
    write_table(data_dir, tables.DAILY_REPORTS, _daily_reports(rng))
    write_table(data_dir, tables.POPULATIONS, _populations(rng))
    write_table(data_dir, tables.REPORT_REVISIONS, _revisions(rng))
    write_table(data_dir, tables.RANGE_REQUESTS, _requests(rng))


def write_table(data_dir: Path, table: tables.Table, rows: list[tuple]) -> None:
    """Write rows to a table in a data directory, in a reproducible random order."""
    write_parquet(
        Path(table.path(str(data_dir))), table, random.Random(1).sample(rows, len(rows))
    )


def write_parquet(path: Path, table: tables.Table, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _daily_lines(rng: random.Random) -> list[tuple]:
    def make_valid_line() -> str:
        report_date = day(rng.choice([rng.randrange(-3, 3), rng.randrange(86, 101)]))
        return f"{report_date},{rng.choice(NAMES)},{rng.randrange(-5, 90)},{rng.randrange(-1, 9)}"

    header = "date,location,new_cases,new_deaths"
    clean_lines = [header, *(make_valid_line() for _ in range(150))]
    dirty_lines = [
        *(
            "",
            ",,,",
            ",",
            "# note",
            header,
            "date,Hotspot,5,5",
            "2020-03-29",
            "2020-03-29,Padded",
        ),
        *(
            "2020-03-29,Padded,4",
            "2020-03-29,Padded,4,1,,",
            "2020-03-29,Padded,4,1,updated",
        ),
        *(
            "2020-03-29,Padded,4,1,,note",
            '2020-03-29,"Padded",4,1',
            '2020-03-29,Padded,"1,240",1',
        ),
        "2020-03-29,Huge,9223372036854775807,-9223372036854775808",
        "2020-03-29,Too huge,9223372036854775808,99999999999999999999",
        *(f"{text},Hotspot,3,2" for text in DATE_TEXTS),
        *(f"2020-03-30,Hotspot,{text},1" for text in COUNT_TEXTS),
        *(f"2020-03-30,,1,{text}" for text in COUNT_TEXTS),
    ]
    line_a = make_valid_line()
    line_b = make_valid_line()
    files = [
        clean_lines,
        dirty_lines,
        clean_lines[::-1],
        clean_lines[:-1],
        [header],
        [""],
        [header],
    ]
    files += [
        [line_a, line_a, line_b],
        [line_a, line_b, line_b],
        [line_b, line_a, line_a],
        [line_a],
        [line_a, line_a],
    ]
    return [
        (10 * file_id, 2 * line_no + 1, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines)
    ]


def _population_lines(rng: random.Random) -> list[tuple]:
    lines = [f"source,{name},South,2020,{rng.randrange(1, 9000)}" for name in NAMES * 2]
    lines += [f"source,{rng.choice(NAMES)},South,2020,{text}" for text in COUNT_TEXTS]
    return [(3 * index, line) for index, line in enumerate(lines + POPULATION_TEXTS)]


def _daily_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for name in TYPED_NAMES + ["Hotspot"] * 10:
        case_scale = rng.choice([2, 30, 3000])
        report_probability = rng.choice([0.2, 0.8, 1.0])
        for day_offset in range(rng.randrange(-16, 50), rng.randrange(70, 150)):
            cases = (
                rng.randrange(case_scale)
                * rng.choices([1, 9, -1, -12], [40, 1, 2, 1])[0]
            )
            delay = rng.choices([0, 1, 2, 8, 14, 70, -1], [20, 20, 3, 2, 2, 1, 1])[0]
            row = make_report(
                day_offset, name, cases, rng.randrange(-1, case_scale // 9 + 2), delay
            )
            if rng.random() < report_probability:
                rows.append(
                    (*(None if rng.random() < 0.02 else v for v in row[:4]), row[4])
                )
    midnight = datetime(2020, 4, 9)
    rows += [
        *(make_report(day_offset, "Only zeros", 0) for day_offset in range(40)),
        *(make_report(day_offset, "Steady", 7, 3) for day_offset in range(130)),
        *(make_report(5, "Cancelled", 150), make_report(6, "Cancelled", -150)),
        make_report(88, "One day", 100, 1),
        make_report(88, "No counts", None, None),
        make_report(3, "Only negative", -4, -1),
        (None, "Undated", 5, 1, midnight),
        (date(2020, 4, 8), "At midnight", 5, 1, midnight),
        (date(2020, 4, 8), "Padded", 5, 1, midnight - timedelta(microseconds=1)),
        (date(2020, 3, 2), "Padded", 5, 1, datetime(2020, 3, 16)),
        (date(2019, 1, 2), "Padded", 900, 1, datetime(2020, 1, 2)),
        (date(2020, 12, 30), "Padded", 900, 1, datetime(2019, 12, 30)),
        (date(2020, 2, 2), "Very late", 2, 1, datetime(2021, 1, 31, 23, 59)),
    ]
    return rows + rng.choices(rows, k=150)


def _populations(rng: random.Random) -> list[tuple]:
    names = TYPED_NAMES[2:] * 3 + [
        "No reports",
        "No counts",
        "Undated",
        "Steady",
        "one_dax",
    ]
    entries = [
        (
            rng.choice([None, "Padded", *(f"source {index}" for index in range(90))]),
            name,
            rng.choice([None, "Unknown", "North", "South"]),
            rng.choice([None, 2019, 2020]),
            rng.choice([None, None, 0.0, -1.0, 28_000.0, 400_000.0, 3e7]),
        )
        for name in rng.sample(names, len(names))
    ]
    entries += [
        ("source 1", "Hotspot", "North", 2020, 9e7),
        (None, "Hotspot", "South", 2020, None),
    ]
    entries += [("source 2", "Cancelled", "North", 2020, None)]
    return [(5 * index, *entry) for index, entry in enumerate(entries)]


def _revisions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            revision_id,
            (
                day(60)
                if revision_id % 3 == 0
                else rng.choice([None, *map(day, (0, 60, 61, 300))])
            ),
            "Hotspot" if revision_id % 3 == 0 else rng.choice(TYPED_NAMES),
            rng.choice([None, -2, 0, 15, 40]),
            rng.choice([None, 0, 3]),
            rng.random() < 0.3,
            datetime(2020, 5, 1) + timedelta(hours=rng.randrange(12)),
        )
        for revision_id in range(300)
    ]
    return rows + rng.choices(rows, k=40)


def _requests(rng: random.Random) -> list[tuple]:
    date_texts = [None, "2020-03-29\n", *DATE_TEXTS, *(str(day(n)) for n in range(99))]
    requests = [
        (
            rng.choice(date_texts),
            rng.choice(date_texts),
            rng.choice([*TYPED_NAMES, "Nowhere"]),
        )
        for _ in range(400)
    ]
    requests += [("2020-01-01", "2020-04-08", "Hotspot")] * 200
    requests += [(f"2020-3-{n}", f"2020-03-{n}", "One day") for n in (28, 29, 30)]
    requests += [
        ("2020-01-01", "2020-04-08", name) for name in ("No counts", "Only zeros")
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]
