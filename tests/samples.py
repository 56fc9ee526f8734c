"""Small test datasets. All rows are synthetic, and many are intentionally malformed."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.schema import RECORD_SCHEMA

SCHEMAS = {
    "log_files": "file_id bigint, file_name string, arrived_at timestamp",
    "log_lines": "line_id bigint, file_id bigint, line string",
    "delimited_lines": "line string",
    "page_views": RECORD_SCHEMA,
    "hourly_views": f"{RECORD_SCHEMA}, log_hour timestamp, arrived_at timestamp",
    "view_corrections": (
        "correction_id bigint, issued_at timestamp, log_hour timestamp, "
        f"{RECORD_SCHEMA}, withdrawn boolean"
    ),
}
FIRST_HOUR = datetime(2024, 3, 8, tzinfo=timezone.utc)

PROJECT_CODES = [
    "en",
    "en",
    "en",
    "EN",
    "en.m",
    "de",
    "de.m",
    "de.m.d",
    ".m",
    "en.",
    "de/old",
    "ü",
]
TITLES = [
    "Front_Page",
    "List_of_lists_of_lists",
    "History_of_the_Oak_(film)",
    "Old_Oak_2018",
    "Oak_Old_Oak",
    "List_of_the_Old_Oak",
    "The_Oak_of_Old",
    "Old_History_of_the_Oak",
    "File:Old_Oak.JPG",
    "a.png",
    ".gif",
    "jpg",
    "b.jpeg",
    "c.jpg_old",
    "d.G\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}F",
    "\N{KELVIN SIGN}elvin_\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}sland",
    "Talk:Oak",
    "Oak:_A_Tale",
    "Oak:",
    ":Oak",
    "Café",
    "Caf%C3%A9",
    "Caf%c3%a9",
    "Caf%C3",
    "100%",
    "C++_%2B",
    "%2541",
    "__",
    "null",
    "007",
    '"Open',
    "back\\slash",
    "東京",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
HITS = [1, 1, 1, 1, 2, 2, 3, 25, 400, 70_000, 0, -2]
SIZES = [0, -7, 1, 2, 1023, 1024, 5000, 5000, 65_535, 65_536, 2**29, 3_000_000_000]
MALFORMED_LINES = [
    "",
    " \t",
    "en Short 8",
    "en Two words 1 10",
    "en Oak 1.0 10",
    "en Oak 1 2e4",
    "en Oak 5\x01 10",
    "en Oak 1 9223372036854775808",
    " en\tOak  +4 -040 extra",
    "en\N{NO-BREAK SPACE}Oak\x1f7\N{IDEOGRAPHIC SPACE}70",
    "en  Oak - ",
    "unknown Oak - 5",
    "unknown Elm - 5",
    "\t",
    "# Oak 1 1",
]


def hour(number: float) -> datetime:
    """Return the timestamp `number` hours after midnight on the first sample day."""
    return FIRST_HOUR + timedelta(hours=number)


def file_name(number: int) -> str:
    return f"views-{hour(number):%Y%m%d-%H%M%S}.out"


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or a table name in `SCHEMAS`."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in `SCHEMAS` to `output_dir` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many ties, duplicates, gaps and nulls."""
    choice = random.Random(seed).choice

    def generate_record() -> tuple:
        return choice(PROJECT_CODES), choice(TITLES), choice(HITS), choice(SIZES)

    def generate_nullable_record() -> tuple:
        code = choice([*PROJECT_CODES, None, "", "en "])
        title = choice([*TITLES, None, "", "a b", "e.png\n"])
        return code, title, choice([*HITS, None]), choice([*SIZES, None])

    def generate_line() -> str:
        return " ".join(map(str, generate_record()))

    file_names = [file_name(n) for n in (0, 0, 0, 1, 1, 2, 5, 5, 30)]
    file_names += [
        "views-20240308-090759.out",
        "views-20240230-120000.out",
        "views-20240308-240000.out",
    ]
    file_names += [
        "views-20240308-110060.out",
        file_name(3) + ".tmp",
        file_name(4) + "\n",
    ]
    files = [(i, name, hour(choice([40, 41]))) for i, name in enumerate(file_names)]
    files += [(50, file_name(2), hour(50)), (51, file_name(7), hour(50))]
    lines = ["\N{ZERO WIDTH NO-BREAK SPACE}en Oak 1 1", *MALFORMED_LINES]
    lines += [generate_line() for _ in range(400)]

    hours = [
        hour(n)
        for n in (*range(20, 28), *range(44, 52), *range(100, 104), 119, 120, 121)
    ]
    hourly_views = [
        (*generate_record(), choice([*hours, None]), hour(choice(range(20, 130))))
        for _ in range(1500)
    ]
    corrections = [
        (i, hour(choice([130, 131])), choice(hours[2:5]), *generate_record()[:2])
        + (choice([*HITS, None]), choice([*SIZES, None]), choice([False, False, True]))
        for i in range(400)
    ]
    return {
        "log_files": files,
        "log_lines": [
            (i, choice(range(len(file_names) + 1)), text)
            for i, text in enumerate(lines)
        ],
        "delimited_lines": [(text,) for text in lines + lines[:40]],
        "page_views": [generate_nullable_record() for _ in range(900)]
        + [
            (None, None, None, None),
            ("blank", None, None, None),
            ("zero", "a.png", 0, 0),
        ]
        * 2,
        "hourly_views": hourly_views + hourly_views[:100],
        "view_corrections": corrections + corrections[:30],
    }


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
