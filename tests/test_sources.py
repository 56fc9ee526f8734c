"""Tests for text and table readers and writers. All lines are synthetic, and most are malformed."""

import gzip
from types import SimpleNamespace

import pytest

from pagetide.sources.arrivals import split_into_batches
from pagetide.sources.delimited import infer_column_types, read_delimited
from pagetide.sources.raw_log import validate_lines, read_log
from pagetide.sources.tables import create_overwrite_writer, validate_no_path_overlap
from pagetide.sources.text import read_lines, write_lines
from pagetide.workspace import get_shared_folder
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df, hour

VALID_LINES = {
    "en A 1 10": ("en", "A", 1, 10),
    "\ten\tB  2   20 ": ("en", "B", 2, 20),
    "en C 3 30 extra fields": ("en", "C", 3, 30),
    "en D +4 -040": ("en", "D", 4, -40),
    'en "Open 5 50': ("en", '"Open', 5, 50),
    "en E\x1f7\N{NO-BREAK SPACE}70": ("en", "E", 7, 70),
    "en F\N{ZERO WIDTH SPACE}G 8 80": ("en", "F\N{ZERO WIDTH SPACE}G", 8, 80),
    "en\N{EM SPACE}H 9 90 5": ("en", "H", 9, 90),
    "en 東京 1 2": ("en", "東京", 1, 2),
    " en I 1 2": ("en", "I", 1, 2),
}
MALFORMED_LINES = {
    "": "blank",
    " \t\N{IDEOGRAPHIC SPACE}": "blank",
    "en F 8": "too_few_fields",
    "en  9 90": "too_few_fields",
    " en 9 90": "too_few_fields",
    "en Two words 1 10": "bad_hits",
    "en Two\N{NO-BREAK SPACE}words 1 10": "bad_hits",
    "en G 1.5 x": "bad_hits",
    "en H 1 1e3": "bad_size",
    "en I 1 10\x00": "bad_size",
    "en K 1 9223372036854775808": "bad_size",
}


def create_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "line string")


def test_read_log_supports_gzip_and_lf_or_crlf_line_endings(spark, tmp_path):
    lines = [*VALID_LINES, *MALFORMED_LINES]
    (tmp_path / "plain.out").write_bytes("\n".join(lines).encode())
    (tmp_path / "packed.out.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    assert_same_rows(read_log(spark, str(tmp_path)), list(VALID_LINES.values()) * 2)


def test_read_log_tolerates_invalid_utf8(spark, tmp_path):
    (tmp_path / "log").write_bytes(b"en Caf\xe9 1 2\n\xff\xfe\nde Oak\xf0 3 4\n")
    df = read_log(spark, str(tmp_path))
    assert_same_rows(df, [("en", "Caf�", 1, 2), ("de", "Oak�", 3, 4)])


def test_malformed_lines_get_first_matching_rejection_reason(spark):
    validated_df = validate_lines(
        create_lines_df(spark, [*VALID_LINES, *MALFORMED_LINES])
    )
    reasons = dict(collect_rows(validated_df.select("line", "reason")))
    assert reasons == dict.fromkeys(VALID_LINES) | MALFORMED_LINES


def test_read_delimited_preserves_missing_fields_as_nulls(spark, tmp_path):
    expected_by_line = {
        'en "Open 1 2': ("en", '"Open', 1, 2),
        "en null - 2 fifth": ("en", "null", None, 2),
        " a\\b 1 2": (None, "a\\b", 1, 2),
        "en  1": ("en", None, 1, None),
        "\t": ("\t", None, None, None),
    }
    (tmp_path / "export").write_text("\n".join(["", "   ", *expected_by_line]))
    assert_same_rows(
        read_delimited(spark, str(tmp_path)), list(expected_by_line.values())
    )


@pytest.mark.parametrize(
    "odd_value, inferred",
    [
        ("-2147483648", "int"),
        ("2147483648", "bigint"),
        ("9223372036854775808", "double"),
        ("-1.5e+3", "double"),
        ("NaN", "string"),
        ("1d", "string"),
    ],
)
def test_single_value_widens_inferred_type(spark, odd_value, inferred):
    lines_df = create_lines_df(spark, ["en 007 1"] * 50 + [f"en  {odd_value}", " "])
    assert_same_rows(
        infer_column_types(lines_df),
        [
            ("project_code", "string", 0),
            ("page_title", "int", 1),
            ("page_hits", inferred, 0),
            ("page_size", "string", 51),
        ],
    )


def test_read_delimited_applies_inferred_schema(spark, tmp_path):
    (tmp_path / "export").write_text("en 7 - 1.5\nde 8 2\n")
    df = read_delimited(spark, str(tmp_path), infer_types=True)
    assert [dtype for _, dtype in df.dtypes] == ["string", "int", "string", "double"]
    assert collect_rows(df) == [("en", 7, "-", 1.5), ("de", 8, "2", None)]


def test_text_lines_round_trip_unchanged(spark, tmp_path):
    lines = ["\N{ZERO WIDTH NO-BREAK SPACE}first"] * 3 + [
        "",
        ' "a"\\\t',
        "\N{LINE SEPARATOR}\x85",
    ]
    write_lines(create_lines_df(spark, lines).coalesce(1), str(tmp_path))
    assert collect_rows(read_lines(spark, str(tmp_path))) == [(line,) for line in lines]


def test_writer_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    for num_rows in (5, 2):
        create_overwrite_writer(spark.range(num_rows), str(tmp_path)).save()
    assert spark.read.parquet(str(tmp_path)).count() == 2

    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            create_overwrite_writer(spark.range(1), str(path)).save()
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_rejects_output_path_overlapping_input(spark):
    validate_no_path_overlap(spark, "/data/logs", "/data/logs-report")
    for output_path in ("/data", "file:/data/logs/", "/data/logs/report"):
        with pytest.raises(ValueError, match="overlaps"):
            validate_no_path_overlap(spark, "/data/logs", output_path)


def test_rejects_output_path_matched_by_input_glob(spark):
    validate_no_path_overlap(spark, "/data/logs/*.out", "/data/logs/report")
    for glob in (
        "/data/logs/*",
        "/data/*/a/part-*",
        "/data/{logs/a,old}",
        "/data/log[a-z]",
    ):
        with pytest.raises(ValueError, match="overlaps"):
            validate_no_path_overlap(spark, glob, "/data/logs/a")


def test_batches_contain_each_row_once_in_arrival_order(spark):
    arrival_times = [hour(n / 7) for n in range(100)]
    batches = split_into_batches(
        make_df(spark, [(ts,) for ts in arrival_times], "at timestamp"), "at", 4
    )
    assert len(batches) == 4
    assert [
        ts for batch in batches for (ts,) in sorted(collect_rows(batch))
    ] == arrival_times


def create_stub_session(master: str, settings: dict):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = create_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(create_stub_session(master, {}))


def test_local_mode_reuses_one_temp_dir():
    session = create_stub_session("local[2]", {})
    assert get_shared_folder(session) == get_shared_folder(session)
