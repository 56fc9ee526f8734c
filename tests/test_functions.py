"""Test column expressions against pure-Python equivalents."""

import math
import random
import re
import sys
from datetime import date, datetime, timezone
from urllib.parse import unquote

from pyspark.sql import functions as F

from pagetide.functions import fields, hours, numbers, projects, titles
from tests.comparison import collect_rows
from tests.samples import TITLES, make_df

MAX_LONG = 2**63 - 1


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    """Apply a column function to `values` and return a mapping of each input to its result."""
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def make_all_unicode_strings(chunk_size: int = 2000) -> list[str]:
    """Return strings that cover every non-surrogate code point, each followed by an `x`."""
    characters = [
        chr(c) + "x" for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
    ]
    return [
        "".join(characters[i : i + chunk_size])
        for i in range(0, len(characters), chunk_size)
    ]


def test_log_fields_matches_python_whitespace_split(spark):
    texts = make_all_unicode_strings()
    assert evaluate(spark, fields.log_fields, texts) == {
        text: text.split() for text in texts
    }


def test_to_measure_accepts_only_signed_64_bit_ascii_integers(spark):
    valid = {
        "+4": 4,
        "-040": -40,
        "0" * 30 + "1": 1,
        str(MAX_LONG): MAX_LONG,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        "+",
        "-",
        "1.",
        "1.0",
        "2e4",
        "2_500",
        "0x10",
        "1L",
        "٣",
        "--1",
        "1-",
        str(2**63),
    ]
    invalid += [
        text for c in "\x00\x01\t\n \x7f\x85" for text in (c + "1", "1" + c, f"1{c}1")
    ]
    assert evaluate(
        spark, fields.to_measure, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_title_terms_keeps_only_ascii_alphanumerics_after_lowercasing(spark):
    def tokenize(title):
        valid_chars = (
            c for c in title.lower() if c == "_" or (c.isascii() and c.isalnum())
        )
        return "".join(valid_chars).replace("_", " ").split()

    texts = [*make_all_unicode_strings(), *TITLES, ""]
    assert evaluate(spark, titles.title_terms, texts) == {
        text: tokenize(text) for text in texts
    }


def test_terms_without_capitals(spark):
    expected = {"Front_Page": ["ront", "age"], "NASA_2": ["2"], "__": [], None: None}
    assert evaluate(spark, titles.terms_without_capitals, expected) == expected


def test_is_image_matches_only_jpg_png_and_gif_extensions(spark):
    images = ["a.jpg", "a.JPG", "a.b.PnG", ".gif", "東京.png"]
    non_images = [
        "a.jpeg",
        "a.jpg_old",
        "a_png",
        "gif",
        "a.png ",
        "a.png\n",
        "a.GİF",
        "",
        None,
    ]
    expected = dict.fromkeys(images, True) | dict.fromkeys(non_images, False)
    assert evaluate(spark, titles.is_image, expected) == expected


def test_namespace(spark):
    no_namespace = ["Oak", "Oak:_A_Tale", "Oak:", "Talk%3aOak", ":Oak", "a:_b:c"]
    expected = {"Talk:Oak": "Talk", "a:b:c": "a", "a::": "a", "a\n:\n": "a\n"}
    expected |= dict.fromkeys(no_namespace, "")
    assert evaluate(spark, titles.namespace, expected) == expected


def test_percent_decoding_is_all_or_nothing(spark):
    def decode(title):
        if re.search("%(?![0-9a-fA-F]{2})", title):
            return title
        try:
            return unquote(title, errors="strict")
        except UnicodeDecodeError:
            return title

    # Build synthetic titles from valid, truncated, overlong and surrogate escape sequences.
    fragments = [
        "a",
        "+",
        " ",
        "é",
        "�",
        "%",
        "%4",
        "%41",
        "%25",
        "%2b",
        "%+1",
        "%-0",
        "%00",
    ]
    fragments += [
        "%C3",
        "%a9",
        "%C0%80",
        "%ED%A0%80",
        "%EF%bf%BD",
        "%F0%9F%98%80",
        "%F4%90%80%80",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(5000)]
    assert evaluate(spark, titles.percent_decoded, texts) == {
        text: decode(text) for text in texts
    }


def test_extract_language_and_site(spark):
    expected = {
        "de.m.d": ["de", "m.d"],
        "en": ["en", ""],
        ".m": ["", "m"],
        "ü.": ["ü", ""],
    }
    actual = evaluate(
        spark,
        lambda c: F.array(projects.extract_language(c), projects.extract_site(c)),
        expected,
    )
    assert actual == expected


def test_file_hour_requires_exact_name_format_and_valid_timestamp(spark):
    expected = {
        "views-20240229-235959.out": datetime(2024, 2, 29, 23, tzinfo=timezone.utc)
    }
    invalid_times = [
        "20230229-010000",
        "20240301-240000",
        "20240301-016000",
        "20240301-010060",
    ]
    expected |= dict.fromkeys(
        f"views-{time}.out" for time in [*invalid_times, "00000101-000000"]
    )
    expected |= dict.fromkeys(["views-latest.out", "views-20240301-010000.out\n", ""])
    assert evaluate(spark, hours.file_hour, expected) == expected


def test_day_and_hour_use_utc_before_and_after_epoch(spark):
    pre_epoch, post_epoch = (
        datetime(*parts, tzinfo=timezone.utc)
        for parts in [(1969, 12, 31, 23), (2024, 3, 10)]
    )
    days = evaluate(spark, hours.utc_day, [pre_epoch, post_epoch], "timestamp")
    assert days == {pre_epoch: date(1969, 12, 31), post_epoch: date(2024, 3, 10)}
    assert evaluate(spark, hours.hour_of_day, [pre_epoch, post_epoch], "timestamp") == {
        pre_epoch: 23,
        post_epoch: 0,
    }


def test_doubling_band_is_exact_around_every_power_of_two(spark):
    sizes = [2**power + offset for power in range(1, 63) for offset in (-1, 0, 1)] + [
        MAX_LONG
    ]
    expected = {size: 1 << (size.bit_length() - 1) for size in sizes} | {
        0: 0,
        -9: -1,
        None: None,
    }
    assert evaluate(spark, numbers.doubling_band, expected, "bigint") == expected


def test_ceil_percent_does_not_overflow(spark):
    expected = {total: -(-total * 90 // 100) for total in (0, 1, 10, 11, MAX_LONG)}
    assert (
        evaluate(spark, lambda c: numbers.ceil_percent(c, 90), expected, "bigint")
        == expected
    )


def test_exact_mean_does_not_overflow_when_sum_exceeds_64_bits(spark):
    df = make_df(spark, [(MAX_LONG,)] * 3, "size bigint")
    assert collect_rows(df.agg(numbers.exact_mean("size"))) == [(float(MAX_LONG),)]


def test_sums_of_logarithms_match_direct_summation(spark):
    counts = [*range(130), 1000, 200_000]
    for power, column_fn in [
        (1, numbers.sum_of_logs),
        (2, numbers.sum_of_squared_logs),
    ]:
        for n, actual in evaluate(spark, column_fn, counts, "bigint").items():
            expected = math.fsum(math.log(i) ** power for i in range(1, n + 1))
            assert math.isclose(actual, expected, rel_tol=1e-13), (power, n)
