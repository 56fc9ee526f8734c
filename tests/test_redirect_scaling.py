"""Tests for redirect suggestions on highly similar titles. All titles are synthetic."""

import random
import string
from itertools import product

import pytest

from pagetide.plans.redirects import suggest_redirects
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df
from tests.traffic import measure_io_bytes


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    first_diff = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[first_diff + 1 :] in (shorter[first_diff:], shorter[first_diff + 1 :])


def test_titles_with_common_prefix_are_not_shuffled_once_per_position(spark, tmp_path):
    rng = random.Random(0)
    suffixes = (
        "".join(rng.choices(string.ascii_lowercase, k=28)) for _ in range(20_000)
    )
    pages = [
        ("en", f"List_of_the_tallest_oak_trees_in_{suffix}", 2, 1)
        for suffix in suffixes
    ]
    target_title = pages[0][1]
    views_df = make_df(spark, [*pages, ("en", target_title[:-1], 1, 1)], "page_views")
    actual = []
    io_bytes = measure_io_bytes(
        spark,
        tmp_path,
        lambda: actual.extend(collect_rows(suggest_redirects(views_df))),
    )
    assert actual == [("en", target_title[:-1], 1, target_title, 2)]
    assert 0 < io_bytes < 600 * len(pages)


@pytest.mark.parametrize("max_group", [20, 10_000], ids=["crowded", "roomy"])
def test_detects_single_edit_at_any_position_in_short_and_long_titles(spark, max_group):
    rng = random.Random(0)
    titles = {"".join(chars) for n in range(5) for chars in product("aé🌳", repeat=n)}
    for length in (9, 128, 301):
        title = "".join(rng.choices("abc🌳", k=length))
        for pos in range(length + 1):
            inserted, num_deleted = rng.choice([("x", 0), ("x", 1), ("", 1)])
            titles |= {title, title[:pos] + inserted + title[pos + num_deleted :]}
    hits = {title: rng.randrange(-2, 9) for title in sorted(titles)}
    expected = []
    for title, title_hits in hits.items():
        candidates = [
            (-n, target)
            for target, n in hits.items()
            if n > title_hits and is_within_one_edit(title, target)
        ]
        expected += [
            ("en", title, title_hits, target, -n)
            for n, target in sorted(candidates)[:1]
        ]
    views_df = make_df(
        spark, [("en", title, n, 1) for title, n in hits.items()], "page_views"
    )
    assert_same_rows(suggest_redirects(views_df, max_group), expected)
