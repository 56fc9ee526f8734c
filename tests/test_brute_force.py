"""Test queries against pure-Python reference implementations written independently of their SQL."""

import math
import re
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta, timezone
from itertools import combinations, pairwise
from random import Random
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pytest

from pagetide.queries.catalog import all_queries
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import SCHEMAS, generate_edge_case_tables, hour, write_tables

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
REFERENCE_IMPLEMENTATIONS = {}


def make_boundary_rows():
    """Return synthetic rows that exercise the boundary conditions of the queries."""

    def make_row(title, hits, hour_offset, code="edge"):
        return code, title, hits, 1, hour(hour_offset), hour(hour_offset + 1)

    # 20 hits is exactly 10x the hourly mean at 48 hits per day, and above 10x at 47.
    spike_rows = [make_row("Level", 48, 26), make_row("Level", 20, 50)]
    spike_rows += [make_row("Spike", 47, 26), make_row("Spike", 20, 50)]
    # The lowest-ranked of twelve pages ranks first on the next day.
    ranking_rows = [make_row(f"P{n}", 90 - n, 30, "chart") for n in range(12)] + [
        make_row("P11", 5, 60, "chart")
    ]
    # Periods are half-open: midnight belongs to the period it starts, not the one it ends.
    midnight_rows = [make_row("Oak", 10**7, 48, "period")]
    # Quartiles of 10 and 20 give an upper outlier fence of 50.
    outlier_rows = [
        ("fence", "Oak", 1, size) for size in (10, 10, 10, 20, 20, 20, 50, 51)
    ]
    rng = Random(0)
    typo_titles = [
        "".join(rng.choices("ab\N{GRINNING FACE}", k=rng.randrange(6)))
        for _ in range(60)
    ]
    long_title = "".join(rng.choices("ab", k=2500))
    edits = [(pos, text) for pos in (0, 1250, 2499) for text in ("", "c", "cc")]
    typo_titles += [
        long_title,
        *(long_title[:pos] + text + long_title[pos + 1 :] for pos, text in edits),
    ]
    return {
        "hourly_views": spike_rows + ranking_rows + midnight_rows,
        "page_views": outlier_rows
        + [("typo", title, rng.randrange(5), 1) for title in typo_titles],
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    table_rows = {
        name: rows + make_boundary_rows().get(name, [])
        for name, rows in generate_edge_case_tables().items()
    }
    named_rows = {}
    for name, rows in table_rows.items():
        fields = [
            field.split()[0].removeprefix("page_")
            for field in SCHEMAS[name].split(", ")
        ]
        named_rows[name] = list(map(namedtuple(name, fields)._make, rows))
    return SimpleNamespace(
        folder=write_tables(tmp_path_factory.mktemp("edges"), table_rows),
        views=named_rows["page_views"],
        feed=[row for row in named_rows["hourly_views"] if row.log_hour],
        **named_rows,
    )


def definition(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, key) if isinstance(key, str) else key(row)].append(row)
    return groups.items()


def drop_nulls(rows, *columns):
    return [
        row
        for row in rows
        if all(getattr(row, column) is not None for column in columns)
    ]


def total(rows, column="hits"):
    return sum(getattr(row, column) or 0 for row in rows)


def sum_hits_by(rows, key):
    return {group_key: total(group) for group_key, group in group_by(rows, key)}


def share(numerator, denominator):
    return numerator / denominator if denominator else None


def tokenize_title(title):
    return re.sub("[^a-z0-9_]", "", (title or "").lower()).replace("_", " ").split()


def count_terms(rows):
    return Counter(term for row in rows for term in tokenize_title(row.title))


def sum_hits_by_term(rows):
    hits = Counter()
    for row in rows:
        hits.update(dict.fromkeys(tokenize_title(row.title), row.hits))
    return hits


def filter_images(rows, extensions=(".jpg", ".png", ".gif")):
    return [row for row in rows if (row.title or "").lower().endswith(extensions)]


def compute_size_stats(rows):
    sizes = [row.size for row in drop_nulls(rows, "size")]
    return (min(sizes), max(sizes), fmean(sizes)) if sizes else (None,) * 3


def rank_top_n(scores, n=None):
    return list(
        enumerate(sorted(scores, key=lambda name: (-scores[name], name))[:n], 1)
    )


def page_hits_per_project(t):
    valid_rows = [
        row
        for row in drop_nulls(t.views, "project_code", "title", "hits")
        if row.hits > 0
    ]
    for code, rows in group_by(valid_rows, "project_code"):
        yield code, sorted(sum_hits_by(rows, "title").values(), reverse=True)


def parse_page_hits(t, file):
    """Yield the page key and hit count of each well-formed line in `file`."""
    for fields in (
        row.line.split() for row in t.log_lines if row.file_id == file.file_id
    ):
        numbers = [
            int(text) for text in fields[2:4] if re.fullmatch("[+-]?[0-9]+", text)
        ]
        if len(numbers) == 2 and all(-(2**63) <= number < 2**63 for number in numbers):
            yield tuple(fields[:2]), numbers[0]


def hour_of(file):
    try:
        timestamp = datetime.strptime(file.file_name, "views-%Y%m%d-%H%M%S.out")
    except ValueError:
        return None
    return timestamp.replace(minute=0, second=0, tzinfo=timezone.utc)


@definition
def project_summary(t):
    for code, rows in group_by(t.views, "project_code"):
        counts = len(rows), len({row.title for row in rows} - {None}), total(rows)
        yield code, *counts, total(rows) / total(t.views), *compute_size_stats(
            rows
        ), len(filter_images(rows))


@definition
def language_site_totals(t):
    groups = defaultdict(list)
    for row in drop_nulls(t.views, "project_code"):
        language, _, site = row.project_code.partition(".")
        groups["language_site", language, site].append(row)
        groups["language", language, None].append(row)
        groups["site", None, site].append(row)
        groups["all", None, None].append(row)
    return [
        (*key, len(rows), total(rows), total(rows, "size"))
        for key, rows in groups.items()
    ]


@definition
def image_formats_by_project(t):
    for code, rows in group_by(drop_nulls(t.views, "project_code"), "project_code"):
        counts = [
            len(filter_images(rows, extension))
            for extension in (".jpg", ".png", ".gif")
        ]
        image_size = total(filter_images(rows), "size")
        if any(counts):
            yield code, *counts, total(filter_images(rows)), image_size, share(
                image_size, total(rows, "size")
            )


@definition
def mobile_desktop_pages(t):
    hits = sum_hits_by(
        drop_nulls(t.views, "project_code", "title", "hits"), lambda row: row[:2]
    )
    pages = {
        (code.split(".")[0], title)
        for code, title in hits
        if re.fullmatch(r"[^.]+(\.m)?", code)
    }
    for language, title in pages:
        desktop, mobile = (
            hits.get((code, title), 0) for code in (language, f"{language}.m")
        )
        yield language, title, desktop, mobile, share(mobile, desktop + mobile)


@definition
def project_title_overlap(t):
    projects = group_by(drop_nulls(t.views, "project_code", "title"), "project_code")
    title_sets = sorted((code, {row.title for row in rows}) for code, rows in projects)
    for (code_a, a), (code_b, b) in combinations(title_sets, 2):
        if a & b:
            yield code_a, code_b, len(a & b), len(a & b) / len(a | b)


@definition
def namespace_traffic(t):
    def extract_namespace(row):
        prefix, _, suffix = row.title.partition(":")
        return "" if suffix[:1] in ("", "_") else prefix

    for code, rows in group_by(
        drop_nulls(t.views, "project_code", "title", "hits"), "project_code"
    ):
        for namespace, group in group_by(rows, extract_namespace):
            yield code, namespace, len(group), total(group), share(
                total(group), total(rows)
            )


@definition
def project_hourly_series(t):
    for code, rows in group_by(t.feed, "project_code"):
        hits = sum_hits_by(rows, "log_hour")
        hours = [
            min(hits) + n * HOUR for n in range((max(hits) - min(hits)) // HOUR + 1)
        ]
        series = [hits.get(log_hour, 0) for log_hour in hours]
        for n, log_hour in enumerate(hours):
            change = series[n] - series[n - 24] if n >= 24 else None
            yield code, log_hour, series[n], sum(series[max(n - 23, 0) : n + 1]), change


@definition
def daily_top_pages(t):
    groups = group_by(t.feed, lambda row: (row.log_hour.date(), row.project_code))
    hits = {key: sum_hits_by(rows, "title") for key, rows in groups}
    for (day, code), title_hits in hits.items():
        previous_ranks = {
            title: rank for rank, title in rank_top_n(hits.get((day - DAY, code), {}))
        }
        for rank, title in rank_top_n(title_hits, 10):
            yield day, code, rank, title, title_hits[title], previous_ranks.get(title)


@definition
def trending_terms(t):
    hits = {
        day: sum_hits_by_term(rows)
        for day, rows in group_by(t.feed, lambda row: row.log_hour.date())
    }
    for day in (day for day in hits if day - DAY in hits):
        current, previous = hits[day], hits[day - DAY]
        increases = {
            term: current[term] - previous[term]
            for term in current
            if current[term] > previous[term]
        }
        yield from (
            (day, rank, term, current[term], previous[term])
            for rank, term in rank_top_n(increases, 20)
        )


@definition
def page_spikes(t):
    start = min(row.log_hour for row in t.feed)
    for page, rows in group_by(t.feed, lambda row: row[:2]):
        for log_hour, hits in sum_hits_by(rows, "log_hour").items():
            prior_hits = total(
                row for row in rows if log_hour - DAY <= row.log_hour < log_hour
            )
            if hits >= 20 and 24 * hits > 10 * prior_hits and log_hour >= start + DAY:
                yield *page, log_hour, hits, prior_hits


@definition
def daily_page_turnover(t):
    for code, rows in group_by(t.feed, "project_code"):
        days = group_by(rows, lambda row: row.log_hour.date())
        pages_by_day = {day: {row.title for row in group} for day, group in days}
        for day, pages in pages_by_day.items():
            new = pages.difference(
                *(pages_by_day[other] for other in pages_by_day if other < day)
            )
            retained = pages & pages_by_day.get(day - DAY, set())
            yield day, code, len(pages), len(new), len(retained), len(
                pages - new - retained
            )


@definition
def term_counts(t):
    for term, occurrences in count_terms(t.views).items():
        codes = [
            row.project_code for row in t.views if term in tokenize_title(row.title)
        ]
        yield term, occurrences, len(codes), len(set(codes) - {None})


@definition
def top_terms_per_project(t):
    for code, rows in group_by(drop_nulls(t.views, "project_code"), "project_code"):
        counts = count_terms(rows)
        yield from (
            (code, rank, term, counts[term]) for rank, term in rank_top_n(counts, 10)
        )


@definition
def top_terms_by_hits(t):
    rows = drop_nulls(t.views, "hits")
    hits = sum_hits_by_term(rows)
    english_hits = sum_hits_by_term(row for row in rows if row.project_code == "en")
    return [
        (rank, term, hits[term], english_hits[term])
        for rank, term in rank_top_n(hits, 100)
    ]


@definition
def distinctive_project_terms(t):
    projects = group_by(drop_nulls(t.views, "project_code"), "project_code")
    term_freqs = {
        code: count_terms(rows) for code, rows in projects if count_terms(rows)
    }
    doc_freq = Counter(term for term_freq in term_freqs.values() for term in term_freq)
    for code, term_freq in term_freqs.items():
        scores = {
            term: n * math.log(len(term_freqs) / doc_freq[term])
            for term, n in term_freq.items()
        }
        for rank, term in rank_top_n(
            {term: round(s, 9) for term, s in scores.items() if s > 0}, 5
        ):
            yield code, rank, term, term_freq[term], doc_freq[term], scores[term]


@definition
def term_pairs(t):
    pairs = [pair for row in t.views for pair in pairwise(tokenize_title(row.title))]
    first_counts, second_counts = map(Counter, zip(*pairs))
    for (first, second), count in Counter(pairs).items():
        if count >= 3:
            yield first, second, count, count * len(pairs) / (
                first_counts[first] * second_counts[second]
            )


@definition
def table_quality_profile(t):
    for code, rows in group_by(t.views, "project_code"):
        null_counts = [
            len(rows) - len(drop_nulls(rows, column)) for column in ("hits", "size")
        ]
        negative_rows = sum(min(row.hits or 0, row.size or 0) < 0 for row in rows)
        duplicate_titles = sum(
            len(group) > 1 for _, group in group_by(drop_nulls(rows, "title"), "title")
        )
        missing_titles = sum(not row.title for row in rows)
        yield code, len(rows), missing_titles, *null_counts, negative_rows, len(
            rows
        ) - len(set(rows)), duplicate_titles


@definition
def log_file_audit(t):
    for file in t.log_files:
        line_count = sum(row.file_id == file.file_id for row in t.log_lines)
        hits = [hits for _, hits in parse_page_hits(t, file)]
        yield *file[:2], line_count, len(hits), sum(hits), share(
            line_count - len(hits), line_count
        )


@definition
def missing_log_hours(t):
    non_empty_file_ids = {row.file_id for row in t.log_lines}
    covered_hours = sorted(
        {hour_of(file) for file in t.log_files if file.file_id in non_empty_file_ids}
        - {None}
    )
    return [
        (a + HOUR, b - HOUR, (b - a) // HOUR - 1)
        for a, b in pairwise(covered_hours)
        if b > a + HOUR
    ]


@definition
def resent_file_changes(t):
    def sum_hits_by_page(file):
        pages = group_by(parse_page_hits(t, file), lambda record: record[0])
        return {page: sum(hits for _, hits in records) for page, records in pages}

    for log_hour, files in group_by(t.log_files, hour_of):
        if log_hour and len(files) > 1:
            old, new = map(
                sum_hits_by_page,
                sorted(files, key=lambda f: (f.arrived_at, f.file_id))[-2:],
            )
            for page in {page for page, _ in old.items() ^ new.items()}:
                change_type = (
                    "added"
                    if page not in old
                    else "changed" if page in new else "removed"
                )
                yield log_hour, *page, old.get(page), new.get(page), change_type


@definition
def correction_impact(t):
    def page_hour_key(row):
        return row.log_hour, row.project_code, row.title

    stored_hits = sum_hits_by(t.feed, page_hour_key)
    latest_corrections = [
        max(corrections, key=lambda row: (row.issued_at, row.correction_id))
        for _, corrections in group_by(t.view_corrections, page_hour_key)
    ]
    for group_key, rows in group_by(
        latest_corrections, lambda row: (row.log_hour.date(), row.project_code)
    ):
        action_counts = Counter(
            (page_hour_key(row) in stored_hits, row.withdrawn) for row in rows
        )
        known_rows = [row for row in rows if row.withdrawn or row.hits is not None]
        delta = sum(
            (0 if row.withdrawn else row.hits) - stored_hits.get(page_hour_key(row), 0)
            for row in known_rows
        )
        counts = (
            action_counts[True, False],
            action_counts[False, False],
            action_counts[True, True],
        )
        yield *group_key, *counts, len(rows) - len(known_rows), delta


@definition
def hourly_report(t):
    for log_hour, rows in group_by(t.feed, "log_hour"):
        non_english_images = sum(
            row.project_code != "en" for row in filter_images(rows)
        )
        term = dict(rank_top_n(count_terms(rows))).get(1)
        code = dict(rank_top_n(sum_hits_by(rows, "project_code")))[1]
        _, title = min(
            (-row.hits, row.title) for row in rows if row.project_code == code
        )
        yield log_hour, *compute_size_stats(rows), len(
            filter_images(rows)
        ), non_english_images, term, code, title


@definition
def top_pages_per_project(t):
    for code, rows in group_by(
        drop_nulls(t.views, "project_code", "title", "hits"), "project_code"
    ):
        hits = sum_hits_by(rows, "title")
        yield from (
            (code, rank, title, hits[title]) for rank, title in rank_top_n(hits, 10)
        )


@definition
def hit_concentration(t):
    for code, hits in page_hits_per_project(t):
        scaled_cumsum = 100 * np.cumsum(hits)
        pages_needed = [
            int((scaled_cumsum < percent * sum(hits)).sum()) + 1 for percent in (50, 90)
        ]
        gini = sum(abs(a - b) for a in hits for b in hits) / (2 * len(hits) * sum(hits))
        yield code, len(hits), sum(hits), *pages_needed, gini


@definition
def popularity_curve_fit(t):
    for code, hits in page_hits_per_project(t):
        if hits[0] > hits[-1]:
            x = np.log(np.arange(len(hits)) + 1)
            y = np.log(hits)
            slope, intercept = np.polyfit(x, y, 1)
            yield code, len(hits), -slope, math.exp(intercept), np.corrcoef(x, y)[
                0, 1
            ] ** 2


@definition
def size_histogram(t):
    def bucket_key(row):
        start = 2 ** (row.size.bit_length() - 1) if row.size > 0 else -(row.size < 0)
        return bool(filter_images([row])), start

    return [
        (*key, len(rows), total(rows))
        for key, rows in group_by(drop_nulls(t.views, "size"), bucket_key)
    ]


@definition
def size_outliers(t):
    valid_rows = [
        r
        for r in drop_nulls(t.views, "project_code", "hits", "size")
        if r.hits > 0 <= r.size
    ]
    for _, rows in group_by(valid_rows, "project_code"):
        values = sorted(row.size // row.hits for row in rows)
        q1, q3 = (
            values[math.ceil(len(values) * quartile / 4) - 1] for quartile in (1, 3)
        )
        upper_fence = q3 + 3 * (q3 - q1)
        yield from (
            (*r, r.size // r.hits, upper_fence)
            for r in rows
            if r.size // r.hits > upper_fence
        )


@definition
def stream_hourly_stats(t):
    for key, rows in group_by(t.feed, lambda row: (row.log_hour, row.project_code)):
        yield *key, len(rows), total(rows), *compute_size_stats(rows), len(
            filter_images(rows)
        )


@definition
def stream_sliding_top_projects(t):
    for start in map(hour, range(-24, 150, 6)):
        rows = [row for row in t.feed if start <= row.log_hour < start + DAY]
        hits = sum_hits_by(rows, "project_code")
        yield from (
            (start, rank, code, hits[code]) for rank, code in rank_top_n(hits, 5)
        )


@definition
def stream_drop_resent_rows(t):
    return {(row.log_hour, *row[:4]) for row in t.hourly_views}


@definition
def suggest_redirects(t):
    def is_within_one_edit(left, right):
        shorter, longer = sorted((left, right), key=len)
        prefix_len = next(
            (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
        )
        return longer[prefix_len + 1 :] in (
            shorter[prefix_len:],
            shorter[prefix_len + 1 :],
        )

    for code, rows in group_by(
        drop_nulls(t.views, "project_code", "title", "hits"), "project_code"
    ):
        hits = sum_hits_by(rows, "title")
        for title, title_hits in hits.items():
            candidates = {
                other: n
                for other, n in hits.items()
                if n > title_hits and is_within_one_edit(title, other)
            }
            yield from (
                (code, title, title_hits, target, hits[target])
                for _, target in rank_top_n(candidates, 1)
            )


@definition
def project_peaks(t):
    def sort_key(row):
        return row.hits is None, -(row.hits or 0), row.title is None, row.title or ""

    return [
        min(rows, key=sort_key)[:3] for _, rows in group_by(t.views, "project_code")
    ]


REFERENCE_IMPLEMENTATIONS |= dict.fromkeys(
    ["sql_top_titles", "stored_top_titles"], project_peaks
)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(spark, tables, name):
    assert_same_rows(
        all_queries()[name].run(spark, tables.folder),
        list(REFERENCE_IMPLEMENTATIONS[name](tables)),
    )


def test_sql_top_titles_is_sorted_by_project_with_nulls_last(spark, tables):
    codes = [
        row[0]
        for row in collect_rows(
            all_queries()["sql_top_titles"].run(spark, tables.folder)
        )
    ]
    assert codes == [*sorted(codes[:-1]), None]
