"""Main text extraction for web pages, based on site template detection.

Every element subtree is hashed by its tags and text, and the hashes are counted per section: a
whole host, or one of its folders including subfolders. Subtrees that recur on many of a section's
pages form its template. Boilerplate that recurrence cannot detect, such as one page's comments or
the menu of a single-page host, is then removed using markup heuristics.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import Columns, with_batch_columns
from pagetide.llm.frames import save, text_or_empty
from pagetide.llm.html_outline import (
    ARTICLE,
    FURNITURE,
    HEADER,
    MAIN,
    Subtree,
    parse_outline,
)
from pagetide.llm.url_filter import extract_host
from pagetide.operators.joins import LookupTable

_HOST_TEMPLATE_COLUMNS = ("around", "within")
_FOLDER_TEMPLATE_COLUMNS = ("folder_around", "folder_within")


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a section's distinct pages with a subtree."""

    pages: int
    share: float


def extract_main_text(
    pages_df: DataFrame,
    around_threshold: RecurrenceThreshold = RecurrenceThreshold(3, 0.02),
    within_threshold: RecurrenceThreshold = RecurrenceThreshold(5, 0.8),
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns, main `text` and `template_chars` removed per (`url`, `html`) row.

    Text blocks are joined by a blank line, with character references decoded and whitespace
    collapsed. Articles quote and copy each other, so a subtree inside one must meet the stricter
    `within_threshold`. Subtrees that meet it are removed before the article is located, regardless
    of their length, unless that would leave the page with no text of its own.

    Null HTML produces empty text. A page without a host has no template. Duplicate pages are
    counted once, but every row is returned, including rows with a null ID. Output columns replace
    `keep` columns of the same name, and an empty input produces no rows.
    """
    prepared_df = pages_df.select(
        extract_host(text_or_empty("url")).alias("host"),
        _folder_of(text_or_empty("url")).alias("folder"),
        text_or_empty("html").alias("html"),
        F.struct("*").dropFields("html").alias("other_columns"),
    )
    host_lookup, folder_lookup = find_site_templates(
        prepared_df, around_threshold, within_threshold
    )

    def extract_chunk_text(chunk: pa.RecordBatch) -> Columns:
        def get_hash_sets(row: int, column_names: Sequence[str]) -> list[set[int]]:
            return [set(chunk[name][row].as_py() or ()) for name in column_names]

        host_cache, results = {}, []
        for row, host in enumerate(chunk["host"].to_pylist()):
            if host not in host_cache:
                host_cache[host] = get_hash_sets(row, _HOST_TEMPLATE_COLUMNS)
            page = parse_outline(chunk["html"][row].as_py())
            results.append(
                _extract_page_text(
                    page,
                    *host_cache[host],
                    *get_hash_sets(row, _FOLDER_TEMPLATE_COLUMNS)
                )
            )
        return dict(zip(("text", "template_chars"), zip(*results)))

    return with_batch_columns(
        folder_lookup.attach(host_lookup.attach(prepared_df, "left"), "left"),
        {
            name: F.col(name)
            for name in (
                "html",
                "host",
                *_HOST_TEMPLATE_COLUMNS,
                *_FOLDER_TEMPLATE_COLUMNS,
            )
        },
        extract_chunk_text,
        "text string, template_chars bigint",
        keep,
        F.col("other_columns").getField,
    )


def find_site_templates(
    pages_df: DataFrame,
    around_threshold: RecurrenceThreshold,
    within_threshold: RecurrenceThreshold,
) -> tuple[LookupTable, LookupTable]:
    """Build `host` and `folder` lookups of the `html` subtree hashes that meet either threshold.

    A host's list is bounded by `1 / share` times its mean subtree count per page, regardless of the
    number of pages. A folder's lists contain only the hashes that its sections add to the host's
    lists and that occur on its own pages.
    """

    def hash_subtrees(chunk: pa.RecordBatch) -> Columns:
        outlines = (parse_outline(html) for html in chunk["html"].to_pylist())
        results = [
            (page[0].digest, list({s.digest for s in page if s.chars}))
            for page in outlines
        ]
        return dict(zip(("page", "subtrees"), zip(*results)))

    with_host_df = pages_df.filter(F.col("host") != "")
    output_schema = "page bigint, subtrees array<bigint>"
    parsed_df = save(
        with_batch_columns(
            with_host_df,
            {"html": F.col("html")},
            hash_subtrees,
            output_schema,
            ["host", "folder"],
        )
    )
    path_segments = F.split("folder", "/")
    sections = F.transform(
        path_segments,
        lambda _, depth: F.xxhash64(F.slice(path_segments, 1, depth + 1), depth),
    )
    page_sections_df = parsed_df.select(
        "*", F.posexplode(sections).alias("depth", "section")
    )
    recurring_df = _find_recurring_subtrees(
        page_sections_df, around_threshold, within_threshold
    )

    def collect_hash_sets(column_names: Sequence[str]) -> list[Column]:
        hash_sets = (
            F.collect_set(F.when(F.col(flag), F.col("subtree")))
            for flag in _HOST_TEMPLATE_COLUMNS
        )
        return [hash_set.alias(name) for hash_set, name in zip(hash_sets, column_names)]

    site_wide_df = recurring_df.filter("depth = 0")
    section_only_df = (
        recurring_df.filter("depth > 0")
        .join(site_wide_df, ["host", "subtree", *_HOST_TEMPLATE_COLUMNS], "left_anti")
        .drop("depth")
    )
    occurrences_df = page_sections_df.filter("depth > 0").select(
        "host", "folder", "section", F.explode("subtrees").alias("subtree")
    )
    folder_subtrees_df = LookupTable.of(
        section_only_df, ["host", "section", "subtree"]
    ).attach(occurrences_df)
    return (
        LookupTable.of(
            site_wide_df.groupBy("host").agg(
                *collect_hash_sets(_HOST_TEMPLATE_COLUMNS)
            ),
            ["host"],
        ),
        LookupTable.of(
            folder_subtrees_df.groupBy("host", "folder").agg(
                *collect_hash_sets(_FOLDER_TEMPLATE_COLUMNS)
            ),
            ["host", "folder"],
        ),
    )


def _folder_of(url: Column) -> Column:
    """Return the URL path up to, but excluding, its last slash."""
    return F.regexp_replace(
        F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), "/[^/]*+$", ""
    )


def _find_recurring_subtrees(
    page_sections_df: DataFrame,
    around_threshold: RecurrenceThreshold,
    within_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Return each section's subtrees that meet either threshold, with a flag column for each."""
    section_key = ["host", "depth", "section"]
    min_pages = min(around_threshold.pages, within_threshold.pages)
    section_sizes = page_sections_df.groupBy(*section_key).agg(
        F.count_distinct("page").alias("section_pages")
    )
    section_sizes = LookupTable.of(
        section_sizes.filter(F.col("section_pages") >= min_pages), section_key
    )

    def meets_threshold(threshold: RecurrenceThreshold) -> Column:
        return F.count("*") >= F.greatest(
            F.lit(threshold.pages), threshold.share * F.col("section_pages")
        )

    return save(
        section_sizes.attach(page_sections_df.drop("folder"))
        .dropDuplicates([*section_key, "page"])
        .select(*section_key, "section_pages", F.explode("subtrees").alias("subtree"))
        .groupBy(*section_key, "section_pages", "subtree")
        .agg(
            meets_threshold(around_threshold).alias("around"),
            meets_threshold(within_threshold).alias("within"),
        )
        .filter(F.col("around") | F.col("within"))
        .drop("section_pages")
    )


def _extract_page_text(
    page: list[Subtree],
    host_around: set[int],
    host_within: set[int],
    folder_around: set[int],
    folder_within: set[int],
) -> tuple[str, int]:
    """Remove the page's template and return its main text and the template character count.

    If removing the host and folder `within` subtrees leaves no text, fall back to removing only the
    host's, and then to removing neither.
    """
    indices = range(len(page))
    boilerplate = _expand_subtrees(
        page, indices, lambda s: _has_role(FURNITURE, s, page)
    )
    page_hashes = {s.digest for s in page}
    site_wide_hashes = page_hashes & host_within
    strict_hashes = site_wide_hashes | page_hashes & folder_within
    loose_hashes = (
        strict_hashes | page_hashes & host_around | page_hashes & folder_around
    )
    for template_hashes in (strict_hashes, site_wide_hashes, set()):
        template = _expand_subtrees(
            page, indices, lambda s: s.digest in template_hashes
        )
        char_counts, has_title = _measure_remaining_content(page, template)
        if (
            template
            and not has_title[0]
            and _is_duplicate_article(page, template, boilerplate)
        ):
            continue
        text, template_chars = _extract_article_text(
            page, boilerplate, template, loose_hashes, char_counts, has_title
        )
        if text or not template_hashes:
            break
    return text, template_chars


def _measure_remaining_content(
    page: list[Subtree], removed: set[int]
) -> tuple[list[int], list[bool]]:
    """Return each subtree's remaining character count and whether it still contains a title."""

    def sum_by_subtree(values: list[int]) -> list[int]:
        prefix_sums = [0, *accumulate(values)]
        return [prefix_sums[s.end] - prefix_sums[i] for i, s in enumerate(page)]

    char_counts = sum_by_subtree(
        [0 if i in removed else len(s.text) for i, s in enumerate(page)]
    )
    title_chars = sum_by_subtree(
        [n if s.tag == "h1" or s.role == MAIN else 0 for s, n in zip(page, char_counts)]
    )
    return char_counts, list(map(bool, title_chars))


def _is_duplicate_article(
    page: list[Subtree], template: set[int], boilerplate: set[int]
) -> bool:
    """Check whether a whole titled article recurs, leaving only shorter text such as a banner."""
    articles = (page[i] for i in template - boilerplate if page[i].role == ARTICLE)
    max_article_chars = max((s.chars for s in articles if s.has_title), default=0)
    return max_article_chars > page[0].chars - _count_chars(
        page, template | boilerplate
    )


def _extract_article_text(
    page: list[Subtree],
    boilerplate: set[int],
    template: set[int],
    around_hashes: set[int],
    char_counts: list[int],
    has_title: list[bool],
) -> tuple[str, int]:
    """Return the article text left after template removal, and the total template character count."""
    article_root = _find_article_element(
        page, boilerplate | template, char_counts, has_title
    )
    article_indices = range(article_root, page[article_root].end)

    outside_indices = [
        i
        for i, s in enumerate(page)
        if i >= article_indices.stop or s.end <= article_root
    ]
    template = template | _expand_subtrees(
        page, outside_indices, lambda s: s.digest in around_hashes
    )

    has_article_role = page[article_root].role == ARTICLE
    is_complete = has_article_role or has_title[article_root]

    def is_non_content(subtree: Subtree) -> bool:
        is_link_list = bool(subtree.text) and 3 * subtree.link_chars > 2 * subtree.chars
        is_heading = page[subtree.parent].tag in ("h1", "h2", "h3")
        return (
            is_link_list
            and not is_heading
            or subtree.role == HEADER
            and not subtree.has_title
        )

    removed = template | boilerplate
    if is_complete:
        removed.update(outside_indices)
    else:
        removed |= _expand_subtrees(
            page,
            outside_indices,
            lambda s: is_non_content(s) or _has_role(HEADER, s, page),
        )
    if not has_article_role:
        removed |= _expand_subtrees(page, article_indices, is_non_content)
    blocks = (s.text for i, s in enumerate(page) if s.text and i not in removed)
    return "\n\n".join(blocks), _count_chars(page, template)


def _has_role(role: str, subtree: Subtree, page: list[Subtree]) -> bool:
    """Check whether the subtree has `role`, ignoring wrappers of the title and most of the page."""
    return subtree.role == role and not (
        subtree.has_title and 2 * subtree.chars > page[0].chars
    )


def _find_article_element(
    page: list[Subtree],
    removed: set[int],
    char_counts: list[int],
    has_title: list[bool],
) -> int:
    """Return the index of the element that contains the article, based on the remaining content.

    Unless the markup declares an article, pick the element whose own paragraphs have the most
    non-link text, and expand it to include the title unless that would cover the whole page.
    """
    root = next((i for i, s in enumerate(page) if s.role == MAIN and char_counts[i]), 0)
    paragraph_chars = Counter()
    for i, subtree in enumerate(page[root : page[root].end], root):
        if subtree.text and i not in removed:
            container = subtree.parent
            while container > root and len(page[container].children) == 1:
                container = page[container].parent
            paragraph_chars[container] += subtree.chars - subtree.link_chars

    declared_articles = [
        i for i, s in enumerate(page) if s.role == ARTICLE and i not in removed
    ]
    best_article = max(
        declared_articles, key=lambda i: (has_title[i], char_counts[i]), default=None
    )
    if best_article and (
        has_title[best_article]
        or 3 * char_counts[best_article] >= paragraph_chars.total()
    ):
        return best_article
    # Upweight paragraphs under the title so that long comments do not outweigh them.
    best_container = max(
        paragraph_chars,
        key=lambda i: paragraph_chars[i] * (1 + 4 * has_title[i]),
        default=root,
    )
    titled_ancestor = best_container
    while titled_ancestor and not has_title[titled_ancestor]:
        titled_ancestor = page[titled_ancestor].parent
    return (
        titled_ancestor
        if page[titled_ancestor].chars < page[0].chars
        else best_container
    )


def _expand_subtrees(
    page: list[Subtree], candidates: Sequence[int], predicate: Callable[[Subtree], bool]
) -> set[int]:
    """Return the indices of the candidates that match `predicate` and of all their descendants."""
    indices = set()
    for i in candidates:
        if i not in indices and predicate(page[i]):
            indices.update(range(i, page[i].end))
    return indices


def _count_chars(page: list[Subtree], indices: set[int]) -> int:
    return sum(len(page[i].text) for i in indices)
