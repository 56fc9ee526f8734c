"""Test main text extraction on synthetic pages with known article content."""

import re
from html import unescape

from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import queries
from pagetide.llm.html_outline import parse_outline
from pagetide.llm.site_templates import extract_main_text
from pagetide.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import text, add_conflicting_columns
from tests.samples import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    "<title>T</title><p>a  &amp;\n<b>b</b>c<br>d<P title='>'>1 < 2 &#233;": "a & bc d\n\n1 < 2 é",
    '<script>"</p><p>x"</script><!-- <p>y --><style>p{}</style>z<!-- open': "z",
    "<header>Site</header><nav>Menu</nav>"
    "<article><header><h1>Title</h1></header><ul><li>a<li>b</ul>"
    '<div class="ad-box">Buy</div><p>c<button>Like</button></p><footer>Tags</footer></article>'
    "<section id=comments><article>A long comment by some reader</article></section>Loose": (
        "Title\n\na\n\nb\n\nc"
    ),
    '<form><div class="has-sidebar"><h1>Title</h1><p>The body of it</p><aside>More</aside></div>': (
        "Title\n\nThe body of it"
    ),
    "<div><a>Home</a> | <a>About</a></div><div><p>See <a>this</a> page.<p>And more.</div>": (
        "See this page.\n\nAnd more."
    ),
    "<div><h1>Title</h1><div><h2>One</h2><p>First part</div><div><p>Two</div></div>"
    "<div><p>An unmarked comment</p><p>Ok</p></div>": "Title\n\nOne\n\nFirst part\n\nTwo",
    '<article class="tag-cookies has-comments"><p>Recipe</article><p>Loose': "Recipe",
    "<header><h1>Site</h1></header><main><p>a<p>b</main><p>c": "a\n\nb",
    "<table><tr><td>a<td>b<tr><td>c</table>": "a\n\nb\n\nc",
    f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000};": "A \ufffd \ufffd",
    "<svg><title/></svg><iframe src=x /><script>1</script async><p>Body": "Body",
    "<p>a<!-->b<!--->c<!-- x --!>d": "abcd",
    "<article class='post comments-open'><h2 id=related-work>Related work</h2><p>Body": (
        "Related work\n\nBody"
    ),
    "<article><p>a <a class=ad>Buy</a><a hidden>x</a> <a href=/ad>b</a>"
    "<p style='DISPLAY: None'>c<p><label>Email</label><video>Cannot be played</video>": "a b",
    "<nav>Only a menu</nav>": "",
    "<div>" * 20_000 + "deep": "deep",
    f"<article><p>{text(1, 400_000)}": text(1, 400_000),
    "": "",
    None: "",
}


def test_detects_template_by_repetition_without_semantic_markup(spark):
    slogan = text(-1, 30)
    call_to_action = text(-2, 5)
    quote = text(-3, 20)
    rows, expected = [], []
    for page_id in range(30):
        # Ten pages duplicate one article, and a third of the others quote the same paragraph.
        seed = max(page_id, 9)
        blocks = [text(seed, 40), text(seed + 100, 40), *[quote] * (seed % 3 == 1)]
        article = "".join(f"<p>{block}</p>" for block in [*blocks, call_to_action])
        banner = text(-9 - page_id % 4, 8)
        page = f"<div><p>{slogan}</p></div><div>{article}</div><div>{banner}</div>"
        rows.append((page_id, f"http://Big.example/{page_id}", page))
        expected.append((page_id, "\n\n".join(blocks)))
    # The same text is not boilerplate on another host, even if its single page is crawled repeatedly.
    rows += [
        (40 + n, "http://small.example/", f"<div><p>{slogan}</p></div>")
        for n in range(6)
    ]
    expected += [(40 + n, slogan) for n in range(6)]
    result_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    assert_same_rows(result_df.select("page_id", "text"), expected)


def test_removes_host_and_section_boilerplate_before_selecting_article(spark):
    notice = text(-1, 60)
    story_html = f"<article><h1>Title</h1><p>{notice}</article>"
    story_text = f"Title\n\n{notice}"
    # URL prefix -> (page count, HTML template, expected text template).
    sections = {
        "long.example": (6, f"<article><p>{{}}<p>{notice}</article>", "{}"),
        "teaser.example": (6, f"{story_html}<div><h1>{{}}</h1></div>", "{}"),
        "parts.example/en": (6, "<article><p>{}<p>In English</article>", "{}"),
        "parts.example/de/shop": (5, "<article><p>{}<p>Sold here</article>", "{}"),
        "parts.example/de": (9, "<article><p>{}</article>", "{}"),
        "parts.example/fr": (
            1,
            "<article><p>{}<p>In English</article>",
            "{}\n\nIn English",
        ),
        "parts.example/story": (5, f"{story_html}<div>{{}}</div>", story_text),
        "copies.example": (6, f"<div><p>{notice}</div><aside>{{}}</aside>", notice),
    }
    rows, expected = [], []
    for url_prefix, (count, html, body) in sections.items():
        for page_id in range(len(rows), len(rows) + count):
            rows.append(
                (
                    page_id,
                    f"http://{url_prefix}/{page_id}",
                    html.format(text(page_id, 12)),
                )
            )
            expected.append((page_id, body.format(text(page_id, 12))))
    result_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    assert_same_rows(result_df.select("page_id", "text"), expected)


def test_falls_back_to_markup_for_missing_hosts_and_edge_case_rows(spark):
    rows = [
        (page_id or None, None, html) for page_id, html in enumerate(SINGLE_PAGE_CASES)
    ] * 2
    result_df = extract_main_text(
        add_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)),
        keep=["page_id", "host"],
    )
    assert_same_rows(
        result_df, [(n, "extra", SINGLE_PAGE_CASES[html], 0) for n, _, html in rows]
    )
    assert collect_rows(extract_main_text(make_df(spark, [], PAGES_SCHEMA))) == []


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <li> </ul> <div> </div> <a> </b> <td> <hr> x".split())
    )
)
def test_misnested_markup_preserves_all_text(fragments):
    outline = parse_outline("".join(fragments))
    assert "".join(subtree.text for subtree in outline) == "x" * fragments.count("x")
    assert outline[0].chars == fragments.count("x")


def test_query_returns_exact_article_text(spark, data_dir):
    expected = []
    for page_id, url, html in collect_rows(read_table(spark, data_dir, "pages")):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        body = "\n\n".join(
            " ".join(unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page_id, url, body, len(body)))
    assert_same_rows(
        queries.page_texts(spark, data_dir).drop("template_chars"), expected
    )
