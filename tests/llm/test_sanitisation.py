"""Test PII detection and redaction on synthetic text. All names, addresses and numbers are fictitious."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import queries
from pagetide.llm.sanitisation import PII_DETECTORS, SanitisationPolicy, sanitise
from pagetide.llm.spans import detect_spans
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    text,
)


def expected_spans(body):
    def extract_digits(match):
        return [int(character) for character in match if character in "0123456789"]

    def is_valid_card(match):
        luhn_digits = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            14 <= len(luhn_digits) <= 19
            and sum(d - 9 * (d > 9) for d in luhn_digits) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, body)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a@._-+ (é0",
    "a@b.c",
    "1.2",
    ".256",
    ".007",
    "4111 1111",
    "11111111",
    "+1 555",
]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pii_spans_match_regex_reference(body):
    assert detect_spans(pa.array([body]), PII_DETECTORS) == [expected_spans(body)]


def test_long_character_runs_are_scanned_in_linear_time():
    body = f"{'a' * 500_000} {'1' * 500_000} 1.1.1.{'0' * 5000} a@b.c"
    assert [span.kind for span in detect_spans(pa.array([body]), PII_DETECTORS)[0]] == [
        "ip",
        "email",
    ]


@pytest.mark.parametrize("tables", ["small", "too large to broadcast"])
def test_identifying_terms_are_generalised_or_removed(spark, request, tables):
    if tables != "small":
        request.getfixturevalue("nothing_fits_a_broadcast")
    template = "the é {} of {} {} is an {}: {}"
    identifying_text = template.format(
        "Quillfeather", "Zembla", "94117", "oboist", "q@example.org"
    )
    sanitised_text = template.format(
        "[removed]", "[country]", "[94...]", "[removed]", "[email]"
    )
    texts = [f"{text(n, 9)} {identifying_text}" for n in range(3)]
    texts += [f"the é of Ruritania 94{n:03} is an {text(n, 9)}" for n in range(10, 200)]
    texts += ["Quillfeather alone", *["Marzipan writes from m@example.org"] * 5]
    texts += [f"{text(n, 9)} takes zorbitol for Glimmer Pox" for n in range(300, 303)]
    generalisations = {
        "zembla": "country",
        "ruritania": "country",
        "oboist": "musician",
    }
    policy = SanitisationPolicy(protected=["glimmer pox"], broader=generalisations)

    expected = [
        body.replace(identifying_text, sanitised_text)
        .replace("m@example.org", "[email]")
        .replace(
            "takes zorbitol for Glimmer Pox",
            "[removed] [removed] [removed] [protected]",
        )
        for body in texts
    ]
    actual = sorted(sanitise(make_documents(spark, texts), policy).collect())
    assert [row.text for row in actual] == expected
    flagged_terms = [texts[0][span.start : span.end] for span in actual[0].spans]
    assert flagged_terms == [
        "Quillfeather",
        "Zembla",
        "94117",
        "oboist",
        "q@example.org",
    ]


def get_marked_terms(spark, texts, policy=SanitisationPolicy()):
    """Return the terms flagged in each of `texts`, after padding the corpus with entity-free texts."""
    background_texts = [f"the {text(n, 9)}" for n in range(1000, 1060)]
    rows = sorted(
        sanitise(make_documents(spark, texts + background_texts), policy).collect()
    )
    return [
        [body[span.start : span.end] for span in row.spans if span.kind == "term"]
        for body, row in zip(texts, rows)
    ]


def test_scores_rare_entities_and_keeps_unrelated_words(spark):
    texts = [f"Quillfeather {text(0, 9)} the the.quillfeather@example.org"]
    texts += [f"Marzipan {text(1, 9)} jmarzipan7@example.org"] * 3
    texts += [f"Thistledown {text(n, 9)} +1 202 555 0100" for n in (2, 3)]
    expected = [["Quillfeather"], *[["Marzipan"]] * 3, *[["Thistledown"]] * 2]
    assert get_marked_terms(spark, texts) == expected


def test_strict_policy_flags_term_from_single_document(spark):
    strict_policy = SanitisationPolicy(max_disclosure=0.7)
    assert get_marked_terms(spark, ["the Thistledown 10.0.0.1"], strict_policy) == [
        ["Thistledown"]
    ]


def test_long_address_lists_are_fully_masked(spark):
    email_list = " ".join(f"n{n} a{n}@example.org" for n in range(5000))
    log = "from 10.0.0.1 " * 100_000
    result_df = sanitise(
        make_documents(spark, [email_list, log, "a@example.org"])
    ).select("doc_id", "text")
    masked = [
        " ".join(f"n{n} [email]" for n in range(5000)),
        "from [ip] " * 100_000,
        "[email]",
    ]
    assert_same_rows(result_df, list(enumerate(masked)))


def test_flags_identifying_terms_at_any_distance_from_entity(spark):
    template = "aa {1} bb cc {0} dd {0} ee ff {1} gg {1} hh ii {0} jj"
    padding = "the " * 500
    texts = [
        f"{text(n, 9)} {template.format('q@example.org', padding)}" for n in range(3)
    ]
    texts += [f"Marzipan {padding} marzipan@post.test"]
    expected = [*["aa bb cc dd ee ff gg hh ii jj".split()] * 3, ["Marzipan"]]
    assert get_marked_terms(spark, texts) == expected


def test_name_inside_email_address_counts_as_cooccurrence(spark):
    texts = [
        f"{'Marzipan' * (n == 0)} {text(n, 9)} marzipan@post.test" for n in range(6)
    ]
    assert get_marked_terms(spark, texts) == [["Marzipan"], *[[]] * 5]


@pytest.mark.parametrize("protected", [[""], ["glimmer pox", " "], "pox"])
def test_rejects_protected_phrases_that_would_match_everywhere(protected):
    with pytest.raises(ValueError, match="phrases"):
        SanitisationPolicy(protected=protected)


def test_query_counts_and_lists_overlapping_spans(spark, tmp_path):
    body = "\N{GRINNING FACE} 10.0.0.1@a.b +1 (202) 555-0100, 4111-1111-1111-1111"
    make_documents(spark, [body, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialised_spans = "email:2:14,ip:2:10,phone:15:32,card:34:53"
    expected = [
        (doc_id, *[count] * 4, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, count, spans in [(0, 1, serialised_spans), (1, 0, "")]
    ]
    assert_same_rows(queries.personal_data_spans(spark, str(tmp_path)), expected)


def test_handles_edge_case_rows(spark):
    result_df = sanitise(
        make_edge_case_documents(spark), keep=["doc_id", "terms", "spans"]
    )
    assert_same_rows(
        result_df,
        [(n, "extra", [], body) for n, body in zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS)],
    )
