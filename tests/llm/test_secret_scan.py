"""Test the CRF against brute-force enumeration, and the secret scanner on held-out text.

All credentials in this file are fake.
"""

from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm import queries
from pagetide.llm.crf import INSIDE, OUTSIDE, CrfTagger
from pagetide.llm.secret_examples import generate_synthetic_examples
from pagetide.llm.secret_scan import (
    fit_tagger,
    scan_secrets,
    tag_secrets,
    build_training_examples,
)
from pagetide.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    make_documents,
    make_edge_case_documents,
    text,
)

SEQUENCE_OFFSETS = np.array([0, 4, 4, 5, 10])
ONE_FEATURE_PER_TOKEN = np.arange(10)[None]


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return fit_tagger(build_training_examples(read_table(spark, data_dir, "documents")))


def path_scores(model, start, end):
    paths = product(range(3), repeat=end - start)
    transitions_by_path = {
        path: list(pairwise([OUTSIDE, *path, OUTSIDE])) for path in paths
    }
    return {
        path: model.weights[path, range(start, end)].sum()
        + sum(model.steps[t] for t in transitions)
        for path, transitions in transitions_by_path.items()
        if (OUTSIDE, INSIDE) not in transitions
    }


@pytest.mark.parametrize("spread", [0.5, 3, 30])
def test_decode_returns_highest_scoring_path(spread):
    rng = np.random.default_rng(0)
    for _ in range(60):
        model = CrfTagger(rng.normal(0, spread, (3, 10)), rng.normal(size=(3, 3)))
        sequence_scores = [
            path_scores(model, *bounds) for bounds in pairwise(SEQUENCE_OFFSETS)
        ]
        best_tags = [
            tag for scores in sequence_scores for tag in max(scores, key=scores.get)
        ]
        assert (
            model.decode(ONE_FEATURE_PER_TOKEN, SEQUENCE_OFFSETS).tolist() == best_tags
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    tags = np.array([0, 1, 2, 0, 1, 1, 1, 2, 2, 0])
    model = CrfTagger(rng.normal(size=(3, 10)), rng.normal(size=(3, 3)))

    def log_likelihood():
        scored = [
            (path_scores(model, a, b), tuple(tags[a:b]))
            for a, b in pairwise(SEQUENCE_OFFSETS)
        ]
        return sum(
            scores[path] - np.logaddexp.reduce(list(scores.values()))
            for scores, path in scored
        )

    baseline = log_likelihood()
    gradients = model.gradient(ONE_FEATURE_PER_TOKEN, tags, SEQUENCE_OFFSETS)
    for params, gradient in zip((model.steps, model.weights), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_tags_held_out_secrets_with_high_precision_and_recall(tagger):
    examples = list(
        generate_synthetic_examples([text(n, 20) for n in range(50)], 1000, seed=1)
    )
    tagged = tag_secrets(pa.array([example.text for example in examples]), tagger)
    predicted = {(n, *span[1:]) for n, spans in enumerate(tagged) for span in spans}
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.secrets
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_tagger_detects_secrets_missed_by_patterns_and_preserves_other_text(
    spark, tagger
):
    github_token = "ghp_Zq81LmN0pR7sT3uV5wX9yA2bC4dE6fGhIjKl"
    cases = {
        "é curl -H 'Authorization: Bearer q7Rt2LmZ9xKp4VbN8s' now": "q7Rt2LmZ9xKp4VbN8s",
        "export MAIL_PASS=Winter2031\nexport PORT=8080": "Winter2031",
        f"use {github_token} here": github_token,
        'token = "abcdefgh" in the file': "abcdefgh",
        "Choose a password that is long, call +1 (202) 555-0100 or write to a1@example.org": None,
    }
    actual = sorted(scan_secrets(make_documents(spark, list(cases)), tagger).collect())
    expected = [
        secret and body.replace(secret, "[secret]") for body, secret in cases.items()
    ]
    assert [row.redacted for row in actual] == expected


def test_error_rates_are_low_on_unseen_documents(spark, data_dir, tagger):
    result_df = scan_secrets(
        read_table(spark, f"{data_dir}/../sf0.1", "documents"), tagger
    )
    rows = collect_rows(
        result_df.selectExpr(
            "n_tagged > 0", "exists(spans, span -> span.kind <> 'tagged')"
        )
    )
    assert rows.count((True, False)) <= 0.001 * len(rows)
    assert rows.count((False, True)) <= 0.05 * rows.count((True, True))


def test_query_respects_pattern_length_limits(spark, tmp_path):
    body = f"é API_Key' : \"{'a' * 24}\" passwd=12345 AKIA{'B' * 16} AKIA{'B' * 15} {'f' * 23}"
    body += " to\N{KELVIN SIGN}en=abcdefg secret=\N{LATIN SMALL LETTER LONG S}bcdefg"
    make_documents(spark, [body]).write.parquet(str(tmp_path / "documents.parquet"))
    digest = sha256(b"assign:2:38,hex:14:38,access:53:73").hexdigest()
    assert collect_rows(queries.secret_spans(spark, str(tmp_path)))[0][:5] == (
        0,
        1,
        1,
        1,
        digest,
    )


def test_handles_edge_case_rows(spark):
    result_df = scan_secrets(make_edge_case_documents(spark), keep=["doc_id", "spans"])
    assert_same_rows(result_df, [(doc_id, [], 0, None) for doc_id in EDGE_CASE_IDS])
    assert collect_rows(scan_secrets(make_documents(spark, []))) == []
