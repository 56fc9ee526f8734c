"""Tests for detecting license notices embedded in synthetic text."""

import re
from random import Random

from pagetide.llm import queries
from pagetide.llm.license_templates import TEMPLATES
from pagetide.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    make_documents,
    make_edge_case_documents,
    text,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Under the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
    "# Permission is hereby granted, free of charge, to anyone who is obtaining a copy\n# of this "
    "library and associated documentation files (the Software), to deal in the Software without "
    "restriction": ["mit"],
    "Permission is hereby granted, for a small charge, to any person obtaining a copy of this "
    "software and associated documentation files (the Software), to deal in the Software without "
    "restriction": [],
    "Apache License, Version 1.1": [],
    "Er kam mit seiner License an, by cc.": [],
    "MIT License, or else the Apache License 2.0": ["mit", "apache-2.0"],
}


def test_detects_notices_only_when_key_phrases_are_intact(spark):
    notices = NOTICES | {
        re.sub(r"[\[\]]", "", template): [label] for label, template in TEMPLATES
    }
    texts = [
        f"{text(n, n % 3 * 20)} {notice} {text(-n, n % 2 * 20)}"
        for n, notice in enumerate(notices)
    ]
    rows = sorted(scan_licenses(make_documents(spark, texts)).collect())
    labels = [
        [match.label for match in row.matches if not match.marker] for row in rows
    ]
    assert dict(zip(notices, labels)) == notices


def test_marker_phrases_match_at_any_position_but_not_across_documents(spark, tmp_path):
    rng = Random(0)
    tokens = "CC cc by BY general public license all rights reserved é _ -".split()
    tokens += ["General Public", "all rights"]
    texts = [rng.choice(" -\n").join(rng.choices(tokens, k=n % 40)) for n in range(300)]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, body in enumerate(texts):
        words = re.findall("[a-zé]+", body.lower())
        matches = {
            i: label
            for phrase, label in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        position_range = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        score = float(bool(matches))
        expected.append(
            (doc_id, len(words), len(matches), *position_range, labels, labels, score)
        )
    assert_same_rows(queries.license_labels(spark, str(tmp_path)), expected)


def test_handles_edge_case_rows(spark):
    word_counts = [0, 0, 0, 400_000, 80, 80, 80]
    result_df = scan_licenses(
        make_edge_case_documents(spark), keep=["doc_id", "a.b", "matches"]
    )
    assert_same_rows(
        result_df,
        [(doc_id, "extra", n, []) for doc_id, n in zip(EDGE_CASE_IDS, word_counts)],
    )
    assert collect_rows(scan_licenses(make_documents(spark, []))) == []
