"""Test sequence packing by exact round trip, and scheduling against a token-level simulation."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pagetide.llm.packing import (
    TOKEN_SCALE,
    DeficitRoundRobinSchedule,
    assemble_sequences,
    pack_mixture,
)
from pagetide.llm.queries import TOKENIZER_FILE, resolve_tokenizer_path
from pagetide.llm.tokenizing import BatchTokenizer
from pagetide.session import temporary_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    text,
)
from tests.samples import make_df


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda body: [*tokenizer.encode(body or "", add_special_tokens=False).ids, 1]


def get_sequence_tokens(pieces, window_size):
    """Return each sequence's token counts by source, asserting that its pieces are contiguous."""
    windows, position = defaultdict(Counter), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, window_size) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length
        windows[piece.sequence_id][piece.source] += piece.length
    return list(windows.values())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    reference = Tokenizer.from_str(tokenizer_json)
    batch_tokenizer = BatchTokenizer(tokenizer_json)
    rng = Random(0)
    fragments = [
        *"abSİΣß語é1.,!?'  \t\n\x0b\x1c\x85\xa0\u0301\0",
        "'s",
        "'LL",
        "<|endoftext|>",
        "word",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)
        ]
        expected = [
            reference.encode(body, add_special_tokens=False).ids for body in texts
        ]
        ids, lengths = batch_tokenizer.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_closed_form_schedule_matches_deficit_round_robin():
    token_counts = [500, 0, 37, 211]
    schedule = DeficitRoundRobinSchedule.of(token_counts, [1, 0, 0.03, 2], 16)
    deficits, sent, stream = [0] * 4, [0] * 4, []
    while sent != token_counts:
        for queue in range(4):
            deficits[queue] += schedule.quanta[queue]
            while deficits[queue] >= TOKEN_SCALE and sent[queue] < token_counts[queue]:
                stream.append((queue, sent[queue]))
                deficits[queue] -= TOKEN_SCALE
                sent[queue] += 1
    queue, queue_offset = np.array(stream).T
    positions = queue_offset + schedule.sent_by_others(
        queue, schedule.cycle_of(queue, queue_offset)
    )
    assert positions.tolist() == list(range(sum(token_counts)))


def test_packing_round_trips_documents_and_preserves_mixture_per_window(spark, encode):
    texts = [text(n, n * 7 % 150) for n in range(120)]
    docs_df = make_documents(spark, texts)
    packed_df = pack_mixture(docs_df, resolve_tokenizer_path(), window=128)
    pieces = packed_df.collect()

    restored, totals = defaultdict(list), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        totals[piece.source] += piece.length
    assert restored == dict(enumerate(map(encode, texts)))
    for window in get_sequence_tokens(pieces, 128)[:-1]:
        assert all(
            abs(window[s] - 128 * totals[s] / totals.total()) <= 3 for s in totals
        )

    sequences = sorted(assemble_sequences(packed_df, 128, padding_id=7).collect())
    stream = b"".join(
        p.ids for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    )
    assert b"".join(s.ids for s in sequences) == stream + b"\7\0\0\0" * (
        -totals.total() % 128
    )

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            pack_mixture(docs_df.repartition(5), resolve_tokenizer_path(), window=128),
            packed_df,
        )


def test_applies_source_weights_and_includes_small_sources(spark):
    rows = [(n, "a " * 99, "ab"[n % 2]) for n in range(40)] + [
        (n, "", f"t{n}") for n in (50, 51)
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, source string")
    pieces = pack_mixture(
        docs_df, resolve_tokenizer_path(), 100, weights={"a": 3}
    ).collect()
    windows = get_sequence_tokens(pieces, 100)
    assert sum(windows, Counter()) == {"a": 2000, "b": 2000, "t50": 1, "t51": 1}
    assert all(abs(window["a"] - 75) <= 2 for window in windows[:26])
    assert not any(window["a"] for window in windows[28:])


def test_sources_sharing_a_queue_are_distributed_across_windows(spark):
    rows = [(n, "a", f"s{n % 40:02}") for n in range(1600)]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, source string")
    pieces = pack_mixture(docs_df, resolve_tokenizer_path(), 16).collect()
    windows = get_sequence_tokens(pieces, 16)
    assert len(windows) == 200
    for start in range(0, 200, 50):
        assert len(sum(windows[start : start + 50], Counter())) == 40

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            pack_mixture(docs_df.repartition(5), resolve_tokenizer_path(), 16), pieces
        )


def test_handles_edge_case_rows(spark, encode):
    pieces = pack_mixture(
        make_edge_case_documents(spark), resolve_tokenizer_path()
    ).collect()
    get_sequence_tokens(pieces, 2048)
    token_counts = [
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ]
    assert_same_rows(
        token_counts,
        [(n, len(encode(body))) for n, body in zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS)],
    )
