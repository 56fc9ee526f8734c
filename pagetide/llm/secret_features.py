"""Token features for the secret tagger: word shape, neighbouring tokens and document context."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagetide.llm.arrays import (
    lengths_to_bounds,
    hash_strings,
    segment_sums,
    unpack_binary,
)
from pagetide.llm.words import Words, byte_class

_TOKEN_BYTES = byte_class(rb"[A-Za-z0-9+/_\-\x80-\xFF]")

# Cue words that help classify neighbouring tokens, matched against lowercased text. The last
# pattern matches the publicly documented prefixes of well-known credentials.
_CUE_PATTERNS = (
    r"(passw(or)?d|passphrase|pwd|secret|token|(api|access|secret|private|_)[_-]?key|_pass)$",
    r"^(bearer|basic)$",
    r"^(private|key|credentials?|auth|authorization|login)$",
    r"^(is|was)$",
    r"^(none|null|true|false|string|self|os|env|config|request|required|get_.*|your.*)$",
    r"^-----",
    r"^//",
    r"^(akia|asia|gh[pousr]_|github_pat_|glpat-|[sr]k_(live|test)_|sk-|xox[abp]-|aiza|eyj|hf_)"
    r".{12}",
)
_LENGTH_BIN_EDGES = np.array([3, 6, 8, 12, 16, 20, 24, 32, 48])
_WORD_BUCKETS = 1 << 15


def _build_flag_table(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte value to a bitmask of the patterns it matches."""
    membership = np.array([list(byte_class(pattern)) for pattern in patterns])
    return bytes((membership << np.arange(len(patterns))[:, None]).sum(axis=0).tolist())


_CHARACTER_FLAGS = _build_flag_table(
    rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[+/]", rb"[_-]", rb"[\x80-\xFF]"
)
_GAP_FLAGS = _build_flag_table(
    rb"[=:]", rb"[\"'`]", rb"\n", rb"[ \t]", rb"\.", rb"@", rb"[!#$%&*(\[]"
)
_ASSIGNMENT_FLAG = 1

_LENGTHS = len(_LENGTH_BIN_EDGES) + 1
_KINDS = len(_CUE_PATTERNS) + 1
_GAPS = 128
_CHURNS = 6
_FEATURE_CARDINALITIES = {
    "shape": 64 * _LENGTHS,
    "churn": _CHURNS * _LENGTHS,
    "own kind": _KINDS,
    "gap before": _GAPS * 2,
    "gap after": _GAPS,
    "kind before": _KINDS * 4,
    "two kinds before": _KINDS * _KINDS * 2,
    "kind after": _KINDS,
    "churn before": _CHURNS * _GAPS,
    "word before": _WORD_BUCKETS,
    "word after": _WORD_BUCKETS,
    "file": 4 * 2,
}
N_FEATURES = sum(_FEATURE_CARDINALITIES.values())


def tokenize_texts(texts: pa.Array) -> Words:
    return Words.of(texts, _TOKEN_BYTES)


def extract_token_features(tokens: Words) -> np.ndarray:
    """Return feature indices below `N_FEATURES`, with shape (feature types, tokens)."""
    codes = tokens.codes
    if not len(codes):
        return np.zeros((len(_FEATURE_CARDINALITIES), 0), np.int64)
    has_tokens = np.diff(tokens.bounds) > 0
    first_indices = tokens.bounds[:-1][has_tokens]
    last_indices = tokens.bounds[1:][has_tokens] - 1

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_indices] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_indices] = 0
        return shifted

    char_classes, length_bins, transition_bins = _compute_word_shapes(tokens.vocabulary)
    lowercased = pc.ascii_lower(tokens.vocabulary)
    cue_id = _match_cues(lowercased)[codes]
    transition_bin = transition_bins[codes]
    word_bucket = (hash_strings(lowercased) % np.uint64(_WORD_BUCKETS)).astype(
        np.int16
    )[codes]
    is_mixed = transition_bin > 0
    gap_after = np.bitwise_or.reduceat(
        _lookup_flags(tokens.data, _GAP_FLAGS), tokens.starts
    )
    gap_after[last_indices] = 0
    gap_before = lag(gap_after).astype(np.int16)
    prev_cue_id = lag(cue_id)

    follows_assignment = gap_before & _ASSIGNMENT_FLAG
    is_config_file = 10 * segment_sums(follows_assignment, tokens.bounds) > np.diff(
        tokens.bounds
    )
    has_pem_marker = (
        segment_sums(cue_id == 1 + _CUE_PATTERNS.index("^-----"), tokens.bounds) > 0
    )
    values = {
        "shape": (char_classes * _LENGTHS + length_bins)[codes],
        "churn": (transition_bins * _LENGTHS + length_bins)[codes],
        "own kind": cue_id,
        "gap before": gap_before * 2 + is_mixed,
        "gap after": gap_after,
        "kind before": prev_cue_id * 4 + follows_assignment * 2 + is_mixed,
        "two kinds before": (lag(prev_cue_id) * _KINDS + prev_cue_id) * 2 + is_mixed,
        "kind after": lead(cue_id),
        "churn before": lag(transition_bin) * _GAPS + gap_before,
        "word before": lag(word_bucket),
        "word after": lead(word_bucket),
        "file": np.repeat(
            4 * has_pem_marker + 2 * is_config_file, np.diff(tokens.bounds)
        )
        + is_mixed,
    }
    features = np.stack(
        [values[name] for name in _FEATURE_CARDINALITIES], dtype=np.int64
    )
    features += lengths_to_bounds(list(_FEATURE_CARDINALITIES.values()))[:-1, None]
    return features


def _lookup_flags(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _compute_word_shapes(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's character class bitmask, length bin and transition rate ("churn") bin.

    A transition is a switch between a letter and a digit, or from lowercase to uppercase.
    """
    data, bounds = unpack_binary(vocabulary)
    flags = _lookup_flags(data, _CHARACTER_FLAGS)
    pair_flags = flags[:-1] | flags[1:]
    is_transition = np.append(
        False,
        (pair_flags == 5) | (pair_flags == 6) | (flags[:-1] == 1) & (flags[1:] == 2),
    )
    is_transition[bounds[:-1]] = False
    lengths = np.diff(bounds)
    transition_bins = np.minimum(
        -(-10 * segment_sums(is_transition, bounds) // lengths), _CHURNS - 1
    )
    char_classes = np.bitwise_or.reduceat(flags, bounds[:-1])
    length_bins = np.searchsorted(_LENGTH_BIN_EDGES, lengths, "right")
    return tuple(
        values.astype(np.int16)
        for values in (char_classes, length_bins, transition_bins)
    )


def _match_cues(words: pa.Array) -> np.ndarray:
    """Return the 1-based index of each word's last match in `_CUE_PATTERNS`, or 0 if none."""
    cue_ids = np.zeros(len(words), np.int16)
    matched_indices = pc.indices_nonzero(
        pc.match_substring_regex(words, "|".join(_CUE_PATTERNS))
    )
    for cue_id, pattern in enumerate(_CUE_PATTERNS, 1):
        cue_ids[
            matched_indices.filter(
                pc.match_substring_regex(words.take(matched_indices), pattern)
            ).to_numpy()
        ] = cue_id
    return cue_ids
