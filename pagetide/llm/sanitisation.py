"""Redact personally identifiable information (PII) and terms from which it could be inferred.

Regexes detect the protected entities: email and IP addresses, card and phone numbers, and any
caller-supplied phrases. Masking them is not enough if another term, such as a name, discloses one.
Following Sanchez and Batet (2016), an entity's information content is
`log(N / document frequency)`. The amount that a term discloses is the pointwise mutual information
(PMI) of the term and the entity in the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import hash_strings
from pagetide.llm.batches import Columns, with_batch_columns, iter_chunks, map_batches
from pagetide.llm.frames import save, text_hash, text_or_empty
from pagetide.llm.spans import (
    SPANS_SCHEMA,
    Detector,
    Span,
    sort_by_start,
    detect_spans,
    rewrite_all,
)
from pagetide.llm.words import (
    ALPHANUMERIC_BYTES,
    UTF8_START_BYTES,
    Words,
    classify_bytes,
)
from pagetide.operators.joins import LookupTable

REDACTION_PLACEHOLDER = "[removed]"

_MAX_PENDING_COUNTS = 1_000_000
# Shorter words match as substrings of longer ones by chance.
_MIN_PART_LENGTH = 3
_ENTITIES_SCHEMA = "array<struct<entity: bigint, parts: array<bigint>>>"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(match: regex.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: regex.Match) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(match[0]))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: regex.Match) -> bool:
    return 10 <= len(_extract_digits(match[0])) <= 15


# `(*SKIP)` avoids retrying inside a run that failed to match, so long runs take linear time.
PII_DETECTORS = (
    Detector(
        "email", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "@"
    ),
    Detector(
        "ip", r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", r"[0-9]\.[0-9]+\.[0-9]", _is_ip_address
    ),
    Detector(
        "card", r"[0-9](?:[ -]?[0-9])+", r"[0-9]([ -]?[0-9]){13}", _is_card_number
    ),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for which entities are protected and when a term counts as disclosing one.

    A term is disclosing if it reveals more than `max_disclosure` of an entity's information
    content, based on co-occurrence anywhere in the same text. `protected` lists phrases to treat
    as entities in addition to those matched by `PII_DETECTORS`.

    When an entity occurs in only one text, every rare word in that text appears to disclose it. To
    correct for this, each co-occurrence in a distinct text is treated as spurious with probability
    `coincidence`, and the disclosure is weighted by the probability that at least one is genuine.
    A term contained in the entity itself, such as a name in an email address, always gets full
    weight.

    `broader` maps lowercase words to a more general class, such as "oslo" to "city". A number with
    four or more digits generalises to its first two. A disclosing term is replaced by its class
    unless the class is also disclosing.
    """

    max_disclosure: float = 0.8
    coincidence: float = 0.25
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.protected, str) or not all(map(str.strip, self.protected)):
            raise ValueError(
                "`protected` must be a list of phrases, none of them blank"
            )
        if not 0 <= self.coincidence <= 1:
            raise ValueError("`coincidence` must be a probability")

    @property
    def detectors(self) -> tuple[Detector, ...]:
        if not self.protected:
            return PII_DETECTORS
        phrases = "|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        phrase_detector = Detector(
            "protected", rf"(?i)(?<!\w)(?:{phrases})(?!\w)", f"(?i:{phrases})"
        )
        return (*PII_DETECTORS, phrase_detector)

    def trust(self, n_texts: Column) -> Column:
        """Return the probability that co-occurrence in `n_texts` distinct texts is not spurious."""
        return 1 - F.pow(F.lit(self.coincidence), n_texts)

    def classes(self, words: pa.Array) -> pa.Array:
        """Return each word's generalised class in brackets, or null if it has none."""
        indices = pc.index_in(words, pa.array(list(self.broader), pa.string()))
        mapped_classes = pa.array(list(self.broader.values()), pa.string()).take(
            indices
        )
        is_number = pc.and_(
            pc.ascii_is_decimal(words), pc.greater(pc.binary_length(words), 3)
        )
        prefixes = pc.utf8_slice_codeunits(pc.if_else(is_number, words, None), 0, 2)
        class_names = pc.coalesce(
            mapped_classes, pc.binary_join_element_wise(prefixes, "...", "")
        )
        return pc.binary_join_element_wise("[", class_names, "]", "")


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, the PII `spans` and the sanitised `text` for each row.

    Each entity is replaced by its kind in brackets. A term that discloses an entity in the same
    text is generalised or redacted throughout that text and reported as a span of kind `term`.
    Texts without entities are unchanged.

    Null text has no spans and stays null. Null ids and duplicate rows get no special handling. The
    two output columns overwrite `keep` columns of the same name. Empty input returns no rows.
    """
    disclosing_terms = LookupTable.of(
        _find_disclosing_terms(documents, policy), ["text_hash"]
    )
    hashed_df = documents.select(
        text_hash(), "text", F.struct("*").dropFields("text").alias("other_columns")
    )
    return with_batch_columns(
        disclosing_terms.attach(hashed_df, "left"),
        {"text": text_or_empty(), "terms": F.col("terms"), "missing": F.isnull("text")},
        lambda chunk: _sanitise_chunk(chunk, policy),
        f"spans {SPANS_SCHEMA}, text string",
        keep,
        F.col("other_columns").getField,
    )


@dataclass(frozen=True)
class _TermIndex:
    """Index of the terms in a batch of texts: lowercased words and their generalised classes."""

    words: Words
    classes: pa.Array
    has_class: np.ndarray
    class_hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, policy: SanitisationPolicy) -> _TermIndex:
        words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC_BYTES)
        classes = policy.classes(words.vocabulary)
        has_class = classes.is_valid().to_numpy(zero_copy_only=False)
        class_hashes = np.zeros(len(classes), np.uint64)
        class_hashes[has_class] = hash_strings(classes.drop_null())
        return cls(words, classes, has_class, class_hashes)

    def document_counts(self) -> pa.Table:
        """Return partial document counts (`texts`) by `term` hash, for the caller to sum."""
        text_indices, codes, _ = self.words.tally()
        class_mask = self.has_class[codes]
        pairs = np.stack(
            [
                self.class_hashes[codes[class_mask]].view(np.int64),
                text_indices[class_mask],
            ]
        )
        class_terms = np.unique(pairs, axis=1)[0]
        terms = np.concatenate([self.words.hashes.view(np.int64), class_terms])
        counts = np.concatenate([np.bincount(codes), np.ones_like(class_terms)])
        return pa.table({"term": terms, "texts": counts})

    def outside(self, text_index: int, spans: list[Span]) -> np.ndarray:
        """Return the indices of the words in a text that do not overlap any of `spans`."""
        words = self.words
        text_start, text_end = words.text_bounds[text_index : text_index + 2]
        is_char_start = np.append(
            classify_bytes(words.data[text_start:text_end], UTF8_START_BYTES), True
        )
        starts, ends = (text_start + np.flatnonzero(is_char_start))[
            np.array([span[1:] for span in spans])
        ].T
        word_indices = np.arange(*words.bounds[text_index : text_index + 2])
        n_started = np.searchsorted(starts, words.ends[word_indices])
        n_ended = np.searchsorted(np.sort(ends), words.starts[word_indices], "right")
        return word_indices[n_started == n_ended]

    def codes_of(self, text_index: int) -> np.ndarray:
        """Return the distinct vocabulary codes of the words in a text."""
        return np.unique(
            self.words.codes[slice(*self.words.bounds[text_index : text_index + 2])]
        )

    def spelled_in(
        self, codes: np.ndarray, entities: Iterable[str]
    ) -> Iterator[list[int]]:
        """For each entity, yield hashes of the `codes` that match its words or their substrings."""
        words = self.words
        hash_by_word = dict(
            zip(words.spellings[codes], words.hashes[codes].view(np.int64).tolist())
        )
        lengths = {
            length for length in map(len, hash_by_word) if length >= _MIN_PART_LENGTH
        }
        for entity in entities:
            substrings = (
                word[start : start + length]
                for word in re.findall(
                    "[0-9a-z\x80-\U0010ffff]+", entity.partition(":")[2]
                )
                for length in {len(word), *lengths}
                for start in range(len(word) - length + 1)
            )
            yield list(
                {
                    hash_by_word[substring]
                    for substring in substrings
                    if substring in hash_by_word
                }
            )

    def hashes_of(self, codes: np.ndarray) -> np.ndarray:
        term_hashes = [
            self.words.hashes[codes],
            self.class_hashes[codes[self.has_class[codes]]],
        ]
        return np.unique(np.concatenate(term_hashes)).view(np.int64)


def _find_disclosing_terms(
    documents: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return, per `text_hash`, hashes of the `terms` that exceed an entity's disclosure limit."""
    texts = documents.select(text_hash(), text_or_empty().alias("text"))
    entity_texts = save(
        _find_documents_with_entities(texts, policy)
        .groupBy("text_hash")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("entities", "terms")),
        )
    )
    n_documents = F.lit(float(documents.count()))
    pairs = _find_entity_term_pairs(
        entity_texts,
        save(_compute_document_frequencies(texts, policy)),
        n_documents,
        policy,
    )

    information_content = F.log(n_documents / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    confidence = F.when(F.col("spelled"), 1.0).otherwise(policy.trust(F.col("texts")))
    join_keys = ["entity", "term", "spelled"]
    disclosing_pairs = (
        pairs.groupBy(*join_keys, "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
        .filter(confidence * pmi > policy.max_disclosure * information_content)
    )
    disclosing_pairs = LookupTable.of(disclosing_pairs.select(*join_keys), join_keys)
    return (
        disclosing_pairs.attach(pairs)
        .groupBy("text_hash")
        .agg(F.collect_set("term").alias("terms"))
    )


def _find_entity_term_pairs(
    entity_texts: DataFrame,
    doc_frequencies: DataFrame,
    n_documents: Column,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return each text's candidate (`entity`, `term`) pairs that could exceed the disclosure limit.

    A pair is pruned only if it would be safe even if the term occurred in every text containing the
    entity. Entities that occur in the same set of texts have identical scores, so they are grouped,
    except when paired with terms contained in the entity itself (`spelled`).
    """
    mentions = entity_texts.select("text_hash", "copies", F.inline("entities"))
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
        F.bit_xor("text_hash").alias("text_set"),
    )
    mentions = save(LookupTable.of(entity_stats, ["entity"]).attach(mentions))
    entity_parts = mentions.select(
        "text_hash", "copies", "entity", "with_entity", F.explode("parts").alias("term")
    )
    entity_group = F.struct(F.col("text_set").alias("entity"), "with_entity")
    entity_groups = LookupTable.of(
        mentions.filter(policy.trust(F.col("texts")) > policy.max_disclosure)
        .groupBy("text_hash")
        .agg(
            F.collect_set(entity_group).alias("groups"),
            F.max("with_entity").alias("with_entity"),
        ),
        ["text_hash"],
    )
    text_terms = entity_groups.attach(entity_texts).select(
        "text_hash", "copies", "with_entity", F.explode("terms").alias("term")
    )

    max_entity_freq = F.max("with_entity")
    max_term_freq = F.ceil(
        max_entity_freq
        * F.pow(n_documents / max_entity_freq, F.lit(1 - policy.max_disclosure))
    )
    rare_terms = LookupTable.of(
        text_terms.unionByName(entity_parts.drop("entity"))
        .groupBy("term")
        .agg(max_term_freq.alias("ceiling"))
        .join(doc_frequencies, "term")
        .filter(F.col("with_term") <= F.col("ceiling"))
        .drop("ceiling"),
        ["term"],
    )
    cooccurrence_pairs = entity_groups.attach(
        save(rare_terms.attach(text_terms.drop("with_entity")))
    ).select("text_hash", "copies", "term", "with_term", F.inline("groups"))
    substring_pairs = rare_terms.attach(entity_parts).withColumn("spelled", F.lit(True))
    return substring_pairs.unionByName(
        cooccurrence_pairs.withColumn("spelled", F.lit(False))
    )


def _compute_document_frequencies(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the document frequency (`with_term`) of every `term` in the corpus."""

    def merge_counts(pending: list[pa.Table]) -> Columns:
        counts = pa.concat_tables(pending).group_by("term", use_threads=False)
        counts = counts.aggregate([("texts", "sum")])
        return {
            "term": counts["term"].to_numpy(),
            "texts": counts["texts_sum"].to_numpy(),
        }

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for chunk in iter_chunks(batches):
            pending.append(_TermIndex.of(chunk["text"], policy).document_counts())
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield merge_counts(pending)
                pending = []
        if pending:
            yield merge_counts(pending)

    partial_counts = map_batches(
        texts.select("text"), count_terms, "term bigint, texts bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("with_term"))


def _find_documents_with_entities(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the `entities` (with their `parts`) and distinct `terms` of each document with PII."""

    def extract_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            if rows := list(_extract_entities_and_terms(chunk, policy)):
                yield dict(zip(("text_hash", "entities", "terms"), zip(*rows)))

    return map_batches(
        texts,
        extract_entities,
        f"text_hash bigint, entities {_ENTITIES_SCHEMA}, terms array<bigint>",
    )


def _extract_entities_and_terms(
    chunk: pa.RecordBatch, policy: SanitisationPolicy
) -> Iterator[tuple[int, list, np.ndarray]]:
    spans_by_row = detect_spans(chunk["text"], policy.detectors)
    chunk = chunk.filter(pa.array([bool(spans) for spans in spans_by_row]))
    term_index = _TermIndex.of(chunk["text"], policy)
    for row, spans in enumerate(filter(None, spans_by_row)):
        text, codes = chunk["text"][row].as_py(), term_index.codes_of(row)
        entity_keys = list({_normalise_entity(text, span) for span in spans})
        entity_hashes = (
            hash_strings(pa.array(entity_keys, pa.string())).view(np.int64).tolist()
        )
        entities = list(zip(entity_hashes, term_index.spelled_in(codes, entity_keys)))
        yield chunk["text_hash"][row].as_py(), entities, term_index.hashes_of(codes)


def _normalise_entity(text: str, span: Span) -> str:
    """Return a canonical `kind:value` key, so that formatting variants of an entity match."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"


def _sanitise_chunk(chunk: pa.RecordBatch, policy: SanitisationPolicy) -> Columns:
    spans_by_row = detect_spans(chunk["text"], policy.detectors)
    edits = [
        [(start, end, f"[{kind}]") for kind, start, end in spans]
        for spans in spans_by_row
    ]
    for row in pc.indices_nonzero(chunk["terms"].is_valid()).to_pylist():
        term_index = _TermIndex.of(chunk["text"].slice(row, 1), policy)
        disclosing_hashes = chunk["terms"][row].values.to_numpy().view(np.uint64)
        candidates = term_index.outside(0, spans_by_row[row])
        positions = candidates[
            np.isin(term_index.words.hashes, disclosing_hashes)[
                term_index.words.codes[candidates]
            ]
        ]
        has_safe_class = term_index.has_class & ~np.isin(
            term_index.class_hashes, disclosing_hashes
        )
        replacements = pc.if_else(
            has_safe_class, term_index.classes, REDACTION_PLACEHOLDER
        ).take(term_index.words.codes[positions])
        spans = [
            Span("term", *location[1:])
            for location in term_index.words.code_point_spans(positions, positions)
        ]
        edits[row] += [
            (*span[1:], replacement)
            for span, replacement in zip(spans, replacements.to_pylist())
        ]
        spans_by_row[row] = sort_by_start(spans_by_row[row] + spans)
    sanitised_texts = rewrite_all(chunk["text"], edits)
    return {
        "spans": spans_by_row,
        "text": pc.if_else(chunk["missing"], None, sanitised_texts),
    }
