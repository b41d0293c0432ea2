"""License detection: match texts against a suffix automaton of templates and chain long matches into spans."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    lit,
    size,
)

from hazegrid.llm import license_texts
from hazegrid.llm.suffix_automaton import SuffixAutomaton
from hazegrid.llm.texts import ALPHANUMERIC, Texts, Words, annotate

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 20
MIN_COVERAGE = 0.6


class Span(NamedTuple):
    """A matched word range ``[start, end)`` in a text, with the fraction of the template that it covers."""

    start: int
    end: int
    label: str
    coverage: float
    is_base: bool


class _Template(NamedTuple):
    label: str
    n_words: int
    is_base: bool
    is_notice: bool


class _Chain(NamedTuple):
    """One or more matches that occur in the same order in both the text and the template."""

    end: int
    template_end: int
    n_covered: int
    start: int


class LicenseMatcher:
    """Suffix automaton matcher for templates given as text-to-label mappings. See ``license_texts`` for the types."""

    def __init__(
        self,
        base_phrases: Mapping[str, str] = license_texts.BASE_PHRASES,
        names: Mapping[str, str] = license_texts.NAMES,
        notices: Mapping[str, str] = license_texts.NOTICES,
    ):
        template_groups = [
            (base_phrases, True, False),
            (names, False, False),
            (notices, False, True),
        ]
        entries = [
            (text, label, *flags)
            for templates, *flags in template_groups
            for text, label in templates.items()
        ]
        words = _tokenize(
            Texts.of(pa.array([text for text, *_ in entries], pa.string()))
        )
        if not entries or words.counts().min() < 2:
            raise ValueError(
                "there must be templates, and each needs at least two words"
            )
        encoded = words.strings().dictionary_encode()
        sequences = [
            encoded.indices[start:end].to_pylist()
            for start, end in pairwise(words.bounds)
        ]

        self._templates = [
            _Template(label, len(seq), *flags)
            for (_, label, *flags), seq in zip(entries, sequences)
        ]
        self._vocabulary = encoded.dictionary
        self._pairs = pa.array(
            sorted(
                {
                    left << 32 | right
                    for seq in sequences
                    for left, right in pairwise(seq)
                }
            )
        )
        self._automaton = SuffixAutomaton(sequences)
        self._phrases_ending = [
            [
                self._templates[template_id]
                for template_id in self._automaton.whole_sequences(state)
            ]
            for state in range(len(self._automaton.ends))
        ]

    def spans(self, words: Words) -> list[list[Span]]:
        """Return each text's sorted spans: all phrase and name matches, plus notices that reach ``MIN_COVERAGE``."""
        spans: list[list[Span]] = [[] for _ in words.counts()]
        matches: dict[tuple[int, int], list[_Chain]] = defaultdict(list)
        for row, offset, tokens in self._stretches(words):
            statistics = [*self._automaton.matching_statistics(tokens), (0, 0)]
            for end, ((state, length), (_, next_length)) in enumerate(
                pairwise(statistics), offset + 1
            ):
                for template in self._phrases_ending[state]:
                    if template.n_words <= length and not template.is_notice:
                        spans[row].append(
                            Span(
                                end - template.n_words,
                                end,
                                template.label,
                                1.0,
                                template.is_base,
                            )
                        )
                if length >= MIN_MATCH_WORDS and next_length <= length:
                    for template_id, template_end in self._automaton.ends[state]:
                        if self._templates[template_id].is_notice:
                            matches[row, template_id].append(
                                _Chain(end, template_end, length, end - length)
                            )
        for (row, template_id), notice_matches in matches.items():
            spans[row] += _find_covered_spans(
                notice_matches, self._templates[template_id]
            )
        return list(map(sorted, spans))

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, word offset, tokens) per run of template bigrams. All multi-word matches lie in these runs."""
        tokens = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        rows = words.rows()
        is_known_bigram = pc.is_in(
            tokens[:-1] << 32 | tokens[1:], self._pairs
        ).to_numpy(zero_copy_only=False)
        run_bounds = np.flatnonzero(
            np.diff(
                is_known_bigram & (rows[:-1] == rows[1:]), prepend=False, append=False
            )
        )
        starts, ends = run_bounds[::2], run_bounds[1::2]
        runs = np.column_stack(
            [rows[starts], starts - words.bounds[rows[starts]], starts, ends]
        )
        for row, offset, start, end in runs.tolist():
            yield row, offset, tokens[start : end + 1].tolist()


def scan_licenses(docs: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Detect licenses named or quoted anywhere in each row's text, without a shuffle.

    Words are runs of ASCII letters, digits and any non-ASCII characters, indexed from 0, with A to Z lower-cased.
    ``n_base`` counts base phrase occurrences, and ``first_word`` and ``last_word`` are their minimum and maximum
    start offsets. ``base_labels`` and ``labels`` (which also includes names and notices) are sorted and
    comma-separated. ``score`` is the highest coverage among the ``spans``. A text with no matches, including a null
    or empty one, has empty labels, null offsets and score 0. Rows with a null or duplicate id are scanned normally,
    extra columns are ignored, and empty input gives an empty result.
    """
    matcher = matcher or LicenseMatcher()

    def scan_batch(texts: Texts) -> list:
        words = _tokenize(texts)
        return [words.counts(), matcher.spans(words)]

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    span_schema = "struct<start: long, end: long, label: string, coverage: double, is_base: boolean>"
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return annotate(
        docs, scan_batch, f"n_words long, spans array<{span_schema}>"
    ).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
        "spans",
    )


def _tokenize(texts: Texts) -> Words:
    return texts.ascii_lower().words(ALPHANUMERIC)


def _find_covered_spans(matches: list[_Chain], template: _Template) -> list[Span]:
    """Find the best chain ending at each match, in text order, then keep the best non-overlapping spans."""
    chains: list[_Chain] = []
    for match in matches:
        best = match
        for previous in reversed(chains):
            if match.start - previous.end > MAX_GAP_WORDS:
                break
            n_new = min(
                match.n_covered,
                match.end - previous.end,
                match.template_end - previous.template_end,
            )
            if n_new > 0 and previous.n_covered + n_new > best.n_covered:
                best = match._replace(
                    n_covered=previous.n_covered + n_new, start=previous.start
                )
        chains.append(best)

    spans: list[Span] = []
    for chain in chains:
        span = Span(
            chain.start,
            chain.end,
            template.label,
            chain.n_covered / template.n_words,
            False,
        )
        if span.coverage < MIN_COVERAGE:
            continue
        if not spans or spans[-1].end <= span.start:
            spans.append(span)
        elif span.coverage > spans[-1].coverage:
            spans[-1] = span
    return spans
