"""License detection using templates whose optional and replaceable regions are compiled into a token automaton.

A template matches when all of its required words appear in order, separated only by what the markup allows. The
automaton runs only from the few positions whose first two words can start a template.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickgauge.llm.automata import Automaton, Fragment
from tickgauge.llm.license_templates import DEFAULT_TEMPLATES, Template
from tickgauge.llm.texts import map_batches, select_texts
from tickgauge.llm.words import NOT_PUNCTUATION, Words

_ANY_WORD = b""
_MATCH_SCHEMA = "struct<template: string, label: string, start: long, end: long>"


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and ``coverage`` for every row, including duplicates.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The longest match (``template``,
    ``label``, ``start``, ``end``) is reported for each template and start word, ordered by start and then by template.
    ``coverage`` is the fraction of words inside a match. A text that is null or has no words gets no matches and a
    coverage of 0. Does not shuffle.
    """
    matcher = TemplateMatcher(templates)
    schema = (
        f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>, coverage double"
    )
    return map_batches(
        select_texts(docs),
        lambda batch: [batch["doc_id"], *matcher.scan(batch["text"])],
        schema,
    )


class TemplateMatcher:
    """Matches texts against a compiled set of license templates."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._templates = [(template.name, template.label) for template in templates]
        self._automaton = automaton = Automaton()
        for template in templates:
            automaton.accept(self._compile(template.markup))
        wildcard_mask = automaton.readers.get(_ANY_WORD, 0)
        vocabulary = [
            _ANY_WORD,
            *(word for word in automaton.readers if word != _ANY_WORD),
        ]
        self._known = pa.array(vocabulary, pa.large_binary())
        self._readers = [
            automaton.readers.get(word, 0) | wildcard_mask for word in vocabulary
        ]
        self._opens = np.zeros((len(vocabulary), len(vocabulary)), bool)
        for token, state_mask in enumerate(self._readers):
            if active_states := automaton.initial & state_mask:
                next_states, matched = automaton.after(
                    active_states
                ), automaton.matched(active_states)
                self._opens[token] = [
                    bool(matched or next_states & next_mask)
                    for next_mask in self._readers
                ]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]], np.ndarray]:
        """Return each text's word count, its matches, and the fraction of its words that they cover."""
        words = Words.of(texts, NOT_PUNCTUATION)
        tokens = (
            pc.index_in(words.vocabulary, self._known)
            .fill_null(0)
            .to_numpy()[words.codes]
        )
        starts = np.flatnonzero(self._opens[tokens, np.roll(tokens, -1)])
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        matches = [[] for _ in range(len(texts))]
        covered_counts = np.zeros(len(texts))
        max_end = 0
        for start, row in zip(starts.tolist(), row_indices.tolist()):
            local_start = start - int(words.bounds[row])
            for template_id, length in sorted(
                self._longest_matches(tokens[start : words.bounds[row + 1]]).items()
            ):
                matches[row].append(
                    (*self._templates[template_id], local_start, local_start + length)
                )
                covered_counts[row] += max(0, start + length - max(start, max_end))
                max_end = max(max_end, start + length)
        word_counts = np.diff(words.bounds)
        return word_counts, matches, covered_counts / np.maximum(word_counts, 1)

    def _longest_matches(self, tokens: np.ndarray) -> dict[int, int]:
        """Return the longest match length for each template that matches a prefix of ``tokens``."""
        lengths, next_states = {}, self._automaton.initial
        for length, token in enumerate(tokens, 1):
            if not (active_states := next_states & self._readers[token]):
                break
            lengths |= dict.fromkeys(self._automaton.matched(active_states), length)
            next_states = self._automaton.after(active_states)
        return lengths

    def _compile(self, markup: str) -> Fragment:
        automaton = self._automaton
        region_stack: list[list[Fragment]] = [[]]
        for part in re.split(r"(<<.*?>>)", markup, flags=re.DOTALL):
            if part == "<<beginOptional>>":
                region_stack.append([])
            elif part == "<<endOptional>>" and len(region_stack) > 1:
                inner = automaton.sequence(region_stack.pop())
                region_stack[-1].append(automaton.optional(inner))
            elif part.startswith("<<"):
                region_stack[-1].extend(self._replaceable(part))
            else:
                region_stack[-1].append(self._wording(part))
        if len(region_stack) > 1:
            raise ValueError("An optional region is not closed.")
        return automaton.sequence(region_stack[0])

    def _replaceable(self, tag: str) -> Iterator[Fragment]:
        automaton = self._automaton
        attributes = dict(re.findall(r'(\w+)="([^"]*)"', tag))
        if "match" in attributes:
            yield automaton.either(map(self._wording, attributes["match"].split("|")))
        elif "words" in attributes:
            min_words, max_words = map(int, attributes["words"].split("-"))
            for position in range(max_words):
                wildcard = automaton.symbol([_ANY_WORD])
                yield wildcard if position < min_words else automaton.optional(wildcard)
        else:
            raise ValueError(f"Unexpected markup: {tag}")

    def _wording(self, text: str) -> Fragment:
        words = Words.of(pa.array([text]), NOT_PUNCTUATION)
        literal_words = words.vocabulary.take(words.codes).to_pylist()
        return self._automaton.sequence(
            self._automaton.symbol([word]) for word in literal_words
        )
