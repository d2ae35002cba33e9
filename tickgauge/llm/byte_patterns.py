"""Compile byte-level regular expressions into one automaton that scans text in a single pass."""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from tickgauge.llm.arrays import translate
from tickgauge.llm.automata import Automaton, Fragment, Searcher

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF

_LANE_BYTES = 509
_TOKEN = re.compile(
    rb"""(?P<open>\((?:\?:)?(?!\?)) | (?P<bar>\|)
    | (?P<atom>\) | \[\^?\]?(?:\\.|[^]\\])*\] | \\x[0-9a-fA-F]{2} | \\[^bBAZ0-9] | [^\\^$*+?{(\[|])
      (?P<count>[*+?] | \{\d+(?:,\d*)?\})?""",
    re.VERBOSE | re.DOTALL,
)
_QUANTIFIER_SHORTHANDS = {None: b"{1}", b"?": b"{0,1}", b"*": b"{0,}", b"+": b"{1,}"}


class BytePatterns:
    """A table-driven regex matcher for literals, character classes, groups, alternation and greedy quantifiers."""

    def __init__(self, patterns: Sequence[re.Pattern[bytes]]) -> None:
        automaton = Automaton()
        for pattern in patterns:
            automaton.accept(
                _build_fragment(
                    automaton,
                    _parse_alternatives(_tokens(pattern.pattern)),
                    pattern.flags,
                )
            )
        self.searcher = Searcher.of(automaton, range(256))

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned in lockstep, speculatively starting from state 0. If a lane's
        actual start state differs, its prefix is rescanned until the states converge, usually within a byte or two.
        """
        transitions = self.searcher.transitions
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR)
        classes = translate(padded, self.searcher.classes.astype(np.uint8).tobytes())
        steps = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        lane_states = np.empty(steps.shape, transitions.dtype)
        current = np.zeros(steps.shape[1], transitions.dtype)
        for step, step_classes in enumerate(steps):
            lane_states[step] = current = transitions.take(
                current * transitions.shape[1] + step_classes
            )
        states = lane_states.T.ravel()
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for pos in range(lane_start, lane_start + _LANE_BYTES):
                if (state := transitions[states[pos - 1], classes[pos]]) == states[pos]:
                    break
                states[pos] = state
        return states[: len(data)]

    def stretches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and bitmask of matching patterns for each span in which a match is in progress.

        Every match of every pattern is contained in a single span.
        """
        states = self.states(data)
        edges = np.flatnonzero(np.diff(states != 0, prepend=False, append=False))
        return (
            edges[::2],
            edges[1::2],
            np.bitwise_or.reduceat(self.searcher.accepts.take(states), edges[::2]),
        )


def _tokens(pattern: bytes) -> Iterator[re.Match[bytes]]:
    pos = 0
    while pos < len(pattern):
        if not (token := _TOKEN.match(pattern, pos)):
            raise ValueError(f"An automaton cannot match {pattern[pos:].decode()!r}.")
        yield token
        pos = token.end()


def _parse_alternatives(tokens: Iterator[re.Match[bytes]]) -> tuple[list, bytes | None]:
    """Parse a group into its alternatives, each a list of (atom or group, quantifier), and its own quantifier."""
    alternatives: list[list] = [[]]
    for token in tokens:
        if token["bar"]:
            alternatives.append([])
        elif token["atom"] == b")":
            return alternatives, token["count"]
        else:
            alternatives[-1].append(
                _parse_alternatives(tokens)
                if token["open"]
                else (token["atom"], token["count"])
            )
    return alternatives, None


def _build_fragment(
    automaton: Automaton, node: tuple[list | bytes, bytes | None], flags: int
) -> Fragment:
    content, quantifier = node

    def build_copy() -> Fragment:
        if isinstance(content, bytes):
            return automaton.symbol(
                b"".join(re.findall(content, bytes(range(SEPARATOR)), flags))
            )
        branches = (
            automaton.sequence(
                _build_fragment(automaton, part, flags) for part in parts
            )
            for parts in content
        )
        return automaton.either(branches)

    min_count, comma, max_count = (
        _QUANTIFIER_SHORTHANDS.get(quantifier, quantifier).strip(b"{}").partition(b",")
    )
    copies = [build_copy() for _ in range(int(max_count or min_count))]
    if comma and not max_count:
        copies.append(automaton.repeated(copies.pop() if copies else build_copy()))
    return automaton.sequence(
        [*copies[: int(min_count)], *map(automaton.optional, copies[int(min_count) :])]
    )
