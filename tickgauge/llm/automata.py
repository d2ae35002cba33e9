"""Multi-pattern finite automata over any alphabet: Glushkov construction, subset construction and minimisation."""

from collections.abc import Collection, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np

MAX_STATES = 100_000


@dataclass(frozen=True)
class Fragment:
    """A subpattern's first and last position sets, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    nullable: bool = True


class Automaton:
    """A Glushkov NFA, whose states are the symbol positions of its patterns.

    Position sets are stored as integer bitmasks. Build fragments bottom-up, use each only once, and
    pass every complete pattern to ``accept``.
    """

    def __init__(self) -> None:
        self.initial = 0
        self.readers: dict[Hashable, int] = {}
        self._finals: list[int] = []
        self._followers: list[int] = []

    def symbol(self, choices: Collection[Hashable]) -> Fragment:
        """Return a fragment that matches any one symbol in ``choices``."""
        position = 1 << len(self._followers)
        self._followers.append(0)
        for choice in choices:
            self.readers[choice] = self.readers.get(choice, 0) | position
        return Fragment(position, position, False)

    def sequence(self, fragments: Iterable[Fragment]) -> Fragment:
        """Return the concatenation of ``fragments``."""
        combined = Fragment()
        for fragment in fragments:
            self._connect(combined.last, fragment.first)
            first = combined.first | (fragment.first if combined.nullable else 0)
            last = fragment.last | (combined.last if fragment.nullable else 0)
            combined = Fragment(first, last, combined.nullable and fragment.nullable)
        return combined

    def either(self, fragments: Iterable[Fragment]) -> Fragment:
        """Return the alternation of ``fragments``."""
        return reduce(
            lambda a, b: Fragment(
                a.first | b.first, a.last | b.last, a.nullable or b.nullable
            ),
            fragments,
        )

    def optional(self, fragment: Fragment) -> Fragment:
        """Return a fragment that matches ``fragment`` zero or one times."""
        return self.either([fragment, Fragment()])

    def repeated(self, fragment: Fragment) -> Fragment:
        """Return a fragment that matches ``fragment`` one or more times."""
        self._connect(fragment.last, fragment.first)
        return fragment

    def accept(self, pattern: Fragment) -> None:
        """Register a complete pattern. Patterns are numbered from 0 in insertion order."""
        if pattern.nullable:
            raise ValueError("A pattern must not match the empty text.")
        self.initial |= pattern.first
        self._finals.append(pattern.last)

    def after(self, positions: int) -> int:
        """Return the union of the follow sets of ``positions``."""
        return reduce(
            or_,
            (self._followers[position] for position in _iter_set_bits(positions)),
            0,
        )

    def matched(self, positions: int) -> list[int]:
        """Return the ids of the patterns that end at any of ``positions``."""
        return [
            pattern_id
            for pattern_id, finals in enumerate(self._finals)
            if positions & finals
        ]

    def _connect(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self._followers[position] |= targets


@dataclass(frozen=True)
class Searcher:
    """A minimal DFA for unanchored multi-pattern search.

    ``transitions[state, classes[i]]`` is the next state on alphabet symbol ``i``. ``accepts[state]`` is a bitmask
    of the patterns with a match ending there. The DFA is in state 0 if and only if no match is in progress.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def of(cls, automaton: Automaton, alphabet: Sequence[Hashable]) -> "Searcher":
        """Compile up to 64 patterns by subset construction, and minimise the result."""
        class_ids: dict[int, int] = {}
        classes = [
            class_ids.setdefault(automaton.readers.get(symbol, 0), len(class_ids))
            for symbol in alphabet
        ]
        subsets, state_ids, transitions = [0], {0: 0}, []
        for subset in subsets:
            reachable = automaton.after(subset) | automaton.initial
            targets = [reachable & class_mask for class_mask in class_ids]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"The patterns need over {MAX_STATES} states; use fewer counted repetitions."
                )
            transitions.append([state_ids[target] for target in targets])
        accepts = [
            sum(1 << pattern_id for pattern_id in automaton.matched(subset))
            for subset in subsets
        ]
        return cls(
            np.array(classes),
            np.array(transitions, np.int32),
            np.array(accepts, np.uint64),
        )._minimised()

    def _minimised(self) -> "Searcher":
        """Minimise the DFA with Moore's algorithm, refining the state partition until it is stable."""
        blocks = _factorize_rows(
            np.column_stack([self.accepts, np.arange(len(self.accepts)) == 0])
        )
        while (
            refined := _factorize_rows(
                np.column_stack([blocks, blocks[self.transitions]])
            )
        ).max() > blocks.max():
            blocks = refined
        _, representatives = np.unique(blocks, return_index=True)
        accepts = self.accepts[representatives].astype(
            np.min_scalar_type(self.accepts.max())
        )
        return Searcher(
            self.classes, blocks[self.transitions[representatives]], accepts
        )


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Return an id for each row, numbering distinct rows in order of first appearance."""
    row_ids: dict[bytes, int] = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in matrix], np.int32
    )
