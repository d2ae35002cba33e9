"""Vectorized computation of byte-level pre-tokenizer boundaries for a batch of texts.

Pre-tokens are English contractions; runs of letters, numbers or other visible characters with an optional leading
space; and runs of whitespace, whose last character is split off if more text follows.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tickgauge.llm.arrays import is_continuation, translate

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# One example character for each of the first three classes, and the suffixes that follow a contraction's apostrophe.
_CHAR_CLASS_EXAMPLES = "a1!"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Pretokenizer:
    """Pre-tokenizer that caches character classes from the tokenizers library, so both use the same Unicode tables."""

    def __init__(self) -> None:
        self._known: dict[int, int] = {}
        self._ascii = bytes(map(self._class_of, range(128))).ljust(256)

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes that start a pre-token, plus True for the end.

        ``text_offsets`` holds the boundaries between texts.
        """
        classes = self._classes(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        split_mask = is_text_boundary.copy()
        class_changes = classes[1:] != classes[:-1]
        split_mask[1:-1] |= class_changes & (data[:-1] != ord(" "))
        last_spaces = np.flatnonzero(
            class_changes & (classes[:-1] == _SPACE) & ~is_text_boundary[1:-1]
        )
        while (continuation_mask := is_continuation(data[last_spaces])).any():
            last_spaces -= continuation_mask
        split_mask[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
        return split_mask

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = translate(data, self._ascii)
        non_ascii = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        char_classes = np.array(
            [self._class_of(code_point) for code_point in distinct.tolist()], np.uint8
        )[inverse]
        classes[non_ascii] = char_classes[
            np.cumsum(~is_continuation(data[non_ascii])) - 1
        ]
        return classes

    def _class_of(self, code_point: int) -> int:
        if code_point not in self._known:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matches = (
                kind
                for kind, example in enumerate(_CHAR_CLASS_EXAMPLES)
                if len(split(example + chr(code_point))) == 1
            )
            self._known[code_point] = next(matches, _SPACE)
        return self._known[code_point]
