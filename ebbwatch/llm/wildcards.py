"""Multi-pattern glob matching with the Shift-And algorithm (Navarro and Raffinot, 2002).

Each pattern uses one start bit plus one bit per character to match, and all patterns are packed
contiguously into 64-bit words. Each input character shifts the state by one and masks it with the
positions that accept that character. A star needs no bit: it is a self-loop on the preceding
position. Matching time is linear in the text length for any set of patterns.
"""

import re
from collections.abc import Sequence

import numpy as np

MAX_STATE_BITS = 1 << 22

_SYMBOL = re.compile(r"\\.|\*+|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 17


def escape(text: str) -> str:
    """Escape glob metacharacters so that the result matches ``text`` literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


class WildcardAutomaton:
    """Finds the first of several globs that fully matches a text.

    ``?`` matches one character and ``*`` matches zero or more, both excluding ``/``. ``**`` also
    matches ``/``. A backslash escapes the next character.
    """

    def __init__(self, globs: Sequence[str]):
        patterns = [_SYMBOL.findall(glob) for glob in globs]
        sizes = [
            1 + sum(symbol[0] != "*" for symbol in pattern) for pattern in patterns
        ]
        if sum(sizes) > MAX_STATE_BITS:
            raise ValueError(
                f"the patterns need more than {MAX_STATE_BITS} bits of state"
            )
        # The last row of each mask is the fallback for characters that appear in no pattern.
        self._alphabet = np.array([*sorted(map(ord, {"/", *"".join(globs)})), 1 << 21])
        char_to_row = {
            chr(codepoint): row
            for row, codepoint in enumerate(self._alphabet[:-1].tolist())
        }
        non_slash = self._alphabet != ord("/")

        num_words = sum(sizes) // 64 + 1
        self._enter, self._stay = np.zeros(
            (2, len(self._alphabet), num_words), np.uint64
        )
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        self._last_bits = np.cumsum(sizes, dtype=np.int64) - 1
        for pattern, size, last_bit in zip(
            patterns, sizes, self._last_bits.tolist(), strict=True
        ):
            bit = last_bit - size + 1
            self._initial[bit // 64] |= 1 << bit % 64
            for symbol in pattern:
                if symbol[0] == "*":
                    rows = non_slash if symbol == "*" else slice(None)
                    self._stay[rows, bit // 64] |= 1 << bit % 64
                else:
                    bit += 1
                    rows = non_slash if symbol == "?" else char_to_row[symbol[-1]]
                    self._enter[rows, bit // 64] |= 1 << bit % 64
            self._final[bit // 64] |= 1 << bit % 64

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.cumsum(lengths) - lengths
        codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        rows = np.searchsorted(self._alphabet, codepoints)
        rows[self._alphabet[rows] != codepoints] = len(self._alphabet) - 1

        matches = np.empty(len(texts), np.int32)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._initial))
        for start in range(0, len(texts), batch_size):
            batch = longest_first[start : start + batch_size]
            matches[batch] = self._first_accepted(
                self._run(rows, offsets[batch], lengths[batch])
            )
        return matches

    def _run(
        self, rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan a batch of texts sorted by descending length and return their final states."""
        states = np.tile(self._initial, (len(offsets), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for step, count in enumerate(active_counts.tolist()):
            state = states[:count]
            char_rows = rows[offsets[:count] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[char_rows]
            state |= shifted & self._enter[char_rows]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word)), word]
        lowest_bit = 64 * word + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self._last_bits, lowest_bit), -1)
