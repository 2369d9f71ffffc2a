"""Estimate the guesses needed to crack a password when likely patterns are tried first.

A value is segmented into words, dates, repeats, keyboard walks and brute-forced spans. Dynamic
programming finds the minimum-cost segmentation (Wheeler, "Low-Budget Password Strength Estimation",
2016). Costs are in bits (log2 of the guess count), and runtime is linear in the value's length.
"""

import math
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import NamedTuple

# Common passwords and password fragments, most likely first.
COMMON_PASSWORDS = """
    password admin welcome letmein iloveyou monkey dragon login master hello secret sunshine
    princess football baseball shadow superman batman trustno freedom whatever starwars hunter
    summer winter spring autumn love pass root user guest test demo default access computer
    internet michael jennifer charlie jordan thomas daniel ashley soccer hockey cookie cheese
    flower orange purple silver tiger ninja mustang passwort hallo bonjour soleil hola amor
""".split()

BRUTE_FORCE = "brute_force"
# Per-segment cost of guessing which pattern comes next.
SEGMENT_BITS = 1.0

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_LEET_TRANSLATION = str.maketrans(_UPPER + "4@3!10$57", _LOWER + "aaeiiosst")
_UNSHIFT_TRANSLATION = str.maketrans(
    _UPPER + '~!@#$%^&*()_+{}|:"<>?', _LOWER + r"`1234567890-=[]\;',./"
)
# Each layout has its rows of keys and the (row, column) offsets to adjacent keys.
_KEYBOARD_LAYOUTS = [
    (
        ["`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./"],
        [(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)],
    ),
    (["789", "456", "123", "0"], [(0, -1), (0, 1), (-1, 0), (1, 0)]),
    ([_LOWER, string.digits], [(0, -1), (0, 1)]),
]
_MIN_WALK_LENGTH = 3

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DAY_OF_YEAR = rf"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
# Date formats, each with its approximate number of possible dates.
_DATE_PATTERNS = [
    (re.compile(f"(?=({form}))", re.ASCII), math.log2(count))
    for form, count in [
        (_YEAR, 200),
        (rf"{_DAY_OF_YEAR}[-./]?\d\d", 2 * 366 * 100),
        (rf"{_DAY_OF_YEAR}[-./]?{_YEAR}", 4 * 366 * 200),
        (rf"{_YEAR}[-./]?{_DAY_OF_YEAR}", 4 * 366 * 200),
    ]
]
# Match runs of the shortest (lazy) and the longest (greedy) repeating unit.
_REPEAT_PATTERNS = [
    re.compile(r"(.{1,32}?)\1++", re.DOTALL),
    re.compile(r"(.{1,32})\1++", re.DOTALL),
]
_ALPHABETS = [string.digits, _LOWER, _UPPER, string.punctuation + " "]
_OTHER_ALPHABET_SIZE = 100


class Segment(NamedTuple):
    """A span of a value, the pattern it matches and its guess cost."""

    start: int
    end: int
    pattern: str
    bits: float


class Segmentation(NamedTuple):
    """The segments that make up a value, and their total cost."""

    bits: float
    segments: list[Segment]


class GuessCostEstimator:
    """Estimates password guess cost using a ranked dictionary, most likely word first."""

    def __init__(self, words: Sequence[str] = COMMON_PASSWORDS):
        normalized = dict.fromkeys(word.translate(_LEET_TRANSLATION) for word in words)
        self._ranks = {word: rank for rank, word in enumerate(normalized, start=1)}
        self._beginnings = {
            word[:end] for word in normalized for end in range(1, len(word) + 1)
        }
        self._moves = [
            _build_keyboard_adjacency(rows, offsets)
            for rows, offsets in _KEYBOARD_LAYOUTS
        ]

    def read(self, value: str) -> Segmentation:
        """Return the minimum-cost segmentation of ``value``."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        bits_per_char = brute_force_bits(value)
        # For each prefix of the value: its minimum cost, and its last segment's start and pattern.
        costs = array("d", [0])
        starts = array("q", [0])
        patterns = [""]
        brute_start = 0
        for end in range(1, len(value) + 1):
            brute_segment = Segment(
                brute_start, end, BRUTE_FORCE, (end - brute_start) * bits_per_char
            )
            best = min(
                [brute_segment, *matches_by_end.pop(end, [])],
                key=lambda s: costs[s.start] + s.bits,
            )
            costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
            starts.append(best.start)
            patterns.append(best.pattern)
            # All characters cost the same, so one start is optimal for all later brute-force spans.
            if costs[end] < costs[brute_start] + brute_segment.bits:
                brute_start = end
        segments, end = [], len(value)
        while end:
            bits = costs[end] - costs[starts[end]] - SEGMENT_BITS
            segments.append(Segment(starts[end], end, patterns[end], bits))
            end = starts[end]
        return Segmentation(costs[-1], segments[::-1])

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all dictionary and date matches, plus maximal repeats and keyboard walks."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            self._walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while end <= len(value) and normalized[start:end] in self._beginnings:
                if rank := self._ranks.get(normalized[start:end]):
                    bits = math.log2(rank) + _substitution_bits(
                        value[start:end], normalized[start:end]
                    )
                    yield Segment(start, end, "word", bits)
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for run in chain.from_iterable(
            pattern.finditer(value) for pattern in _REPEAT_PATTERNS
        ):
            unit_bits = self.read(run[1]).bits - SEGMENT_BITS
            yield Segment(
                *run.span(), "repeat", unit_bits + math.log2(len(run[0]) / len(run[1]))
            )

    def _walks(self, value: str) -> Iterator[Segment]:
        keys = value.translate(_UNSHIFT_TRANSLATION)
        for (rows, offsets), adjacency in zip(_KEYBOARD_LAYOUTS, self._moves):
            start = 0
            for is_walk, run in groupby(map(adjacency.get, pairwise(keys)), key=bool):
                walk = list(run)
                end = start + len(walk) + 1
                if is_walk and end - start >= _MIN_WALK_LENGTH:
                    turns = sum(prev != curr for prev, curr in pairwise(walk))
                    # Cost of the first key, the length, and each turn's direction and position.
                    bits = math.log2(len("".join(rows)) * len(offsets) * len(walk))
                    bits += turns * math.log2(len(offsets) * len(walk) / max(turns, 1))
                    bits += _substitution_bits(value[start:end], keys[start:end])
                    yield Segment(start, end, "walk", bits)
                start = end - 1


def brute_force_bits(value: str) -> float:
    """Return the cost per character, assuming the attacker knows the character classes used."""
    chars = set(value)
    charset_size = sum(
        len(alphabet) for alphabet in _ALPHABETS if chars.intersection(alphabet)
    )
    return math.log2(
        max(
            charset_size + _OTHER_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)), 1
        )
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(*match.span(1), "date", bits + 2 * (not match[1].isdigit()))


def _substitution_bits(original: str, normalized: str) -> int:
    """Return one bit per shifted or substituted character, capped at one for plain all-caps."""
    num_changed = sum(a != b for a, b in zip(original, normalized))
    return min(num_changed, 1) if original == normalized.upper() else num_changed


def _build_keyboard_adjacency(
    rows: list[str], offsets: list[tuple[int, int]]
) -> dict[tuple[str, str], tuple]:
    """Map each pair of adjacent keys to the (row, column) offset from the first to the second."""
    keys = {
        (y, x): key
        for y, row in enumerate(rows)
        for x, key in enumerate(row)
        if key != " "
    }
    return {
        (key, keys[y + dy, x + dx]): (dy, dx)
        for (y, x), key in keys.items()
        for dy, dx in offsets
        if (y + dy, x + dx) in keys
    }
