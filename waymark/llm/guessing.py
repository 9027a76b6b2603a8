"""Estimate password strength in bits from a value's minimum-cost segmentation into common patterns.

Based on Wheeler (2016). Runtime is linear in the length of the value.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import chain
from math import inf, log2
from typing import NamedTuple

# Per-segment penalty for choosing its pattern type and length.
SEGMENT_BITS = 2.0
# Maximum length of a word, walk or repeated unit. Longer walks are split into multiple segments.
MAX_PATTERN_LENGTH = 24

# Unshifted and shifted US keyboard layouts; spaces align each row with the one above.
_KEYBOARD_LAYOUTS = (
    ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./"),
    ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (y, x)
    for rows in _KEYBOARD_LAYOUTS
    for y, row in enumerate(rows)
    for x, key in enumerate(row)
    if key != " "
}
_ALPHABET_POSITIONS = {chr(first + x): (0, x) for first in b"aA" for x in range(26)}
_DIRECTIONS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE_PATTERN = re.compile(
    rf"{_DAY}([-./]?){_MONTH}\1{_YEAR}|{_MONTH}([-./]?){_DAY}\2{_YEAR}|{_YEAR}([-./]?){_MONTH}\3{_DAY}",
    re.ASCII,
)
_YEAR_ONLY_PATTERN = re.compile(r"(?:19|20)\d\d", re.ASCII)
_YEAR_BITS = log2(200)
_DATE_BITS = log2(200 * 366)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def estimate_guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Estimate log2 of the number of guesses needed by an attacker who tries words in ``ranks`` order."""
    return sum(
        SEGMENT_BITS + segment.bits
        for segment in find_min_cost_segmentation(value, ranks)
    )


def find_min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Find the minimum-cost segmentation by dynamic programming over the value's prefixes.

    A brute-force span covers one character class. Its cost grows linearly, so only the best open span is tracked.
    """
    segments_by_end = [[] for _ in range(len(value) + 1)]
    for segment in match_patterns(value, ranks):
        segments_by_end[segment.end].append(segment)
    cost, last_segment = [0.0], [None]
    span_start = 0
    span_cost = inf
    previous_class = None
    for end, character in enumerate(value, 1):
        current_class, bits = character_class(character)
        if current_class != previous_class or cost[end - 1] < span_cost:
            span_start, span_cost = end - 1, cost[end - 1]
        span_cost = span_cost + bits
        previous_class = current_class
        span = Segment("brute_force", span_start, end, span_cost - cost[span_start])
        best = min(
            [*segments_by_end[end], span],
            key=lambda segment: cost[segment.start] + segment.bits,
        )
        cost.append(cost[best.start] + best.bits + SEGMENT_BITS)
        last_segment.append(best)
    segments, end = [], len(value)
    while end:
        segments.append(last_segment[end])
        end = last_segment[end].start
    return segments[::-1]


def character_class(character: str) -> tuple[str, float]:
    """Return the character's class and the brute-force cost in bits per character of that class."""
    if not character.isascii():
        return "other", log2(128)
    if character.isalpha():
        return "upper" if character.isupper() else "lower", log2(26)
    if character.isdigit():
        return "digit", log2(10)
    return ("separator", log2(4)) if character in " _-." else ("symbol", log2(29))


def match_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find every dictionary word, date, repeat, keyboard walk and alphabetic sequence in ``value``."""
    walks = chain(
        _match_walks(value, "keyboard_walk", _KEY_POSITIONS),
        _match_walks(value, "sequence", _ALPHABET_POSITIONS),
    )
    return chain(
        _match_words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        walks,
    )


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for start in range(len(value)):
        for end in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(value)) + 1):
            token = value[start:end]
            lower = token.lower()
            if (word := lower) in ranks or (
                word := lower.translate(_LEET_SUBSTITUTIONS)
            ) in ranks:
                num_substitutions = sum(
                    actual != expected for actual, expected in zip(lower, word)
                )
                yield Segment(
                    "word",
                    start,
                    end,
                    log2(ranks[word]) + _case_bits(token) + num_substitutions,
                )


def _case_bits(token: str) -> int:
    if token == token.lower():
        return 0
    return (
        1
        if token in (token.upper(), token.capitalize())
        else sum(map(str.isalpha, token))
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for start in (i for i, character in enumerate(value) if character.isdigit()):
        if _YEAR_ONLY_PATTERN.match(value, start):
            yield Segment("date", start, start + 4, _YEAR_BITS)
        for end in range(start + 6, min(start + 10, len(value)) + 1):
            if _DATE_PATTERN.fullmatch(value, start, end):
                yield Segment("date", start, end, _DATE_BITS)


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """For each end position, yield the longest run of full repetitions of each unit that is not itself a repeat."""
    unit_bits = {}
    for period in range(1, min(MAX_PATTERN_LENGTH, len(value) // 2) + 1):
        match_length = 0
        for end in range(period + 1, len(value) + 1):
            match_length = (
                match_length + 1 if value[end - 1] == value[end - 1 - period] else 0
            )
            if (
                match_length >= period
                and (unit := value[end - period : end]) not in (unit + unit)[1:-1]
            ):
                if unit not in unit_bits:
                    unit_bits[unit] = estimate_guess_bits(unit, ranks) - SEGMENT_BITS
                repeat_count = match_length // period + 1
                yield Segment(
                    "repeat",
                    end - repeat_count * period,
                    end,
                    unit_bits[unit] + log2(repeat_count),
                )


def _match_walks(
    value: str, kind: str, positions: Mapping[str, tuple[int, int]]
) -> Iterator[Segment]:
    """Yield walks of three or more adjacent keys. The cost covers the first key, the length and each turn."""
    for start in (i for i, character in enumerate(value) if character in positions):
        (row, column), direction, turns = positions[value[start]], None, 0
        for end in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(value)) + 1):
            next_row, next_column = positions.get(value[end - 1], (inf, inf))
            if (step := (next_row - row, next_column - column)) not in _DIRECTIONS:
                break
            row, column, direction, turns = (
                next_row,
                next_column,
                step,
                turns + (step != direction),
            )
            if end - start >= 3:
                bits = log2(len(positions) / 2 * (end - start)) + turns * log2(
                    len(_DIRECTIONS)
                )
                yield Segment(kind, start, end, bits + _case_bits(value[start:end]))
