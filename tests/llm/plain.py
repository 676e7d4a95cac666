"""Naive reference implementations of the operators, and edge-case texts that every operator must handle."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO",
    "ÄÖÜ İstanbul K\u212a straße 日本語のテキスト 😀😀 \u00a0 \u2028 \x85 \x1c end",
    "nul\x00byte ▁mark <s> \ufeff \ufffd",
    "line\nline\r\nline\n\n \nline",
    "x" * 5000,
    "la " * 3000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic text from random words interspersed with English stop words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("bcdfghklmnprstaeiou", k=rng.randint(4, 10)))
        for _ in range(num_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if i % 4 == 3 else word
        for i, word in enumerate(words)
    )


def digest(values) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_contamination(
    texts: list[str | None], items: list[tuple], width: int = 13
) -> list[tuple]:
    """Return the word count, matched word count, sorted matching item IDs and contamination flag for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := bare_words(text):
            for ngram in windows(words, min(width, len(words))):
                ngram_index[ngram].add(item_id)
    results = []
    for words in map(bare_words, texts):
        hit_positions, item_ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram] - {None}
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids)),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def shingles(text: str | None, width: int) -> frozenset:
    words = split_on_whitespace(lowercase_ascii(text))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction
) -> list[tuple[int, int, float]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    similarities = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, float(jaccard)) for a, b, jaccard in similarities if jaccard >= threshold
    ]


def components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def cluster_near_duplicates(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = {key: shingles(text, width) for key, text in rows}
    component_ids = components(
        shingle_sets, find_similar_pairs(shingle_sets, Fraction(str(threshold)))
    )
    return [(key, len(shingle_sets[key]), component_ids[key]) for key in shingle_sets]


def cluster_near_duplicates_with_degree(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = {key: shingles(text, width) for key, text in rows}
    pairs = find_similar_pairs(shingle_sets, Fraction(str(threshold)))
    component_ids = components(shingle_sets, pairs)
    endpoints = [node for a, b, _ in pairs for node in (a, b)]
    return [
        (key, len(shingle_sets[key]), component_ids[key], endpoints.count(key))
        for key in shingle_sets
    ]


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(luhn_doubled[digit] for digit in digits[1::2])) % 10
        == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in patterns.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if patterns[kind][1](match)),
        key=lambda span: span[1],
    )


def find_license_names(text: str | None) -> list[tuple[int, str]]:
    labels = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    phrases = (
        (start, " ".join(ngram))
        for width in (2, 4)
        for start, ngram in enumerate(windows(bare_words(text), width))
    )
    return sorted(
        (start, labels[phrase]) for start, phrase in phrases if phrase in labels
    )
