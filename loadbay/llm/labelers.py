"""Candidate PII span extraction, and the regex, gazetteer and context labeling functions that vote on each span."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa

from loadbay.llm import gazetteers
from loadbay.llm.spans import texts_matching

FOR, ABSTAIN, AGAINST = 1, 0, -1
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 3


class Candidate(NamedTuple):
    """A potential PII span with its surrounding context."""

    kind: str
    start: int
    value: str
    before: str
    after: str
    is_strict: bool

    @property
    def end(self) -> int:
        return self.start + len(self.value)

    @property
    def digits(self) -> str:
        return re.sub("[^0-9]", "", self.value)

    @property
    def words(self) -> list[str]:
        return _words(self.value)

    @property
    def words_before(self) -> list[str]:
        return _words(self.before)[-_CONTEXT_WORDS:]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _is_card_number(digits: str) -> bool:
    """Check for a valid card number length and Luhn checksum."""
    summands = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(summands) % 10 == 0


def _is_octet(digits: str) -> bool:
    return len(significant := digits.lstrip("0")) <= 3 and int(significant or 0) <= 255


# Strict patterns, each with a validator. When the `whole` group fails, the email and IP patterns still consume the
# leading run of characters, because retrying from each of those characters would take quadratic time.
_STRICT_PATTERNS: dict[str, tuple[str, Callable[[Candidate], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?P<whole>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda _: True,
    ),
    "ip": (
        r"[0-9]++(?P<whole>(?:\.[0-9]++){3})?",
        lambda found: all(map(_is_octet, found.value.split("."))),
    ),
    "card": (
        r"(?P<whole>[0-9](?:[ -]?[0-9])++)",
        lambda found: _is_card_number(found.digits),
    ),
    "phone": (
        r"(?P<whole>\+[0-9][ ().0-9-]+[0-9])",
        lambda found: 10 <= len(found.digits) <= 15,
    ),
}
STRICT_KINDS = tuple(_STRICT_PATTERNS)

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_TITLE = f"(?:{'|'.join(sorted(title.capitalize() for title in gazetteers.TITLES))})"
_AT = r"(?: ?[\[(] ?(?i:at) ?[\])] ?| @ | (?i:at) )"
_DOT = r"(?: ?[\[(] ?(?i:dot) ?[\])] ?| (?i:dot) |\.)"

# Loose patterns. Group 1 captures a candidate that the labelers still have to confirm.
_LOOSE_PATTERNS = {
    "email": [
        rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[A-Za-z]{{2,24}}\b){{1,4}})"
    ],
    "ip": [r"(?<![\w:])((?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"],
    "card": [
        r"(?<![0-9])([0-9]{4}(?:[ .-]?[0-9]{4}){3}|[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])"
    ],
    "phone": [
        r"(?<![\w+])((?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}"
        r"|[0-9]{10,11})(?![0-9])"
    ],
    "national_id": [r"(?<![0-9-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])"],
    "iban": [r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b"],
    "birth_date": [
        r"(?<![0-9./-])([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        rf"\b([0-9]{{1,2}}\.? {_CAPITALISED} [0-9]{{4}}|{_CAPITALISED} [0-9]{{1,2}}, [0-9]{{4}})\b",
    ],
    "address": [
        rf"\b([0-9]{{1,5}} (?:{_CAPITALISED} ){{1,3}}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd))\b",
        rf"\b({_CAPITALISED}(?:straße|strasse|str\.|weg|allee|gasse) [0-9]{{1,4}})\b",
        rf"\b([0-9]{{1,4}},? (?:rue|avenue|boulevard) (?:de la |de |du |des )?{_CAPITALISED})\b",
        rf"\b((?:Calle|Avenida) (?:de la |de |del )?{_CAPITALISED},? [0-9]{{1,4}})\b",
    ],
    "name": [
        rf"\b(?=({_CAPITALISED}(?: [A-Z]\.)? {_CAPITALISED}(?:-{_CAPITALISED})?)\b)",
        rf"\b{_TITLE}\.? ({_CAPITALISED})\b(?! [A-Z])",
    ],
}

# Linear-time prefilters. Each matches every text that contains a candidate of the listed kinds.
_SCREENS = {
    r"@|[\[(] ?(?i:at|dot) ?[\])]| (?i:dot) | (?i:at) [^ .]+\.[A-Za-z]{2}": ["email"],
    "[0-9]": ["ip", "card", "phone", "national_id", "iban", "birth_date", "address"],
    rf"{_CAPITALISED} [A-ZÀ-ÖØ-Þ]|{_TITLE}\. [A-ZÀ-ÖØ-Þ]": ["name"],
}
KINDS = tuple(_LOOSE_PATTERNS)


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's strict matches, plus the loose matches that don't overlap them."""
    candidates_by_row: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for prefilter, kinds in _SCREENS.items():
        for row, text in texts_matching(texts, prefilter):
            candidates_by_row[row] += (
                candidate
                for kind in kinds
                for candidate in _find_candidates_of_kind(text, kind)
            )
    return [
        _drop_overlapping_loose_matches(candidates) if candidates else candidates
        for candidates in candidates_by_row
    ]


def _find_candidates_of_kind(text: str, kind: str) -> Iterator[Candidate]:
    def make_candidate(start: int, end: int, is_strict: bool) -> Candidate:
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[end : end + _CONTEXT_CHARS]
        return Candidate(kind, start, text[start:end], before, after, is_strict)

    if kind in _STRICT_PATTERNS:
        pattern, is_valid = _STRICT_PATTERNS[kind]
        yield from filter(
            is_valid,
            (
                make_candidate(*match.span(), True)
                for match in re.finditer(pattern, text)
                if match["whole"]
            ),
        )
    for pattern in _LOOSE_PATTERNS[kind]:
        yield from (
            make_candidate(*match.span(1), False)
            for match in re.finditer(pattern, text)
        )


def _drop_overlapping_loose_matches(candidates: list[Candidate]) -> list[Candidate]:
    strict_mask = bytearray(max(candidate.end for candidate in candidates))
    for strict_match in filter(lambda candidate: candidate.is_strict, candidates):
        strict_mask[strict_match.start : strict_match.end] = b"\1" * len(
            strict_match.value
        )
    return [
        span
        for span in candidates
        if span.is_strict or not any(strict_mask[span.start : span.end])
    ]


def _vote(is_positive: object, is_negative: object = False) -> int:
    return AGAINST if is_negative else FOR if is_positive else ABSTAIN


def usual_format(found: Candidate) -> int:
    """Regex labeler: vote for formats typical of the candidate's kind, and against invalid ones."""
    if found.is_strict:
        return FOR
    match found.kind:
        case "email":
            return _vote(
                re.search(r"(?i)[\[(@]| dot ", found.value),
                re.fullmatch(r"(?i)\S+ at \S+", found.value),
            )
        case "phone":
            phone_pattern = r"(\+1[ .-]?)?(\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}|0\d([ .]\d\d){4}"
            is_date_or_years = re.fullmatch(
                r"\d{4}-\d\d-\d\d.*|\d\d?[./]\d\d?[./]\d{4}|\d{4}[ -]\d{4}", found.value
            )
            return _vote(
                re.fullmatch(phone_pattern, found.value),
                is_date_or_years or not 7 <= len(found.digits) <= 15,
            )
        case "national_id":
            return _vote(True, re.match(r"000|666|9|...-00|.*-0000", found.value))
        case kind:
            return _vote(kind == "address")


def check_digits(found: Candidate) -> int:
    """Regex labeler: validate card and IBAN checksums, and reject malformed or loopback IP addresses."""
    match found.kind:
        case "card":
            return _vote(True, not _is_card_number(found.digits))
        case "iban":
            iban = found.value.replace(" ", "")
            return _vote(
                True,
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                != 1,
            )
        case "ip":
            try:
                return _vote(True, ipaddress.ip_address(found.value).is_loopback)
            except ValueError:
                return AGAINST
    return ABSTAIN


def placeholder(found: Candidate) -> int:
    """Regex labeler: vote against placeholder values made of a repeated digit or word, or of sequential digits."""
    if found.kind == "name":
        return _vote(False, len(set(found.words)) < len(found.words))
    return _vote(False, re.fullmatch(r"(\d)\1{6,}|0?123456789?0?", found.digits))


def part_of_longer_token(found: Candidate) -> int:
    """Regex labeler: vote against spans embedded in a longer token, such as a version, path or decimal number."""
    return _vote(
        False,
        re.search(r"\w[./_-]?\Z", found.before[-2:])
        or re.match(r"[./_-]?\d|[/_]?\w", found.after),
    )


def known_first_part(found: Candidate) -> int:
    """Gazetteer labeler: vote for known given names and card, phone or IBAN prefixes, and against role mailboxes."""
    match found.kind:
        case "name":
            first_word = found.words[0]
            return _vote(
                first_word in gazetteers.GIVEN_NAMES,
                first_word
                in gazetteers.NON_NAME_WORDS | gazetteers.CONTEXT_KEYWORDS["name"],
            )
        case "email":
            return _vote(
                False,
                re.split(r"\W", found.value.lower())[0] in gazetteers.ROLE_MAILBOXES,
            )
        case "card":
            return _vote(True, not found.digits.startswith(gazetteers.CARD_PREFIXES))
        case "phone":
            return _vote(
                found.value.startswith(gazetteers.DIALLING_PREFIXES)
                and len(found.digits) >= 9
            )
        case "iban":
            return _vote(
                gazetteers.IBAN_LENGTHS.get(found.value[:2])
                == len(found.value.replace(" ", ""))
            )
    return ABSTAIN


def known_last_part(found: Candidate) -> int:
    """Gazetteer labeler: vote for known surnames and email providers, and against place or company name suffixes."""
    words = found.words
    if found.kind == "name":
        is_non_name = (
            words[-1] in gazetteers.NON_NAME_WORDS or words[-1] in gazetteers.TITLES
        )
        return _vote(
            words[-1] in gazetteers.SURNAMES and not re.match(" [A-Z]", found.after),
            is_non_name,
        )
    if found.kind == "email" and len(words) >= 2:
        return _vote(
            words[-2] in gazetteers.MAIL_PROVIDERS,
            words[-1] not in gazetteers.GENERIC_SUFFIXES,
        )
    return ABSTAIN


def cue_before(found: Candidate) -> int:
    """Context labeler: vote for spans preceded by a keyword, such as "call", "born" or "Dr", that fits their kind."""
    return _vote(
        not gazetteers.CONTEXT_KEYWORDS[found.kind].isdisjoint(found.words_before)
    )


def names_a_thing(found: Candidate) -> int:
    """Context labeler: vote against spans after a version or order keyword, or before a currency, unit or place type."""
    has_negative_keyword = not gazetteers.NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(
        found.words_before[-2:]
    )
    next_word_match = re.match(f" ({_CAPITALISED})", found.after)
    is_place = (
        found.kind == "name"
        and next_word_match
        and next_word_match[1].lower() in gazetteers.NON_NAME_WORDS
    )
    return _vote(
        False,
        has_negative_keyword
        or is_place
        or re.match(r" ?(?:€|(?:EUR|USD|kg|km)\b)", found.after),
    )


# Maps each labeler to its prior accuracy, assumed before any data is seen.
LABELERS = {
    usual_format: 0.8,
    check_digits: 0.95,
    placeholder: 0.95,
    part_of_longer_token: 0.9,
    known_first_part: 0.8,
    known_last_part: 0.8,
    cue_before: 0.8,
    names_a_thing: 0.95,
}


def apply_labelers(found: Candidate) -> list[int]:
    return [labeler(found) for labeler in LABELERS]


def extract_features(found: Candidate) -> list[str]:
    """Return the classifier features used alongside the votes: the span's shape, words and context words."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", found.value))
    prev_words = ["", "", *found.words_before]
    words = found.words or [""]
    features = (
        shape,
        words[0],
        words[-1],
        prev_words[-1],
        prev_words[-2],
        next(iter(_words(found.after)), ""),
    )
    return [
        f"{found.kind} {position} {feature}"
        for position, feature in enumerate(features)
    ]
