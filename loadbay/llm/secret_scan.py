"""Secret detection using simple regex patterns and structural validation of decoded candidates."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.llm.key_formats import (
    from_base64,
    is_fernet_token,
    is_private_key,
    is_web_token,
)
from loadbay.llm.spans import Span, texts_matching, with_masked_text, with_spans

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "signed_token", "basic_auth", "encoded")
SUSPECTED, CONFIRMED = 0.5, 1.0

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX_RUN = "[0-9a-f]{16,}"
_MIN_ASSIGNED_CHARS = 12

_BASE64 = "[A-Za-z0-9+/_-]"
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_ARMOURED = r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
_WEB_TOKEN = r"(?<![\w-])e[wy][\w-]{10,}+(?:\.[\w-]*+){2,4}"
_BASIC_AUTH = r"(?i:\bBasic) ([A-Za-z0-9+/]{8,}={0,2})"
_ENCODED_RUN = rf"{_BASE64}{{20,}}+={{0,2}}"
_WRAPPED_RUN = rf"(?<!{_BASE64})(?:{_BASE64}{{60,}}+{_LINE_BREAK})++{_BASE64}*+={{0,2}}"

_ANY_CANDIDATE = (
    rf"{_ASSIGNMENT}|{_ACCESS_KEY}|{_HEX_RUN}|{_BASIC_AUTH}|{_BASE64}{{20}}"
)


def find_secrets(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Add or replace a `spans` column listing the secrets in each text, sorted by start offset and kind.

    Three kinds are matched by regex alone, with confidence 0.5: `assign` (12 or more characters assigned to a password,
    secret, token or API key), `access` (an AWS access key ID) and `hex` (16 or more lowercase hex digits).

    The rest are decoded from base64 or hex and validated, with confidence 1: `private_key` (DER, OpenSSH or OpenPGP,
    bare or ASCII-armoured, with consistent nested lengths), `signed_token` (a JWT whose signature is consistent with
    its header, or a Fernet token), `basic_auth` (a username and password) and `encoded` (text containing a secret).

    Spans of different kinds may overlap. Null or empty text has no spans. Rows are scanned independently, in linear time.
    """
    return with_spans(documents, text, _scan_texts)


def mask_secrets(
    documents: DataFrame,
    *,
    text: str = "text",
    mask: str = "[SECRET]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret value detected by `find_secrets` with `mask`.

    No rows are dropped, and null text stays null. The `length` column (in code points) is updated for modified rows.
    """
    return with_masked_text(documents, text, _scan_texts, mask, length)


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row_idx, text in texts_matching(texts, _ANY_CANDIDATE):
        spans_by_row[row_idx] = scan_text(text)
    return spans_by_row


def scan_text(text: str) -> list[Span]:
    kinds = PATTERN_KINDS + CONFIRMED_KINDS
    spans = [*_find_by_pattern(text), *_drop_nested_spans(_find_by_structure(text))]
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def _matches(pattern: str, text: str) -> Iterator[re.Match]:
    return re.finditer(pattern, text, re.ASCII)


def _find_by_pattern(text: str) -> Iterator[Span]:
    for match in _matches(_ASSIGNMENT, text):
        if len(match[1]) >= _MIN_ASSIGNED_CHARS:
            yield Span("assign", *match.span(), match.start(1), SUSPECTED)
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_RUN)):
        yield from (
            Span(kind, *match.span(), match.start(), SUSPECTED)
            for match in _matches(pattern, text)
        )


def _find_by_structure(text: str) -> Iterator[Span]:
    for match in _matches(_ARMOURED, text):
        if _is_armoured_key(match[2]):
            yield _confirmed_span("private_key", match.start(), match[0])
    for match in _matches(_WEB_TOKEN, text):
        segments = match[0].split(".")
        if token := next(filter(is_web_token, (segments, segments[:3])), None):
            yield _confirmed_span("signed_token", match.start(), ".".join(token))
    for match in _matches(_BASIC_AUTH, text):
        if re.fullmatch(rb"[\w.@+\\-]{2,}:[ -~]{3,}", from_base64(match[1])):
            yield _confirmed_span("basic_auth", match.start(1), match[1])
    for match in _matches(_WRAPPED_RUN, text):
        # If the last encoded line is full width, the regex also captures the next word, so retry without it.
        for candidate in (
            match[0],
            re.sub(f"{_LINE_BREAK}{_BASE64}*+=*+$", "", match[0]),
        ):
            if kind := _classify_encoded(re.sub(_LINE_BREAK, "", candidate)):
                yield _confirmed_span(kind, match.start(), candidate.rstrip())
                break
    for match in _matches(_ENCODED_RUN, text):
        if kind := _classify_encoded(match[0]):
            yield _confirmed_span(kind, match.start(), match[0])


def _confirmed_span(kind: str, start: int, matched_text: str) -> Span:
    return Span(kind, start, start + len(matched_text), start, CONFIRMED)


def _drop_nested_spans(spans: Iterator[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > max_end:
            max_end = span.end
            yield span


def _is_armoured_key(body: str) -> bool:
    """Validate an armoured key body. Legacy encrypted PEM keys can only be checked by header and cipher block size."""
    lines = [line.strip(" \t\"'") for line in re.split(_LINE_BREAK, body)]
    is_checksum = re.compile("=[A-Za-z0-9+/]{4}").fullmatch
    data = from_base64(
        "".join(
            line.replace(" ", "")
            for line in lines
            if ":" not in line and not is_checksum(line)
        )
    )
    return (
        len(data) >= 48 and len(data) % 8 == 0
        if "DEK-Info:" in body
        else is_private_key(data)
    )


def _classify_encoded(encoded: str) -> str | None:
    """Return the decoded secret's kind, or None. Recursion is bounded, as decoding shrinks the text by at least 25%."""
    is_hex = len(encoded) % 2 == 0 and re.fullmatch("[0-9a-fA-F]+", encoded)
    data = bytes.fromhex(encoded) if is_hex else from_base64(encoded)
    if is_private_key(data):
        return "private_key"
    if is_fernet_token(data):
        return "signed_token"
    if data.isascii() and any(span.kind != "hex" for span in scan_text(data.decode())):
        return "encoded"
    return None
