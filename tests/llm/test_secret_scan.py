"""All keys, tokens and passwords in this module are synthetic test data and grant no access."""

import base64
import json
import random
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.key_formats import is_private_key
from loadbay.llm.secret_scan import (
    CONFIRMED_KINDS,
    PATTERN_KINDS,
    find_secrets,
    mask_secrets,
    scan_text,
)
from tests.helpers import assert_rows
from tests.llm import plain

random_bytes = random.Random(0).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY", headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(encode_base64(data), 64)}\n-----END {label}-----"


def make_jwt(header: object, *segments: bytes) -> str:
    parts = (json.dumps(header).encode(), *segments)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
KEYS = {
    "rsa": RSA,
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "elliptic": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0x30, encode_der(4, random_bytes(8))),
        ),
        encode_der(4, random_bytes(64)),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
    "openpgp": b"\xc5\x58\x04"
    + random_bytes(4)
    + b"\x16"
    + random_bytes(82)
    + b"\xb4\x04name",
}
TOKEN = make_jwt({"alg": "HS256"}, b'{"sub":"1"}', random_bytes(32))


def find_confirmed_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in scan_text(text)
        if span.kind in CONFIRMED_KINDS
    ]


@pytest.mark.parametrize("name", KEYS)
def test_confirms_keys_in_every_encoding_unless_truncated_or_padded(name):
    key = KEYS[name]
    escaped = encode_pem(key).replace("\n", "\\n")
    for encoded_key in (
        encode_base64(key),
        key.hex().upper(),
        textwrap.fill(encode_base64(key), 64),
        encode_pem(key),
        escaped,
    ):
        assert find_confirmed_secrets(f"é😀 key={encoded_key}\nand more") == [
            ("private_key", encoded_key)
        ]
    assert (
        find_confirmed_secrets(encode_pem(key[:-3]))
        == find_confirmed_secrets(encode_base64(key + b"\0"))
        == []
    )


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("signed_token", TOKEN),
        ("signed_token", make_jwt({"alg": "RS256"}, b"{}", random_bytes(256))),
        (
            "signed_token",
            make_jwt(
                {"alg": "dir", "enc": "A128GCM"},
                b"",
                random_bytes(12),
                random_bytes(20),
                random_bytes(16),
            ),
        ),
        (
            "signed_token",
            encode_base64(b"\x80" + (1_700_000_000).to_bytes(8) + random_bytes(64)),
        ),
        (
            "private_key",
            encode_pem(
                random_bytes(608),
                "RSA PRIVATE KEY",
                "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0\n\n",
            ),
        ),
        ("basic_auth", encode_base64(b"user:open sesame")),
        ("encoded", encode_base64(encode_pem(RSA).encode())),
        ("encoded", b"password=correct-horse".hex().upper()),
    ],
)
def test_confirms_tokens_and_encoded_secrets(kind, secret):
    assert find_confirmed_secrets(f"Basic {secret}. Next") == [(kind, secret)]


def test_non_secrets_are_not_confirmed():
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(33)))
    non_secrets = [
        encode_pem(public_key),
        encode_pem(random_bytes(300)),
        encode_base64(
            encode_der(
                0x30,
                encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5)),
                encode_der(4, random_bytes(32)),
            )
        ),
        make_jwt({"alg": "HS256"}, b"{}", random_bytes(31)),
        make_jwt({"alg": "none"}, b"{}", b""),
        make_jwt({"type": "not a token"}, b"{}", random_bytes(32)),
        "Basic understanding of internationalisation_and_localisation",
        *(encode_base64(random_bytes(size)) for size in range(15, 3000)),
    ]
    assert find_confirmed_secrets(" ".join(non_secrets)) == []


@settings(max_examples=500)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=6))
def test_parser_does_not_raise_on_corrupted_keys(key, offset, noise):
    assert is_private_key(key[:offset] + noise + key[offset + len(noise) :]) in (
        True,
        False,
    )
    assert is_private_key(key[:offset] + noise) in (True, False)


def test_patterns_match_python_reference(documents):
    rng = random.Random(1)
    parts = [
        "Token",
        "api_KEY",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEF1",
        "0123abcd",
        "é😀",
        "x.y-z",
    ]
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=60)) for _ in range(400)),
    ]
    texts += [
        f"{fragment * 100_000} token=0123456789abcdef"
        for fragment in ("a", "ey.", "-----BEGIN ", "A" * 60 + "\n")
    ]
    rows = find_secrets(documents(texts)).drop("text").orderBy("doc_id").collect()
    spans = [
        [span[:3] for span in row.spans if span.kind in PATTERN_KINDS] for row in rows
    ]
    assert spans == [plain.spans(text, plain.SECRET_PATTERNS) for text in texts]


def test_masking_handles_duplicates_column_collisions_and_empty_input(frame):
    unchanged = [
        (None, None, None, "mine"),
        (2, "No secret here.", 99, None),
        (2, "No secret here.", 99, None),
    ]
    row_with_secrets = (3, f'é token = "0123456789abcdef0" and {TOKEN}.', 0, "mine")
    df = frame(
        "doc_id long, text string, n_chars long, masked string",
        *unchanged,
        row_with_secrets,
    )
    expected = [*unchanged, (3, 'é token = "[SECRET]" and [SECRET].', 34, "mine")]
    assert_rows(mask_secrets(df, length="n_chars"), expected)
    assert find_secrets(df.limit(0)).collect() == []
