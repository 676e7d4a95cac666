"""Structural checks for whether decoded bytes are a private key or a signed token."""

from __future__ import annotations

import base64
import json
import re

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes for the JSON Web Algorithms with fixed-length signatures (RFC 7518, RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding. Return empty bytes for invalid input."""
    try:
        return base64.b64decode(
            text.rstrip("=") + "=" * (-len(text.rstrip("=")) % 4),
            altchars="-_",
            validate=True,
        )
    except ValueError:
        return b""


def is_private_key(data: bytes) -> bool:
    """Check whether `data` is exactly one DER, OpenSSH or OpenPGP private key, not a public key or certificate."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(memoryview(data)[len(_OPENSSH_MAGIC) :])
        return (
            _is_der_key(memoryview(data))
            if data[0] == _SEQUENCE
            else _is_pgp_key(memoryview(data))
        )
    except (IndexError, ValueError):
        return False


def _split_bytes(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    if size > len(data):
        raise ValueError("a length runs past the end of the data")
    return data[:size], data[size:]


def _read_uint(data: memoryview, size: int) -> tuple[int, memoryview]:
    int_bytes, remaining = _split_bytes(data, size)
    return int.from_bytes(int_bytes), remaining


def _parse_der_fields(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse consecutive DER values into `(tag, content)` pairs. The values must consume all of `data`."""
    fields = []
    while data:
        tag, length, data = data[0], data[1], data[2:]
        if length & 0x80:
            length, data = _read_uint(data, length & 0x7F)
        content, data = _split_bytes(data, length)
        fields.append((tag, content))
    return fields


def _is_der_key(data: memoryview) -> bool:
    [(_, content)] = _parse_der_fields(data)
    fields = _parse_der_fields(content)
    stack = list(fields)
    while stack:
        tag, value = stack.pop()
        stack += _parse_der_fields(value) if tag & 0x20 else []

    tags = [tag for tag, _ in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        # An encrypted PKCS #8 key specifies a scheme and its parameters, whereas a plain digest has no parameters.
        return [tag for tag, _ in _parse_der_fields(fields[0][1])] == [
            _OBJECT_ID,
            _SEQUENCE,
        ]
    if tags[0] != _INTEGER or fields[0][1] not in (b"\0", b"\1"):
        return False
    is_pkcs8 = tags[1:3] == [_SEQUENCE, _OCTETS] and fields[1][1][0] == _OBJECT_ID
    is_ec = (
        tags[1] == _OCTETS
        and len(fields[1][1]) >= 20
        and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    )
    is_rsa_or_dsa = tags[:9] == [_INTEGER] * 9 or tags == [_INTEGER] * 6
    return is_pkcs8 or is_ec or is_rsa_or_dsa


def _is_openssh_key(data: memoryview) -> bool:
    def skip_strings(remaining: memoryview, count: int) -> memoryview:
        for _ in range(count):
            length, remaining = _read_uint(remaining, 4)
            _, remaining = _split_bytes(remaining, length)
        return remaining

    num_keys, data = _read_uint(skip_strings(data, 3), 4)
    # AEAD ciphers append an authentication tag after the private section.
    return num_keys > 0 and len(skip_strings(data, num_keys + 1)) in (0, 16)


def _is_pgp_key(data: memoryview) -> bool:
    """Check that `data` is whole packets, starting with a secret key of a known version and algorithm (RFC 9580)."""
    packets = []
    while data:
        header, data = data[0], data[1:]
        if not header & 0x80:
            return False
        if not header & 0x40:
            length, data = _read_uint(data, 1 << (header & 3))
        elif data[0] == 255:
            length, data = _read_uint(data[1:], 4)
        elif data[0] >= 192:
            length = ((data[0] - 192) << 8) + data[1] + 192
            data = data[2:]
        else:
            length, data = _read_uint(data, 1)
        body, data = _split_bytes(data, length)
        packets.append((header & 0x3F if header & 0x40 else header >> 2 & 0x0F, body))
    tag, body = packets[0]
    return (
        tag == 5
        and len(body) > 40
        and body[0] in (4, 5, 6)
        and body[5] in (1, 2, 3, *range(16, 29))
    )


def is_web_token(segments: list[str]) -> bool:
    """Check whether a JWT header declares an algorithm and the other segments have the structure it requires."""
    try:
        header = json.loads(from_base64(segments[0]))
    except (ValueError, RecursionError):
        return False
    if not isinstance(header, dict) or not isinstance(
        algorithm := header.get("alg"), str
    ):
        return False
    signature_len = len(from_base64(segments[-1]))
    if len(segments) == 5:
        return (
            "enc" in header and signature_len >= 16 and bool(from_base64(segments[3]))
        )
    if len(segments) != 3 or not from_base64(segments[1]):
        return False
    is_rsa = re.fullmatch("[RP]S(256|384|512)", algorithm) is not None
    return (
        signature_len >= 128 and signature_len % 8 == 0
        if is_rsa
        else signature_len in _SIGNATURE_BYTES.get(algorithm, ())
    )


def is_fernet_token(data: bytes) -> bool:
    """Check for the Fernet layout: version, timestamp before 2106, IV, whole cipher blocks and a 32-byte HMAC."""
    return (
        data.startswith(b"\x80\0\0\0\0")
        and len(data) >= 73
        and (len(data) - 57) % 16 == 0
    )
