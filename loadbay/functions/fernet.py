"""Column expressions that authenticate and decrypt Fernet tokens.

A token is the URL-safe base64 encoding of: version (1 byte), timestamp (8), initialization vector (16),
AES-128-CBC ciphertext, and an HMAC-SHA256 (32) of the preceding fields. A key is a 16-byte signing key
followed by a 16-byte encryption key. Keys are passed as columns because a literal would be exposed in
query plans and event logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.casts import epoch_to_timestamp_ntz

_VERSION = b"\x80"
_HEADER_BYTES = 9
_BLOCK_BYTES = 16
_SIGNATURE_BYTES = 32
_MIN_TOKEN_BYTES = _HEADER_BYTES + 2 * _BLOCK_BYTES + _SIGNATURE_BYTES
_SHA256_BLOCK_BYTES = 64
_HMAC_INNER_PAD, _HMAC_OUTER_PAD = 0x36, 0x5C
_MAX_EPOCH_SECONDS = 253_402_300_799


def decode_base64(text: Column) -> Column:
    """Decode a token or key to bytes, returning null unless `text` is padded URL-safe base64."""
    text = F.btrim(text, F.lit(" \t\r\n"))
    is_well_formed = (F.octet_length(text) % 4 == 0) & text.rlike(
        r"\A[A-Za-z0-9_-]++={0,2}\z"
    )
    standard_base64 = F.replace(
        F.replace(text, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/")
    )
    return F.when(is_well_formed, F.unbase64(standard_base64))


def _bytes_to_unsigned(data: Column) -> Column:
    return F.conv(F.hex(data), 16, 10).try_cast("bigint")


def _keyed_digest(signing_key: Column, pad: int, message: Column) -> Column:
    """Compute one HMAC pass: SHA-256 of the key (zero-padded to one block, XORed with `pad`) followed by `message`."""
    mask = int.from_bytes(bytes([pad]) * 4, "big")
    words = [
        _bytes_to_unsigned(F.substring(signing_key, start, 4)).bitwiseXOR(mask)
        for start in range(1, _BLOCK_BYTES, 4)
    ]
    masked_key = F.unhex(F.concat(*(F.lpad(F.hex(word), 8, "0") for word in words)))
    padding = F.lit(bytes([pad]) * (_SHA256_BLOCK_BYTES - _BLOCK_BYTES))
    return F.unhex(F.sha2(F.concat(masked_key, padding, message), 256))


def decrypt(token: Column, key: Column) -> Column:
    """Return a token's plaintext, or null if authentication or decryption fails. Both arguments are binary columns.

    The signature is verified before decryption. Tokens never expire.
    """
    signing_key = F.substring(key, 1, _BLOCK_BYTES)
    encryption_key = F.substring(key, _BLOCK_BYTES + 1, _BLOCK_BYTES)
    payload = F.substr(token, F.lit(1), F.length(token) - _SIGNATURE_BYTES)
    signature = _keyed_digest(
        signing_key,
        _HMAC_OUTER_PAD,
        _keyed_digest(signing_key, _HMAC_INNER_PAD, payload),
    )
    is_authentic = (
        (F.length(key) == 2 * _BLOCK_BYTES)
        & (F.length(token) >= _MIN_TOKEN_BYTES)
        & (F.substring(token, 1, 1) == F.lit(_VERSION))
        & (F.substring(token, -_SIGNATURE_BYTES, _SIGNATURE_BYTES) == signature)
    )
    iv_and_ciphertext = F.substr(payload, F.lit(_HEADER_BYTES + 1))
    return F.when(
        is_authentic,
        F.try_aes_decrypt(
            iv_and_ciphertext, encryption_key, F.lit("CBC"), F.lit("PKCS")
        ),
    )


def sealed_at(token: Column) -> Column:
    """Extract the UTC creation time from a binary token as TIMESTAMP_NTZ."""
    epoch_seconds = _bytes_to_unsigned(F.substring(token, 2, 8))
    return F.when(
        epoch_seconds <= _MAX_EPOCH_SECONDS,
        epoch_to_timestamp_ntz("SECOND", epoch_seconds),
    )
