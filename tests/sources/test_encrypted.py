"""Encrypted source tests. All keys are test-only or public test vectors, and all corruption is intentional."""

import traceback
from datetime import datetime

import pytest

from loadbay import Load, LoadSpec, Secrets, read_source
from loadbay.errors import SourceError
from loadbay.sources.encrypted import decrypt_files
from loadbay.sources.rejects import get_valid_rows
from tests.helpers import (
    assert_rows,
    fernet_key,
    fernet_encrypt,
    text_cell,
    build_workbook,
    write_files,
)

KEY = fernet_key("one")
FILES_SCHEMA = "path string, key_name string, token string"
KEYS_SCHEMA = "key_name string, encryption_key string"


def test_decrypts_fernet_spec_test_vector(frame):
    token = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="
    key = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
    decrypted_df = decrypt_files(
        frame(FILES_SCHEMA, ("a", "k", token)), frame(KEYS_SCHEMA, ("k", key))
    )
    assert_rows(
        decrypted_df.select("verdict", "content", "sealed_at"),
        [("ok", b"hello", datetime(1985, 10, 26, 8, 20))],
    )


def test_decryption_rejects_tampered_or_truncated_tokens_and_wrong_keys(spark, frame):
    token = fernet_encrypt(spark, b"x" * 40, KEY)
    tampered_tokens = [
        token[:i] + ("A" if token[i] != "A" else "B") + token[i + 1 :]
        for i in range(len(token) - 3)
    ]
    truncated_tokens = [token[:length] for length in range(len(token))]
    files = [
        ("invalid", "one", invalid_token)
        for invalid_token in (*tampered_tokens, *truncated_tokens, "!" * 100)
    ]
    files += [("invalid", key_name, token) for key_name in ("two", "short")]
    files += [("no_key", key_name, token) for key_name in (None, "ONE")]
    files += [
        ("ok", "one", token + "\n"),
        ("ok", "one", fernet_encrypt(spark, b"", KEY, seconds=2**64 - 1)),
    ]
    decrypted_df = decrypt_files(
        frame(FILES_SCHEMA, *files),
        frame(KEYS_SCHEMA, ("one", KEY), ("two", fernet_key("two")), ("short", "AAAA")),
    )
    assert_rows(
        decrypted_df.selectExpr("path", "verdict", "content IS NOT NULL"),
        [(v, v, v == "ok") for v, _, _ in files],
    )


@pytest.mark.parametrize(
    ("content", "settings"),
    [
        (
            b'name\n"a\nb"\n',
            {"format": "csv", "options": {"header": True, "multiLine": True}},
        ),
        (b'"a\nb"', {"format": "csv", "options": {"multiLine": True}}),
        (b'{"name":"a\\nb"}', {"format": "json", "schema": "name string"}),
        (
            build_workbook(
                {"s": {1: [text_cell("A1", "name")], 2: [text_cell("A2", "a\nb")]}}
            ),
            {"format": "excel"},
        ),
    ],
    ids=["csv", "headerless", "json", "excel"],
)
def test_source_is_decrypted_and_parsed_in_configured_format(
    spark, tmp_path, content, settings
):
    folder = write_files(
        tmp_path, {name: fernet_encrypt(spark, content, KEY) for name in ("a", "b")}
    )
    source = {
        "type": "file",
        "path": folder,
        "encrypted": True,
        "secret_provider": "vault",
        "secret_name": "files",
    }
    valid_df = get_valid_rows(
        read_source(
            spark, source | settings, Secrets(vault=lambda _: {"encryption_key": KEY})
        )
    )
    assert_rows(valid_df, [("a\nb",)] * 2)
    assert KEY not in valid_df._jdf.queryExecution().toString()


def test_wrong_key_fails_load_without_leaking_key(spark, warehouse, tmp_path):
    folder = write_files(
        tmp_path, {"pay.csv": fernet_encrypt(spark, b"a", fernet_key("two"))}
    )
    spec = LoadSpec(
        source={
            "type": "file",
            "path": folder,
            "format": "csv",
            "encrypted": True,
            "encryption_key": KEY,
        },
        raw={"table_name": "raw.t", "mode": "overwrite"},
        processed={"table_name": "done.t", "mode": "overwrite"},
    )
    with pytest.raises(
        SourceError, match="pay.csv: the file doesn't authenticate"
    ) as exc_info:
        Load(warehouse, spec).run()
    assert KEY not in "".join(traceback.format_exception(exc_info.value)) + repr(spec)
