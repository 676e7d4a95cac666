"""Decrypt Fernet-encrypted files on the executors. Plaintext is only ever written to the load's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions import fernet
from loadbay.functions.columns import with_pushdown_barrier
from loadbay.operators.joins import lookup
from loadbay.sources.rejects import ERROR


def decrypt_files(files_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Decrypt each file's `token` with the `encryption_key` from `keys_df`, joined on `key_name`.

    Replaces `token` with `verdict` ('ok', 'no_key' or 'invalid'), `content` and `sealed_at`. The last two
    are null unless `verdict` is 'ok'. A file that fails to decrypt gets a read error and doesn't affect others.
    """
    decoded_keys_df = keys_df.select(
        "key_name", fernet.decode_base64(F.col("encryption_key")).alias("_key")
    )
    joined_df = lookup(
        files_df, decoded_keys_df.withColumn("_has_key", F.lit(True)), ["key_name"]
    )
    token = F.col("token")
    is_decrypted = F.col("content").isNotNull()
    is_key_missing = F.col("_has_key").isNull()
    content = with_pushdown_barrier(fernet.decrypt(token, F.col("_key")))
    decrypted_df = joined_df.withColumn(
        "token", fernet.decode_base64(token)
    ).withColumn("content", content)
    return decrypted_df.withColumns(
        {
            "verdict": F.when(is_decrypted, "ok")
            .when(is_key_missing, "no_key")
            .otherwise("invalid"),
            "sealed_at": F.when(is_decrypted, fernet.sealed_at(token)),
            ERROR: F.when(is_key_missing, "the file has no key").when(
                ~is_decrypted, "the file doesn't authenticate under its key"
            ),
        }
    ).drop("token", "_key", "_has_key")


def _single_key_df(spark: SparkSession, key: str) -> DataFrame:
    # A DataFrame created from a list is opaque to the optimizer, so the key can't be inlined in the query plan.
    return spark.createDataFrame(
        [("only", key)], "key_name string, encryption_key string"
    ).coalesce(1)


def decrypt_with_key(files_df: DataFrame, key: str) -> DataFrame:
    """Decrypt the token in each file's `content` with a single shared key. See `decrypt_files`."""
    encrypted_df = files_df.withColumns(
        {"token": F.col("content").cast("string"), "key_name": F.lit("only")}
    ).drop("content")
    return decrypt_files(
        encrypted_df, F.broadcast(_single_key_df(files_df.sparkSession, key))
    )
