"""Corpus jobs that run each operator over a full table with its production settings.

Every job takes the directory containing the `documents`, `pages` and `benchmark` tables. Large results, such as token
ids, are reported as SHA-256 digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.folders import get_directory_size
from loadbay.llm import sentence_piece
from loadbay.llm.decontamination import find_contamination
from loadbay.llm.extraction import extract_main_text
from loadbay.llm.jaccard_join import SimilarityConfig, find_similar_groups_with_degree
from loadbay.llm.labelers import STRICT_KINDS
from loadbay.llm.language_id import identify_languages, identify_page_languages
from loadbay.llm.language_model import train_language_model
from loadbay.llm.license_templates import COMMON_NAMES, LICENSE_TEMPLATES
from loadbay.llm.licenses import scan_licenses
from loadbay.llm.personal_data import find_personal_data, train_span_classifier
from loadbay.llm.quality import REPEATED_PASSAGES, TOO_SHORT, judge_quality
from loadbay.llm.secret_scan import PATTERN_KINDS, find_secrets
from loadbay.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls

PIECE_MODEL = "piece_bpe_32k.model"
CLOSE_DUPLICATE_SIMILARITY = SimilarityConfig(width=3, threshold=0.9)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, table: str, *column_names: str
) -> DataFrame:
    """Read the given columns (default: all), repartitioning if the table is too small to give each core a split."""
    path = f"{data_dir}/{table}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path).select(*column_names or ["*"])
    return (
        df.repartition(parallelism)
        if get_directory_size(spark, path) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, dropping the site template and other boilerplate."""
    extracted_df = extract_main_text(
        read_corpus(spark, data_dir, "pages", "page_id", "url", "html")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document. `base_failed` flags documents that are too short or repetitive."""
    quality_df = judge_quality(
        read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang"),
        language="lang",
    )
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([TOO_SHORT.name, REPEATED_PASSAGES.name])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        _join_with_commas(F.col("broken_rules")).alias("broken_rules"),
    )


def detect_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every document and page. Each row has either a `doc_id` or a `page_id`.

    The text model is trained on the document labels. Documents have no URL, so `source` is used in place of the host.
    """
    documents = read_corpus(
        spark, data_dir, "documents", "doc_id", "text", "lang", "source"
    )
    model = train_language_model(documents)
    doc_languages_df = identify_languages(documents, model, groups=[F.col("source")])
    page_languages_df = identify_page_languages(
        read_corpus(spark, data_dir, "pages", "page_id", "url", "html"), model
    )
    combined_df = doc_languages_df.unionByName(
        page_languages_df, allowMissingColumns=True
    )
    return combined_df.select(
        "doc_id", "page_id", "language", "probability", "text_language"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and flag contaminated documents."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token `ids`, their count and digest, and the digest of the decoded text.

    The model is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    model = sentence_piece.read_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return sentence_piece.round_trip(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer and return its token count and digests."""
    return tokenize_documents(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    ).drop("ids")


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and degree, linking at word-trigram Jaccard similarity >= 0.9."""
    return find_similar_groups_with_degree(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"),
        CLOSE_DUPLICATE_SIMILARITY,
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's position in the link graph."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages", "page_id", "url", "html"), URL_RULES
    ).drop("url")


def detect_corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The `base` columns and word positions cover only the four most common names."""
    common_template_ids = [
        LICENSE_TEMPLATES.index(template) for template in COMMON_NAMES
    ]
    licenses_df = scan_licenses(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    )
    return licenses_df.withColumn(
        "base",
        F.filter("spans", lambda span: span["template"].isin(common_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_with_commas(F.sort_array(F.array_distinct("base.label"))).alias(
            "base_labels"
        ),
        _join_with_commas(F.col("labels")).alias("labels"),
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document. The counts and digest cover only the kinds detected purely by pattern."""
    return _build_span_report(
        find_secrets(read_corpus(spark, data_dir, "documents", "doc_id", "text")),
        PATTERN_KINDS,
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) in each document. The counts and digest cover only well-formed matches."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return _build_span_report(
        find_personal_data(documents, train_span_classifier(documents)), STRICT_KINDS
    )


def _join_with_commas(values: Column) -> Column:
    return F.array_join(values, ",")


def _digest(values: Column) -> Column:
    return F.sha2(_join_with_commas(values), 256)


def _build_span_report(findings_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _digest(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        _join_with_commas(format_spans(F.col("spans"))).alias("spans"),
    )
