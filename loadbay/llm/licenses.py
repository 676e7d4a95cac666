"""License detection by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined to the template n-grams on its hash. Each match votes for a diagonal, defined
as its document position minus its template position. An exact copy puts all its votes on one diagonal, while an
inserted or deleted word shifts the remaining votes to an adjacent diagonal.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.frames import create_small_dataframe
from loadbay.functions.columns import column
from loadbay.llm.batches import sanitize_text
from loadbay.llm.expressions import lower_ascii
from loadbay.llm.license_templates import LICENSE_TEMPLATES, Template

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Exclude the generated row ID from the partition keys, since it can change when a task is retried.
_PARTITION_KEYS = ["split", "id"]
_DOCUMENT_COLUMNS = [*_PARTITION_KEYS, "number", "n_words"]

# Caps the size of the broadcast template index. This is several times the word count of the full SPDX license list.
MAX_TEMPLATE_WORDS = 2_000_000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return each document's `key`, `n_words`, verified `spans`, sorted distinct `labels` and top `score` (0 if none).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each span has a `start` and `end`
    (zero-based word offsets, end exclusive), `label`, `template` (an index into `templates`) and `score`: the fraction
    of template words covered by matching n-grams of size `width`. Diagonals up to `max_drift` apart are merged, unless
    the template requires an exact match. All exact matches are returned, even if they overlap. Among overlapping
    fuzzy matches only the best is kept, with ties broken by template order.

    Null or empty text has no words or spans. Each input row produces one output row, including duplicates and rows
    with a null key. Other columns are ignored. The text is read once and only the votes are shuffled, partitioned by
    input split and key, so skew from a hot key is bounded by the size of a split.
    """
    spark = documents.sparkSession
    ngrams = _build_template_ngrams(templates, width, max_drift)
    schema = "template int, label string, length int, least_share double, drift int, place int, gram array<string>"
    widths = sorted({len(ngram) for *_, ngram in ngrams}) or [width]
    index_df = create_small_dataframe(spark, ngrams, schema).withColumn(
        "hash", _hash(F.col("gram"), F.lit(0), F.size("gram"), widths)
    )

    words = F.regexp_extract_all(lower_ascii(sanitize_text(text)), F.lit(_WORD), 0)
    row_id_cols = [
        F.spark_partition_id().alias("split"),
        F.monotonically_increasing_id().alias("number"),
    ]
    tokenized_df = documents.select(
        column(key).alias("id"), *row_id_cols, words.alias("words")
    )
    spans_df = _resolve_overlapping_spans(
        _score_spans(
            _match_ngrams(tokenized_df, index_df, widths).repartition(*_PARTITION_KEYS)
        )
    )
    span = F.struct("start", "end", "label", "template", "score")
    doc_spans_df = spans_df.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sort_array(F.collect_list(F.when(F.col("stays"), span))).alias("spans")
    )
    return doc_spans_df.select(
        F.col("id").alias(key),
        "n_words",
        "spans",
        F.sort_array(F.array_distinct("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def _build_template_ngrams(
    templates: Sequence[Template], width: int, max_drift: int
) -> list[tuple]:
    """Return one row per template n-gram. A template shorter than `width` produces a single n-gram."""
    ngrams = []
    for template_id, template in enumerate(templates):
        words = re.findall(_WORD, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        drift = 0 if template.least_share >= 1 else min(max_drift, len(words) // 4)
        metadata = (
            template_id,
            template.label,
            len(words),
            float(template.least_share),
            drift,
        )
        ngrams += [
            (*metadata, pos, words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        ]
    if len(ngrams) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_WORDS} words; scan for them in several parts"
        )
    return ngrams


def _hash(words: Column, start: Column, width: Column, widths: Sequence[int]) -> Column:
    def hash_for_width(n: int) -> Column:
        return F.when(
            width == n,
            F.xxhash64(
                F.lit(n), *(F.get(words, start + offset) for offset in range(n))
            ),
        )

    return F.coalesce(*map(hash_for_width, widths))


def _match_ngrams(
    tokenized_df: DataFrame, index_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return verified n-gram matches, plus each document's first n-gram so that unmatched documents are not dropped."""
    ngrams_df = (
        tokenized_df.withColumn(
            "at",
            F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))),
        )
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn("hash", _hash(F.col("words"), F.col("at"), F.col("width"), widths))
    )
    is_match = F.slice("words", F.col("at") + 1, F.col("width")) == F.col("gram")
    return (
        ngrams_df.join(F.broadcast(index_df), "hash", "left")
        .filter("template IS NOT NULL OR at = 0")
        .withColumns(
            {
                "template": F.when(is_match, F.col("template")),
                "n_words": F.size("words").cast("long"),
            }
        )
        .drop("words", "gram", "hash")
    )


def _score_spans(votes_df: DataFrame) -> DataFrame:
    """Aggregate votes by diagonal, merge nearby diagonals into bands, and score each band.

    Votes are deduplicated within a diagonal, so its size is bounded by the template length.
    """
    group_cols = [
        *_DOCUMENT_COLUMNS,
        "template",
        "label",
        "length",
        "least_share",
        "drift",
    ]

    def collect_covered_positions(start_col: str) -> Column:
        return F.array_distinct(
            F.flatten(
                F.collect_set(
                    F.sequence(start_col, F.col(start_col) + F.col("width") - 1)
                )
            )
        )

    diagonals_df = votes_df.groupBy(
        *group_cols, (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(
        collect_covered_positions("at").alias("text_words"),
        collect_covered_positions("place").alias("template_words"),
    )
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    starts_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    banded_df = diagonals_df.withColumn("starts", starts_band).withColumn(
        "band", F.count_if("starts").over(window)
    )
    bands_df = banded_df.groupBy(*group_cols, "band").agg(
        *(
            F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            for name in ("text_words", "template_words")
        )
    )
    # Take the smaller count so that a phrase repeated in the document or the template doesn't inflate the score.
    n_matched = F.least(F.size("text_words"), F.size("template_words"))
    return bands_df.select(
        *_DOCUMENT_COLUMNS,
        "template",
        "label",
        F.array_min("text_words").cast("long").alias("start"),
        (F.array_max("text_words") + 1).cast("long").alias("end"),
        (n_matched / F.col("length")).alias("score"),
        (n_matched * n_matched.cast("double") / F.col("length")).alias("merit"),
        (
            F.col("template").isNotNull()
            & (n_matched / F.col("length") >= F.col("least_share"))
        ).alias("is_verified"),
        (F.col("least_share") >= 1).alias("is_exact"),
    )


def _resolve_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Flag the spans to keep. Related licenses share most of their text, so keep only the best fuzzy match per passage."""
    partition_cols = [*_DOCUMENT_COLUMNS, "is_verified", "is_exact"]
    window = Window.partitionBy(*partition_cols).orderBy("start", "end", "template")
    starts_passage = F.col("start") >= F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages_df = spans_df.withColumn("apart", starts_passage).withColumn(
        "passage", F.count_if("apart").over(window)
    )
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols, "passage").orderBy(
            F.desc("merit"), "template", "start"
        )
    )
    return passages_df.withColumn(
        "stays", F.col("is_verified") & (F.col("is_exact") | (rank == 1))
    )
