"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mask secrets, and tokenize.

Each stage consumes the full output of the previous one. Every stage but the last preserves its input columns and their
order, including any extra columns. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.folders import materialize
from loadbay.llm.corpus_jobs import read_corpus, tokenize_documents
from loadbay.llm.decontamination import decontaminate
from loadbay.llm.jaccard_join import NEAR_DUPLICATE_SIMILARITY, drop_near_duplicates
from loadbay.llm.quality import keep_good_quality
from loadbay.llm.scratch import scratch
from loadbay.llm.secret_scan import mask_secrets


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. All rules apply if `lang` is null."""
    return keep_good_quality(docs, language="lang")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest `doc_id` in each near-duplicate cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Documents without words are
    never clustered and are kept. Null IDs sort last, and sharing an ID does not by itself make documents duplicates.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Other documents are unchanged."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute `n_chars` for modified texts. No rows are dropped."""
    return mask_secrets(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, and hashes of the IDs and their decoded text. A null text has no token IDs."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to the checkpoint directory as Parquet and read back, so losing an executor does not
    recompute earlier stages. Only the final output is retained.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    with scratch() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
