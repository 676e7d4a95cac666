"""Test that extra input columns do not affect operator results, regardless of their names."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadbay import llm
from loadbay.folders import materialize
from loadbay.llm import sentence_piece
from loadbay.llm.corpus_jobs import URL_RULES
from loadbay.llm.decontamination import decontaminate, find_contamination
from loadbay.llm.extraction import extract_main_text
from loadbay.llm.jaccard_join import drop_near_duplicates
from loadbay.llm.language_id import identify_languages
from loadbay.llm.language_model import train_language_model
from loadbay.llm.licenses import scan_licenses
from loadbay.llm.personal_data import mask_personal_data, train_span_classifier
from loadbay.llm.quality import judge_quality
from loadbay.llm.secret_scan import find_secrets, mask_secrets
from loadbay.llm.url_filters import classify_urls
from tests.helpers import assert_rows
from tests.llm import plain

# The password and email address are fake test values.
TEXT = f"{plain.generate_prose(1, 60)} MIT License password=notarealpassword1 nobody@example.org"

OPERATORS = {
    "extraction": lambda df, model: extract_main_text(df),
    "quality": lambda df, model: judge_quality(df, language="lang"),
    "language": lambda df, model: identify_languages(
        df, train_language_model(df), groups=[F.col("url")]
    ),
    "contamination": lambda df, model: find_contamination(
        df, df.filter("doc_id = 3"), item_id="doc_id"
    ),
    "cutting": lambda df, model: decontaminate(
        df, df.filter("doc_id = 3"), "spans", item_id="doc_id"
    ),
    "tokens": sentence_piece.round_trip,
    "duplicates": lambda df, model: drop_near_duplicates(df),
    "urls": lambda df, model: classify_urls(df, URL_RULES),
    "licenses": lambda df, model: scan_licenses(df),
    "secrets": lambda df, model: find_secrets(df),
    "masking": lambda df, model: mask_secrets(df),
    "personal": lambda df, model: mask_personal_data(df, train_span_classifier(df)),
}


@pytest.fixture(scope="module")
def narrow(frame):
    texts = [TEXT, TEXT, plain.generate_prose(2, 30)]
    rows = [
        (key, text, "en", f"https://a.net/{key}", f"<p>{text}</p>")
        for key, text in enumerate(texts, start=1)
    ]
    schema = "doc_id long, text string, lang string, url string, html string"
    return materialize(frame(schema, *rows, (4, None, None, None, None)).coalesce(1))


@pytest.fixture(scope="module")
def wide(narrow):
    """Extend `narrow` with every column name the operators use internally, plus some that require quoting."""
    source_code = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    names = {
        *re.findall(r'(?:alias|withColumn|col)\("(\w+)"', source_code),
        "count",
        "x",
        "row.id",
        "odd `name`",
        "_text",
    }
    return materialize(
        narrow.withColumns(
            {name: F.lit("kept") for name in sorted(names - set(narrow.columns))}
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results_and_pass_through_unchanged(
    narrow, wide, model_path, name
):
    model = sentence_piece.read_model(model_path)
    expected, result = (OPERATORS[name](df, model) for df in (narrow, wide))
    rows = result.collect()
    extra_columns = set(result.columns) - set(expected.columns)
    assert_rows(
        [[row[column] for column in expected.columns] for row in rows], expected
    )
    assert len(set(result.columns)) == len(result.columns)
    assert extra_columns in (
        set(),
        set(wide.columns) - set(narrow.columns) - set(expected.columns),
    )
    assert all(row[column] == "kept" for row in rows for column in extra_columns)
