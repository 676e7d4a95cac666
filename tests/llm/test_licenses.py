import random
from collections import Counter

import pytest

from loadbay.llm.license_templates import COMMON_NAMES, LICENSE_TEMPLATES, Template
from loadbay.llm.licenses import scan_licenses
from tests.helpers import assert_rows, get_executed_plan
from tests.llm import plain

NOTICES = [template for template in LICENSE_TEMPLATES if template.least_share < 1]


def test_license_names_match_python_reference(documents):
    rng = random.Random(0)
    parts = [
        "GNU general",
        "General",
        "public\nLicense",
        "license",
        "Apache",
        "MIT",
        "mİt",
        "CC-BY",
        "cc",
        "by",
        "é",
    ]
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(parts, k=size)) for size in range(80)),
    ]
    texts.append(f"{plain.generate_prose(1, 200_000)} {'cc by ' * 5000}")
    scanned = scan_licenses(documents(texts), COMMON_NAMES).orderBy("doc_id").collect()
    actual = [[(span.start, span.label) for span in row.spans] for row in scanned]
    assert actual == [plain.find_license_names(text) for text in texts]
    assert [row.n_words for row in scanned] == [
        len(plain.bare_words(text)) for text in texts
    ]


def test_distinguishes_similar_license_notices(documents):
    texts = [
        f"{plain.generate_prose(1, 10)}\n# {notice.text.upper()}\n{plain.generate_prose(2, 10)}"
        for notice in NOTICES
    ]
    scanned = scan_licenses(documents(texts), NOTICES).orderBy("doc_id").collect()
    for index, (row, notice) in enumerate(zip(scanned, NOTICES, strict=True)):
        assert row.spans == [
            (10, 10 + len(plain.bare_words(notice.text)), notice.label, index, 1.0)
        ]


def test_merges_nearby_alignments_and_rejects_fragments(documents):
    words = plain.generate_prose(3, 60).split()
    edited = [*words[:20], "two", "more", *words[20:40], *words[43:]]
    scattered = [
        *words[:20],
        *plain.generate_prose(4, 40).split(),
        *words[20:40],
        *plain.generate_prose(5, 40).split(),
        *words[40:],
    ]
    texts = [
        " ".join(variant)
        for variant in (edited, scattered, words[:30], words[:3] * 40, words + words)
    ]
    scanned = (
        scan_licenses(documents(texts), [Template("own", " ".join(words), 0.6)])
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [(span.start, span.end, span.score) for span in row.spans] for row in scanned
    ]
    assert actual == [[(0, 59, 0.95)], [], [], [], [(0, 60, 1.0), (60, 120, 1.0)]]
    assert [row.score for row in scanned] == [0.95, 0, 0, 0, 1]


def test_handles_ties_duplicates_column_collisions_and_empty_input(frame):
    tied_templates = [
        Template("first", "a b c d e", 0.5),
        Template("second", "a b c d e", 0.5),
    ]
    rows = [
        (None, "a b c d e", 1, 1),
        (None, "a b c d e", 2, 2),
        (None, "e d c b a", 1, 1),
    ]
    df = frame("doc_id long, text string, words int, label int", *rows)
    assert_rows(
        scan_licenses(df, tied_templates).select("doc_id", "labels"),
        [(None, ["first"])] * 2 + [(None, [])],
    )
    assert scan_licenses(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(df, [Template("none", "...")])


def test_duplicate_rows_are_preserved_and_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(0, 3200, 1, 32).selectExpr(
        "7L AS doc_id", "'under the MIT License' AS text"
    )
    scanned = (
        scan_licenses(duplicates_df)
        .selectExpr("spans.start", "labels", "spark_partition_id() AS task")
        .collect()
    )
    assert [row[:2] for row in scanned] == [([2], ["mit"])] * 3200
    assert max(Counter(row.task for row in scanned).values()) < 3200 / 3


def test_plan_has_one_shuffle_and_no_python_udfs(documents):
    plan = get_executed_plan(scan_licenses(documents(["MIT License"])))
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
