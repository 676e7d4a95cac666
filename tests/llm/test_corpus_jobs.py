"""Test the jobs and pipeline against plain Python and SQL references, on a full corpus with added edge-case rows."""

import html
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from loadbay.folders import materialize
from loadbay.llm import corpus_jobs, corpus_jobs_sql
from tests.helpers import assert_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -1 - i, "text": text}
            for i, text in enumerate(plain.EDGE_CASE_TEXTS)
        ],
        "pages": [{"page_id": -1}],
        "benchmark": [{"item_id": -1}],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read(folder: str, table: str, *names: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{table}.parquet", columns=list(names)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(folder):
    return dict(read(folder, "documents", "doc_id", "text"))


def test_extract_page_texts(spark, folder):
    def extract_article(page: str | None) -> str:
        blocks = (
            re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
            if page
            else []
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read(folder, "pages", "page_id", "url", "html")
    expected = [
        (key, url, extract_article(page), len(extract_article(page)))
        for key, url, page in pages
    ]
    assert_rows(
        corpus_jobs.extract_page_texts(spark, folder).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


def test_evaluate_quality(spark, folder, texts):
    rows = {
        row.doc_id: row for row in corpus_jobs.evaluate_quality(spark, folder).collect()
    }
    assert {key: row[1:6] for key, row in rows.items()} == {
        key: plain.quality_counts(texts[key]) for key in texts
    }
    for row in rows.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_quality_predictions_match_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions = dict(
        corpus_jobs.evaluate_quality(spark, folder)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    assert all(
        predictions.get(key, label) == label
        for key, label in read(folder, "labels", "doc_id", "quality")
    )


def test_detect_corpus_languages(spark, folder):
    labels = {
        (key, None): language
        for key, language in read(folder, "documents", "doc_id", "lang")
    }
    labels |= {
        (None, key): url and url.split("/")[3]
        for key, url in read(folder, "pages", "page_id", "url")
    }
    predictions = {
        row[:2]: row.language
        for row in corpus_jobs.detect_corpus_languages(spark, folder).collect()
    }
    assert predictions.keys() == labels.keys()
    assert len(predictions.items() & labels.items()) > 0.97 * len(labels)


def test_benchmark_overlap(spark, folder, texts):
    overlaps = plain.compute_contamination(
        list(texts.values()), read(folder, "benchmark", "item_id", "text")
    )
    expected = [
        (key, n_words, n_hit, len(ids), plain.digest(ids), contaminated)
        for key, (n_words, n_hit, ids, contaminated) in zip(texts, overlaps)
    ]
    assert_rows(corpus_jobs.benchmark_overlap(spark, folder), expected)


def test_compute_token_digests(spark, folder, texts, model_path):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    encoded = {key: tokenizer.encode(text or "") for key, text in texts.items()}
    expected = [
        (key, len(ids), plain.digest(ids), plain.digest([tokenizer.decode(ids)]))
        for key, ids in encoded.items()
    ]
    assert_rows(corpus_jobs.compute_token_digests(spark, folder), expected)


def test_near_duplicate_clusters_match_reference(spark, folder, texts):
    expected = plain.cluster_near_duplicates_with_degree(list(texts.items()), 3, 0.9)
    assert_rows(corpus_jobs.close_copy_groups(spark, folder), expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            corpus_jobs.benchmark_overlap,
            corpus_jobs_sql.BENCHMARK_OVERLAP,
            id="benchmark_overlap",
        ),
        pytest.param(
            corpus_jobs.close_copy_groups,
            corpus_jobs_sql.CLOSE_DUPLICATE_GROUPS,
            id="close_copy_groups",
        ),
    ],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    database = duckdb.connect()
    for name in ("documents", "benchmark"):
        database.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    result = job(spark, folder)
    expected = database.sql(sql)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_classify_page_urls(spark, folder):
    rules = {
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
        "net/": "block",
    }
    urls = dict(read(folder, "pages", "page_id", "url"))
    rows = corpus_jobs.classify_page_urls(spark, folder).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert row.rule == next(
            (rule for rule in rules if f".{rule}" in (urls[row.page_id] or "")), None
        )
        assert row.verdict == rules.get(
            row.rule, "block" if row.distrust > row.trust else "allow"
        )


def test_detect_corpus_licenses(spark, folder, texts):
    def summarize_licenses(text):
        starts, labels = list(zip(*plain.find_license_names(text), strict=True)) or (
            (),
            (),
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        return (
            len(plain.bare_words(text)),
            len(starts),
            *start_bounds,
            ",".join(sorted(set(labels))),
        )

    rows = corpus_jobs.detect_corpus_licenses(spark, folder).collect()
    assert_rows(
        [row[:6] for row in rows],
        [(key, *summarize_licenses(text)) for key, text in texts.items()],
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )


@pytest.mark.parametrize(
    ("job", "forms"),
    [
        (corpus_jobs.secret_findings, plain.SECRET_PATTERNS),
        (corpus_jobs.personal_data_findings, plain.PII_PATTERNS),
    ],
)
def test_span_reports_have_no_false_positives_on_synthetic_text(
    spark, folder, texts, job, forms
):
    rows = job(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = plain.spans(texts[row.doc_id], forms)
        counts, expected = Counter(kind for kind, *_ in spans), [
            ":".join(map(str, span)) for span in spans
        ]
        assert row[1:-1] == (*(counts[kind] for kind in forms), plain.digest(expected))
        reported = row.spans.split(",") if row.spans else []
        assert [span for span in reported if span in expected] == expected
        # The strict pattern treats two adjacent card numbers as one invalid match; the job correctly detects each one.
        for _, start, end in (
            span.split(":") for span in reported if span not in expected
        ):
            assert plain.spans(texts[row.doc_id][int(start) : int(end)], forms) == [
                ("card", 0, 16)
            ]


def test_pipeline_applies_every_stage(spark, folder, texts, model_path):
    quality_rows = corpus_jobs.evaluate_quality(spark, folder).collect()
    filtered_docs = [
        (row.doc_id, texts[row.doc_id]) for row in quality_rows if row.kept
    ]
    deduped_ids = [
        key
        for key, _, component in plain.cluster_near_duplicates(filtered_docs, 5, 0.8)
        if key == component
    ]
    overlaps = plain.compute_contamination(
        [texts[key] for key in deduped_ids],
        read(folder, "benchmark", "item_id", "text"),
    )
    clean_ids = [
        key
        for key, (*_, contaminated) in zip(deduped_ids, overlaps, strict=True)
        if not contaminated
    ]
    masked = {key: re.sub("[0-9a-f]{16,}", "[SECRET]", texts[key]) for key in clean_ids}
    assert len(texts) > len(filtered_docs) > len(deduped_ids) > len(
        clean_ids
    ) and "[SECRET]" in "".join(masked.values())

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = [(key, tokenizer.encode(text)) for key, text in masked.items()]
    assert_rows(corpus_pipeline.run(spark, folder).select("doc_id", "ids"), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, frame, folder, name, stage
):
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept int, id int, row int, ids int"
    rows = [
        (doc_id, text, None, None, None, 1, 2, 3, 4)
        for doc_id, text in enumerate(plain.EDGE_CASE_TEXTS)
    ]
    long_row = (None, plain.generate_prose(1, 100_000), "en", "s", 0, 1, 2, 3, 4)
    input_df = frame(schema, *rows, *rows, long_row)
    result = materialize(stage(spark, input_df, folder))
    if name == "tokenization":
        assert result.count() == input_df.count()
    else:
        assert result.dtypes == input_df.dtypes
        assert {long_row} <= set(map(tuple, result.collect())) <= {*rows, long_row}
    assert stage(spark, materialize(input_df.limit(0)), folder).collect() == []
