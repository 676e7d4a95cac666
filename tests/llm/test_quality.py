import random

from loadbay.llm.quality import Threshold, judge_quality, keep_good_quality
from tests.helpers import assert_rows, get_executed_plan
from tests.llm import plain

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GOOD_TEXT = plain.generate_prose(1, 120)


def test_counts_match_python_reference(documents):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "#\n", "a\t"], [9, 3, 1, 1], k=size))
        for size in range(120)
    ]
    texts = [*plain.EDGE_CASE_TEXTS, *repetitive]
    expected = [
        (doc_id, *plain.quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        judge_quality(documents(texts)).select("doc_id", *COUNT_COLUMNS), expected
    )


def test_each_rule_flags_low_quality_text(documents):
    # Synthetic low-quality texts, each violating exactly one rule.
    words = GOOD_TEXT.split()
    lines = [" ".join(words[start : start + 6]) for start in range(0, 120, 6)]
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": f"{GOOD_TEXT} {GOOD_TEXT}",
        "word_length": " ".join(word if len(word) < 4 else word * 4 for word in words),
        "symbols": " | ".join(words),
        "few_letters": " ".join(f"the {number}" for number in range(10_000, 10_060)),
        "capitals": GOOD_TEXT.upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "doubled_words": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": "\nread on\nnext page\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    rows = (
        judge_quality(documents([*failing_texts.values(), GOOD_TEXT]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.broken_rules for row in rows] == [[name] for name in failing_texts] + [
        []
    ]
    assert [row.kept for row in rows] == [False] * len(failing_texts) + [True]


def test_ratio_at_threshold_passes(documents):
    rules = [Threshold("symbols", "n_symbols", "n_words", most=0.3)]
    texts = ["# # # d e f g h i j", "# # # # e f g h i j", None]
    assert_rows(
        judge_quality(documents(texts), rules).select("doc_id", "kept"),
        [(0, True), (1, False), (2, True)],
    )


def test_stop_word_rule_skips_unlisted_languages(frame):
    text = " ".join(word for word in GOOD_TEXT.split() if len(word) > 3)
    df = frame("lang string, text string", ("fi", text), ("en", text), (None, text))
    assert_rows(keep_good_quality(df, language="lang").select("lang"), [("fi",)])


def test_long_text_is_counted_without_truncation(documents):
    text = f"{plain.generate_prose(2, 150_000)} {plain.generate_prose(2, 50)}"
    passed_df = judge_quality(documents([text])).filter("kept")
    assert_rows(passed_df.select(*COUNT_COLUMNS), [plain.quality_counts(text)])


def test_handles_duplicates_column_collisions_and_empty_input(frame, documents):
    df = frame(
        "doc_id long, text string, kept string, `n.words` int",
        *[(None, GOOD_TEXT, "mine", 1)] * 2,
    )
    assert_rows(keep_good_quality(df), df)
    assert_rows(judge_quality(df).select("kept", "`n.words`"), [(True, 1)] * 2)
    assert judge_quality(documents([])).collect() == []


def test_plan_has_no_shuffle_or_python_udfs(documents):
    plan = get_executed_plan(judge_quality(documents([GOOD_TEXT])))
    assert not any(operator in plan for operator in ("Exchange", "Python", "InArrow"))
