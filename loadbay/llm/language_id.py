"""Bayesian language identification combining a page's text, markup and URL with other texts from the same host."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.functions.columns import any_of, column
from loadbay.llm import flat
from loadbay.llm.batches import sanitize_text, with_arrow_columns
from loadbay.llm.expressions import extract_host, let, path_of, normalize_host
from loadbay.llm.extraction import extract_main_text
from loadbay.llm.language_model import UNDETERMINED, LanguageModel
from loadbay.operators.joins import lookup

# Country-code TLDs, grouped by primary language.
SUFFIX_LANGUAGES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

# `PRIOR_STRENGTH` is the pseudo-count, in texts, of both a parent group's prior and the assumed `HINT_ACCURACY`.
PRIOR_STRENGTH, HINT_ACCURACY = 5.0, 0.8

_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\s[^<>]*?(?<![\w-])lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def identify_page_languages(
    pages: DataFrame,
    model: LanguageModel,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Run `identify_languages` on the main text of web pages.

    The hints are the language declared in the markup, the TLD's language, and a language code at the start of the URL
    path. The prior is smoothed hierarchically from TLD to domain to host. A null URL or HTML gives less evidence.
    """
    host = F.nullif(normalize_host(extract_host(column(url))), F.lit(""))
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract(column(html), pattern, 1), F.lit(""))
            for pattern in _DECLARED_LANGUAGE_PATTERNS
        )
    )
    features = pages.select(
        column(key).alias("id"),
        column(url).alias("url"),
        column(html).alias("html"),
        F.lower(declared).alias("declared"),
        host.alias("host"),
    )
    tld = F.substring_index("host", ".", -1)
    tld_hint = F.coalesce(
        *(
            F.when(tld.isin(codes.split()), language)
            for language, codes in SUFFIX_LANGUAGES.items()
        )
    )
    path_hint = F.lower(
        F.regexp_extract(
            path_of(F.col("url")), r"^/([A-Za-z]{2})(?:[-_][A-Za-z]{2})?(?:/|$)", 1
        )
    )
    hints = [F.col("declared"), tld_hint, path_hint]
    groups = [tld, F.regexp_extract("host", _DOMAIN, 1), F.col("host")]
    predictions = identify_languages(
        extract_main_text(features), model, key="id", hints=hints, groups=groups
    )
    return predictions.withColumnRenamed("id", key)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    key: str = "doc_id",
    text: str = "text",
    hints: Sequence[Column] = (),
    groups: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's `key`, most likely `language`, its `probability`, and the text-only prediction `text_language`.

    The posterior is the product of the text likelihood, the likelihood of each of the language `hints`, and a prior.
    Hint accuracy is estimated from the corpus. The prior comes from the other texts in the row's `groups`, which are
    ordered from coarsest to finest, with each level smoothed towards the previous one.

    Null groups are ignored, as are hints that are null or unknown to the model. A text that is null or has no letters
    gets a null `text_language` and is classified from the remaining evidence; with none, it is `und` with probability
    0. A text that resembles none of the model's languages is also `und`. Ties are broken alphabetically. Duplicate
    rows are each counted and returned, and other columns are ignored.
    """
    labels = [*model.languages, UNDETERMINED]
    hint_cols = [f"hint_{index}" for index in range(len(hints))]
    group_cols = [f"group_{level}" for level in range(len(groups))]
    features = documents.select(
        column(key).alias("id"),
        sanitize_text(text).alias("text"),
        *(
            _language_index(hint, model.languages).alias(name)
            for name, hint in zip(hint_cols, hints, strict=True)
        ),
        *(group.alias(name) for name, group in zip(group_cols, groups, strict=True)),
    )
    scored = materialize(_with_text_scores(features, model).drop("text"))
    has_text = F.exists("scores", lambda score: score != 0)
    votes_df = scored.withColumn(
        "votes", F.when(has_text, _softmax(F.col("scores"))).otherwise(F.col("scores"))
    )

    corpus_counts, confusion_matrices = _corpus_counts(votes_df, hint_cols, len(labels))
    df = votes_df
    prior = F.lit(((corpus_counts + 1) / (corpus_counts + 1).sum()).tolist())
    for level, name in enumerate(group_cols):
        df = lookup(
            df,
            votes_df.groupBy(name).agg(
                _sum_votes(len(labels)).alias(f"totals_{level}")
            ),
            [name],
        )
        prior = _smoothed_group_prior(prior, F.col(f"totals_{level}"))
    log_joint = F.zip_with("scores", prior, lambda score, prob: score + F.log(prob))
    for name, confusion in zip(hint_cols, confusion_matrices, strict=True):
        log_joint = F.zip_with(
            log_joint,
            _hint_log_likelihoods(confusion)[F.col(name)],
            lambda acc, x: acc + x,
        )

    def predict_language(scores_col: str) -> Column:
        return F.lit(labels)[F.array_position(scores_col, F.array_max(scores_col)) - 1]

    evidence_flags = [F.col(name) > 0 for name in hint_cols] + [
        F.array_max(f"totals_{n}") > 0 for n in range(len(groups))
    ]
    has_evidence = any_of([has_text, *evidence_flags])
    return df.withColumn("posterior", _softmax(log_joint)).select(
        F.col("id").alias(key),
        F.when(has_evidence, predict_language("posterior"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        F.when(has_evidence, F.round(F.array_max("posterior"), 6))
        .otherwise(0.0)
        .alias("probability"),
        F.when(has_text, predict_language("scores")).alias("text_language"),
    )


def _language_index(language: Column, languages: Sequence[str]) -> Column:
    """Return the 1-based index of `language` in `languages`, or 0 if it is null or unknown."""
    return F.coalesce(
        F.array_position(F.lit(list(languages)).cast("array<string>"), language),
        F.lit(0),
    ).cast("int")


def _with_text_scores(df: DataFrame, model: LanguageModel) -> DataFrame:
    def score_batch(texts):
        scores = model.log_likelihoods(texts)
        return [
            flat.to_lists(scores.ravel(), np.arange(len(texts) + 1) * scores.shape[1])
        ]

    return with_arrow_columns(df, [F.col("text")], "scores array<double>", score_batch)


def _softmax(scores: Column) -> Column:
    def exponentiate(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: F.transform(
                logits, lambda logit: F.exp(logit - max_logit)
            ),
        )

    def normalize(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total,
            lambda denominator: F.transform(
                weights, lambda weight: weight / denominator
            ),
        )

    return let(let(scores, exponentiate), normalize)


def _sum_votes(num_labels: int) -> Column:
    return F.array(
        *(F.sum(F.col("votes")[language_index]) for language_index in range(num_labels))
    )


def _corpus_counts(
    df: DataFrame, hints: Sequence[str], num_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return corpus vote totals and a confusion matrix per hint, collecting only a few values per language pair."""
    exploded = df.select(
        "votes", F.posexplode(F.array(F.lit(0), *hints)).alias("hint", "named")
    )
    totals = np.zeros((len(hints) + 1, num_labels, num_labels))
    for hint_index, language_index, votes in (
        exploded.groupBy("hint", "named").agg(_sum_votes(num_labels)).collect()
    ):
        totals[hint_index, language_index] = votes
    return totals[0, 0], totals[1:, 1:]


def _hint_log_likelihoods(confusion: np.ndarray) -> Column:
    """Return a lookup table of `log P(hint = n | language)` by `n` and language. Row 0 (no hint) is all zeros."""
    num_languages = len(confusion)
    prior = np.full(
        confusion.shape, (1 - HINT_ACCURACY) / max(num_languages, 1)
    ) + HINT_ACCURACY * np.eye(num_languages, num_languages + 1)
    likelihoods = (confusion + PRIOR_STRENGTH * prior) / (
        confusion.sum(axis=0) + PRIOR_STRENGTH
    )
    return F.lit([[0.0] * (num_languages + 1), *np.log(likelihoods).tolist()])


def _smoothed_group_prior(parent_prior: Column, totals: Column) -> Column:
    """Return the group's leave-one-out language distribution, smoothed towards `parent_prior`."""
    other_votes = F.zip_with(
        F.coalesce(totals, "votes"),
        "votes",
        lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
    )
    return _softmax(
        F.zip_with(
            other_votes,
            parent_prior,
            lambda votes, prob: F.log(votes + PRIOR_STRENGTH * prob),
        )
    )
