"""Filter URLs using rules, plus trust and distrust scores propagated from those rules over the host link graph.

Trust is personalized PageRank from the trusted hosts along outgoing links. Distrust starts from the blocked hosts and
follows links in reverse, since a host controls its outgoing links but not its incoming ones. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.frames import union_all
from loadbay.functions.columns import column, columns
from loadbay.llm.expressions import extract_host, lower_ascii, path_of, normalize_host
from loadbay.llm.scratch import scratch
from loadbay.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

# Words that flag a host as spam when they appear as a whole word anywhere in its name.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_UNRENDERED = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)"
_LINKED_HOST = (
    r"""(?i)<a(?![^<>]*\srel\s*=\s*["']?[\w\s]*?\b(?:nofollow|sponsored|ugc)\b)"""
    r"""(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>\\]+)"""
)


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Each seed starts with a score of 1 and propagates a `damping` fraction of it, split evenly across its links.
    Iteration stops once the total score left to propagate across all hosts is below `tolerance`. A host is blocked if
    its distrust is at least `block_from` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    block_from: float = 0.1

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be at least 0 and below 1, and tolerance above 0"
            )

    def is_settled(self, total_delta: float) -> bool:
        """Return whether, given the last iteration's `total_delta`, all later iterations add less than `tolerance`."""
        return total_delta * self.damping / (1 - self.damping) < self.tolerance


DEFAULT_PROPAGATION = PropagationConfig()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    url: str = "url",
    html: str = "html",
    seeds: DataFrame | None = None,
    spam_words: Sequence[str] = SPAM_WORDS,
    propagation: PropagationConfig = DEFAULT_PROPAGATION,
) -> DataFrame:
    """Replace `html` with each page's `host`, `path`, longest matching `rule`, `verdict`, `trust` and `distrust`.

    The verdict comes from the matching rule, falling back to the host's scores. A host is a seed if the rules give most
    of its pages the same verdict, if its name contains one of `spam_words`, or if it is in `seeds(host, verdict)`,
    which can be arbitrarily large.

    A null URL, or one without `://`, gets an empty host and path and is allowed. Null HTML has no links. Ties between
    equally long rules resolve to block, while ties between trust and distrust resolve to allow. Duplicate rows are kept
    but their links count once, and existing columns with the output names are replaced. Only hosts and URLs are
    shuffled, never the HTML.
    """
    output_cols = ["host", "path", "rule", "verdict", "trust", "distrust"]
    url_parts = [
        extract_host(column(url)).alias("host"),
        path_of(column(url)).alias("path"),
    ]
    pages_with_rules = (
        pages.select(
            F.struct(*columns(pages.drop(html, *output_cols).columns)).alias("row"),
            *url_parts,
        )
        .withColumns(
            {
                "site": normalize_host(F.col("host")),
                "fit": _longest_matching_rule(rules, F.col("host"), F.col("path")),
            }
        )
        .select("row", "host", "path", "site", "fit.rule", "fit.verdict")
    )
    all_seeds = union_all(
        [
            _build_seeds(pages_with_rules, spam_words),
            *([] if seeds is None else [seeds.select("host", "verdict")]),
        ]
    )
    scores = propagate_trust(
        extract_host_links(pages, url=url, html=html), all_seeds, propagation
    )
    scored = lookup(
        pages_with_rules, scores.withColumnRenamed("host", "site"), ["site"]
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= propagation.block_from) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.withColumn("verdict", verdict).select("row.*", *output_cols)


def extract_host_links(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return distinct `(source, target)` host pairs for external links, skipping `nofollow`, `sponsored` and `ugc`."""
    targets = F.regexp_extract_all(
        F.regexp_replace(column(html), _UNRENDERED, ""), F.lit(_LINKED_HOST), 1
    )
    raw_links = pages.select(
        extract_host(column(url)).alias("source"),
        F.explode(F.array_distinct(targets)).alias("target"),
    )
    links = raw_links.select(
        *(
            normalize_host(lower_ascii(F.col(name))).alias(name)
            for name in raw_links.columns
        )
    )
    return links.filter("source != target AND source != '' AND target != ''").distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = DEFAULT_PROPAGATION,
) -> DataFrame:
    """Return `(host, trust, distrust)` for hosts reachable from `seeds(host, verdict)` over `links(source, target)`.

    Links must be distinct. Both scores propagate in the same iterations. Each iteration propagates only the previous
    one's score deltas and is materialized to the shared folder. For high-degree hosts, incoming scores are aggregated
    before the shuffle, and adaptive query execution splits their links across tasks.
    """
    with scratch() as materializer:
        directions = F.array(
            F.struct(
                F.lit(ALLOW).alias("verdict"),
                F.col("source").alias("host"),
                F.col("target").alias("next"),
            ),
            F.struct(
                F.lit(BLOCK).alias("verdict"),
                F.col("target").alias("host"),
                F.col("source").alias("next"),
            ),
        )
        edges = materializer(links.select(F.inline(directions)))
        out_degrees = materializer(edges.groupBy("verdict", "host").count())
        deltas = [
            materializer(
                seeds.select("verdict", "host")
                .dropna()
                .distinct()
                .withColumn("score", F.lit(1.0))
            )
        ]
        while not propagation.is_settled(
            deltas[-1].select(F.sum("score")).first()[0] or 0
        ):
            share = propagation.damping * F.col("score") / F.col("count")
            contributions = (
                deltas[-1]
                .join(out_degrees, ["verdict", "host"])
                .select("verdict", "host", share.alias("share"))
            )
            next_delta = (
                lookup(edges, contributions, ["verdict", "host"], "inner")
                .groupBy("verdict", "next")
                .sum("share")
            )
            deltas.append(materializer(next_delta.toDF("verdict", "host", "score")))

        def sum_scores(verdict: str) -> Column:
            return F.round(
                F.sum(
                    F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0)
                ),
                9,
            )

        by_host = union_all(deltas).groupBy("host")
        return materialize(
            by_host.agg(
                sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
            )
        )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict must be '{ALLOW}' or '{BLOCK}', not {rule.verdict!r}"
            )
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _build_seeds(pages: DataFrame, spam_words: Sequence[str]) -> DataFrame:
    def when_majority(verdict: str) -> Column:
        return F.when(
            2 * F.count_if(F.col("verdict") == verdict) > F.count("*"), verdict
        )

    hosts = (
        pages.filter("site != ''")
        .groupBy("site")
        .agg(F.coalesce(when_majority(ALLOW), when_majority(BLOCK)).alias("verdict"))
    )
    is_spam = F.arrays_overlap(
        F.split("site", "[^a-z]+"), F.lit(list(spam_words)).cast("array<string>")
    )
    return hosts.select(
        "site", F.when(is_spam, BLOCK).otherwise(F.col("verdict"))
    ).toDF("host", "verdict")
