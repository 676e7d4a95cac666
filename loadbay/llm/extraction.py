"""Main text extraction for web pages, using wrapper induction over pages from the same host."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.folders import materialize
from loadbay.functions.columns import column, columns
from loadbay.llm.batches import sanitize_text, with_streamed_arrow_columns
from loadbay.llm.expressions import extract_host
from loadbay.llm.html_tree import Node, parse_html
from loadbay.llm.scratch import broadcast_if_small, scratch
from loadbay.llm.wrappers import (
    CONSTANT_SHARE,
    FEW_PAGES,
    Extraction,
    Template,
    extract_site_pages,
    find_text_occurrences,
)
from loadbay.operators.joins import lookup

PAGES_PER_WRAPPER = 48

_OCCURRENCES_SCHEMA = "digest binary, sightings array<struct<key: long, place: long, chars: long, is_title: boolean>>"


def extract_main_text(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    pages_per_wrapper: int = PAGES_PER_WRAPPER,
) -> DataFrame:
    """Replace the `html` column with the main `text`, its `n_blocks` and the number of dropped `n_template_blocks`.

    Pages from the same host are aligned. Text that is constant across them is the template, and the region with most
    of the varying prose is the content. Menus, ads and comments also vary, and are removed based on their markup or
    link density. Blocks keep their order and are separated by a blank line.

    Hosts with more than `pages_per_wrapper` pages are salted into groups of about that size, so no task gets a whole
    large host. Constant text and near-duplicate pages are detected beforehand across all of the host's pages. Only
    hashes and compressed parse trees are shuffled.

    A null or empty page yields an empty string. Extraction uses markup alone when there is nothing to compare against:
    the page has no host, is its host's only page, or all the pages are duplicates. Duplicate rows are preserved, and
    existing columns with the same names as the output columns are replaced.
    """
    host = extract_host(column(url))
    page_counts_df = (
        pages.select(host.alias("host")).filter("host != ''").groupBy("host").count()
    )
    large_hosts_df = materialize(
        page_counts_df.filter(F.col("count") > pages_per_wrapper)
    )
    host_pages_df = pages.select(host.alias("host"), column(html).alias("html"))
    templates_df = _infer_templates(
        host_pages_df.join(broadcast_if_small(large_hosts_df), "host", "left_semi"),
        large_hosts_df,
    )

    passthrough_cols = pages.drop(html, *Extraction._fields).columns
    wrapped_df = pages.select(
        F.struct(*columns(passthrough_cols)).alias("row"),
        host.alias("host"),
        column(html).alias("tree"),
    )
    trees_df = with_streamed_arrow_columns(
        wrapped_df, sanitize_text("tree"), "tree binary", _parse_and_serialize
    )
    # Hash all columns so that even duplicate pages with the same URL are spread across groups by their ids.
    row_hash = F.xxhash64(F.col("row").cast("string"), "tree")
    n_groups = F.coalesce(F.ceil(F.col("count") / pages_per_wrapper), F.lit(1))
    salt = F.when(F.col("host") == "", row_hash).otherwise(F.pmod(row_hash, n_groups))

    result_schema = StructType.fromDDL(
        "text string, n_blocks long, n_template_blocks long"
    )
    return (
        lookup(trees_df, templates_df, ["host"])
        .select("row", "tree", "host", salt.alias("cohort"), *Template._fields)
        .groupBy("host", "cohort")
        .applyInArrow(
            _extract_page_group, StructType([wrapped_df.schema["row"], *result_schema])
        )
        .select("row.*", *result_schema.names)
    )


def _infer_templates(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add the `Template` columns that `extract_site_pages` would infer from all `pages(host, html)` of each host."""
    with scratch() as persist:
        parsed_df = with_streamed_arrow_columns(
            pages.toDF("host", "sightings"),
            sanitize_text("sightings"),
            _OCCURRENCES_SCHEMA,
            _collect_occurrences,
        )
        deduplicated_df = persist(parsed_df.dropDuplicates(["host", "digest"]))
        page_counts_df = persist(
            deduplicated_df.groupBy("host").agg(F.count("*").alias("pages"))
        )
        occurrences_df = deduplicated_df.select("host", F.inline("sightings"))

        min_count = F.greatest(
            F.lit(2),
            F.least("pages", F.lit(FEW_PAGES)),
            F.ceil(CONSTANT_SHARE * F.col("pages")),
        )
        key_counts_df = lookup(
            occurrences_df.groupBy("host", "key").count(), page_counts_df, ["host"]
        )
        constants_df = persist(
            key_counts_df.filter(F.col("count") >= min_count).select(
                "host", "key", "count"
            )
        )

        position_stats_df = (
            lookup(occurrences_df, constants_df, ["host", "key"])
            .groupBy("host", "place")
            .agg(
                F.sum("chars").alias("chars"),
                F.sum(F.when(F.isnull("count"), F.col("chars")).otherwise(0)).alias(
                    "changing"
                ),
                F.bool_and("is_title").alias("is_title"),
            )
        )
        is_coincidental = (F.col("pages") < FEW_PAGES) & (
            F.col("changing") > 0
        ) | F.col("is_title")
        varying_chars = F.when(is_coincidental, F.col("chars")).otherwise(
            F.col("changing")
        )
        body_stats = F.max(F.struct(varying_chars.alias("varying"), "chars"))
        are_near_duplicates = (10 * F.sum(varying_chars) < F.sum("chars")) | (
            2 * body_stats["varying"] < body_stats["chars"]
        )
        host_stats_df = (
            lookup(position_stats_df, page_counts_df, ["host"])
            .groupBy("host", "pages")
            .agg(are_near_duplicates.alias("are_reprints"))
        )
        constants_by_host = hosts.join(
            constants_df.drop("count"), "host", "left"
        ).groupBy(*hosts.columns)
        return materialize(
            constants_by_host.agg(F.collect_list("key").alias("constants")).join(
                host_stats_df, "host"
            )
        )


def _collect_occurrences(pages: pa.Array) -> list[pa.Array]:
    digests, occurrences = [], []
    for tree in map(parse_html, pages.to_pylist()):
        digests.append(blake2b(json.dumps(tree).encode(), digest_size=16).digest())
        occurrences.append(find_text_occurrences(tree))
    occurrence_type = pa.struct(
        {
            "key": pa.int64(),
            "place": pa.int64(),
            "chars": pa.int64(),
            "is_title": pa.bool_(),
        }
    )
    return [
        pa.array(digests, pa.binary()),
        pa.array(occurrences, pa.list_(occurrence_type)),
    ]


def _parse_and_serialize(pages: pa.Array) -> list[pa.Array]:
    trees = (
        json.dumps(parse_html(page), ensure_ascii=False) for page in pages.to_pylist()
    )
    return [pa.array([zlib.compress(tree.encode(), 1) for tree in trees], pa.binary())]


def _deserialize_node(fields: list) -> Node:
    tag, name, role, children, text, link_chars = fields
    return Node(
        tag,
        name,
        role,
        [_deserialize_node(child) for child in children],
        text,
        link_chars,
    )


def _extract_page_group(cohort: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align distinct pages in a deterministic order, in batches since duplicates can make a group arbitrarily large."""
    for batch in cohort:
        trees = batch["tree"].to_pylist()
        distinct_trees = sorted(set(trees))
        template = Template(*(batch[name][0].as_py() for name in Template._fields))
        pages = [
            _deserialize_node(json.loads(zlib.decompress(tree)))
            for tree in distinct_trees
        ]
        extractions = extract_site_pages(pages, template if template.pages else None)
        extraction_by_tree = dict(zip(distinct_trees, extractions, strict=True))
        result_cols = zip(*(extraction_by_tree[tree] for tree in trees), strict=True)
        yield pa.record_batch(
            [batch["row"], *map(pa.array, result_cols)], ["row", *Extraction._fields]
        )
