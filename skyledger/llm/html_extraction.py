"""Main-text extraction from web pages, with a wrapper inferred for each host.

Pages are read twice. Inference shuffles only their structure, never the full HTML. Each host's
wrappers are merged by tree aggregation in groups of bounded size, so even a skewed host with a
third of the crawl is spread across the cluster. Grouping and merge order are derived from content,
which makes the wrappers independent of how the input is partitioned.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import wrappers
from skyledger.llm.articles import extract_article_blocks, build_page_wrapper
from skyledger.llm.batches import rebatch
from skyledger.llm.frames import text_or_empty
from skyledger.llm.html_blocks import parse_page
from skyledger.llm.tasks import Batches, annotate, map_batches, valid_text
from skyledger.operators.joins import join_lookup
from skyledger.storage.scratch import checkpoint, materialize_to_parquet


def infer_wrappers(pages: DataFrame, group_pages: int = 128) -> DataFrame:
    """Return one row per ``host`` with its pages' merged ``wrapper``, for ``wrappers.loads``.

    About ``group_pages`` pages, or partial wrappers, are merged at a time.
    """
    if group_pages < 2:
        raise ValueError("group_pages must be at least 2")
    with_host = pages.select(
        _host(), "html", F.xxhash64("page_id", "url").alias("draw")
    )
    groups_per_host = F.ceil(F.count("*") / group_pages).alias("groups")
    large_hosts = checkpoint(
        with_host.groupBy("host").agg(groups_per_host).filter(F.col("groups") > 1)
    )
    n_groups = large_hosts.agg(F.max("groups")).first()[0] or 1

    def build_wrappers(texts: pa.Array) -> list[pa.Array]:
        serialized = (
            wrappers.dumps(build_page_wrapper(parse_page(page)))
            for page in texts.to_pylist()
        )
        return [pa.array(serialized, pa.string())]

    page_wrappers = annotate(
        with_host,
        valid_text("html"),
        build_wrappers,
        "wrapper string",
        ["host", "draw"],
    )
    salt = F.pmod("draw", F.coalesce("groups", F.lit(1)))
    partials = _merge_wrapper_groups(
        join_lookup(page_wrappers, large_hosts, ["host"], "left").withColumn(
            "group", salt
        )
    )
    while n_groups > 1:
        n_groups = -(-n_groups // group_pages)
        partials = _merge_wrapper_groups(
            partials.withColumn("group", F.col("group") % n_groups)
        )
    return materialize_to_parquet(partials.select("host", "wrapper"))


def extract_main_text(
    pages: DataFrame, site_wrappers: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    The text is the headline and the article's blocks, one per line, without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, markup and reader comments. Entities are
    decoded and whitespace within a block is collapsed. Pass ``site_wrappers`` to reuse wrappers
    from an earlier crawl; by default they are inferred from these pages.

    A null page, or one without an article, yields an empty string. Pages without a usable URL are
    grouped under one host, and a page whose host has no wrapper uses one built from that page
    alone. Pages are never truncated, duplicate rows are each extracted, and other columns are
    ignored.
    """
    if site_wrappers is None:
        site_wrappers = infer_wrappers(pages)
    with_host = pages.select("page_id", "url", valid_text("html"), _host())
    joined = join_lookup(with_host, site_wrappers, ["host"], "left").drop("host")
    schema = joined.select("page_id", "url", F.col("html").alias("text")).schema
    return map_batches(joined, _extract_text_batches, schema)


def _host() -> Column:
    host_pattern = (
        r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?+([^/?#:\s]*)"
    )
    return F.lower(F.regexp_extract(text_or_empty("url"), host_pattern, 1)).alias(
        "host"
    )


def _merge_wrapper_groups(partials: DataFrame) -> DataFrame:
    """Merge the distinct wrappers of each host and group in a streaming pass over sorted rows."""
    columns = ["host", "group", "wrapper"]
    ordered = (
        partials.select(*columns)
        .repartition("host", "group")
        .sortWithinPartitions(*columns)
    )
    return map_batches(
        ordered, _merge_wrapper_batches, "host string, group long, wrapper string"
    )


def _merge_wrapper_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in rebatch(batches, "wrapper") for row in batch.to_pylist())
    for (host, group), group_rows in groupby(
        rows, lambda row: (row["host"], row["group"])
    ):
        partials = (
            wrappers.loads(text)
            for text, _ in groupby(row["wrapper"] for row in group_rows)
        )
        merged = next(partials)
        for partial_wrapper in partials:
            wrappers.generalise(merged, partial_wrapper)
        wrapper = wrappers.dumps(merged)
        yield pa.record_batch({"host": [host], "group": [group], "wrapper": [wrapper]})


def _extract_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    load_wrapper = lru_cache(maxsize=128)(wrappers.loads)

    def extract_text(page: str, wrapper: str | None) -> str:
        return "\n".join(
            extract_article_blocks(page, load_wrapper(wrapper) if wrapper else None)
        )

    for batch in rebatch(batches, "html"):
        texts = map(
            extract_text, batch["html"].to_pylist(), batch["wrapper"].to_pylist()
        )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
