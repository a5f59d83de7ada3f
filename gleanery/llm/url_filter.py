"""Judging URLs by a few rules and by a blocklist of any size, with built-in functions only.

A blocked Bloom filter of the list clears most URLs where they lie. Only its possible hits are
shuffled, into an exact hash join with the list that removes the false positives.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from gleanery.functions.once import evaluate_once
from gleanery.llm.bloom import MAX_BLOCKS, BloomFilter
from gleanery.llm.urls import canonical_url, url_host, url_path
from gleanery.operators.joins import lookup_join
from gleanery.runtime.frames import unique_column_name
from gleanery.runtime.scratch import stage


class UrlRule(NamedTuple):
    """A verdict for a lower-case host and its subdomains, where the path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``is_listed``, ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    A URL is listed if a ``url`` of the blocklist has the same canonical form. The longest rule that
    fits gives the verdict, the first such on a tie. Without one, a listed URL is blocked and any
    other is allowed. ``max_blocks`` bounds the Bloom filter and doesn't change the result.

    A null URL, or one without ``://``, has an empty host and path and is allowed; in the list it is
    ignored. All rows stay, repeated ones too, and an empty list blocks nothing. Added columns
    replace input columns of the same names.
    """
    marked = flag_blocklisted(pages, blocklist, max_blocks)
    marked = marked.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    ordered = sorted(rules, key=lambda rule: -len(rule.name))
    names = (when(_fits(rule), rule.name) for rule in ordered)
    verdicts = (when(_fits(rule), rule.verdict) for rule in ordered)
    by_list = when(col("is_listed"), "block").otherwise("allow")
    no_rule = lit(None).cast("string")
    return marked.withColumns(
        {"rule": coalesce(*names, no_rule), "verdict": coalesce(*verdicts, by_list)}
    )


def _fits(rule: UrlRule) -> Column:
    is_on_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    return is_on_host & col("path").startswith(rule.path)


def flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add ``is_listed``: whether the canonical form of the ``url`` is that of one in the list."""
    url, maybe, found = (
        unique_column_name(stem, pages) for stem in ("canonical", "maybe", "found")
    )
    canonical = evaluate_once(canonical_url(col("url")))
    listed = stage(blocklist.select(canonical.alias(url)).dropna().distinct())
    bloom = BloomFilter.build(listed, url, max_blocks)
    probed = bloom.mark(pages.withColumn(url, canonical), url, maybe)

    entries = listed.withColumn(found, lit(True))
    checked = lookup_join(
        probed.filter(col(maybe)), entries, url, "left", strategy="shuffle_hash"
    )
    together = (
        probed.filter(~col(maybe)).withColumn(found, lit(False)).unionByName(checked)
    )
    return together.withColumn("is_listed", coalesce(found, lit(False))).drop(
        url, maybe, found
    )
