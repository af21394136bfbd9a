"""URL filtering in pure Spark SQL, using a few host and path rules and a block list of any size."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.bloom import BlockedBloom
from logloom.llm.frames import unwrap_rows, wrap_rows
from logloom.operators.barrier import with_struct_fields
from logloom.operators.joins import lookup_join
from logloom.workspace import materialize

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters, and
    duplicate or trailing slashes. The host is lowercased and the query parameters are sorted.
    """
    host = F.regexp_replace(
        _extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = F.regexp_replace(_extract_url_part(url, 2), r"/\.?(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to pages.

    Both inputs need a ``url`` column. The longest matching rule applies, with ties broken by rule
    order. If no rule matches, a page is blocked when its canonical URL is on the block list. A
    Bloom filter rules out most pages map-side; the rest are checked against the list in a hash
    join that splits skewed URLs.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such URLs are
    ignored in the block list. Each page row produces one output row, even if its URL is duplicated
    in either input. Added columns overwrite any with the same name. Either input may be empty.
    """
    canonical = canonical_url(F.col("url")).alias("canonical_url")
    blocked_urls = materialize(
        block_list.select(canonical)
        .dropna()
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    url = F.col("url")
    parts = F.struct(
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        canonical,
    )
    parsed = with_struct_fields(wrap_rows(pages, url=url), parts)
    bloom = BlockedBloom.of(blocked_urls, "canonical_url", bits_per_key)
    candidates, unlisted = bloom.split(parsed, F.col("canonical_url"))
    candidates = candidates.withColumn(
        "spread", F.xxhash64(F.col("row").cast("string"))
    )
    joined = lookup_join(
        candidates, blocked_urls, ["canonical_url"], "left", ["spread"], hashed=True
    )

    rule = _longest_matching_rule(rules)
    is_listed = F.col("listed").isNotNull()
    classified = joined.unionByName(unlisted, allowMissingColumns=True).withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(
                rule["verdict"], F.when(is_listed, "block").otherwise("allow")
            ),
            "listed": is_listed,
        }
    )
    return unwrap_rows(
        classified, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(*matches, F.lit(None).cast("STRUCT<name STRING, verdict STRING>"))


def _extract_host(url: Column) -> Column:
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
