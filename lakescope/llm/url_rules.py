"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from lakescope.operators.joins import lookup

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return (page_id, url, host, path, rule, verdict) for every row of `pages` (page_id, url).

    A row of `rules` (host, path, verdict) matches URLs on its host or any subdomain whose path starts with the
    rule's path. Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
    equi-joined to the rules on the first `prefix_bytes` of their SHA-256 and then verified against the full digest,
    so the rule list can be any size. The longest rule takes precedence, then the longer host, then `block`.

    Unmatched URLs, including null or malformed ones, get a null rule and the `default` verdict. Duplicate pages
    are preserved and duplicate rules have no effect. A rule with a null path matches every path; rules with no
    host or an unknown verdict are ignored. Empty `pages` produces empty output; other columns are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS)).select(
        translate("host", _UPPER_CASE, _UPPER_CASE.lower()).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    host_labels = split("host", r"\.")
    # Collect the rules' distinct (host label count, path length) pairs. Their number is bounded by the longest rule.
    rule_shapes = sorted(
        map(list, rules.select(size(host_labels), length("path")).distinct().collect())
    )
    label_count = col("form")[0]
    path_length = col("form")[1]

    def compute_digest(host: Column, path: Column) -> Column:
        return unhex(sha2(concat(host, lit("#"), path), 256))

    urls = pages.select(
        "page_id",
        "url",
        host_of(col("url")).alias("host"),
        path_of(col("url")).alias("path"),
    )
    host_suffix = array_join(F.slice(host_labels, -label_count, label_count), ".")
    url_digests = (
        urls.withColumn(
            "form",
            explode(from_json(lit(json.dumps(rule_shapes)), "array<array<int>>")),
        )
        .filter((label_count <= size(host_labels)) & (path_length <= length("path")))
        .select(
            "host",
            "path",
            compute_digest(host_suffix, left("path", path_length)).alias("digest"),
        )
    )
    precedence = struct(
        (length("host") + length("path")).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        concat("host", "path").alias("rule"),
    )
    rule_digests = rules.select(
        compute_digest(col("host"), col("path")).alias("listed"),
        precedence.alias("precedence"),
    )
    candidates = url_digests.join(
        rule_digests,
        substring("digest", 1, prefix_bytes) == substring("listed", 1, prefix_bytes),
    )
    verified_precedence = when(col("digest") == col("listed"), col("precedence"))
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(verified_precedence).alias("winner")
    )
    return lookup(urls, best_matches, ["host", "path"]).select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
