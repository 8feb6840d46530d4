"""Cluster error messages by root cause so that each problem is triaged once."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from lakescope.models.glossary import STOP_WORDS, WORD_TO_ENGLISH
from lakescope.operators.components import with_component
from lakescope.operators.exits import payload
from lakescope.operators.joins import lookup
from lakescope.operators.run_health import failed, normalize_message
from lakescope.operators.similarity import cluster_similar_sets
from lakescope.session import materialize

WORDING_SIMILARITY = Fraction(2, 3)
MIN_SHARED_INCIDENTS = 5

# (regex, replacement) pairs that mask details unrelated to the cause of an error:
# Python stack frames and their source lines, JVM stack frames, line breaks, quoted names and paths.
_MASKING_RULES = (
    (
        r'Traceback \(most recent call last\):|\R(\h+)File ".*", line \d+.*(?:\R\1\h.*)*+',
        "",
    ),
    (r"\R\h+(?:at [^\s(]++(?:\(.*\)|,? line \d+)?|\.\.\. \d+ more)\h*+(?=\R|\z)", ""),
    (r"\R", " "),
    (r"""(?U)(?<!\w)(?:"[^"]*"|'[^']*'|`[^`]*`)(?!\w)""", "<text>"),
    (r"(?<!\S)[^\s/\\]*+[/\\]\S*+", "<path>"),
)
# Matches a placeholder, a word, or a single character in scripts written without spaces.
_WORD = r"<\w+>|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}_]+"


def cluster_errors(log: DataFrame, exits: DataFrame) -> DataFrame:
    """Return one row per distinct `error_message` in the failed runs and exits, with its root-cause cluster.

    Messages are first clustered by token similarity after dropping stack frames, masking IDs, numbers, paths and
    quoted names, and translating glossary words to English. These text clusters (`wording`) are then merged if they
    frequently co-occur in an incident: one notebook failing in one scheduled run, as reported by its retries, its
    exit payload and the scheduler. Each cluster is labelled with its most frequent `pattern`.
    """
    reports = materialize(_error_reports(log, exits))
    patterns = materialize(
        reports.groupBy("pattern")
        .agg(count_if("is_failure").alias("uses"))
        .withColumn("tokens", _words(col("pattern")))
        .withColumn("id", sha2("pattern", 224))
    )
    text_clusters = cluster_similar_sets(patterns, WORDING_SIMILARITY)
    text_clusters = materialize(
        text_clusters.select("pattern", "uses", col("component").alias("wording"))
    )
    clustered = with_component(
        text_clusters,
        "wording",
        _same_incident_links(lookup(reports, text_clusters, ["pattern"])),
    )

    top_pattern = F.min(struct(-col("uses"), "pattern"))["pattern"]
    clusters = clustered.groupBy("component").agg(
        top_pattern.alias("cluster_label"), F.sum("uses").alias("cluster_failures")
    )
    messages = (
        reports.filter("is_failure")
        .groupBy("pattern", "error_message")
        .agg(count("*").alias("failures"))
    )
    return lookup(
        messages, lookup(clustered, clusters, ["component"]), ["pattern"]
    ).select(
        substring(sha2("cluster_label", 256), 1, 16).alias("cluster_id"),
        "cluster_label",
        "cluster_failures",
        *messages.columns,
    )


def _error_reports(log: DataFrame, exits: DataFrame) -> DataFrame:
    """Return each message with its incident and pattern. Payload messages inform clustering but not failure counts."""
    incident = when(
        col("pipeline_run_id") != "", struct("pipeline_run_id", "notebook_name")
    ).alias("incident")
    failed_exits = exits.filter(failed()).distinct()
    return (
        log.filter(failed())
        .select(incident, "error_message", lit(True).alias("is_failure"))
        .union(failed_exits.select(incident, "activity_error", lit(True)))
        .union(failed_exits.select(incident, payload().error_message, lit(False)))
        .withColumn("pattern", _message_pattern(coalesce("error_message", lit(""))))
    )


def _message_pattern(message: Column) -> Column:
    for regex, replacement in _MASKING_RULES:
        message = regexp_replace(message, regex, replacement)
    return normalize_message(message)


def _words(pattern: Column) -> Column:
    """Return distinct tokens without stop words, translated via the glossary, or the whole pattern if none remain."""
    glossary = map_from_arrays(
        lit(list(WORD_TO_ENGLISH)), lit(list(WORD_TO_ENGLISH.values()))
    )
    raw_tokens = array_except(
        regexp_extract_all(pattern, lit(_WORD), 0), lit(STOP_WORDS)
    )
    tokens = array_distinct(
        transform(
            raw_tokens, lambda word: coalesce(try_element_at(glossary, word), word)
        )
    )
    return when(size(tokens) > 0, tokens).otherwise(array(pattern))


def _same_incident_links(reports: DataFrame) -> DataFrame:
    """Return pairs of text clusters that co-occur in a majority of each cluster's incidents.

    A qualifying pair must share an incident that `_prefix_filter_incidents` retains for both, so only those
    incidents generate candidate pairs. Each candidate's co-occurrences are then counted over all incidents.
    """
    occurrences = reports.filter(col("incident").isNotNull() & (col("pattern") != ""))
    occurrences = occurrences.select("incident", "wording").distinct()
    totals = (
        occurrences.groupBy("wording")
        .agg(count("*").alias("total"))
        .filter(col("total") >= MIN_SHARED_INCIDENTS)
    )
    totals = totals.withColumn(
        "needed", greatest(floor(col("total") / 2) + 1, lit(MIN_SHARED_INCIDENTS))
    )
    occurrences = materialize(lookup(occurrences, totals, ["wording"], "inner"))
    prefixes = _prefix_filter_incidents(occurrences).select(
        "incident", struct("total", "needed", "wording")
    )
    candidates = (
        prefixes.toDF("incident", "a")
        .join(prefixes.toDF("incident", "b"), "incident")
        .filter((col("a") < col("b")) & (col("a.total") >= col("b.needed")))
        .select("a.wording", col("b.wording").alias("partner"), "b.needed")
        .distinct()
    )
    return (
        candidates.join(occurrences.select("wording", "incident"), "wording")
        .join(
            occurrences.select(col("wording").alias("partner"), "incident"),
            ["partner", "incident"],
        )
        .groupBy("wording", "partner", "needed")
        .agg(count("*").alias("together"))
        .filter(col("together") >= col("needed"))
        .select("wording", "partner")
    )


def _prefix_filter_incidents(df: DataFrame) -> DataFrame:
    """Drop each text cluster's largest incidents (by cluster count), removing fewer than the `needed` overlap."""
    with_sizes = materialize(
        lookup(
            df,
            df.groupBy("incident").agg(count("*").alias("crowd")),
            ["incident"],
            "inner",
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("wording").orderBy(desc("crowd"))
    )
    size_limits = (
        with_sizes.groupBy("wording", "needed", "crowd")
        .count()
        .withColumn("as_crowded", cumulative_count)
        .filter(col("as_crowded") >= col("needed"))
        .groupBy("wording")
        .agg(F.max("crowd").alias("largest_crowd"))
    )
    return lookup(with_sizes, size_limits, ["wording"], "inner").filter(
        col("crowd") <= col("largest_crowd")
    )
