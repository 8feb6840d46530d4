"""As-of join: match each fact to the dimension version that was valid at its event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    col,
    collect_list,
    explode,
    length,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lakescope.operators.history import VERSION_ORDER
from lakescope.operators.joins import lookup, top_n_per_key
from lakescope.operators.ordered import OrderedGroups, max_before, position
from lakescope.operators.scd2 import Dimension, all_not_null
from lakescope.session import materialize

SHORT_HISTORY_THRESHOLD = 128


def with_valid_version(
    facts: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    time_col: str,
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add a `version` struct and a `match_status` to each row of `facts`.

    Versions may overlap or have gaps; the latest valid version is selected. Null keys never match. The
    status is `no_time`, `unknown_key`, `no_version` or `matched`.

    A key with up to `short_history` versions is joined as a single row containing an array of them. A longer history
    is flattened into a non-overlapping timeline, which is usually small enough to join the same way. Otherwise, it
    is merged with its facts in time order. None of these strategies causes fact rows to fan out.
    """
    keys = list(dimension.keys)
    event_time = col(time_col)
    versions = _candidate_versions(history, dimension)
    spans_by_key = materialize(
        _listed(
            versions,
            keys,
            col("version.valid_from"),
            col("version.valid_to"),
            short_history,
        )
    )
    merged = None
    if not (long_history_keys := _long_history_keys(spans_by_key)).isEmpty():
        timeline = _build_timeline(
            materialize(lookup(versions, long_history_keys, keys, "left_semi")), keys
        )
        timeline_spans = _listed(
            timeline, keys, col("at"), lit(None).cast("timestamp_ntz"), short_history
        )
        spans_by_key = materialize(
            spans_by_key.filter("not is_long").union(timeline_spans)
        )
        if not (long_history_keys := _long_history_keys(spans_by_key)).isEmpty():
            merged = _merge(
                materialize(lookup(facts, long_history_keys, keys, "inner")),
                timeline,
                keys,
                time_col,
            )

    valid_spans = F.filter(
        "spans",
        lambda span: (span.start <= event_time)
        & (span.end.isNull() | (event_time < span.end)),
    )
    matched = (
        lookup(facts, spans_by_key, keys)
        .withColumn("version", array_max(valid_spans)["version"])
        .drop("spans")
    )
    if merged is not None:
        matched = matched.filter("is_long is not true").unionByName(merged)

    status = (
        when(event_time.isNull(), "no_time")
        .when(col("is_long").isNull(), "unknown_key")
        .when(col("version").isNull(), "no_version")
        .otherwise("matched")
    )
    return matched.select(*facts.columns, status.alias("match_status"), "version")


def _candidate_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return (keys, version) rows with non-null keys, deduplicated to the latest version per validity interval."""
    latest_values = [
        max_by(name, "surrogate_key").alias(name)
        for name in ("surrogate_key", *dimension.tracked)
    ]
    return (
        history.filter(all_not_null(dimension.keys))
        .groupBy(*dimension.keys, "valid_from", "valid_to")
        .agg(*latest_values)
        .select(
            *dimension.keys,
            struct(*VERSION_ORDER, "valid_to", *dimension.tracked).alias("version"),
        )
    )


def _listed(
    versions: DataFrame, keys: list[str], start: Column, end: Column, max_spans: int
) -> DataFrame:
    """Collect each key's versions into `spans`. Keys over `max_spans` are flagged `is_long` and may be truncated."""
    spans = versions.select(
        *keys, struct(start.alias("start"), "version", end.alias("end")).alias("span")
    )
    return (
        top_n_per_key(spans, keys, ["span"], max_spans + 1)
        .groupBy(keys)
        .agg(collect_list("span").alias("spans"))
        .withColumn("is_long", size("spans") > max_spans)
    )


def _long_history_keys(spans_by_key: DataFrame) -> DataFrame:
    return spans_by_key.filter("is_long").drop("spans")


def _shift_by_level(index: Column) -> Column:
    return call_function("shiftright", index, col("level"))


def _build_timeline(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Return (keys, at, version) rows with the effective version, if any, from each interval endpoint to the next.

    Works like a segment tree: endpoints are numbered, and each version is assigned to the aligned blocks of size
    1, 2, 4, ... at both ends of its interval. These blocks cover the interval, so the effective version at an endpoint
    is the maximum over the blocks containing it. This takes O(n log n) rows even if all versions overlap.
    """
    endpoints = versions.select(
        "*",
        posexplode(array("version.valid_from", "version.valid_to")).alias("end", "at"),
    )
    timestamps = endpoints.select(*keys, "at")
    indexed = OrderedGroups(timestamps, [], timestamps.columns).annotate(
        timestamps.distinct(), instant=position()
    )
    indexed = materialize(indexed.select(*keys, "at", "instant"))
    start, stop = (
        F.max(when(col("end") == is_end, col("instant"))) for is_end in (0, 1)
    )
    spans = (
        lookup(endpoints, indexed, [*keys, "at"])
        .groupBy(*keys, "version")
        .agg(start.alias("start"), stop.alias("stop"))
        .filter(col("start") < col("stop"))
        .withColumn(
            "level",
            explode(sequence(lit(0), length(F.bin(col("stop") - col("start"))) - 1)),
        )
    )
    first_block = _shift_by_level(col("start") - 1) + 1
    last_block = _shift_by_level(col("stop")) - 1
    block_versions = materialize(
        spans.filter(first_block <= last_block)
        .withColumn("block", explode(array_distinct(array(first_block, last_block))))
        .groupBy("level", "block")
        .agg(F.max("version").alias("version"))
    )
    max_level = block_versions.agg(F.max("level")).first()[0] or 0
    ancestors = indexed.withColumn("level", explode(sequence(lit(0), lit(max_level))))
    ancestors = ancestors.withColumn("block", _shift_by_level(col("instant")))
    return materialize(
        lookup(ancestors, block_versions, ["level", "block"])
        .groupBy(*keys, "at")
        .agg(F.max("version").alias("version"))
    )


def _merge(
    facts: DataFrame, timeline: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    """Add the `version` from the latest timeline entry at or before each fact's event time."""
    entries = timeline.select(
        *keys, col("at").alias(time_col), struct("at", "version").alias("_entry")
    )
    # Timeline entries have a null `_tie`, so they sort before facts with the same timestamp.
    combined = facts.withColumn("_tie", xxhash64(*facts.columns)).unionByName(
        entries, allowMissingColumns=True
    )
    merged = OrderedGroups(combined, keys, [time_col, "_tie"]).annotate(
        combined, _last=max_before("_entry")
    )
    return merged.filter(col("_tie").isNotNull()).select(
        *facts.columns, "_last.version"
    )
