"""Three strategies for loading a snapshot into a type 2 slowly changing dimension (SCD2).

A history table has `surrogate_key`, the dimension's key and tracked columns, `valid_from`, `valid_to` and
`is_current`. A load needs only the current rows. It detects changes from per-key aggregates and never joins
source rows to history rows, so the cost per key is the sum of the two row counts rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    last,
    lit,
    struct,
    when,
)

from lakescope.functions.times import OPEN_END, moment
from lakescope.operators.joins import lookup
from lakescope.session import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension's business key and tracked columns. A change to any tracked column starts a new version."""

    keys: Sequence[str]
    tracked: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.tracked]

    @property
    def history_columns(self) -> list[str]:
        return ["surrogate_key", *self.columns, "valid_from", "valid_to", "is_current"]


PRODUCTS = Dimension(keys=("sku", "ean", "asin"), tracked=("ean_qty_per_sku",))


@dataclass(frozen=True)
class LoadResult:
    """The result of applying a load to the current rows."""

    kept: DataFrame
    """All previously current rows, including those expired by this load."""
    inserted: DataFrame
    """The new versions, before surrogate keys are assigned."""
    rejected: DataFrame | None = None
    """Source rows that failed validation."""


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def _expire_versions(
    current: DataFrame, dimension: Dimension, closed_at: Column
) -> DataFrame:
    """Return all current rows, expiring those with a non-null `closed_at`."""
    updates = {
        "valid_to": coalesce(closed_at, "valid_to"),
        "is_current": closed_at.isNull(),
    }
    return current.withColumns(updates).select(dimension.history_columns)


def _build_new_versions(
    source: DataFrame,
    dimension: Dimension,
    valid_from: Column,
    closed_at: Column | None = None,
) -> DataFrame:
    closed_at = lit(None) if closed_at is None else closed_at
    return source.select(
        *dimension.columns,
        valid_from.alias("valid_from"),
        coalesce(closed_at, moment(OPEN_END)).alias("valid_to"),
        closed_at.isNull().alias("is_current"),
    )


def _tracked_value_or_null(dimension: Dimension) -> Column:
    """Combine the tracked columns into one value with SQL null semantics: null if any column is null."""
    tracked = dimension.tracked
    return (
        col(tracked[0])
        if len(tracked) == 1
        else when(all_not_null(tracked), struct(*tracked))
    )


def apply_basic_loads(
    current: DataFrame, snapshots: DataFrame, dimension: Dimension
) -> LoadResult:
    """Apply an expire-then-insert load for each `snapshot_ts` in order, using SQL `=` null semantics.

    If any source value for a key differs from any current value, all of its current rows expire. Every source row
    that matches no remaining current row is then inserted, including duplicates and rows with nulls.

    After such a load, a key's non-null current values are those of the last snapshot that had any. Each load
    therefore depends only on that snapshot, so an entire backlog can be processed in one pass.
    """
    snapshot_keys = [*dimension.keys, "snapshot_ts"]
    value = _tracked_value_or_null(dimension)
    current = current.withColumn("snapshot_ts", lit(None).cast("timestamp_ntz"))
    combined = current.select(*snapshot_keys, value.alias("value")).union(
        snapshots.select(*snapshot_keys, value)
    )
    value_ranges = (
        combined.filter(all_not_null(dimension.keys))
        .groupBy(snapshot_keys)
        .agg(
            when(count("value") > 0, array(F.min("value"), F.max("value"))).alias(
                "span"
            )
        )
    )
    # Each window partition holds only one row per snapshot.
    key_window = Window.partitionBy(*dimension.keys).orderBy("snapshot_ts")
    previous_range = last("span", ignorenulls=True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = concat(previous_range, "span")
    next_expiry = F.min(when(col("expires"), col("snapshot_ts")))
    actions = value_ranges.withColumn(
        "expires", array_min(bounds) != array_max(bounds)
    ).select(
        *snapshot_keys,
        (col("snapshot_ts").isNotNull() & coalesce("expires", lit(True))).alias(
            "inserts"
        ),
        next_expiry.over(key_window.rowsBetween(1, Window.unboundedFollowing)).alias(
            "closed_at"
        ),
    )
    closed_at = col("closed_at")
    changes = materialize(actions.filter(col("inserts") | closed_at.isNotNull()))
    new_rows = lookup(snapshots, changes, snapshot_keys).filter(
        col("inserts") | ~all_not_null(dimension.columns)
    )
    return LoadResult(
        kept=_expire_versions(
            lookup(current, changes, snapshot_keys), dimension, closed_at
        ),
        inserted=_build_new_versions(
            new_rows, dimension, col("snapshot_ts"), closed_at
        ),
    )


def preview_basic_load(
    current: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Count the rows that a basic load would expire and insert for each key."""
    value = _tracked_value_or_null(dimension)
    combined = source.select(
        *dimension.keys, lit(True).alias("is_source"), value.alias("value")
    ).union(current.select(*dimension.keys, lit(False), value))
    is_source = col("is_source")
    has_value = col("value").isNotNull()
    key_stats = combined.groupBy(*dimension.keys).agg(
        count_if(is_source).alias("source_rows"),
        count_if(~is_source).alias("current_rows"),
        count_if(is_source & has_value).alias("known_source"),
        count_if(~is_source & has_value).alias("known_current"),
        (F.min("value") != F.max("value")).alias("values_differ"),
    )
    has_key = all_not_null(dimension.keys)
    is_comparable = has_key & (col("known_source") > 0) & (col("known_current") > 0)
    should_expire = is_comparable & col("values_differ")
    insert_count = col("source_rows") - when(
        is_comparable & ~should_expire, col("known_source")
    ).otherwise(0)
    outcome = (
        when(col("source_rows") == 0, "missing")
        .when(~has_key, "null_key")
        .when(col("current_rows") == 0, "new")
        .when(should_expire, "changed")
        .when(insert_count > 0, "extra_current")
        .otherwise("unchanged")
    )
    return key_stats.select(
        *dimension.keys,
        "source_rows",
        "current_rows",
        when(should_expire, col("current_rows")).otherwise(0).alias("rows_to_expire"),
        insert_count.alias("rows_to_insert"),
        outcome.alias("outcome"),
    )


def find_conflicting_keys(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Find keys for which a basic load would insert versions with conflicting values, ignoring rows with nulls."""
    value = _tracked_value_or_null(dimension)
    grouped = source.filter(all_not_null(dimension.keys)).groupBy(*dimension.keys)
    return (
        grouped.agg((F.min(value) != F.max(value)).alias("conflicts"))
        .filter("conflicts")
        .drop("conflicts")
    )


def _match_source_to_current(
    current: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return an `in_source` flag and the `oldest` current row per distinct key and value. Matching is null-safe."""
    combined = source.select(
        *dimension.columns, lit(True).alias("in_source")
    ).unionByName(
        current.select(
            *dimension.columns, struct("valid_from", "surrogate_key").alias("oldest")
        ),
        allowMissingColumns=True,
    )
    in_source = (count("in_source") > 0).alias("in_source")
    return combined.groupBy(dimension.columns).agg(
        in_source, F.min("oldest").alias("oldest")
    )


def apply_validated_load(
    current: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    load_time: datetime | str,
) -> LoadResult:
    """Apply an idempotent load that leaves exactly one current row per loaded key.

    Source rows are deduplicated and matching is null-safe. Keys with conflicting source values are rejected
    and left unchanged.
    """
    candidate = when(
        col("in_source"), struct(struct(*dimension.tracked).alias("value"), "oldest")
    )
    validation_results = materialize(
        _match_source_to_current(current, source, dimension)
        .filter("in_source")
        .groupBy(*dimension.keys)
        .agg((count("*") == 1).alias("is_accepted"), F.min(candidate).alias("offered"))
    )
    accepted = validation_results.filter("is_accepted")
    remains_current = col("offered.oldest").eqNullSafe(
        struct("valid_from", "surrogate_key")
    )
    closed_at = when(col("is_accepted") & ~remains_current, moment(load_time))
    new_rows = accepted.filter(col("offered.oldest").isNull()).select(
        *dimension.keys, "offered.value.*"
    )
    return LoadResult(
        kept=_expire_versions(
            lookup(current, accepted, dimension.keys), dimension, closed_at
        ),
        inserted=_build_new_versions(new_rows, dimension, moment(load_time)),
        rejected=lookup(
            source,
            validation_results.filter(~col("is_accepted")),
            dimension.keys,
            "left_semi",
        ),
    )


def apply_full_load(
    current: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    load_time: datetime | str,
) -> LoadResult:
    """Load the source as a full snapshot, also expiring keys that are missing from it. Matching is null-safe."""
    comparison = _match_source_to_current(current, source, dimension)
    unmatched = materialize(
        comparison.filter(~col("in_source") | col("oldest").isNull()).drop("oldest")
    )
    to_expire = unmatched.filter(~col("in_source")).select(
        *dimension.columns, moment(load_time).alias("closed_at")
    )
    return LoadResult(
        kept=_expire_versions(
            lookup(current, to_expire, dimension.columns), dimension, col("closed_at")
        ),
        inserted=_build_new_versions(
            unmatched.filter("in_source"), dimension, moment(load_time)
        ),
    )


def classify_expired_rows(
    expired: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add `load_action` to rows expired by a full load: `replaced` if the key is in the source, else `deleted`."""
    source_keys = (
        source.select(*dimension.keys)
        .distinct()
        .withColumn("load_action", lit("replaced"))
    )
    return lookup(expired, source_keys, dimension.keys).fillna("deleted", "load_action")
