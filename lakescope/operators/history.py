"""Query, validate and repair an SCD Type 2 history. Keys match null-safely and may be skewed or inconsistent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
    lit,
    ltrim,
    max_by,
    posexplode,
    struct,
    when,
)

from lakescope.functions.times import OPEN_END, moment, seconds_between
from lakescope.operators.components import connected_components
from lakescope.operators.joins import lookup
from lakescope.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_max,
    max_before,
    position,
    lag_value,
)
from lakescope.operators.scd2 import Dimension, all_not_null

VERSION_ORDER = ["valid_from", "surrogate_key"]


def _get_latest_versions(
    versions: DataFrame, keys: Sequence[str], dimension: Dimension, count_alias: str
) -> DataFrame:
    """Return the latest version and the version count for each group."""
    latest = F.max(struct(*VERSION_ORDER, "valid_to", *dimension.tracked))
    groups = versions.groupBy(*keys).agg(
        latest.alias("newest"), count("*").alias(count_alias)
    )
    return groups.select(*keys, "newest.*", count_alias)


def get_current_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest current row for each key that has one, with the count of `current_rows`."""
    return _get_latest_versions(
        history.filter("is_current"), dimension.keys, dimension, "current_rows"
    ).select(
        *dimension.keys,
        "surrogate_key",
        *dimension.tracked,
        "valid_from",
        "current_rows",
    )


def get_versions_as_of(
    history: DataFrame, dimension: Dimension, timestamps: Sequence[datetime | str]
) -> DataFrame:
    """Return a point-in-time snapshot for each timestamp: the latest valid row and the valid row count per key."""
    valid = history.withColumn(
        "as_of", explode(array_distinct(array(*map(moment, timestamps))))
    ).filter((col("valid_from") <= col("as_of")) & (col("as_of") < col("valid_to")))
    return _get_latest_versions(
        valid, [*dimension.keys, "as_of"], dimension, "valid_rows"
    ).select("as_of", *dimension.columns, "valid_from", "valid_to", "valid_rows")


def roll_back_history(history: DataFrame, restore_point: datetime | str) -> DataFrame:
    """Return the history with all loads after `restore_point` rolled back."""
    should_reopen = ~col("is_current") & (col("valid_to") > moment(restore_point))
    return history.filter(col("valid_from") <= moment(restore_point)).withColumns(
        {
            "valid_to": when(should_reopen, moment(OPEN_END)).otherwise(
                col("valid_to")
            ),
            "is_current": col("is_current") | should_reopen,
        }
    )


def reassign_surrogate_keys(history: DataFrame) -> DataFrame:
    """Renumber surrogate keys from 1 in load order. `was_shared` flags a duplicated `old_surrogate_key`."""
    duplicate_keys = (
        history.groupBy("surrogate_key")
        .agg((count("*") > 1).alias("was_shared"))
        .filter("was_shared")
    )
    numbered = OrderedGroups(history, [], VERSION_ORDER).annotate(
        history, new_key=position()
    )
    return lookup(numbered, duplicate_keys, ["surrogate_key"]).select(
        col("new_key").alias("surrogate_key"),
        *[name for name in history.columns if name != "surrogate_key"],
        col("surrogate_key").alias("old_surrogate_key"),
        col("was_shared").isNotNull().alias("was_shared"),
    )


def repair_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild a contiguous timeline per key, merging consecutive versions with identical tracked values.

    Ties on `valid_from` keep the highest surrogate key. A key stays current if any of its rows was current.
    """
    key_groups = OrderedGroups(history, dimension.keys, ["valid_from"])
    deduplicated = history.groupBy(*dimension.keys, "valid_from").agg(
        F.max("surrogate_key").alias("surrogate_key"),
        struct(
            *[max_by(name, "surrogate_key").alias(name) for name in dimension.tracked]
        ).alias("value"),
        bool_or("is_current").alias("is_current"),
        F.max(greatest("valid_to", "valid_from")).alias("reach"),
    )
    lagged = key_groups.annotate(
        deduplicated,
        before=lag_value("value"),
        is_open=group_max("is_current"),
        last_end=group_max("reach"),
    )
    versions = key_groups.annotate(
        lagged.filter(~equal_null("value", "before")),
        next_start=lead_value("valid_from"),
    )
    final_valid_to = when(col("is_open"), moment(OPEN_END)).otherwise(col("last_end"))
    return versions.select(
        "surrogate_key",
        *dimension.keys,
        "value.*",
        "valid_from",
        coalesce("next_start", final_valid_to).alias("valid_to"),
        (col("next_start").isNull() & col("is_open")).alias("is_current"),
    )


def find_scd2_violations(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the keys that violate SCD Type 2 rules, with the number of violating rows per rule."""
    start = col("valid_from")
    end = col("valid_to")
    violations = {
        "overlap_rows": start < col("reach"),
        "gap_rows": start > col("reach"),
        "bad_range_rows": end <= start,
        "bad_flag_rows": col("is_current") != (end == moment(OPEN_END)),
        "null_rows": ~all_not_null(dimension.columns),
    }
    return (
        OrderedGroups(history, dimension.keys, VERSION_ORDER)
        .annotate(history, reach=max_before("valid_to"))
        .groupBy(*dimension.keys)
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
        .filter((col("current_rows") > 1) | (greatest(*violations) > 0))
    )


def get_value_changes(
    history: DataFrame, dimension: Dimension, column: str
) -> DataFrame:
    """Return every change to a tracked column, ignoring nulls.

    `held_sec` is how long `old_value` was in effect, and `is_return` is true if the key had `new_value` before.
    """
    rows = history.filter(col(column).isNotNull()).withColumnRenamed(
        column, "new_value"
    )
    key_groups = OrderedGroups(rows, dimension.keys, VERSION_ORDER)
    starts = key_groups.annotate(rows, old_value=lag_value("new_value")).filter(
        ~equal_null("old_value", "new_value")
    )
    changes = key_groups.annotate(starts, old_since=lag_value("valid_from")).filter(
        col("old_value").isNotNull()
    )
    join_keys = [*dimension.keys, "new_value"]
    first_seen = rows.groupBy(join_keys).agg(
        F.min(struct(*VERSION_ORDER)).alias("debut"), count("*").alias("uses")
    )
    return lookup(changes, first_seen.filter(col("uses") > 1), join_keys).select(
        "surrogate_key",
        "valid_from",
        *dimension.keys,
        "old_value",
        "new_value",
        seconds_between(col("old_since"), col("valid_from")).alias("held_sec"),
        coalesce(col("debut") < struct(*VERSION_ORDER), lit(False)).alias("is_return"),
    )


def find_linked_groups(
    history: DataFrame, item_key: str, code_columns: Sequence[str]
) -> DataFrame:
    """Group items transitively linked by shared codes; return each with its group's minimum `item_key` and size.

    Placeholder codes (empty or all zeros) are ignored. Items that share a code are linked to the minimum item
    rather than pairwise, so the edge count is linear in the number of items.
    """
    items = history.filter(col(item_key).isNotNull())
    item_codes = items.select(
        item_key, posexplode(array(*code_columns)).alias("kind", "code")
    )
    item_codes = item_codes.filter(ltrim("code", lit("0")) != "").distinct()
    code_stats = item_codes.groupBy("kind", "code").agg(
        F.min(item_key).alias("hub"), count("*").alias("items")
    )
    edges = lookup(
        item_codes, code_stats.filter(col("items") > 1), ["kind", "code"], "inner"
    ).select(item_key, "hub")
    members = connected_components(edges).toDF(item_key, "component")
    groups = members.groupBy("component").agg(
        F.min(item_key).alias("least"), count("*").alias("size")
    )
    grouped = (
        items.select(item_key)
        .distinct()
        .join(lookup(members, groups, ["component"]), item_key, "left")
    )
    return grouped.select(
        item_key,
        coalesce("least", item_key).alias(f"group_{item_key}"),
        coalesce("size", lit(1)).alias("group_size"),
    )
