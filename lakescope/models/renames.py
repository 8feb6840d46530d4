"""Detect renamed columns so that files with schema drift can be read as one table."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from lakescope.functions.evaluation import where_computed
from lakescope.functions.paths import (
    folder_segments,
    parent_folder,
    partition_segments,
    table_root,
)
from lakescope.functions.schemas import NULL_COUNTS, distinct_columns, unpacked
from lakescope.operators.joins import sorted_aggregate, top_n_per_key
from lakescope.operators.metadata import (
    filter_readable_records,
    packed_names,
    packed_types,
)
from lakescope.operators.ordered import OrderedGroups, lag_value
from lakescope.session import materialize

# Minimum fraction of the wider schema's column names that two files must share to belong to the same table.
MIN_SCHEMA_OVERLAP = 0.5
# Prior odds that a removed column was renamed to a given added column.
PRIOR_ODDS = 0.1
# Probability that a renamed column keeps a similar name. This cannot be estimated from unchanged columns.
SIMILAR_NAME_RATE = 0.6
NULL_SHARE_TOLERANCE = 0.05

_CHANGE_KEY = ("scan_ts", "file_path", "folder")
_MATCH_FEATURES = (
    "same_type",
    "same_left",
    "same_right",
    "similar_nulls",
    "similar_name",
)


def match_renamed_columns(records: DataFrame) -> DataFrame:
    """Return one row per candidate rename from `old_name` to `new_name`, with evidence and a `match_probability`.

    Compares each table's successive schemas across all scans and partition folders. A removed column is paired with
    columns added in the same position or with the same normalized name. Match features use Fellegi-Sunter (1969)
    weights estimated from the same schemas: columns that kept their name give the m-probabilities (agreement for a
    true match), and their neighbours give the u-probabilities (agreement by chance).
    """
    changes = materialize(_name_changes(records))
    log_odds = _log_odds(changes)
    candidates = (
        _unmatched_by_blocking_key(changes, "old")
        .join(_unmatched_by_blocking_key(changes, "new"), [*_CHANGE_KEY, "place"])
        .drop("place")
        .distinct()
        .withColumns(_match_features())
        .withColumn("probability", 1 / (1 + exp(-log_odds)))
    )
    for side in ("old", "new"):
        candidates = top_n_per_key(
            candidates,
            [*_CHANGE_KEY, f"{side}.name"],
            [desc("probability"), "old.name", "new.name"],
        )
    return (
        candidates.groupBy(
            F.col("old.name").alias("old_name"), F.col("new.name").alias("new_name")
        )
        .agg(
            F.min("old.type").alias("old_type"),
            F.min("new.type").alias("new_type"),
            count("*").alias("changes"),
            count_distinct("folder").alias("folders"),
            F.min("file_path").alias("example_file"),
            F.round(avg("probability"), 6).alias("match_probability"),
        )
        .withColumn("is_match", F.col("match_probability") >= 0.5)
    )


def apply_renames(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Coalesce renamed columns of a merged-schema DataFrame under their latest name. Matching is case-insensitive."""
    renames = {old.lower(): new.lower() for old, new in renames.items()}
    sources: dict[str, list[tuple[int, str]]] = {}
    for i, name in enumerate(df.columns):
        chain = [name.lower()]
        while chain[-1] in renames and renames[chain[-1]] not in chain:
            chain.append(renames[chain[-1]])
        latest_name = (
            min(chain[chain.index(renames[chain[-1]]) :])
            if chain[-1] in renames
            else chain[-1]
        )
        sources.setdefault(latest_name, []).append((chain.index(latest_name), f"_c{i}"))
    original_names = {name.lower(): name for name in df.columns}
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))]).select(
        *[
            coalesce(*[col for _, col in sorted(cols)]).alias(original_names.get(n, n))
            for n, cols in sources.items()
        ]
    )


def _first_schema_records(records: DataFrame) -> DataFrame:
    """Return the first record per table `folder` and column list as `now`, with the previous list's as `before`."""
    segments = folder_segments("file_path")
    table_path = when(
        size(partition_segments(segments)) > 0, table_root(segments)
    ).otherwise(parent_folder("file_path"))
    schema = struct(
        packed_names(),
        packed_types(),
        "row_count",
        F.col(NULL_COUNTS).alias("null_count"),
    ).alias("now")
    snapshot = struct(
        coalesce("modified_at", "scan_ts").alias("written_at"),
        "scan_ts",
        "file_path",
        schema,
    )
    snapshots = filter_readable_records(records).select(
        table_path.alias("folder"), packed_names(), snapshot.alias("first")
    )
    first_snapshots = sorted_aggregate(
        snapshots, ["folder", "names"], F.min("first").alias("first")
    )
    schema_versions = materialize(first_snapshots.select("folder", "first.*"))
    table_groups = OrderedGroups(
        schema_versions, ["folder"], ["written_at", "scan_ts", "file_path"]
    )
    return table_groups.annotate(schema_versions, before=lag_value("now"))


def _name_changes(records: DataFrame) -> DataFrame:
    """Return column name changes between related schemas, with `shared` names, `old_columns` and `new_columns`."""
    changes = _first_schema_records(records).filter("now.names != before.names")
    for side, schema_col in (("old", "before"), ("new", "now")):
        null_shares = expr(
            f"transform({schema_col}.null_count, nulls -> try_divide(nulls, {schema_col}.row_count))"
        )
        columns = distinct_columns(
            "names", type=unpacked(f"{schema_col}.types"), null_share=null_shares
        )
        changes = changes.withColumn(
            "names", unpacked(f"{schema_col}.names")
        ).withColumn(side, columns)
    is_same_table = size("shared") >= MIN_SCHEMA_OVERLAP * greatest(
        size("old"), size("new")
    )
    return (
        changes.withColumn(
            "shared", array_intersect("old.column_name", "new.column_name")
        )
        .transform(where_computed, is_same_table)
        .select(
            *_CHANGE_KEY, "shared", _with_neighbours("old"), _with_neighbours("new")
        )
    )


def _with_neighbours(side: str) -> Column:
    def get_neighbour_name(index: Column) -> Column:
        """Return the column name at `index`: empty if out of bounds, or null if it is not in both schemas."""
        name = get(side, index)["column_name"]
        return when(name.isNull(), "").when(array_contains("shared", name), name)

    def describe_column(column: Column, index: Column) -> Column:
        fields = (
            column.column_name.alias("name"),
            column["type"].alias("type"),
            column.null_share.alias("null_share"),
        )
        position = (
            index.alias("index"),
            get_neighbour_name(index - 1).alias("left"),
            get_neighbour_name(index + 1).alias("right"),
        )
        return struct(*fields, *position)

    return transform(side, describe_column).alias(f"{side}_columns")


def _strip_non_alphanumeric(name: Column) -> Column:
    return regexp_replace(name, r"[^\p{L}\p{N}]", "")


def _unmatched_by_blocking_key(changes: DataFrame, side: str) -> DataFrame:
    """Explode columns unique to `side` by blocking key: left neighbour, right neighbour, index and normalized name."""
    unmatched = F.filter(
        f"{side}_columns", lambda entry: ~array_contains("shared", entry["name"])
    )
    column = F.col("column")
    normalized_name = nullif(_strip_non_alphanumeric(column["name"]), lit(""))
    blocking_keys = array(
        column["left"], column["right"], column["index"].cast("string"), normalized_name
    )
    return (
        changes.select(*_CHANGE_KEY, explode(unmatched).alias("column"))
        .select("*", posexplode(blocking_keys).alias("kind", "where"))
        .filter(F.col("where").isNotNull())
        .select(
            *_CHANGE_KEY, struct("kind", "where").alias("place"), column.alias(side)
        )
    )


def _match_features() -> dict[str, Column]:
    """Build boolean features comparing the `old` and `new` columns. A feature is null if it cannot be determined."""
    old, new = F.col("old"), F.col("new")
    a = _strip_non_alphanumeric(old["name"])
    b = _strip_non_alphanumeric(new["name"])
    is_abbreviation = (levenshtein(a, b) == F.abs(length(a) - length(b))) & (
        F.ascii(a) == F.ascii(b)
    )
    features = (
        old["type"] == new["type"],
        old["left"].eqNullSafe(new["left"]),
        old["right"].eqNullSafe(new["right"]),
        F.abs(old.null_share - new.null_share) <= NULL_SHARE_TOLERANCE,
        (levenshtein(a, b) * 2 <= greatest(length(a), length(b))) | is_abbreviation,
    )
    return dict(zip(_MATCH_FEATURES, features))


def _log_odds(changes: DataFrame) -> Column:
    """Build the match log-odds expression, with feature weights estimated from columns that kept their name."""
    self_and_next = F.slice(
        "new_columns", array_position("new_names", F.col("old.name")).cast("int"), 2
    )
    training_pairs = (
        changes.withColumn("new_names", F.col("new_columns.name"))
        .withColumn("old", explode("old_columns"))
        .filter(array_contains("shared", F.col("old.name")))
        .select("old", posexplode(self_and_next).alias("is_chance", "new"))
        .withColumns(_match_features())
    )

    def estimate_rate(feature: str, is_chance: int, prior: float) -> Column:
        agreement = when(F.col("is_chance") == is_chance, F.col(feature))
        return (count_if(agreement) + 10 * prior) / (count(agreement) + 10)

    rates = training_pairs.agg(
        *[
            array(estimate_rate(name, 0, 0.9), estimate_rate(name, 1, 0.2)).alias(name)
            for name in _MATCH_FEATURES
        ],
        coalesce(1 / (2 * avg("new.index") + 1), lit(0.2)).alias("any_place"),
    ).first()
    log_odds = lit(math.log(PRIOR_ODDS))
    for feature in _MATCH_FEATURES:
        m_prob, u_prob = rates[feature]
        if feature == "similar_name":
            m_prob = SIMILAR_NAME_RATE
        elif feature in ("same_left", "same_right"):
            # A new column takes a given position with probability 1 / width, and then both neighbours match together.
            u_prob = math.sqrt(min(rates.any_place, 0.5))
        agree_weight = math.log(m_prob / u_prob)
        disagree_weight = math.log((1 - m_prob) / (1 - u_prob))
        log_odds += (
            when(F.col(feature), agree_weight)
            .when(~F.col(feature), disagree_weight)
            .otherwise(0.0)
        )
    return log_odds
