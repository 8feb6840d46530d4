"""Detect schema drift within a folder, within a schema group, and between scans."""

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
    count_distinct,
    equal_null,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    map_filter,
    map_from_entries,
    map_keys,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from lakescope.functions import schemas
from lakescope.functions.evaluation import optimization_barrier, once, where_computed
from lakescope.functions.schemas import NAMES, TYPES, packed, unpacked
from lakescope.functions.times import OPEN_END, moment
from lakescope.operators.joins import apply_with_skew_handling, lookup, sorted_aggregate
from lakescope.operators.metadata import (
    RECORD_KEY,
    file_count_and_min_path,
    fingerprint,
    folder,
    get_latest_records,
    filter_readable_records,
    packed_names,
    packed_types,
    path_hash,
    deduplicate_scan_records,
)
from lakescope.operators.ordered import OrderedGroups, lead_value, lag_value
from lakescope.operators.similarity import cluster_similar_sets
from lakescope.session import materialize

FAMILY_SIMILARITY_THRESHOLD = Fraction(4, 5)


def _parse_name_set(names_column: str = "names") -> Column:
    return once(unpacked(names_column), schemas.name_set)


def find_mixed_schema_folders(records: DataFrame) -> DataFrame:
    """Return the folders whose files do not all have the same column names."""
    return (
        filter_readable_records(records)
        .select("scan_ts", folder(), NAMES)
        .distinct()
        .withColumn("schema", optimization_barrier(fingerprint("column_name")))
        .groupBy("scan_ts", "folder")
        .agg(count_distinct("schema").alias("schema_count"))
        .filter(col("schema_count") > 1)
    )


def find_type_conflicts(records: DataFrame) -> DataFrame:
    """Return the columns with conflicting types within a schema group, with the file count per type."""
    lowercase_names = transform("names", lambda name: lower(name))
    typed_columns = array_distinct(
        schemas.entries(column_name=lowercase_names, column_type=unpacked("types"))
    )
    group_keys = ["schema_fingerprint", "scan_ts", "column_name"]
    return (
        deduplicate_scan_records(
            filter_readable_records(records), packed_names(), packed_types()
        )
        .transform(
            sorted_aggregate, ["scan_ts", "names", "types"], *file_count_and_min_path()
        )
        .withColumn("names", unpacked("names"))
        .select("*", fingerprint("names"))
        .select("*", inline(typed_columns))
        .dropna(subset=["column_name", "column_type"])
        .groupBy(*group_keys, "column_type")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.min("first_file").alias("first_file"),
        )
        .withColumn("type_count", count("*").over(Window.partitionBy(*group_keys)))
        .filter(col("type_count") > 1)
        .select(
            "scan_ts",
            "schema_fingerprint",
            "column_name",
            "column_type",
            "file_count",
            "first_file",
        )
    )


def _get_most_common_schemas(files: DataFrame) -> DataFrame:
    """Return the most common column set (`usual`) and its file count (`usual_files`) per scan and mixed folder."""
    name_variants = sorted_aggregate(
        files, ["scan_ts", "folder", "names"], *file_count_and_min_path(has_copies=True)
    )
    most_common = F.min(
        struct(-col("usual_files"), "first_file", "usual_files", "usual")
    )
    return (
        sorted_aggregate(
            name_variants.withColumn("name_set", packed(_parse_name_set())),
            ["scan_ts", "folder", "name_set"],
            F.sum("file_count").alias("usual_files"),
            F.min("first_file").alias("first_file"),
            F.max(struct("file_count", "names"))["names"].alias("usual"),
        )
        .transform(
            sorted_aggregate,
            ["scan_ts", "folder"],
            most_common.alias("commonest"),
            count("*").alias("schemas"),
        )
        .filter(col("schemas") > 1)
        .select("scan_ts", "folder", "commonest.usual", "commonest.usual_files")
    )


def find_outlier_files(records: DataFrame) -> DataFrame:
    """Return the files whose column set is not their folder's most common, with the missing and extra columns."""
    files = filter_readable_records(records).select(
        *RECORD_KEY, folder(), packed_names()
    )
    # With a shuffle hash join, each task holds one row per mixed-schema folder and streams the files without sorting.
    baselines = apply_with_skew_handling(
        files, ["scan_ts", "folder"], _get_most_common_schemas
    ).hint("shuffle_hash")
    candidates = lookup(files, baselines, ["scan_ts", "folder"], "inner").filter(
        col("names") != col("usual")
    )
    return (
        deduplicate_scan_records(candidates, "names", "usual", "usual_files")
        .withColumns(
            {"own_set": _parse_name_set(), "usual_set": _parse_name_set("usual")}
        )
        .transform(where_computed, col("own_set") != col("usual_set"))
        .select(
            *RECORD_KEY,
            folder(),
            array_except("usual_set", "own_set").alias("missing_columns"),
            array_except("own_set", "usual_set").alias("extra_columns"),
            "usual_files",
        )
    )


def find_files_with_schema_changes(
    records: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return the files whose latest column names or types differ from the previously modified file in their folder.

    The `now` and `before` structs hold each file's path, its packed `names` and `types`, and the `extra_columns`.
    """
    files = get_latest_records(
        records, "modified_at", packed_names(), packed_types(), *extra_columns
    )
    file_metadata = struct(
        *[name for name in files.columns if name not in ("scan_ts", "modified_at")]
    )
    files = files.dropna(subset=["names", "modified_at"])
    files = files.select(
        "file_path", folder(), "modified_at", file_metadata.alias("now")
    )
    folder_groups = OrderedGroups(
        records.select("*", folder()), ["folder"], ["modified_at", "file_path"]
    )
    return (
        folder_groups.annotate(files, before=lag_value("now"))
        .filter("now.names != before.names or now.types != before.types")
        .select(*files.columns, "before")
    )


def diff_consecutive_schemas(records: DataFrame) -> DataFrame:
    """Return the added, removed and retyped columns of each file whose schema differs from the previous file's."""
    changes = find_files_with_schema_changes(records)
    for side in ("now", "before"):
        types = transform(
            unpacked(f"{side}.types"), lambda data_type: coalesce(data_type, lit(""))
        )
        changes = changes.withColumn("names", unpacked(f"{side}.names")).withColumn(
            f"types_{side}",
            map_from_entries(schemas.distinct_columns("names", column_type=types)),
        )
    current_names = map_keys("types_now")
    previous_names = map_keys("types_before")
    retyped = map_filter(
        "types_now",
        lambda name, data_type: data_type != try_element_at("types_before", name),
    )
    breaking_count = size("removed_columns") + size("retyped_columns")
    return (
        changes.select(
            "file_path",
            "folder",
            "modified_at",
            col("before.file_path").alias("previous_file"),
            sort_array(array_except(current_names, previous_names)).alias(
                "added_columns"
            ),
            sort_array(array_except(previous_names, current_names)).alias(
                "removed_columns"
            ),
            sort_array(map_keys(retyped)).alias("retyped_columns"),
        )
        .transform(where_computed, size("added_columns") + breaking_count > 0)
        .withColumn("is_additive", breaking_count == 0)
    )


def _pair_consecutive_scans(records: DataFrame) -> DataFrame:
    """Map each scan to the pairs where it is the earlier and the later side. A pair is keyed by its later `scan_ts`."""
    scans = materialize(records.select("scan_ts").distinct())
    ordered = OrderedGroups(scans, [], ["scan_ts"]).annotate(
        scans, earlier_in=lead_value("scan_ts"), before=lag_value("scan_ts")
    )
    return ordered.select(
        "scan_ts",
        "earlier_in",
        when(isnotnull("before"), col("scan_ts")).alias("later_in"),
    )


def detect_file_changes(records: DataFrame) -> DataFrame:
    """Return the files added, removed or changed between consecutive scans.

    Each record is the later side for its own scan and the earlier side for the next, so a single aggregation
    aligns all scan pairs and also deduplicates the records.
    """
    schema_hash = when(isnotnull(NAMES), xxhash64(packed(NAMES), packed(TYPES)))
    comparison_rows = (
        lookup(
            records.withColumn("schema_hash", schema_hash),
            _pair_consecutive_scans(records),
            ["scan_ts"],
            "inner",
        )
        .select(
            "*",
            posexplode(array("earlier_in", "later_in")).alias("side", "compared_in"),
        )
        .filter(col("compared_in").isNotNull())
    )

    def aggregate_metadata(side: int) -> Column:
        fields = ("file_size_bytes", "modified_at", "row_count", "schema_hash")
        return struct(
            *[
                F.max(when(col("side") == side, col(field))).alias(field)
                for field in fields
            ]
        )

    pairs = comparison_rows.groupBy(
        col("compared_in").alias("scan_ts"), "file_path"
    ).agg(aggregate_metadata(0).alias("earlier"), aggregate_metadata(1).alias("later"))
    earlier, later = col("earlier"), col("later")
    is_same = (
        earlier.file_size_bytes == later.file_size_bytes
    ) & earlier.modified_at.eqNullSafe(later.modified_at)
    change_kind = (
        when(earlier.file_size_bytes.isNull(), "added")
        .when(later.file_size_bytes.isNull(), "removed")
        .when(earlier.schema_hash != later.schema_hash, "schema")
        .when(~is_same, "rewritten")
    )

    def compute_delta(metric: str) -> Column:
        new, old = (
            when(side.file_size_bytes.isNull(), 0).otherwise(side[metric])
            for side in (later, earlier)
        )
        return new - old

    return pairs.filter(change_kind.isNotNull()).select(
        *RECORD_KEY,
        change_kind.alias("change_kind"),
        compute_delta("file_size_bytes").alias("bytes_change"),
        compute_delta("row_count").alias("rows_change"),
    )


def build_fingerprint_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each file's schema fingerprint. A window partition holds one row per scan."""
    file_window = Window.partitionBy("path_hash", "file_path")
    ordered_window = file_window.orderBy("scan_ts")
    fingerprints = deduplicate_scan_records(
        filter_readable_records(records), fingerprint()
    ).select("*", path_hash())
    numbered = fingerprints.withColumns(
        {
            "scan_no": row_number().over(ordered_window),
            "scans": count("*").over(file_window),
            "is_same": equal_null(
                lag("schema_fingerprint").over(ordered_window), "schema_fingerprint"
            ),
        }
    )
    next_start = lead("scan_ts").over(ordered_window)
    next_scan_no = coalesce(lead("scan_no").over(ordered_window), col("scans") + 1)
    return numbered.filter(~col("is_same")).select(
        "file_path",
        col("scan_ts").alias("valid_from"),
        coalesce(next_start, moment(OPEN_END)).alias("valid_to"),
        next_start.isNull().alias("is_current"),
        "schema_fingerprint",
        (next_scan_no - col("scan_no")).alias("scan_count"),
    )


def cluster_schema_families(
    records: DataFrame, threshold: Fraction = FAMILY_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Assign each distinct set of column names to a family: its connected component in the similarity graph."""
    distinct_schemas = materialize(
        filter_readable_records(records)
        .select(packed_names(), "file_path")
        .distinct()
        .withColumn("names", optimization_barrier(packed(_parse_name_set())))
        .groupBy("names")
        .agg(count_distinct("file_path").alias("file_count"))
        .select(
            unhex(sha2("names", 224)).alias("id"),
            unpacked("names").alias("tokens"),
            "file_count",
        )
    ).filter(size("tokens") > 0)
    members = cluster_similar_sets(distinct_schemas, threshold)
    families = members.groupBy("component").agg(
        F.min("tokens").alias("family_columns"), count("*").alias("family_size")
    )
    return lookup(members, families, ["component"]).select(
        col("tokens").alias("column_names"),
        "file_count",
        "family_columns",
        "family_size",
    )
