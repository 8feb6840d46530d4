"""Parse the JSON payloads of notebook exits, convert exits to log rows, and build failure alerts.

An exit record has `exit_id`, `pipeline_run_id`, `notebook_name`, `status`, `exit_payload`, `activity_error` and
`reported_at`. All transformations are row-level and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    least,
    length,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from lakescope.functions.json_text import (
    parse_members,
    parse_string_members,
    to_json_with_nulls,
)
from lakescope.functions.times import (
    has_zone,
    format_iso_seconds,
    format_iso_time,
    parse_iso_time,
    seconds_between,
)

SUCCESS, FAILED = "SUCCESS", "FAILED"

# Exit payload fields, in serialization order.
PAYLOAD_MEMBERS = ("notebook_name", "status", "start_time", "end_time", "error_message")

# Maximum length, in characters, of each required string column in the log.
TEXT_LIMITS = {"pipeline_run_id": 200, "notebook_name": 200, "status": 20}

# Static alert card fields, followed by the mapping from fact name to source column.
ALERT_CARD_HEADER = {
    "@type": "MessageCard",
    "@context": "https://schema.org/extensions",
    "summary": "Notebook Failure Alert",
    "themeColor": "FF0000",
    "title": "A notebook failed",
}
ALERT_CARD_FACTS = {
    "Pipeline Run ID": "pipeline_run_id",
    "Notebook": "notebook_name",
    "Error": "error_text",
    "Time (UTC)": "alert_time",
}

LOG_FIELDS = [*TEXT_LIMITS, "start_time", "end_time", "duration_sec", "error_message"]


def payload() -> Column:
    """Parse the string fields of `exit_payload`. The result is null unless it is a single valid JSON object."""
    return parse_string_members(col("exit_payload"), PAYLOAD_MEMBERS).alias("payload")


def validate_payloads(exits: DataFrame) -> DataFrame:
    """Return each exit's parsed payload fields with a validation `verdict`."""
    payload_columns = [
        "payload_notebook",
        "payload_status",
        "start_text",
        "end_text",
        "payload_error",
    ]
    parsed = exits.select("*", payload()).withColumns(
        {
            column: col("payload")[field]
            for column, field in zip(payload_columns, PAYLOAD_MEMBERS)
        }
    )
    matches_exit = (col("payload_notebook") == col("notebook_name")) & (
        col("payload_status") == col("status")
    )
    verdict = (
        when(coalesce("exit_payload", lit("")) == "", "missing")
        .when(col("payload").isNull(), "broken")
        .when(
            least(*[coalesce(name, lit("")) for name in payload_columns[:4]]) == "",
            "incomplete",
        )
        .when(~col("payload_status").isin(SUCCESS, FAILED), "bad_status")
        .when(matches_exit, "ok")
        .otherwise("disagrees")
    )
    return parsed.select("exit_id", *payload_columns, verdict.alias("verdict"))


def rejection_reason() -> Column:
    """Return an exit's first violation of the log's not-null and length constraints, or null if it is valid."""
    reasons = [
        when(col(name).isNull(), f"{name} is null").when(
            length(name) > limit, f"{name} exceeds {limit} characters"
        )
        for name, limit in TEXT_LIMITS.items()
    ]
    return coalesce(*reasons)


def rejected_exits(exits: DataFrame) -> DataFrame:
    """Return the exits that violate the log's constraints, with the `reason`."""
    return exits.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def log_rows(exits: DataFrame) -> DataFrame:
    """Convert valid exits to log rows, with UTC timestamps and a duration derived from the payload.

    The duration is null if only one timestamp has a time zone, because the zone of the other is unknown.
    """
    start = col("payload.start_time")
    end = col("payload.end_time")
    parsed = (
        exits.filter(rejection_reason().isNull())
        .withColumn("payload", parse_members(col("exit_payload"), PAYLOAD_MEMBERS))
        .withColumns(
            {"start_time": parse_iso_time(start), "end_time": parse_iso_time(end)}
        )
    )
    duration = seconds_between(col("start_time"), col("end_time")).try_cast("int")
    return parsed.withColumns(
        {
            "duration_sec": when(has_zone(start) == has_zone(end), duration),
            "error_message": when(
                col("status") == FAILED, nullif("activity_error", lit(""))
            ),
        }
    ).drop("payload", "exit_payload", "activity_error")


def alerts(exits: DataFrame) -> DataFrame:
    """Build a chat alert `card` for every exit with status FAILED, regardless of its payload."""
    facts = [
        struct(lit(name).alias("name"), col(c).alias("value"))
        for name, c in ALERT_CARD_FACTS.items()
    ]
    card = struct(
        *[lit(text).alias(name) for name, text in ALERT_CARD_HEADER.items()],
        array(struct(array(*facts).alias("facts"))).alias("sections"),
    )
    failures = exits.filter(col("status") == FAILED).select(
        "exit_id",
        coalesce("pipeline_run_id", lit("")).alias("pipeline_run_id"),
        coalesce("notebook_name", lit("")).alias("notebook_name"),
        coalesce("activity_error", lit("")).alias("error_text"),
        concat(format_iso_seconds(col("reported_at")), lit("Z")).alias("alert_time"),
    )
    return failures.withColumn("card", to_json(card))


def to_exit_payloads(log: DataFrame) -> DataFrame:
    """Serialize log rows back to single-line JSON exit payloads."""
    formatted = log.withColumns(
        {
            "start_time": format_iso_time(col("start_time")),
            "end_time": format_iso_time(col("end_time")),
            "error_message": nullif("error_message", lit("")),
        }
    )
    return formatted.select(
        "log_id",
        col("start_time").alias("start_text"),
        col("end_time").alias("end_text"),
        to_json_with_nulls(struct(*PAYLOAD_MEMBERS)).alias("payload"),
    )
