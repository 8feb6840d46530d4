"""Estimate row counts from file metadata."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, floor, log, size

from lakescope.functions.schemas import NAMES
from lakescope.functions.times import moment
from lakescope.models.effects import AdditiveModel, Effect
from lakescope.operators.metadata import extension, fingerprint, get_latest_records
from lakescope.session import materialize

# Bytes per cell depend on the file format, header overhead in small files, and the schema's mix of data types.
EFFECTS = (
    Effect(["file_extension"], prior_rows=0),
    Effect(["size_class"], prior_rows=5),
    Effect(["schema_fingerprint"], prior_rows=1),
)


def predict_row_counts(records: DataFrame, train_before: datetime | str) -> DataFrame:
    """Return `predicted_rows` for files modified at or after `train_before`, training on earlier files.

    The target is log(cells per byte), which generalizes across file sizes and column counts.
    """
    size_bytes = col("file_size_bytes")
    num_columns = col("width")
    files = materialize(
        get_latest_records(
            records,
            "file_size_bytes",
            "modified_at",
            "row_count",
            size(NAMES).alias("width"),
            NAMES,
        )
        .filter((num_columns > 0) & (size_bytes > 0) & col("modified_at").isNotNull())
        .select(
            "*",
            extension(),
            fingerprint("column_name"),
            floor(log(4.0, size_bytes)).alias("size_class"),
        )
        .drop("column_name")
    )
    is_train = col("modified_at") < moment(train_before)
    train_df = files.filter(is_train & (col("row_count") > 0))
    model = AdditiveModel(
        train_df, log(col("row_count") / size_bytes * num_columns), EFFECTS
    )
    return model.predict(files.filter(~is_train)).select(
        "file_path",
        "row_count",
        (exp("prediction") * size_bytes / num_columns).alias("predicted_rows"),
    )
