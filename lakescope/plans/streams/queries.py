"""Replay a full table through a streaming job in micro-batches, and return the job's output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakescope.jobs.run_log import RunLog
from lakescope.operators.exits import LOG_FIELDS
from lakescope.operators.scd2 import PRODUCTS
from lakescope.session import new_folder
from lakescope.sources.packed import select_packed_files
from lakescope.sources.stored import StoredTable
from lakescope.sources.tables import read_table
from lakescope.streaming import runs
from lakescope.streaming.history import build_history, open_streaming_history_table
from lakescope.streaming.profile import track_nulls
