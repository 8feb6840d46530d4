"""Tests for scanning real directories. All files, including the corrupt ones, are synthetic test data."""

import bz2
import json
import lzma
import os

import pytest
from lakescope.operators.hierarchy import DirectoryWalk
from lakescope.sources.tables import read_table
from tests.helpers import assert_same_rows, make_df, write_files
from tests.made_up import lake, parquet_bytes


@pytest.fixture
def root(tmp_path):
    files = {
        "top.csv": b"id,Name\n1,\n2,b\n3,c\n",
        "day=1/deep/a.parquet": parquet_bytes({"name": ["a"], "ID": [1]}),
        "locked/a.json": b"{}",
        "_notes.txt": b"",
    }
    return write_files(tmp_path / "lake", files)


@pytest.mark.parametrize(
    ("recursive", "files", "failures"), [(True, [2, 4], [5, 8]), (False, [2], [8])]
)
def test_directory_walk_reports_failures_only_for_visited_directories(
    spark, recursive, files, failures
):
    def make_entry(entry_id, parent_id, is_dir, error=None):
        return entry_id, parent_id, "name", "path", 0, is_dir, not is_dir, None, error

    entries = [
        make_entry(1, None, True),
        make_entry(2, 1, False),
        make_entry(3, 1, True),
        make_entry(4, 3, False),
        make_entry(5, 3, True, ""),
    ]
    entries += [
        make_entry(6, 5, True, "never reached"),
        make_entry(7, 5, False),
        make_entry(8, None, True, "denied"),
    ]
    walk = DirectoryWalk(make_df(spark, "archive_entries", entries), recursive)
    assert_same_rows(walk.files().select("entry_id"), zip(files))
    assert_same_rows(walk.failures().select("entry_id"), zip(failures))
