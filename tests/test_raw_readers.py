"""Pieces of the raw-file readers that need no Spark: CSV header text and line
numbering of log files across Arrow batches."""

from __future__ import annotations

import pandas as pd

from skyledger.sources.files import EMPTY_AUTHORITY, _number_lines, parse_header


def test_header_keeps_case_repeats_and_quoted_commas():
    line = 'identity/LineItemId,resourceTags/user:App,resourceTags/user:app,"a,b",resourceTags/user:App'
    assert parse_header(line) == [
        "identity/LineItemId", "resourceTags/user:App", "resourceTags/user:app", "a,b",
        "resourceTags/user:App",
    ]
    assert parse_header("") == [] and parse_header(None) == []


def test_line_numbers_continue_across_batches_and_restart_per_file():
    batches = [
        pd.DataFrame({"file_name": ["a", "a", "b"], "line": ["a1", "a2", "b1"]}),
        pd.DataFrame({"file_name": [], "line": []}),
        pd.DataFrame({"file_name": ["b", "b", "c"], "line": ["b2", "b3", "c1"]}),
        pd.DataFrame({"file_name": ["c"], "line": ["c2"]}),
    ]
    out = pd.concat(list(_number_lines(iter(batches))))
    assert list(zip(out["line"], out["line_no"])) == [
        ("a1", 1), ("a2", 2), ("b1", 1), ("b2", 2), ("b3", 3), ("c1", 1), ("c2", 2)]


def test_paths_compare_without_empty_authority():
    import re

    assert re.sub(EMPTY_AUTHORITY, r"\1:/", "file:///tmp/x") == "file:/tmp/x"
    assert re.sub(EMPTY_AUTHORITY, r"\1:/", "s3a://bucket/key") == "s3a://bucket/key"
