"""Tests for export files and manually maintained lists in text formats. All file contents are synthetic."""

from pathlib import Path

import pytest

from plantseries import DataError, schemas
from plantseries.sources.outputs import export, verify_export
from plantseries.sources.tables import read_table
from tests.support import at, make_df, newest, sql


def test_verify_export_detects_corrupted_csv(spark, out):
    exported_df = export(
        make_df(spark, schemas.SERIES, [("a", at(0), 1.0), ("a", at(0.5), None)]),
        out,
        ["date"],
    )
    verify_export(exported_df, out)
    Path(out, "csv", "part-extra.csv").write_text("point,date,value\nb,,\n")
    with pytest.raises(DataError, match="differ"):
        verify_export(exported_df, out)
