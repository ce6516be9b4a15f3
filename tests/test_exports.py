"""CSV exports: chosen tables, one file each, current together or not at all."""

import csv

import duckdb
import pytest
from playbill.plans import star as S

from tests import golden


@pytest.fixture()
def source(spark, scratch_dir):
    return golden.write_sources(spark, f"{scratch_dir}/sources")


def test_lone_empty_field_is_quoted(spark, scratch_dir):
    df = spark.createDataFrame([("b",), (None,), ("",), ('say "x"',)], "name string").coalesce(1)
    assert S.export_tables({"names": df}, scratch_dir, one_file=True) == [("names", 4)]
    assert open(f"{scratch_dir}/names.csv").read() == 'name\nb\n""\n""\n"say ""x"""\n'
    assert S.export_tables({"none": df.where("false")}, scratch_dir, one_file=True) == [("none", 0)]
    assert open(f"{scratch_dir}/none.csv").read() == "name\n"
