"""Loads that look at the source files first: unchanged files are not read again."""

import os
import shutil

from playbill import Warehouse
from playbill.plans import incremental
from playbill.plans import reload as R
from playbill.sources.tracking import changed_tables, source_files

TABLES = [*Warehouse.STAR_SOURCES, "site_users"]


def _copy(data_dir, folder):
    os.makedirs(folder)
    for table in TABLES:
        shutil.copy(f"{data_dir}/sf0.001/{table}.parquet", folder)
    return folder


def test_added_replaced_and_removed_files_count_as_changes(spark, data_dir, scratch_dir):
    home = _copy(data_dir, f"{scratch_dir}/src")
    spark.range(3).coalesce(1).write.parquet(f"{home}/parts.parquet")
    tables = ["parts", "venues", "societies"]
    first = source_files(spark, home, tables)
    assert first.count() >= 3
    assert changed_tables(first, source_files(spark, home, tables)) == []
    spark.range(1).coalesce(1).write.mode("append").parquet(f"{home}/parts.parquet")
    added = source_files(spark, home, tables)
    assert changed_tables(first, added) == changed_tables(added, first) == ["parts"]
    os.utime(f"{home}/venues.parquet", (1, 1))
    assert changed_tables(first, source_files(spark, home, tables)) == ["parts", "venues"]


def test_load_without_a_changed_file_keeps_the_current_one(spark, data_dir, scratch_dir, monkeypatch):
    home, root = _copy(data_dir, f"{scratch_dir}/src"), f"{scratch_dir}/wh"
    first = incremental.incremental_reload(Warehouse(spark, home), root)
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "source", None)  # no table may be read
        assert incremental.incremental_reload(Warehouse(spark, home), root) == first
        os.utime(f"{home}/site_users.parquet", (1, 1))  # no stored table depends on users
        assert incremental.incremental_reload(Warehouse(spark, home), root) == first
    os.utime(f"{home}/venues.parquet", (1, 1))
    second = incremental.incremental_reload(Warehouse(spark, home), root)
    assert second != first and R.current_load(spark, root) == second
    assert incremental.incremental_reload(Warehouse(spark, home), root) == second
