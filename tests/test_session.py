"""Where jobs keep their stored tables."""

import os
from types import SimpleNamespace

from playbill.session import warehouse_root


def _session(master: str, **settings: str) -> SimpleNamespace:
    conf = {key.replace("_", "."): value for key, value in settings.items()}
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, *default: conf.get(key, *default)), sparkContext=SimpleNamespace(master=master)
    )


def test_tables_are_stored_beside_sparks_own_on_a_cluster():
    # The folder that Spark itself takes when nothing is set.
    tables = f"file:{os.getcwd()}/spark-warehouse"
    for master in ("local[4]", "spark://example:7077", "yarn"):
        assert warehouse_root(_session(master, spark_sql_warehouse_dir=tables)) == f"{tables}/playbill"


def test_a_folder_named_by_the_session_comes_first():
    session = _session("yarn", spark_sql_warehouse_dir="file:/a", spark_playbill_warehouse_dir="file:/b")
    assert warehouse_root(session) == "file:/b"
