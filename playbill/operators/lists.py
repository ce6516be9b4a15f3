"""Unpacking JSON lists that mix integer ids and typed-in names.

The list text is parsed to ``array<variant>``, which keeps the JSON type of
each element: ``1`` is an integer (an id) while ``"1"`` is a string (a name).
Parsing to ``array<string>`` would lose that difference. Variant values cannot
be grouped or compared, so typed columns are projected straight away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON element types as reported by schema_of_variant.
_INTEGER_TYPE = "BIGINT"
_STRING_TYPE = "STRING"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_array(c) -> Column:
    """The text parsed as ``array<variant>``; NULL when it is not a JSON array."""
    return F.try_parse_json(_col(c)).try_cast("array<variant>")


def is_json_array(c) -> Column:
    return json_array(c).isNotNull()


def explode_json_list(
    df: DataFrame,
    list_col: str,
    pos_col: str = "position",
    id_col: str = "element_id",
    name_col: str = "element_name",
) -> DataFrame:
    """One row per element of the JSON list in ``list_col``, with its 1-based position.

    An integer element gives ``id_col``, a string element gives ``name_col``
    (unescaped), and any other element (null, decimal, nested, boolean) gives
    NULL in both. Rows whose list is empty or not an array produce nothing.
    """
    exploded = df.select("*", F.posexplode(json_array(list_col)).alias("_pos", "_elem"))
    kind = F.schema_of_variant(F.col("_elem"))
    return exploded.select(
        *df.columns,
        (F.col("_pos") + 1).cast("int").alias(pos_col),
        F.when(kind == _INTEGER_TYPE, F.try_variant_get("_elem", "$", "bigint")).alias(id_col),
        F.when(kind == _STRING_TYPE, F.try_variant_get("_elem", "$", "string")).alias(name_col),
    )
