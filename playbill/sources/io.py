"""Reading sources against declared schemas, and writing tables and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playbill.sources.schemas import SOURCES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Selects the declared columns in declared order, checking that each exists.

    Integer widths may differ (a 32-bit id is widened); any other type change is
    an error rather than a silent cast, because text dates and JSON lists must
    reach the cleansing code unchanged.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    widening = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    cols = []
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        got = actual[field.name]
        if got != field.dataType and not (
            isinstance(got, widening) and isinstance(field.dataType, widening)
        ):
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def source_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """One source table from ``location/<table>.parquet``, conformed to its declared schema."""
    return conform(spark.read.parquet(source_path(location, table)), SOURCES[table], table)


def full_refresh(df: DataFrame, path: str, partition_by=None) -> None:
    """Replaces the table at ``path`` with the rows of ``df`` (Parquet)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# CSV dialect of the exports: RFC 4180 quoting with a doubled quote, empty
# strings written as nothing, spaces kept, LF line ends, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` to the new folder ``path`` as CSV parts, one per task, each with a header row."""
    df.write.options(**CSV_OPTIONS).csv(path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Writes ``df`` as the one new CSV file ``path``, with one header row.

    Tasks write the rows as parts beside it. The parts are then joined as a stream of
    bytes, so no task and no process ever holds the table.
    """
    spark = df.sparkSession
    only_field = {}
    if len(df.columns) == 1:
        # A record of one empty field would otherwise be an empty line, which readers skip.
        df, only_field = df.fillna(""), {"emptyValue": '""'}
    parts = f"{path}.parts"
    df.write.options(**CSV_OPTIONS | {"header": "false"} | only_field).csv(parts)
    hadoop, settings = spark._jvm.org.apache.hadoop, spark._jsparkSession.sessionState().newHadoopConf()
    folder = hadoop.fs.Path(parts)
    files = folder.getFileSystem(settings)
    found = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")]
    out = files.create(hadoop.fs.Path(path), False)
    try:
        out.write(bytearray((",".join(df.columns) + "\n").encode()))
        for part in sorted(found, key=lambda p: (len(p.getName()), p.getName())):
            hadoop.io.IOUtils.copyBytes(source := files.open(part), out, settings, False)
            source.close()
    finally:
        out.close()
    files.delete(folder, True)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads back a CSV export with its declared schema."""
    opts = dict(CSV_OPTIONS)
    opts.pop("encoding")
    # Quoted values may hold line breaks.
    opts["multiLine"] = "true"
    return spark.read.options(**opts).schema(schema).csv(path)
