"""CSV and Parquet scans and sinks.

* ``csv_scan`` reads headed CSV under a declared schema (inference only when none is given).
* ``csv_series_scan`` reads a series of daily files whose headers drift over time: it finds
  every file's header with one Spark job, scans each distinct header separately and unions
  the scans by column name, so a column inserted mid-header never shifts values.
* ``csv_tolerant_scan`` aligns files by name too, skips whole files that fail to parse and
  returns a per-file audit.
* ``csv_quarantine_scan`` skips single lines: those with a value that does not fit its column
  come back as written, all others are typed.
* Parquet layers are read with a declared schema (partition values such as ``"007"`` stay
  text) and written with ``overwrite``; partitioned writes rebalance first so one hot
  partition value does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# A value that does not fit its declared type stops the read; it never becomes null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The CSV writer trims text by default; stored values must round-trip unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

def _as_struct(schema: StructType | str | None) -> StructType | None:
    if schema is None or isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read headed CSV. Empty fields are null; doubled quotes are understood. A value that
    does not fit its type raises when its column is read.

    Types come from ``schema``; they are inferred only when it is omitted. Extra
    ``null_tokens`` (such as ``"N/A"``) are turned into null in string columns.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    st = _as_struct(schema)
    reader = reader.schema(st) if st is not None else reader.option("inferSchema", "true")
    df = reader.csv(list(path) if not isinstance(path, str) else path)
    if null_tokens:
        strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        df = df.withColumns(
            {c: F.when(~F.col(c).isin(*null_tokens), F.col(c)) for c in strings}
        )
    return df


def csv_headers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per file: ``file_path`` and its ``header`` as an array of names.

    Found with one distributed scan and a partial aggregate: a file's first block is read
    by one task, in file order, so the header is the line with the smallest row id among
    the lines of that block. No file is opened on the driver.
    """
    lines = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    first_block = lines.filter(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value"),
    )
    heads = first_block.groupBy("file_path").agg(F.min_by("value", "row_id").alias("value"))
    names = F.split(F.regexp_replace("value", "^\ufeff|\r$", ""), ",")
    return heads.select("file_path", F.transform(names, lambda x: F.regexp_replace(x, '^"|"$', "")).alias("header"))


def _files_by_header(
    spark: SparkSession, paths: str | Sequence[str], declared: dict[str, DataType] | None
) -> dict[tuple[str, ...], list[str]]:
    """The files of each distinct header, in path order, as URLs (see ``_paths``). No files raise,
    and so do columns that ``declared`` lacks, if given."""
    headers = csv_headers(spark, paths).collect()
    if not headers:
        raise FileNotFoundError(f"no CSV files match {paths!r}")
    by_header: dict[tuple[str, ...], list[str]] = {}
    for row in sorted(headers, key=lambda r: r.file_path):
        by_header.setdefault(tuple(row.header), []).append(row.file_path)
    for name in (name for header in by_header for name in header):
        if declared is not None and name not in declared:
            raise ValueError(f"header column {name!r} has no declared type")
    return by_header


def _paths(urls: Sequence[str]) -> list[str]:
    """Files as readers take them: Spark's file metadata writes a space as ``%20``."""
    return [unquote(url) for url in urls]


_NUMERIC_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4, FloatType: 5, DoubleType: 6}


def _wider(a: DataType, b: DataType, column: str) -> DataType:
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    if isinstance(a, DecimalType) and isinstance(b, DecimalType):
        return DecimalType(38, max(a.scale, b.scale))
    raise TypeError(f"column {column!r} has conflicting types {a.simpleString()} and {b.simpleString()}")


def union_schemas(schemas: Sequence[StructType]) -> StructType:
    """Union of schemas by name, columns in first-seen order; numbers widen, other conflicts raise."""
    fields: dict[str, DataType] = {}
    for st in schemas:
        for f in st.fields:
            fields[f.name] = _wider(fields[f.name], f.dataType, f.name) if f.name in fields else f.dataType
    return StructType([StructField(n, t, True) for n, t in fields.items()])


def csv_series_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    column_types: StructType | str,
    lineage_column: str | None = None,
) -> DataFrame:
    """Read daily CSV files whose headers gain columns over time, aligned by name.

    ``column_types`` declares the type of every column any file may carry. Each distinct
    header is scanned on its own with the matching sub-schema (never by position), the
    scans are unioned by name with nulls for absent columns, and the columns come out in
    first-seen header order. Files must exist; a header naming an undeclared column raises,
    and so does a value that does not fit its column's type.
    """
    declared = {f.name: f.dataType for f in _as_struct(column_types).fields}
    by_header = _files_by_header(spark, paths, declared)
    order = list(dict.fromkeys(name for header in by_header for name in header))
    scans = []
    for header, files in by_header.items():
        st = StructType([StructField(n, declared[n], True) for n in header])
        df = csv_scan(spark, _paths(files), st)
        if lineage_column:
            df = df.withColumn(lineage_column, F.col("_metadata.file_name"))
        scans.append(df)
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    cols = order + ([lineage_column] if lineage_column else [])
    return out.select(*[F.col(c).cast(declared[c]) if c in declared else F.col(c) for c in cols])


def csv_tolerant_scan(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str, track_min: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files by column name, skipping every file in which any line fails to parse.

    Returns ``(rows, audit)``. ``rows`` holds the rows of good files only, with the source
    ``file_name``; columns that a file lacks are null. ``audit`` has one row per file:
    ``file_name``, ``rows_loaded`` (its line count if good, 0 if bad) and ``status``
    ('loaded' or 'skipped'). With ``track_min`` it also has the column's smallest value and
    ``has_unread``, true if a broken line gave no value for it. A file without any line loads 0
    rows. Columns that ``schema`` lacks are left out.

    The files are judged in this call. ``audit`` is cached, to be released with ``unpersist``;
    ``rows`` does not need it and never opens a skipped file.
    """
    st = _as_struct(schema)
    bad = "_corrupt_record"
    data_cols = [f.name for f in st.fields]
    types = {f.name: f.dataType for f in st.fields}
    scans = []
    by_header = _files_by_header(spark, paths, None)
    for header, files in by_header.items():
        fields = [StructField(n, types.get(n, StringType()), True) for n in header] + [StructField(bad, StringType(), True)]
        reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", bad)
        columns = [F.col(n) if n in header else F.lit(None).cast(t).alias(n) for n, t in types.items()]
        scans.append(reader.schema(StructType(fields)).csv(_paths(files)).select(*columns, bad, "_metadata.file_name"))
    raw = reduce(DataFrame.unionByName, scans)
    # CSV scans parse only referenced columns, so every data column is counted: that makes
    # Spark convert each field and flag the line when one fails.
    parsed_fields = F.least(*[F.count(c) for c in data_cols])
    extra = {}
    if track_min:
        unread = F.col(bad).isNotNull() & F.col(track_min).isNull()
        extra = {f"min_{track_min}": F.min(track_min), "has_unread": F.count_if(unread) > 0}
    per_file = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(bad).isNotNull()).alias("bad_lines"),
        parsed_fields.alias("parsed_fields"),
        *[value.alias(name) for name, value in extra.items()],
    )
    listed = spark.createDataFrame([(path,) for files in by_header.values() for path in files], "file_path string")
    names = listed.select(F.element_at(F.split("file_path", "/"), -1).alias("file_name"))
    per_file = names.join(per_file, "file_name", "left").fillna(0, ["lines", "bad_lines", "parsed_fields"])
    if track_min:
        per_file = per_file.fillna(False, ["has_unread"])
    good = (F.col("bad_lines") == 0) & (F.col("parsed_fields") >= 0)
    audit = per_file.select(
        "file_name",
        F.when(good, F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(good, F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
        *extra,
    ).cache()
    skipped = [r.file_name for r in audit.filter(F.col("status") == "skipped").select("file_name").collect()]
    rows = raw.filter(~F.col("file_name").isin(skipped)).select(*data_cols, "file_name")
    return rows, audit


def csv_quarantine_scan(
    spark: SparkSession, paths: str | Sequence[str], column_types: StructType | str
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files by column name and set apart every line that does not fit its columns.

    Returns ``(rows, quarantine)``; each line is in one of them. ``rows`` is typed as
    ``column_types`` declares, with the columns that the files have, in first-seen order.
    ``quarantine`` holds whole lines as text: those columns as written, ``column_name`` and
    ``bad_value`` for the first value that does not fit, and ``file_name``. A line with more or
    fewer fields than its header has no ``column_name``; its ``bad_value`` is the line. Empty
    fields are missing, not unreadable. A header naming an undeclared column raises.
    """
    types = {f.name: f.dataType for f in _as_struct(column_types).fields}
    by_header = _files_by_header(spark, paths, types)
    order = list(dict.fromkeys(name for header in by_header for name in header))
    broken = "_corrupt_record"
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", broken)
    scans = []
    for header, files in by_header.items():
        fields = [StructField(n, StringType(), True) for n in (*header, broken)]
        scans.append(reader.schema(StructType(fields)).csv(_paths(files)).select("*", F.col("_metadata.file_name").alias("file_name")))
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)

    def fault(column: Column, value: Column) -> Column:
        return F.struct(column.cast("string").alias("column_name"), value.alias("bad_value"))

    unread = [
        F.when(F.col(n).isNotNull() & F.col(n).try_cast(types[n]).isNull(), fault(F.lit(n), F.col(n))) for n in order
    ]
    torn = F.when(F.col(broken).isNotNull(), fault(F.lit(None), F.col(broken)))
    judged = lines.withColumn("_fault", F.coalesce(torn, *unread))
    rows = judged.where("_fault is null").select(*[F.col(n).try_cast(types[n]).alias(n) for n in order])
    return rows, judged.where("_fault is not null").select(*order, "_fault.*", "file_name")


def require_some_loaded(audit: DataFrame) -> None:
    """Raise when no file of a tolerant scan could be loaded."""
    if audit.filter(F.col("status") == "loaded").isEmpty():
        raise ValueError("every input file failed to parse; nothing was loaded")


def parquet_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet layer; with a schema, partition columns keep their declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_merge_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files under the union of their schemas."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a headed CSV dataset (a folder of part files)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def partitioned_sink(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace the Parquet dataset at ``path`` laid out in folders by ``by``.

    The rows are rebalanced on the partition columns first: adaptive execution splits a
    hot partition value over several tasks and merges small ones, which bounds both task
    size and the number of small files.
    """
    df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)
