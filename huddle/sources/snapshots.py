"""Weekly snapshot files in a headered CSV layout, one file per season and week.

Layout: ``<root>/season=<season>/<table>_wk<week>.csv``, one snapshot per
season and week. Null is written as ``NA``; a field holding the delimiter, a
quote or a line break is quoted, with quotes doubled, so spreadsheet and R
readers read the files as they are.

Each ``<table>_wk<week>.csv`` is the folder Spark writes: one part file per
task, so a large week is written and read in parallel instead of through one
task. All weeks are written by one Spark job, partitioned by season and week,
and each week's folder is then moved to its snapshot name (a metadata
operation).

The reader takes the week from the file name. A file whose name carries no
week number (``roster_wk.csv``) is not a snapshot and is skipped; a
header-only file gives no rows. A field holding exactly ``NA`` reads back as
null, as in common CSV readers.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from huddle.sources.files import exists, list_dirs, remove_own, rename

# Spark's defaults trim text when writing and guess the line separator, which changes quoted line breaks.
CSV_OPTIONS = {
    "header": "true", "nullValue": "NA", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def snapshot_name(table: str, week: int | str) -> str:
    return f"{table}_wk{week}.csv"


def write_csv_snapshots(df: DataFrame, root: str, table: str, week: str = "week") -> None:
    """Save ``df`` as one CSV snapshot per season and ``week``, replacing those snapshots.

    All snapshots come from one partitioned write. New ones are moved into
    place; one that already exists is replaced by Spark's overwrite of that
    folder from the rows just written, so ``df`` is computed once.
    """
    base = root.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"
    spark = df.sparkSession
    df.hint("rebalance", "season", week).write.options(**CSV_OPTIONS).partitionBy("season", week).csv(staging)
    for season_dir in list_dirs(spark, staging):
        for week_dir in list_dirs(spark, f"{staging}/{season_dir}"):
            w = week_dir.split("=", 1)[1]
            target = f"{base}/{season_dir}/{snapshot_name(table, w)}"
            if not exists(spark, target):
                rename(spark, f"{staging}/{season_dir}/{week_dir}", target)
                continue
            rows = spark.read.options(**CSV_OPTIONS).csv(f"{staging}/{season_dir}/{week_dir}")
            rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(target)
    remove_own(spark, staging)


def _week_glob(weeks) -> str:
    if weeks is None:
        return "*"
    return "{" + ",".join(str(int(w)) for w in weeks) + "}"


def read_csv_snapshots(
    spark: SparkSession, root: str, table: str, schema: StructType, week: str = "week", weeks=None
) -> DataFrame:
    """Every weekly snapshot of ``table`` under ``root`` (or only those of ``weeks``), typed by ``schema``.

    ``schema`` is the canonical table's; its ``season`` and ``week`` come from
    the folder and file names, the other columns from the file in order.
    Chosen weeks are named in the file pattern, so other weeks are never
    listed or read.
    """
    in_file = StructType([f for f in schema.fields if f.name not in ("season", week)])
    path_week = rf".*/season=(\d+)/{table}_wk(\d+)\.csv/[^/]*$"
    raw = (
        spark.read.schema(in_file).options(**CSV_OPTIONS)
        .csv(f"{root.rstrip('/')}/season=*/{table}_wk{_week_glob(weeks)}.csv")
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    numbered = raw.filter(F.col("_path").rlike(path_week))
    return numbered.select(
        *[
            F.regexp_extract("_path", path_week, 1).cast(schema["season"].dataType).alias("season")
            if name == "season" else
            F.regexp_extract("_path", path_week, 2).cast(schema[week].dataType).alias(week)
            if name == week else F.col(name)
            for name in schema.fieldNames()
        ]
    )


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path``, grouped by the column names in their first line; files without a line are left out.

    Only the first block of each file is read. What reaches the driver is the
    list of files, which Spark's own reader lists there as well.
    """
    m = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", m["file_path"].alias("file"), m["file_block_start"].alias("start"), F.monotonically_increasing_id().alias("line"),
    )
    headers = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found = {}
    for r in headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect():
        columns = next(csv.reader([r.header.removeprefix("\ufeff").rstrip("\r")]))
        found.setdefault(tuple(columns), []).extend(unquote(f) for f in r.files)
    return found


def read_csv_layouts(
    spark: SparkSession, path: str, schema: StructType, layouts: Sequence[Mapping[str, str]], file_column: str | None = None,
) -> DataFrame:
    """Headered CSV files whose columns changed over time, read by name into ``schema``.

    Each layout maps a file's column names to those of ``schema``; a file has
    the first layout whose names are all in its header. Columns that no layout
    names keep their name, those that ``schema`` lacks are ignored, and those that the
    file lacks are null. A value that isn't of its column's type is null. A
    header that fits no layout is an error, so that no file is misread.
    ``file_column`` names a column to add, with the path of each row's file.
    """
    parts = []
    for header, files in _files_by_header(spark, path).items():
        names = next((layout for layout in layouts if set(layout) <= set(header)), None)
        if names is None:
            raise ValueError(f"no layout fits {files[0]}, which has the columns {', '.join(header)}")
        by_name = {names.get(c, c): c for c in header}
        raw = spark.read.schema(StructType([StructField(c, StringType()) for c in header])).options(**CSV_OPTIONS).csv(files)
        parts.append(raw.select(
            *[
                (F.col(f"`{by_name[f.name]}`").try_cast(f.dataType) if f.name in by_name else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ],
            *([F.col("_metadata.file_path").alias(file_column)] if file_column else []),
        ))
    if not parts:
        extra = [StructField(file_column, StringType())] if file_column else []
        return spark.createDataFrame([], StructType([*schema.fields, *extra]))
    return reduce(DataFrame.unionByName, parts)


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Headered CSV files of one table, each read by its own column names into ``schema``.

    ``renames`` maps the column names of an older layout to the canonical ones
    (``{"teamId": "team_id"}``); files in the current layout can lie beside older
    ones. See :func:`read_csv_layouts` for values and columns that are missing.
    """
    return read_csv_layouts(spark, path, schema, [renames, {}] if renames else [{}])


def read_archive(
    spark: SparkSession, root: str, table: str, schema: StructType, layouts: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Every weekly file of ``table`` under ``root`` whatever its layout, with season and week from its folder and name.

    Besides ``NA``, empty text is null: older files don't tell the two apart.
    """
    in_file = StructType([f for f in schema.fields if f.name not in ("season", "week")])
    path_week = rf".*/season=(\d+)/{table}_wk(\d+)\.csv(/[^/]*)?$"
    rows = read_csv_layouts(spark, f"{root.rstrip('/')}/season=*/{table}_wk*.csv", in_file, layouts, "_path")
    text = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in in_file.fields if isinstance(f.dataType, StringType)}
    return (
        rows.filter(F.col("_path").rlike(path_week)).withColumns(text)
        .withColumns({name: F.regexp_extract("_path", path_week, i).cast("int") for i, name in enumerate(("season", "week"), 1)})
        .select(*schema.fieldNames())
    )
