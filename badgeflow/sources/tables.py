"""Reading the office tables, Parquet datasets named ``<root>/<name>.parquet``, and exporting rows.

Tables that jobs keep up to date are in a :class:`~badgeflow.sources.store.TableStore`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Write ``df`` to ``path`` unless something is already there (then do nothing)."""
    df.write.mode("ignore").options(**options).format(fmt).save(path)


def export_json_lines(df: DataFrame, path: str) -> None:
    """Export result rows as JSON lines (one object per row, nulls included) to a new folder."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
