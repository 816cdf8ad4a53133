"""Read and write folders of CSV files with headers, the standalone loader's extract format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliospark.tables import Table

# Fields may contain newlines, so files are not splittable. Small files keep reads parallel.
_ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, table: Table, root: str, gzipped: bool = False) -> str:
    """Overwrite ``<root>/<table name>`` with ``df``, quoting every field, and return the path.

    Every row repeats its site and timestamp, so ``gzipped`` is recommended for large extracts.
    """
    folder = f"{root}/{table.name}"
    writer = table.conform(df).write.options(
        header=True,
        quoteAll=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )
    if gzipped:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
    writer.csv(folder, mode="overwrite")
    return folder


def read_csv(spark: SparkSession, folder: str, table: Table | None = None) -> DataFrame:
    """Read a folder of plain or gzipped CSV with the schema of ``table``, or infer it if omitted.

    Empty fields are read as null. A header or field type mismatch fails the read.
    """
    return spark.read.csv(
        folder,
        schema=table.ddl if table else None,
        inferSchema=table is None,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
