"""Read and write typed tables as CSV folders, with a lossless round trip."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}

# A multiline CSV file is not splittable across tasks, so cap the size of each part file.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: str, *, replace: bool = False) -> None:
    """Write `df` to a new folder, or overwrite if `replace` is set. Each part file has a header."""
    df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(folder, mode="overwrite" if replace else "errorifexists")


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table written by `write_csv`, failing if a header does not match `schema`."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # With a null marker that matches no value, empty fields are null but `""` stays an empty string.
    return reader.csv(folder, schema, nullValue=uuid4().hex)
