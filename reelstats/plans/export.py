"""CSV export of report tables that reads back unchanged.

Fields holding commas, quotes or line breaks are quoted with inner quotes
doubled; leading and trailing spaces are kept; NULL is written as an empty
field and the empty string as a quoted empty field, so the two stay apart;
timestamps and dates are ISO-8601. Each export is a folder of part files,
each with a header row, written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Read-side stand-in for a quoted empty field, so it is not taken for NULL.
_EMPTY = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


#: A file with line breaks inside fields is read by one task, so files are kept small.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as CSV under ``path``.

    An existing folder is an error unless ``replace`` is set, so an export
    never removes files it did not write.
    """
    (df.write.mode("overwrite" if replace else "errorifexists")
     .option("maxRecordsPerFile", ROWS_PER_FILE).options(**CSV_OPTIONS).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the column types of its query.

    An unquoted empty field reads as NULL and a quoted one as the empty string.
    """
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY)
          .option("mode", "FAILFAST").csv(path))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
