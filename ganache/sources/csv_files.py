"""The sales history from CSV exports.

An export has a header line and quoted texts in which quotes are doubled;
texts may hold commas, line breaks and outer blanks.  Timestamps carry their
UTC offset, or are in UTC without one.  A missing value and an empty text are
both empty fields, and both are read as null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ganache.sources.schemas import SCHEMAS

PLAIN_NAME = "sales.csv"
COMPRESSED_NAME = "sales.csv.gz"

#: How exports are written and read.
FORMAT = {
    "header": True, "escape": '"', "multiLine": True, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]", "timeZone": "UTC",
}


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales lines from a CSV file or a folder of them, gzip-compressed or not; the columns are checked by name.

    A quoted text may hold line breaks, so one task reads each file: a large
    export should come as several files.  A line that doesn't fit its types is an error.
    """
    schema = SCHEMAS["purchases"]
    rows = spark.read.schema(schema).options(**FORMAT, enforceSchema=False, mode="FAILFAST").csv(path)
    return rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                         for f in schema.fields])


def sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """The sales lines of ``folder``: from its plain CSV export if there is one, else from the compressed one."""
    try:
        return read_sales_csv(spark, f"{folder}/{PLAIN_NAME}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_sales_csv(spark, f"{folder}/{COMPRESSED_NAME}")
