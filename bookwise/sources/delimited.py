"""Delimited text: pipe- or comma-separated files with declared columns.

Reading binds columns by the declared schema (by position in the file), so a
headerless extract gets its names from the caller.  Legacy single-byte
charsets such as ISO-8859-15 need ``spark.sql.legacy.javaCharsets=true``.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"


@contextmanager
def legacy_charsets(spark: SparkSession):
    """Allow single-byte charsets such as ISO-8859-15 while the block runs,
    restoring the session's own setting afterwards."""
    before = spark.conf.get(LEGACY_CHARSETS, None)
    spark.conf.set(LEGACY_CHARSETS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LEGACY_CHARSETS)
        else:
            spark.conf.set(LEGACY_CHARSETS, before)


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = True,
                    encoding: str = "UTF-8", quote: bool = True, mode: str = "overwrite") -> str:
    """Write ``df`` as delimited text (one folder of part files)."""
    # Values are written exactly: no trimming of leading or trailing spaces.
    w = df.write.mode(mode).option("sep", sep).option("header", str(header).lower()) \
        .option("encoding", encoding).option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false")
    if not quote:
        w = w.option("quote", "\u0000").option("escape", "\u0000")
    w.csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|", header: bool = True,
                   encoding: str = "UTF-8", quote: bool = True) -> DataFrame:
    """Read delimited text with declared columns; empty lines are skipped and
    empty fields read as NULL."""
    r = spark.read.schema(schema).option("sep", sep).option("header", str(header).lower()) \
        .option("encoding", encoding).option("mode", "PERMISSIVE") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if not quote:
        r = r.option("quote", "\u0000").option("escape", "\u0000")
    return r.csv(path)
