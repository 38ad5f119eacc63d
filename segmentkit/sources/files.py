"""CSV files: headered reads with declared or inferred types, and committed writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How line breaks inside texts are written, so that every line of a file is one row.
LINE_BREAKS = {"\n": "\\n", "\r": "\\r"}


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for sign, code in LINE_BREAKS.items():
        text = F.replace(text, F.lit(sign), F.lit(code))
    return text


def _unescaped(text: Column) -> Column:
    """Undo :func:`_escaped`: between two doubled backslashes, every other one begins a line break."""

    def breaks(piece: Column) -> Column:
        for sign, code in LINE_BREAKS.items():
            piece = F.replace(piece, F.lit(code), F.lit(sign))
        return piece

    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")).otherwise(text)


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in df.columns}
    return df.select(*[change(col).alias(c) if c in texts else col for c, col in quoted.items()])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, foreign: bool = False) -> DataFrame:
    """Read headered CSV; empty fields are missing. Types are inferred only without a schema.

    Files of :func:`write_csv` hold one row in each line, so several tasks share a large one.
    Set ``foreign`` for files from other programs: backslashes then stand for themselves and
    quoted texts may hold line breaks, for which one task has to read a file from its start.
    """
    reader = spark.read.option("header", True).option("multiLine", foreign)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    rows = reader.csv(path)
    return rows if foreign else _texts(rows, _unescaped)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headered CSV folder with no row-label column.

    Line breaks inside texts are written as ``\\n`` and ``\\r``, and backslashes doubled.
    Missing values become empty fields and an empty string is written quoted. Spark's
    CSV reader takes both back as NULL, so text columns should hold no empty strings
    when a read-back must reproduce the rows. The folder must not exist yet; the job
    commits it by writing ``_SUCCESS`` only after every part is complete.
    """
    (
        _texts(df, _escaped).write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
