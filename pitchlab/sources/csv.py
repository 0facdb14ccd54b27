"""CSV exports of store tables: booleans as ``t``/``f``, empty fields as NULL.

Reading applies the table's fixed schema (no inference). Rows that do not
fit it are split off as rejects instead of being silently nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from pitchlab.schemas import TABLES
from pitchlab.session import write_and_reload

CORRUPT = "_corrupt_record"
_TEXT_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "",
}


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as UTF-8 CSV with a header; booleans become ``t``/``f``, NULL an empty field."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("t")).when(~c, F.lit("f"))
        cols.append(c.alias(f.name))
    df.select(*cols).write.mode("overwrite").options(**_TEXT_OPTIONS, quoteAll="true", emptyValue='""').csv(path)


def read_csv_export(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read a CSV export with the table's schema; returns (rows, rejects).

    ``multi_line`` allows line breaks inside quoted fields; each file is then read
    by one task.

    Booleans are read as text and only ``t`` and ``f`` map to true and false.
    A row whose fields do not parse as their types is a reject.
    """
    schema = TABLES[table]
    text_schema = StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, BooleanType) else f.dataType, True) for f in schema.fields]
        + [StructField(CORRUPT, StringType(), True)]
    )
    parsed = (
        spark.read.schema(text_schema)
        .options(**_TEXT_OPTIONS, multiLine=multi_line, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
        .csv(path)
    )
    # Spark cannot filter on the corrupt-record column of a raw read directly;
    # the parsed rows are written once and split from that table.
    raw = write_and_reload(parsed, spark, "csv_parsed")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))
        cols.append(c.alias(f.name))
    rows = raw.filter(F.col(CORRUPT).isNull()).select(*cols)
    rejects = raw.filter(F.col(CORRUPT).isNotNull())
    return rows, rejects
