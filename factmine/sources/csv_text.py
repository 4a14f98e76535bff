"""CSV files held as text in a column, split into records and fields by built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted part may hold anything but a quote; a doubled quote is two such parts side by side.
_QUOTED = r'"[^"]*+(?:"|\z)'
_RECORD = rf'(?:[^"\n]++|{_QUOTED})++'
_FIELD = rf',((?:[^",]++|{_QUOTED})*+)'


def _fields(record: Column) -> Column:
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    return F.transform(found, lambda x: F.when(
        x.startswith('"'), F.replace(F.regexp_replace(x, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))).otherwise(x))


def csv_records(files: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per record after the header: the file's id, `record` (from 1), `header` and `fields` (arrays), `text`.

    Records end in a line feed, with or without a carriage return before it; blank lines are none. A null or
    empty file has no records.
    """
    lines = F.transform(F.regexp_extract_all(text_column, F.lit(_RECORD), F.lit(0)), lambda x: F.regexp_replace(x, r"\r\z", ""))
    rows = files.select(id_column, F.filter(lines, lambda x: x != "").alias("lines"))
    rows = rows.select(id_column, _fields(F.get("lines", F.lit(0))).alias("header"), F.posexplode("lines").alias("record", "text"))
    return rows.where("record > 0").select(id_column, "record", "header", _fields(F.col("text")).alias("fields"), "text")


def field(name: str) -> Column:
    """The field under this header name in a row of `csv_records`; null if it is empty or the header lacks the name."""
    return F.nullif(F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int")), F.lit(""))
