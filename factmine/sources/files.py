"""File sources and sinks: CSV with rejected rows kept aside, JSON objects, XML rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


#: What stands for null in CSV files, so that an empty text stays one.
NULL_TEXT = "\\N"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whichever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def json_object(text: str, value_type: str = "bigint"):
    """The map in a text column that is one JSON object; null for any other text, such as two objects."""
    found = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), f"array<map<string,{value_type}>>")
    return F.when(F.size(found) == 1, found[0])


def parse_json_objects(df: DataFrame, name_col: str, text_col: str, value_type: str = "bigint") -> DataFrame:
    """One row per (name, key, value) of a JSON object held as text in ``text_col``.

    Key text is kept exactly (no trimming or case change); layout and key order do not
    matter. Text that is not one JSON object yields no rows.
    """
    parsed = df.select(F.col(name_col), json_object(text_col, value_type).alias("_m"))
    return parsed.select(F.col(name_col), F.explode("_m").alias("key", "value"))


def read_json_dict(spark: SparkSession, path: str, value_type: str = "bigint") -> DataFrame:
    """Each file under ``path`` holds one JSON object: (file, key, value) rows."""
    raw = spark.read.text(path, wholetext=True).withColumn("file", F.col("_metadata.file_path"))
    return parse_json_objects(raw, "file", "value", value_type)


def read_csv(spark: SparkSession, path: str, schema: StructType, rejects: str | None = None) -> DataFrame:
    """Header CSV with a declared schema; quoted commas stay in the field.

    Rows that do not fit the schema are written to ``rejects`` (if given) and left out.
    """
    corrupt = "_corrupt_record"
    full = StructType(list(schema.fields) + [StructField(corrupt, StringType(), True)])
    df = (spark.read.option("header", True).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", corrupt).option("ignoreLeadingWhiteSpace", True)
          .schema(full).csv(path)).cache()
    if rejects:
        df.where(F.col(corrupt).isNotNull()).select(corrupt).write.mode("overwrite").text(rejects)
    return df.where(F.col(corrupt).isNull()).drop(corrupt)


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Header CSV, overwriting; values with commas or quotes are quoted. A null is an empty field, an empty text `""`."""
    (df.write.mode("overwrite").option("header", True).option("encoding", encoding)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", False).option("escape", '"').csv(path))


def write_csv_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in tables.items():
        write_csv(df, os.path.join(out_dir, name))


def read_csv_tables(spark: SparkSession, schemas: dict[str, StructType], out_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", NULL_TEXT).option("emptyValue", "").schema(schema)
            .csv(os.path.join(out_dir, name)) for name, schema in schemas.items()}


def read_xml_rows(spark: SparkSession, path: str, row_tag: str, schema: StructType | None = None) -> DataFrame:
    """One row per repeated ``row_tag`` element of the XML files under ``path``."""
    reader = spark.read.option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)
