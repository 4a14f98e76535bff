"""Import of files kept as text, one row per file: custody CSV files and process models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmine.session import scratch_path
from factmine.sources.csv_text import csv_records, field
from factmine.sources.model_text import model_elements
from factmine.sources.tables import load_table

WHOLE = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
CUSTODY_FIELDS = {"custody_id": "bigint", "participant_age_group": "string", "participant_gender": "string",
                  "latitude": "double", "longitude": "double", "incident_id": "bigint", "narrative": "string"}


def _write_apart(rows: DataFrame, fault: str, path: str) -> DataFrame:
    """Write rows in one pass, those with a fault in a folder of their own (`faulty=1`); returns the others."""
    rows = rows.withColumn("faulty", F.col(fault).isNotNull().cast("int"))
    rows.write.mode("overwrite").partitionBy("faulty").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).where("faulty = 0").drop("faulty")


def import_custody_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of all custody CSV files, whatever their column order.

    Malformed records are written aside with their file, position and text: those with a field too few or too
    many, and those whose ids or coordinates are not numbers.
    """
    records = csv_records(load_table(spark, sf_dir, "custody_files"), "file_id", "body")
    texts = {name: field(name) for name in CUSTODY_FIELDS}
    typed = {name: texts[name].try_cast(kind) for name, kind in CUSTODY_FIELDS.items()}
    bad = F.size("fields") != F.size("header")
    for name, kind in CUSTODY_FIELDS.items():
        if kind != "string":
            proper = F.regexp_like(texts[name], F.lit(WHOLE if kind == "bigint" else NUMBER)) & typed[name].isNotNull()
            bad = bad | (texts[name].isNotNull() & ~proper)
    rows = records.select("file_id", "record", *(value.alias(name) for name, value in typed.items()),
                          F.when(bad, F.col("text")).alias("malformed"))
    return _write_apart(rows, "malformed", out_dir or scratch_path(spark, "custody_records")).drop("malformed")


def import_process_models(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nodes and edges of all BPMN and PNML files in one table.

    Files that are not well-formed XML are written aside with the parser's message.
    """
    rows = model_elements(load_table(spark, sf_dir, "process_files"), "file_id", "xml_text")
    return _write_apart(rows, "error", out_dir or scratch_path(spark, "process_elements")).drop("error")
