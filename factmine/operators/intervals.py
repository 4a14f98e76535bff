"""Greedy interval selection (activity selection) per group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from factmine.operators.ordering import epoch_micros


def _greedy_batches(by_col: str, start: str, end: str):
    """Keep flags for rows sorted by (group, end, start, id); state carries across batches."""

    def run(batches):
        group, last_end = None, None
        for pdf in batches:
            keep = np.zeros(len(pdf), dtype=bool)
            groups = pdf[by_col].to_numpy()
            starts = pdf[start].to_numpy()
            ends = pdf[end].to_numpy()
            for i in range(len(pdf)):
                if group is None or groups[i] != group:
                    group, last_end = groups[i], None
                if last_end is None or starts[i] >= last_end:
                    keep[i] = True
                    last_end = ends[i]
            yield pdf.assign(_keep=keep)

    return run


def select_intervals(df: DataFrame, by: str, start: str, end: str, id_col: str) -> DataFrame:
    """Per group, the greedy earliest-end-first set of non-overlapping intervals.

    Touching intervals (start equal to the last kept end) are allowed. Rows are hash
    partitioned by the group and sorted within partitions by (group, end, start, id);
    one streaming pass per partition carries only the current group's last kept end,
    so memory stays flat however large a group is.
    """
    rows = df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    types = dict(rows.dtypes)
    staged = rows.select(by, start, end, id_col, epoch_micros(start, types[start]).alias("_s"),
                         epoch_micros(end, types[end]).alias("_e"))
    ordered = staged.repartition(by).sortWithinPartitions(by, "_e", "_s", id_col)
    schema = StructType(list(ordered.schema.fields) + [StructField("_keep", BooleanType(), False)])
    flagged = ordered.mapInPandas(_greedy_batches(by, "_s", "_e"), schema)
    return flagged.where("_keep").select(by, start, end, id_col)
