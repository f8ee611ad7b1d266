"""Labelled messages, the input of a spam filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessellate.functions.scalars import map_values
from tessellate.sources.io import read_delimited

#: The class of each label; other labels have none.
CLASSES = {"ham": 0, "spam": 1}


def import_messages(spark: SparkSession, path: str) -> DataFrame:
    """``label`` (1 for spam, 0 for ham, else null) and ``message`` from tab-separated files without a header line."""
    return read_delimited(spark, path, ["label", "message"], multi_line=True, line_sep="\n").select(map_values("label", CLASSES).alias("label"), "message")
