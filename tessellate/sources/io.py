"""Readers and writers: text lines, CSV, positional records and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessellate.functions.scalars import col_of, strip_ws


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(value)`` per line of text."""
    return spark.read.text(path)


#: Stands for a missing field while a file is parsed; no text field holds it.
_MISSING = "\x00\x01missing\x01\x00"


def _fields(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    """A reader of quoted fields. Doubled quotes are one quote, outer spaces stay, and only an unquoted empty field is null."""
    reader = spark.read.option("escape", '"').option("nullValue", _MISSING).option("emptyValue", "").option("maxCharsPerColumn", -1)
    return reader.option("multiLine", multi_line)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """CSV with a header line in every file; typed by ``schema`` or, failing that, inferred.

    Doubled quotes inside quoted fields are honoured, and a quoted empty field
    is an empty text, an unquoted one null. With ``multi_line`` quoted fields
    may hold line breaks; as a record can then only be told from the start of
    its file, each file is read by one task, so large exports should come in
    many files. Prefer an explicit schema: inference costs an extra pass over
    the data.
    """
    reader = _fields(spark, multi_line).option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = "\t", multi_line: bool = False, line_sep: str | None = None) -> DataFrame:
    """Headerless delimited text with caller-supplied column names (all text); quotes, nulls and ``multi_line`` as in :func:`read_csv`.

    Records end at ``line_sep``. Without it the first line break of a file
    tells, so name it where the first record may hold a line break itself.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = _fields(spark, multi_line).option("header", False).option("sep", sep)
    return (reader.option("lineSep", line_sep) if line_sep else reader).schema(schema).csv(path)


def tidy_header(name: str) -> str:
    """Header cleaning applied by :func:`read_csv_fallback`: drop a byte-order
    mark, strip surrounding whitespace, then delete ``;``."""
    return name.replace("﻿", "").strip().replace(";", "")


def read_csv_fallback(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as UTF-8 (dropping a byte-order mark), or wholly as Latin-1
    when any byte of the input is not valid UTF-8.

    The validity check is one distributed aggregate over the raw lines, so
    no file is ever read on the driver. Header names are tidied as in
    :func:`tidy_header`; every column stays text.
    """
    valid = (
        spark.read.text(path)
        .agg(F.coalesce(F.bool_and(F.is_valid_utf8("value")), F.lit(True)).alias("ok"))
        .first()["ok"]
    )
    encoding = "UTF-8" if valid else "ISO-8859-1"
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("inferSchema", False)
        .csv(path)
    )
    return df.toDF(*[tidy_header(c) for c in df.columns]).withColumn("source_encoding", F.lit(encoding))


def split_records(
    lines: DataFrame,
    sep: str,
    fields: Mapping[str, tuple[int, str]],
    arity: int | None = None,
    min_arity: int | None = None,
    text: str = "value",
) -> DataFrame:
    """Pick typed fields by position from delimited lines.

    ``fields`` maps an output name to ``(0-based index, Spark type)``;
    ``sep`` is a regular expression. Trailing separators are removed before
    the arity test, and lines whose field count differs from ``arity`` (or
    is below ``min_arity``) are skipped. A field that does not convert to
    its type becomes null rather than failing the job.
    """
    trimmed = F.regexp_replace(F.col(text), f"(?:{sep})+$", "")
    parts = F.split(trimmed, sep, -1)
    df = lines.select(*[c for c in lines.columns], parts.alias("_parts"))
    if arity is not None:
        df = df.filter(F.size("_parts") == arity)
    if min_arity is not None:
        df = df.filter(F.size("_parts") >= min_arity)
    out = [F.get(F.col("_parts"), idx).try_cast(typ).alias(name) for name, (idx, typ) in fields.items()]
    keep = [c for c in lines.columns if c != text]
    return df.select(*keep, *out)


def quote_aware_fields(c: Column, sep: str = ",") -> Column:
    """Split at the separators outside quotes, in one pass over a line.

    The line is cut at its double quotes. Pieces with an even number of
    quotes behind them lie outside; their separators become line ends, which
    no line holds, and the rejoined line is split there. Empty fields count.
    """
    outside = lambda pieces, i: (F.size(pieces) - 1 - i) % 2 == 0
    mark = lambda pieces: F.transform(pieces, lambda piece, i: F.when(outside(pieces, i), F.replace(piece, F.lit(sep), F.lit("\n"))).otherwise(piece))
    return F.split(F.array_join(F.transform(F.array(F.split(c, '"', -1)), mark)[0], '"'), "\n", -1)


def unquote(c: Column) -> Column:
    """Strip a field, then remove one leading and one trailing double quote."""
    quote, field = F.lit('"'), strip_ws(c)
    field = F.when(F.startswith(field, quote), F.substr(field, F.lit(2))).otherwise(field)
    return F.when(F.endswith(field, quote), F.left(field, F.length(field) - 1)).otherwise(field)


def split_with_rejects(
    lines: DataFrame,
    names: Sequence[str],
    header_prefix: str | None = None,
    text: str = "value",
    key: str = "line_id",
) -> tuple[DataFrame, DataFrame]:
    """Quote-aware ingest of delimited lines into ``(good, bad)``.

    Each line loses its tab characters and surrounding whitespace; lines
    starting with ``header_prefix`` are headers and are skipped. Lines with
    exactly ``len(names)`` fields become typed-as-text rows in ``good``;
    the others go to ``bad`` as ``(key, original text, field count)``.
    """
    prepared = strip_ws(F.replace(F.col(text), F.lit("\t"), F.lit("")))
    df = lines.select(F.col(key), F.col(text), prepared.alias("_line"))
    if header_prefix:
        df = df.filter(~F.startswith(F.col("_line"), F.lit(header_prefix)))
    df = df.withColumn("_parts", quote_aware_fields(F.col("_line")))
    n = len(names)
    good = df.filter(F.size("_parts") == n).select(
        F.col(key), *[unquote(F.get(F.col("_parts"), i)).alias(name) for i, name in enumerate(names)]
    )
    bad = df.filter(F.size("_parts") != n).select(
        F.col(key), F.col(text), F.size("_parts").cast("int").alias("fields")
    )
    return good, bad


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL (CTEs included) over DataFrames registered under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    header: bool = False,
    sort_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``key<sep>value`` style files, globally sorted by ``sort_by``.

    The sort is a range-partitioned distributed sort, so part files are in
    key order and no single task holds all rows.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    if header:
        out.write.mode(mode).option("sep", sep).option("header", True).option("escape", '"').csv(path)
    else:  # plain lines: values as they are, without quotes or trimming, nulls empty
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in out.columns]
        out.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)


def write_lines(
    df: DataFrame,
    template: str,
    cols: Sequence[str],
    path: str,
    order_by: Sequence[Column | str] = (),
    mode: str = "overwrite",
) -> None:
    """One formatted text line per row, e.g. ``'%s and %s: %d games'``."""
    out = df.orderBy(*order_by) if order_by else df
    out.select(F.format_string(template, *[F.col(c) for c in cols]).alias("value")).write.mode(mode).text(path)


def write_results(results: Mapping[str, tuple[DataFrame, Sequence[str]]], path: str, mode: str = "overwrite") -> None:
    """Save several titled results together as one partitioned text report.

    ``results`` maps a section title to ``(frame, order columns)``. Each
    section gets a header line of column names followed by its rows as CSV;
    sections are stored as ``section=<n>`` partitions in the given order.
    One sort by ranges orders all sections, so a large one is written by many
    tasks, in files whose names follow the order of their rows.
    """
    out, order = None, ["section", "is_row"]
    for n, (title, (df, order_cols)) in enumerate(results.items()):
        by = {f"by_{n}_{i}": col_of(c) for i, c in enumerate(order_cols or df.columns)}
        value = F.to_csv(F.struct(*[F.col(c) for c in df.columns]))
        header = df.sparkSession.range(1).select(F.lit(n).alias("section"), F.lit(0).alias("is_row"), F.lit(f"{title}\t{','.join(df.columns)}").alias("value"))
        rows = df.select(F.lit(n).alias("section"), F.lit(1).alias("is_row"), F.concat_ws("\t", F.lit(title), value).alias("value"), *(c.alias(name) for name, c in by.items()))
        both = header.unionByName(rows, allowMissingColumns=True)
        out = both if out is None else out.unionByName(both, allowMissingColumns=True)
        order += by
    if out is not None:
        out.orderBy(*order).select("section", "value").write.mode(mode).partitionBy("section").text(path)
