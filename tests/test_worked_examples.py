"""Small tables with results worked out by hand."""

import os
import time
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessellate.functions.scalars import coerce_numeric, days_between
from tessellate.operators.aggregate import share_of_total
from tessellate.operators.stats import poisson_fit
from tessellate.plans.cases import cases_fortnight_incidence
from tessellate.plans.hospital import hospital_report
from tessellate.plans.protein import protein_components
from tessellate.plans.sales import customer_cohort_retention
from tessellate.sources.io import split_with_rejects, write_delimited
from tessellate.streaming import incremental


def stored(spark, folder, name, rows, schema) -> str:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_fortnight_incidence_counts_calendar_days(spark, tmp_path):
    rows = [("A", "01/03/2020", 10, 1000), ("A", "14/03/2020", 5, 2000), ("A", "15/03/2020", -1, None), ("B", "15/03/2020", None, None)]
    base = stored(spark, tmp_path, "daily_cases", rows, "countriesAndTerritories string, dateRep string, cases int, popData2019 long")
    found = {(r[0], r[1].day): (r[2], r[3]) for r in cases_fortnight_incidence(spark, base).collect()}
    assert found == {("A", 1): (10, 500.0), ("A", 14): (15, 750.0), ("A", 15): (4, 200.0), ("B", 15): (None, None)}


def test_retention_by_first_month(spark, tmp_path):
    rows = [(1, 1, datetime(2010, 12, 31)), (1, 1, datetime(2011, 1, 1)), (2, 3, datetime(2010, 12, 5)), (3, -1, datetime(2010, 12, 5)), (3, 1, datetime(2011, 2, 1)), (None, 1, datetime(2011, 2, 1))]
    base = stored(spark, tmp_path, "invoice_lines", rows, "CustomerID long, Quantity int, InvoiceDate timestamp")
    assert sorted(map(tuple, customer_cohort_retention(spark, base).collect())) == [("2010-12", 0, 2, 1.0), ("2010-12", 1, 1, 0.5), ("2011-02", 0, 1, 1.0)]


def test_components_follow_chains(spark, tmp_path):
    chain = [(i, i + 1, 0.9) for i in range(10, 40)]
    rows = [(1, 2, 0.6), (3, 2, 0.7), (5, 5, 1.0), (1, 5, 0.5), (8, 9, None), *chain]
    base = stored(spark, tmp_path, "protein_edges", rows, "src long, dst long, weight double")
    found = {r.node: (r.component, r["size"]) for r in protein_components(spark, base).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 1), **{i: (10, 31) for i in range(10, 41)}}


def test_hospital_report_sections(spark, tmp_path):
    rows = [("1/2/2020", "2020-01-05", 10, "b"), ("2020-02-01", None, 30, "a"), ("2/3/2020", "2/4/2020", 11, "a"), ("2/3/2020", "2/4/2020", None, None)]
    base = stored(spark, tmp_path, "hospital_stays", rows, "admission_date string, discharge_date string, age int, diagnosis string")
    found = {(r[0], r[1]): (r[2], r[3]) for r in hospital_report(spark, base).collect()}
    assert found["stay", 1] == (None, pytest.approx(5 / 3))
    assert (found["diagnosis", 1], found["diagnosis", 2]) == (("a", 2.0), ("b", 1.0))
    assert (found["month", 1], found["month", 2]) == (("2020-01", 1.0), ("2020-02", 3.0))
    assert [found["age", i][1] for i in range(1, 21)] == [1.0, 1.0, *[0.0] * 17, 1.0]


def test_line_with_many_quotes_is_split(spark):
    lines = [(1, 'a,"b, c",d'), (2, "x," + '"' * 100_000 + ",y"), (3, 'a,b,c,d'), (4, 'a"b,c,d,e')]
    good, bad = split_with_rejects(spark.createDataFrame(lines, "line_id long, value string"), ["p", "q", "r"])
    found = {r.line_id: (r.p, r.q, r.r) for r in good.collect()}
    # One quote leaves only the separators behind it outside.
    assert found[1] == ("a", "b, c", "d") and len(found[2][1]) == 99_998
    assert {r.line_id: r.fields for r in bad.collect()} == {3: 4, 4: 4}


def test_exact_numbers(spark, tmp_path):
    one = spark.createDataFrame([("1d", "Infinity", " 2.50 ", datetime(2020, 1, 1, 0, 0, 1), datetime(2020, 1, 1, 0, 0, 0, 500000))], "a string, b string, c string, t timestamp, u timestamp")
    assert tuple(one.select(coerce_numeric("a"), coerce_numeric("b"), coerce_numeric("c"), days_between("t", "u")).first()) == (None, None, 2.5, -1)
    shares = share_of_total(spark.createDataFrame([("a", 1), ("b", 2_999_999)], "k string, v long").withColumn("v", F.col("v").cast("decimal(20,2)")), "k", "v")
    assert {r.k: r.share for r in shares.collect()}["a"] == pytest.approx(100 / 3_000_000, rel=1e-12)
    assert poisson_fit(spark.createDataFrame([(3e9,)], "v double"), "v").first()["expected"] == pytest.approx(1 / (2 * 3.141592653589793 * 3e9) ** 0.5, rel=1e-5)
    write_delimited(spark.createDataFrame([(' "A', 1)], "k string, v int"), f"{tmp_path}/out")
    assert spark.read.text(f"{tmp_path}/out").first()[0] == ' "A\t1'


def test_late_file_counts_and_rewritten_table_starts_anew(spark, tmp_path):
    reduce = incremental.sum_per_key(["k"], ["n"])
    totals = lambda folder: sum(r.n for r in incremental.current_table(spark, folder, reduce, incremental.T.StructType.fromDDL("k string, n long")).collect())
    run = lambda folder: incremental.run_reduced(
        incremental.read_stream(spark, f"{tmp_path}/in", incremental.T.StructType.fromDDL("k string")).withColumn("n", F.lit(1).cast("long")), folder, reduce
    )
    write = lambda: spark.createDataFrame([("a",), ("b",)], "k string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    write()
    run(f"{tmp_path}/job")
    first = incremental.job_folder(spark, "job", f"{tmp_path}/in")
    before = set(os.listdir(f"{tmp_path}/in"))
    write()
    for name in set(os.listdir(f"{tmp_path}/in")) - before:
        os.utime(f"{tmp_path}/in/{name}", (time.time() - 30 * 86400,) * 2)
    run(f"{tmp_path}/job")
    assert totals(f"{tmp_path}/job") == 4
    assert incremental.job_folder(spark, "job", f"{tmp_path}/in") != first


def test_unreadable_commit_log_stops_the_job(spark, tmp_path):
    schema = incremental.T.StructType.fromDDL("k string, n long")
    read = lambda: incremental.current_table(spark, str(tmp_path), incremental.sum_per_key(["k"], ["n"]), schema)
    assert read().count() == 0
    os.makedirs(f"{tmp_path}/snapshot_commits")
    with open(f"{tmp_path}/snapshot_commits/part-0.parquet", "w") as file:
        file.write("made-up bytes that are no Parquet file")
    with pytest.raises(Exception) as error:
        read()
    assert not isinstance(error.value, AnalysisException) or "PATH_NOT_FOUND" not in str(error.value)
