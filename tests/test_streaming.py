"""Incremental jobs: deliver a table in several files with restarts and
re-deliveries, and compare with the batch result."""

import os
import shutil

import pyarrow.parquet as pq

from tessellate.plans import books, cases, films, sales
from tessellate.streaming import jobs
from tests.oracle import _norm


def _split(src, dest_dir, parts, shuffle=True):
    """Write ``src`` as ``parts`` files in reverse row order chunks."""
    tbl = pq.read_table(src)
    n = tbl.num_rows
    os.makedirs(dest_dir, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        f = os.path.join(dest_dir, f"stage-{i}.parquet")
        pq.write_table(tbl.slice(bounds[parts - 1 - i], bounds[parts - i] - bounds[parts - 1 - i]), f)
        files.append(f)
    return files


def _deliver_in_stages(tmp, src, run, parts=3):
    staged = os.path.join(tmp, "staged")
    files = _split(src, staged, parts)
    incoming = os.path.join(tmp, "incoming")
    os.makedirs(incoming)
    folder = os.path.join(tmp, "job")
    result = None
    for f in files:
        shutil.copy(f, incoming)
        result = run(incoming, folder)
    again = run(incoming, folder)
    return result, again


def _rows(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def test_word_count_stream(spark, sf, tmp_path):
    result, again = _deliver_in_stages(
        str(tmp_path), f"{sf}/book_lines.parquet", lambda src, folder: jobs.run_word_count(spark, src, folder, files_per_batch=1)
    )
    expected = _rows(books.word_frequencies(spark, sf))
    assert _rows(result) == expected
    assert _rows(again) == expected


def test_continent_totals_stream(spark, sf, tmp_path):
    result, _ = _deliver_in_stages(
        str(tmp_path), f"{sf}/daily_cases.parquet", lambda src, folder: jobs.run_continent_totals(spark, src, folder, files_per_batch=1)
    )
    assert _rows(result) == _rows(cases.cases_continent_totals(spark, sf))


def test_daily_revenue_stream(spark, sf, tmp_path):
    result, _ = _deliver_in_stages(
        str(tmp_path), f"{sf}/invoice_lines.parquet", lambda src, folder: jobs.run_daily_revenue(spark, src, folder, files_per_batch=1)
    )
    from pyspark.sql import functions as F
    from tessellate.functions.scalars import line_amount

    lines = spark.read.parquet(f"{sf}/invoice_lines.parquet")
    expected = lines.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.round(F.sum(line_amount("Quantity", "UnitPrice")), 2).cast("double").alias("revenue")
    )
    assert _rows(result) == _rows(expected)


def test_invoice_ingest_exactly_once(spark, sf, tmp_path):
    result, again = _deliver_in_stages(
        str(tmp_path), f"{sf}/invoice_lines.parquet", lambda src, folder: jobs.run_invoice_ingest(spark, src, folder, files_per_batch=1)
    )
    src = spark.read.parquet(f"{sf}/invoice_lines.parquet")
    assert result.count() == src.count() == again.count()
    assert result.drop("year_month").exceptAll(src).count() == 0
    assert src.exceptAll(result.drop("year_month")).count() == 0


def test_catalogue_merge_equals_clean(spark, sf, tmp_path):
    tmp = str(tmp_path)

    def run(src, folder):
        return jobs.run_catalogue_merge(spark, src, folder, files_per_batch=1)

    result, _ = _deliver_in_stages(tmp, f"{sf}/film_lines.parquet", run)
    # Deliver one part a second time: nothing may change.
    shutil.copy(os.path.join(tmp, "staged", "stage-0.parquet"), os.path.join(tmp, "incoming", "again.parquet"))
    redelivered = run(os.path.join(tmp, "incoming"), os.path.join(tmp, "job"))
    expected = _rows(films.film_catalogue_clean(spark, sf).select(*jobs.CATALOGUE_COLUMNS))
    assert _rows(result.select(*jobs.CATALOGUE_COLUMNS)) == expected
    assert _rows(redelivered.select(*jobs.CATALOGUE_COLUMNS)) == expected


def test_totals_read_from_snapshot(spark, sf, tmp_path):
    tmp = str(tmp_path)
    result, _ = _deliver_in_stages(
        tmp, f"{sf}/daily_cases.parquet", lambda src, folder: jobs.run_continent_totals(spark, src, folder, files_per_batch=1)
    )
    commits = spark.read.parquet(os.path.join(tmp, "job", "snapshot_commits")).collect()
    assert commits, "a snapshot was committed"
    assert _rows(result) == _rows(cases.cases_continent_totals(spark, sf))


def test_batches_write_only_their_own_rows(spark, tmp_path):
    """Ten deliveries of one new and one known film: snapshots are written only when the later rows have doubled."""
    line = lambda i, film: (i, f"{film},Title {i},2001,90,Drama,2001-01-01,7,10,Italy")
    files = [[line(100 - n, "old"), line(n, f"new{n}")] for n in range(10)]
    source, folder = str(tmp_path / "in"), str(tmp_path / "job")
    for rows in files:
        spark.createDataFrame(rows, "line_id long, value string").coalesce(1).write.mode("append").parquet(source)
        result = jobs.run_catalogue_merge(spark, source, folder)
    sizes = [spark.read.parquet(f"{folder}/updates/batch={n}").count() for n in range(10)]
    assert sizes == [2] * 10
    assert {r.imdbID: r.line_id for r in result.collect()} == {"old": 91} | {f"new{n}": n for n in range(10)}
    snapshots = sorted(int(d.split("=")[1]) for d in os.listdir(f"{folder}/snapshots"))
    assert snapshots == [0, 1, 3, 6]


class _FailOnce:
    """Raises once, at the given batch, after that batch's output is written."""

    def __init__(self, at):
        self.at, self.fired = at, False

    def __call__(self, batch_id):
        if batch_id == self.at and not self.fired:
            self.fired = True
            raise RuntimeError("simulated failure after the batch output was written")


def _run_with_crash(tmp, src, run, at=1, parts=3):
    staged = os.path.join(tmp, "staged")
    files = _split(src, staged, parts)
    incoming = os.path.join(tmp, "incoming")
    os.makedirs(incoming)
    for f in files:
        shutil.copy(f, incoming)
    folder = os.path.join(tmp, "job")
    hook = _FailOnce(at)
    try:
        run(incoming, folder, hook)
    except Exception:
        pass
    assert hook.fired
    return run(incoming, folder, None)


def test_word_count_survives_failure_mid_stream(spark, sf, tmp_path):
    result = _run_with_crash(
        str(tmp_path), f"{sf}/book_lines.parquet",
        lambda src, folder, hook: jobs.run_word_count(spark, src, folder, files_per_batch=1, on_batch=hook),
    )
    assert _rows(result) == _rows(books.word_frequencies(spark, sf))


def test_catalogue_merge_survives_failure_mid_stream(spark, sf, tmp_path):
    result = _run_with_crash(
        str(tmp_path), f"{sf}/film_lines.parquet",
        lambda src, folder, hook: jobs.run_catalogue_merge(spark, src, folder, files_per_batch=1, on_batch=hook),
    )
    expected = _rows(films.film_catalogue_clean(spark, sf).select(*jobs.CATALOGUE_COLUMNS))
    assert _rows(result.select(*jobs.CATALOGUE_COLUMNS)) == expected


def test_ingest_matches_sql(spark, sf, tmp_path):
    from tests.oracle import assert_matches

    src = os.path.join(str(tmp_path), "in")
    _split(f"{sf}/invoice_lines.parquet", src, 2)
    out = jobs.run_invoice_ingest(spark, src, os.path.join(str(tmp_path), "job"))
    assert_matches(out, sf, jobs.INVOICE_INGEST_STREAM_SQL)
