"""Film cleaning against a plain-Python cleaner over the same lines."""

import re

import pytest

from tessellate.plans import films
from tests.oracle import assert_matches

FIELDS = films.FIELDS


def _split(line):
    parts, cur, quotes = [], [], 0
    # Split at commas followed by an even number of quotes to the end.
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1:].count('"') % 2 == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return parts


def _unquote(f):
    f = f.strip()
    if f.startswith('"'):
        f = f[1:]
    if f.endswith('"'):
        f = f[:-1]
    return f


def _python_clean(rows):
    good, bad = {}, []
    for line_id, value in rows:
        line = value.replace("\t", "").strip()
        if line.startswith("imdbID"):
            continue
        parts = _split(line)
        if len(parts) != 9:
            bad.append((line_id, value, len(parts)))
            continue
        rec = dict(zip(FIELDS, [_unquote(p) for p in parts]))
        for c in ("genre", "country"):
            rec[c] = re.sub(r"\s*,\s*", " & ", rec[c])
        key = (rec["imdbID"], rec["year"])
        if key not in good or line_id < good[key][0]:
            good[key] = (line_id, rec)
    return good, bad


def _lines(spark, base):
    return [(r.line_id, r.value) for r in spark.read.parquet(f"{base}/film_lines.parquet").collect()]


def test_clean_and_rejects_match_python(spark, sf, data_root):
    for base in (sf, f"{data_root}/odd"):
        good, bad = _python_clean(_lines(spark, base))
        got = {(r.imdbID, r.year): (r.line_id, r.asDict()) for r in films.film_catalogue_clean(spark, base).collect()}
        assert set(got) == set(good)
        for key, (line_id, rec) in good.items():
            assert got[key][0] == line_id
            assert {c: got[key][1][c] for c in FIELDS} == rec
        rejected = sorted((r.line_id, r.value, r.fields) for r in films.film_rejected_lines(spark, base).collect())
        assert rejected == sorted(bad)


def test_runtime_and_year_genre(spark, sf):
    good, _ = _python_clean(_lines(spark, sf))
    runtime, year_genre = {}, {}
    for _, rec in good.values():
        m = re.fullmatch(r"(\d+) min", rec["runtime"])
        if m:
            for c in rec["country"].split("&"):
                c = c.strip()
                if c:
                    runtime[c] = runtime.get(c, 0) + int(m.group(1))
        r = rec["imdbRating"].strip()
        rating = float(r) if re.fullmatch(r"\d+(\.\d+)?", r) else 0.0
        if rating > 8 and re.fullmatch(r"\d{4}-\d{2}-\d{2}", rec["released"]):
            for g in rec["genre"].split("&"):
                g = g.strip()
                if g:
                    k = rec["released"][:4] + "_" + g
                    year_genre[k] = year_genre.get(k, 0) + 1
    assert {r.country: r.total_runtime for r in films.film_runtime_by_country(spark, sf).collect()} == runtime
    assert {r.year_genre: r.films for r in films.film_top_rated_by_year_genre(spark, sf).collect()} == year_genre


def test_catalogue_writer_has_one_header(spark, sf, tmp_out):
    films.run_cleaner(spark, sf, tmp_out + "/catalogue", tmp_out + "/rejects")
    lines = [r.value for r in spark.read.text(tmp_out + "/catalogue").collect()]
    assert sum(1 for line in lines if line.startswith("imdbID,")) == 1
    back = spark.read.option("header", True).option("escape", '"').csv(tmp_out + "/catalogue")
    assert back.count() == films.film_catalogue_clean(spark, sf).count()
    assert spark.read.parquet(tmp_out + "/rejects").count() == films.film_rejected_lines(spark, sf).count()


FILM_SQL = [
    (films.film_catalogue_clean, films.FILM_CATALOGUE_CLEAN_SQL),
    (films.film_rejected_lines, films.FILM_REJECTED_LINES_SQL),
    (films.film_runtime_by_country, films.FILM_RUNTIME_BY_COUNTRY_SQL),
    (films.film_top_rated_by_year_genre, films.FILM_TOP_RATED_BY_YEAR_GENRE_SQL),
]


@pytest.mark.parametrize("fn,sql", FILM_SQL, ids=[c[0].__name__ for c in FILM_SQL])
def test_film_queries_match_sql(spark, sf, data_root, fn, sql):
    for base in (sf, f"{data_root}/odd"):
        assert_matches(fn(spark, base), base, sql)
