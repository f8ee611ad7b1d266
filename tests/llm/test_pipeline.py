"""The corpus pipeline over small tables made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> dict[str, str]:
    rng = random.Random(5)
    names = ["plain", "other", "nameless", "nameless copy", "private", "benchmark"]
    found = {name: " ".join(f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.randrange(4000)}" for _ in range(300)) for name in names}
    found["near"] = found["plain"].rsplit(" ", 1)[0] + " changed"
    found["nameless near"] = found["other"].rsplit(" ", 1)[0] + " changed"
    found["private"] += " write to someone@mail.example today"
    found["leaked"] = " ".join(found["private"].split()[:150][::-1]) + " " + " ".join(found["benchmark"].split()[:40])
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    row = lambda i, name: (i, texts.get(name, name), "en", None, None)
    rows = [row(1, "plain"), row(2, "near"), row(3, "other"), row(3, "other"), row(4, "private"), row(5, "leaked")]
    rows += [row(None, "nameless"), row(None, "nameless"), row(None, "nameless near"), row(None, "leaked"), row(6, None), row(7, ""), row(8, "too short")]
    tables = {
        "documents": (rows, SCHEMA),
        "benchmark": ([("a", texts["benchmark"]), ("b", None)], "item_id string, text string"),
        "labels": ([(1, 1, 0), (8, 0, 0), (None, 1, None), (3, None, None)], "doc_id long, quality int, toxic int"),
    }
    for name, (table, schema) in tables.items():
        spark.createDataFrame(table, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_each_stage_decides_as_stated(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    name_of = {text: name for name, text in texts.items()}
    names = lambda frame: sorted((r.doc_id or 0, name_of.get(r.text, r.text)) for r in frame.collect())
    good = corpus_pipeline.quality_rules(spark, docs, folder).cache()
    assert names(good) == [(0, "leaked"), (0, "nameless"), (0, "nameless"), (0, "nameless near"), (1, "plain"), (2, "near"), (3, "other"), (3, "other"), (4, "private"), (5, "leaked")]
    single = corpus_pipeline.near_copies_out(spark, good, folder).cache()
    assert names(single) == [(0, "nameless"), (1, "plain"), (3, "other"), (4, "private"), (5, "leaked")]
    assert names(corpus_pipeline.benchmark_out(spark, single, folder)) == [(0, "nameless"), (1, "plain"), (3, "other"), (4, "private")]
    assert names(corpus_pipeline.benchmark_out(spark, good, folder)) == [n for n in names(good) if n[1] != "leaked"]
    clean = {r.doc_id: r for r in corpus_pipeline.personal_data_out(spark, single, folder).collect()}
    assert "someone@" not in clean[4].text and clean[4].n_chars == len(clean[4].text) and clean[1].text == texts["plain"]
    assert all(stage(spark, docs, folder).columns == docs.columns for _, stage in corpus_pipeline.STAGES[:-1])


def test_personal_data_beside_long_texts_without_any(spark, folder):
    """Long texts are looked at one by one, so that some looks find nothing to learn from; the address is made up."""
    private, plain = "write to someone@mail.example today", "only words " * 400_000
    rows = [(i, text, "en", None, None) for i, text in enumerate([private, plain, private, plain])]
    for order in (rows, rows[1:]):
        found = corpus_pipeline.personal_data_out(spark, spark.createDataFrame(order, SCHEMA).coalesce(1), folder).collect()
        assert [r.text for r in found] == [r[1].replace("someone@mail.example", "<EMAIL>") for r in order]


def test_whole_run(spark, folder, tmp_path):
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 3, 4]
    assert all(r.n_tokens >= 300 and len(r.ids) == 4 * r.n_tokens for r in found)
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
