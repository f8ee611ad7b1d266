"""The jobs' output files: formats and orders."""

from tessellate.plans import books, cases, chess, films, genome, protein


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_degree_jobs_write_sorted_tab_lines(spark, sf, tmp_out):
    protein.run_degree_jobs(spark, sf, tmp_out + "/deg", tmp_out + "/hub")
    deg = _lines(spark, tmp_out + "/deg")
    nodes = [int(line.split("\t")[0]) for line in deg]
    assert nodes == sorted(nodes) and len(nodes) == protein.protein_weighted_degree(spark, sf).count()
    assert len(_lines(spark, tmp_out + "/hub")) == protein.protein_hub_nodes(spark, sf).count()


def test_kmer_and_numeronym_files(spark, sf, tmp_out):
    genome.write_kmers(genome.kmer_counts(spark, sf), tmp_out + "/k")
    keys = [line.split("\t")[0] for line in _lines(spark, tmp_out + "/k")]
    assert keys == sorted(keys)
    books.write_counts(books.numeronym_counts(spark, sf), "numeronym", tmp_out + "/n")
    keys = [line.split("\t")[0] for line in _lines(spark, tmp_out + "/n")]
    assert keys == sorted(keys)


def test_chess_lines(spark, sf, tmp_out):
    chess.write_pairs(chess.chess_frequent_pairs(spark, sf), tmp_out + "/p")
    lines = _lines(spark, tmp_out + "/p")
    games = [int(line.rsplit(": ", 1)[1].split(" ")[0]) for line in lines]
    assert all(" and " in line and line.endswith(" games") for line in lines)
    assert games == sorted(games, reverse=True)
    chess.write_moves(chess.chess_top_moves(spark, sf), tmp_out + "/m")
    moves = _lines(spark, tmp_out + "/m")
    expected = [f"{r.move},{r['count']}" for r in chess.chess_top_moves(spark, sf).orderBy("rank").collect()]
    assert moves == expected


def test_word_count_report_file(spark, sf, tmp_out):
    books.write_word_count_report(books.word_count_report(spark, sf), tmp_out + "/w")
    lines = _lines(spark, tmp_out + "/w")
    assert lines[0].startswith("total_tokens\t") and lines[1].startswith("mean_length\t")
    assert [int(line.split("\t")[0]) for line in lines[2:]] == [1, 2, 3, 4, 5]


def test_case_report_and_film_files(spark, sf, tmp_out):
    cases.write_case_report(spark, sf, tmp_out + "/c")
    text = "\n".join(_lines(spark, tmp_out + "/c"))
    assert "Total cases and deaths per continent" in text and "Ten worst European days" in text
    films.write_runtime(films.film_runtime_by_country(spark, sf), tmp_out + "/r")
    countries = [line.split("\t")[0] for line in _lines(spark, tmp_out + "/r")]
    assert countries == sorted(countries)
    films.write_year_genre(films.film_top_rated_by_year_genre(spark, sf), tmp_out + "/y")
    keys = [line.split("\t")[0] for line in _lines(spark, tmp_out + "/y")]
    assert keys == sorted(keys)
