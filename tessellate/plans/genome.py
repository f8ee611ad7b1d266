"""k-mer counts over genome sequence lines (``dna_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessellate.operators.text import kmer_counts as count_kmers
from tessellate.sources.io import table, write_delimited


def kmer_counts(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (2, 3, 4)) -> DataFrame:
    """Occurrences of every overlapping substring of each length in ``ks``."""
    return count_kmers(table(spark, base_dir, "dna_lines").select("value"), "value", ks)


KMER_COUNTS_SQL = r"""
WITH l AS (SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM dna_lines),
k AS (SELECT s, unnest([2, 3, 4]) AS k FROM l),
p AS (SELECT s, k, unnest(range(1, length(s) - k + 2)) AS p FROM k WHERE length(s) >= k)
SELECT substring(s, p, k) AS kmer, COUNT(*) AS count FROM p GROUP BY 1
"""


def write_kmers(counts: DataFrame, out_dir: str) -> None:
    """``kmer<TAB>count`` lines sorted by k-mer."""
    write_delimited(counts.select("kmer", "count"), out_dir, sep="\t", sort_by=["kmer"])
