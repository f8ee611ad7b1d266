"""Player pairs and move frequencies over online chess games (``chess_games``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators.graph import frequent_pairs
from tessellate.operators.text import top_tokens
from tessellate.sources.io import table, write_lines


def chess_frequent_pairs(spark: SparkSession, base_dir: str, more_than: int = 5) -> DataFrame:
    """Pairs of players who met in more than ``more_than`` games, either colour,
    listed in both orders (a repeated row is another game)."""
    games = table(spark, base_dir, "chess_games").select("white_id", "black_id")
    return frequent_pairs(games, "white_id", "black_id", more_than)


CHESS_FREQUENT_PAIRS_SQL = """
SELECT player_a, player_b, COUNT(*) AS games FROM (
  SELECT white_id AS player_a, black_id AS player_b FROM chess_games
  UNION ALL SELECT black_id, white_id FROM chess_games)
GROUP BY 1, 2 HAVING COUNT(*) > 5
"""


def write_pairs(pairs: DataFrame, out_dir: str) -> None:
    """``<a> and <b>: <n> games`` lines, most games first."""
    write_lines(
        pairs,
        "%s and %s: %d games",
        ["player_a", "player_b", "games"],
        out_dir,
        order_by=[F.col("games").desc(), F.col("player_a"), F.col("player_b")],
    )


def chess_top_moves(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most played move tokens (case, check and capture marks kept)."""
    games = table(spark, base_dir, "chess_games").select("moves")
    return top_tokens(games, "moves", " ", k, out="move")


CHESS_TOP_MOVES_SQL = """
WITH m AS (SELECT unnest(string_split(moves, ' ')) AS move FROM chess_games),
c AS (SELECT move, COUNT(*) AS count FROM m WHERE move <> '' GROUP BY move)
SELECT CAST(row_number() OVER (ORDER BY count DESC, move) AS INTEGER) AS rank, move, count FROM c ORDER BY rank LIMIT 5
"""


def write_moves(moves: DataFrame, out_dir: str) -> None:
    """``move,count`` lines in rank order."""
    write_lines(moves, "%s,%d", ["move", "count"], out_dir, order_by=["rank"])
