import math

import numpy as np
import pytest
from tessellate.operators.stats import normality_statistic
from tests.oracle import assert_matches


def test_title_example(spark):
    df = spark.createDataFrame([(1, "Doe, Dr. A. B."), (2, "NoComma Mr. X"), (3, "Roe, Mrs. Y")], "PassengerId long, Name string")
    from tessellate.functions.scalars import extract_title, flag_not_in

    rows = {r.PassengerId: (r.t, r.f) for r in df.select("PassengerId", extract_title("Name").alias("t"), flag_not_in(extract_title("Name")).alias("f")).collect()}
    assert rows == {1: ("Dr", 1), 2: (None, 1), 3: ("Mrs", 0)}


def _numpy_k2(x):
    x = np.asarray(x, dtype=float)
    m2 = ((x - x.mean()) ** 2).mean()
    g1 = ((x - x.mean()) ** 3).mean() / m2 ** 1.5
    g2 = ((x - x.mean()) ** 4).mean() / m2 ** 2 - 3
    return normality_statistic(len(x), g1, g2)


def test_normality_needs_eight_values():
    assert normality_statistic(7, 0.1, 0.2) is None
