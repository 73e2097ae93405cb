"""Range-split ranking equals the plain window on random tables with NULL and NaN values,
NULL group keys, heavy ties and one group holding most rows."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.operators import ranking


def _table(spark, seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["hot"] * 6 + ["a", "b", None])
        r = rnd.random()
        v = None if r < 0.08 else float("nan") if r < 0.12 else float(rnd.randint(-5, 40)) / 2
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id int, g string, v double")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("splits", [2, 5, 16])
@pytest.mark.parametrize("descending", [True, False])
def test_rank_equals_plain_window(spark, seed, splits, descending):
    df = _table(spark, seed)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first()
    plain = {r.id: r.r for r in df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(order))).collect()}
    split = ranking.rank_within(df, ["g"], "v", "r", "rank", descending=descending, splits=splits)
    assert {r.id: r.r for r in split.collect()} == plain


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("splits", [3, 16])
def test_row_number_is_a_valid_numbering(spark, seed, splits):
    df = _table(spark, seed)
    rows = ranking.rank_within(df, ["g"], "v", "r", "row_number", splits=splits).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.g, []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: r.r)
        assert [r.r for r in members] == list(range(1, len(members) + 1))

        def key(r):
            if r.v is None:
                return (2, 0.0)
            return (0, 0.0) if math.isnan(r.v) else (1, -r.v)

        assert [key(r) for r in members] == sorted(key(r) for r in members)


def test_hot_group_is_split_over_ranges(spark):
    df = _table(spark, 9, n=2000)
    ranked = ranking.rank_within(df, ["g"], "v", "r", "rank", splits=8)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile_approx" in plan
    assert ranked.count() == 2000


def test_hot_value_and_nulls_are_spread(spark):
    # A third of the rows share one value and a third are NULL, all in one group.
    rows = [(i, "g", 7.0 if i % 3 == 0 else None if i % 3 == 1 else float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    cells = ranking.range_buckets(df, ["g"], "v", splits=8).groupBy("g", "_sub", "_tie").count()
    assert max(r["count"] for r in cells.collect()) <= 2 * 3000 / 8
    plain = {r.id: r.r for r in df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))).collect()}
    split = {r.id: r.r for r in ranking.rank_within(df, ["g"], "v", "r", "rank", splits=8).collect()}
    assert split == plain
    numbers = sorted(r.r for r in ranking.rank_within(df, ["g"], "v", "r", "row_number", splits=8).collect())
    assert numbers == list(range(1, 3001))


def test_large_integers_rank_exactly(spark):
    # Neighbours above 2^53 are equal as doubles.
    rows = [(1, 2**53 + i) for i in range(200)]
    ranked = ranking.rank_within(spark.createDataFrame(rows, "g int, v long"), ["g"], "v", "r", splits=16)
    assert {r.v: r.r for r in ranked.collect()} == {2**53 + i: 200 - i for i in range(200)}
