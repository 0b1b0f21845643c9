"""Positions, tiles and quantiles of groups that span many partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.operators.ranks import quantiles, tile, value_positions, with_positions


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", i, float(v)) for i, v in enumerate(rng.integers(0, 500, 4000) / 4)]
    rows += [("one", 0, 7.0), ("two", 0, 1.0), ("two", 1, 4.0), ("none", 0, None)]
    return spark.createDataFrame(rows, "name string, i long, value double").repartition(6)


def test_positions_number_every_row_once(values):
    rows = with_positions(values, ["name"], ["value", "i"]).where("name = 'hot'").orderBy("_pos").collect()
    assert [r["_pos"] for r in rows] == list(range(4000))
    assert [(r.value, r.i) for r in rows] == sorted((r.value, r.i) for r in rows)
    assert {r["_n"] for r in rows} == {4000}


def test_quantiles_equal_numpy(values):
    shares = [0.0, 0.05, 0.25, 0.5, 0.95, 1.0]
    found = {r.name: r["_q"] for r in quantiles(values, ["name"], "value", shares).collect()}
    assert set(found) == {"hot", "one", "two"}
    for name, got in found.items():
        own = [r.value for r in values.where(F.col("name") == name).collect()]
        assert got == pytest.approx(np.quantile(own, shares).tolist(), rel=1e-12)


def test_tiles_equal_ntile(spark):
    rows = [(n, p) for n in range(1, 23) for p in range(n)]
    df = spark.createDataFrame(rows, "n long, p long")
    want = df.selectExpr("n", "p", "ntile(4) over (partition by n order by p) as t")
    assert df.select("n", "p", tile(F.col("p"), F.col("n"), 4).alias("t")).exceptAll(want).count() == 0


def test_equal_values_are_counted_before_sorting(spark):
    df = spark.range(5000).selectExpr("'hot' as name", "if(id < 4990, 0D, cast(id as double)) as value")
    rows = sorted(tuple(r) for r in value_positions(df, ["name"], "value").collect())
    assert rows == [("hot", 0.0, 0, 4989, 5000), *(("hot", float(i), i, i, 5000) for i in range(4990, 5000))]
