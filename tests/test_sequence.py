"""The bucketed helpers equal lag, lead and row_number over whole keys."""

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flotaspark.plans.sequence import next_in_key, position_in_key, previous_in_key


def test_equal_to_plain_windows(spark):
    rng = random.Random(7)
    # Made-up rows: one hot key with most rows, sparse orders, some NULL values.
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 9), seq,
             None if rng.random() < 0.1 else rng.randint(0, 50))
            for seq in rng.sample(range(1, 5000), 1500)]
    df = spark.createDataFrame(rows, "k bigint, s bigint, v bigint")
    w = Window.partitionBy("k").orderBy("s")
    want = {r["s"]: (r["p"], r["n"], r["i"]) for r in
            df.select("s", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                      F.row_number().over(w).alias("i")).collect()}
    got = previous_in_key(df, "k", "s", "v", "p", span=37)
    got = next_in_key(got, "k", "s", "v", "n", span=37)
    got = position_in_key(got, "k", "s", "i", span=37)
    assert {r["s"]: (r["p"], r["n"], r["i"]) for r in got.collect()} == want
