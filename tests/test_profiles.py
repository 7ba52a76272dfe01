import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_normal_quantile_matches_statistics_module(spark):
    ps = [1e-10, 0.001, 0.02, 0.3, 0.5, 0.7, 0.975, 0.9999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    from tidemark.functions.columns import normal_quantile
    got = [r.z for r in df.select(normal_quantile(F.col("p")).alias("z")).collect()]
    for p, z in zip(ps, got):
        assert abs(z - NormalDist().inv_cdf(p)) < 1e-9
