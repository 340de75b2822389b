import math
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from harmonia.operators import sales
from harmonia.plans import queries


def test_transaction_counts_are_observed(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "pos_transactions.parquet"))
    obs = Observation("tx")
    typed = sales.conform_transactions(raw, obs)
    assert typed.count() == raw.count()
    bad_amounts = typed.where(F.col("amount").isNull()).count() - raw.where(
        F.col("TRANSACTION_AMOUNT").isNull()).count()
    assert obs.get["unparseable_amount"] == bad_amounts
