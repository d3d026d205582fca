"""Facts against versioned rules."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators.joins import match_rules, versioned_ranges


@pytest.mark.parametrize("block_rules", [1, 10_000])
def test_far_off_times_cost_nothing_extra(spark, block_rules):
    """Made-up payments: one is stamped in microseconds, one before all rules, one at a version's start."""
    facts = spark.createDataFrame(
        [("a", 50.0, 1_750_000_000_000), ("b", 50.0, 1_750_000_000_000_000), ("c", 50.0, -5), ("d", 50.0, 1_760_000_000_000), ("e", None, 1_750_000_000_000), ("f", 50.0, None)],
        "tx string, amount double, at long",
    )
    versions = [("r", 10.0, 1_740_000_000_000), ("r", 60.0, 1_760_000_000_000), ("s", 40.0, 0), ("t", 1.0, 9_000_000_000_000_000)]
    rules = versioned_ranges(spark.createDataFrame(versions, "rule string, most double, valid_from long"), "rule", "valid_from", F.col("most"))
    found = match_rules(facts, rules, "at", F.col("amount") > F.col("most"), block_rules)
    assert sorted((r.tx, r.rule) for r in found.collect()) == [("a", "r"), ("a", "s"), ("b", "s"), ("d", "s")]
