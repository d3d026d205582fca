"""Alerts on payments from many places in a day. All payments here are made up."""

from tidepool.plans import payments

NOON = 1_750_046_400_000  # 12:00 at UTC+08:00
PAYMENT = "user_id string, location string, event_time long"
RULE = "rule_id string, max_amount double, max_location_frequency int, valid_from long"


def alerts(spark, paid, rules):
    found = payments.location_alerts(spark.createDataFrame(paid, PAYMENT), spark.createDataFrame(rules, RULE))
    return sorted((r.user_id, r.rule_id, r.alert_time - NOON, r.location_count, r.max_location_frequency) for r in found.collect())


def test_each_rule_counts_places_up_to_its_first_alert(spark):
    paid = [
        ("a", "x", NOON), ("a", "y", NOON + 1), ("a", "z", NOON + 1), ("a", "x", NOON + 2), ("a", "x", NOON + 9), ("a", "x", NOON + 9),
        ("b", "x", NOON), ("b", "x", NOON + 1), ("b", None, NOON + 2), ("b", "y", NOON + 86_400_000),
        ("c", "", NOON), ("c", "x", NOON + 3), (None, "x", NOON), (None, "y", NOON), (None, "z", NOON), ("d", "x", None),
    ]
    rules = [("any", 1.0, 1, 0), ("two", 1.0, 2, 0), ("later", 1.0, 5, 0), ("later", 1.0, 2, NOON + 5), ("never", 1.0, 1, 2**63 - 1)]
    assert alerts(spark, paid, rules) == [("a", "any", 1, 3, 1), ("a", "later", 9, 3, 2), ("a", "two", 1, 3, 2), ("c", "any", 3, 2, 1)]
    assert alerts(spark, paid, []) == alerts(spark, [], rules) == []


def test_payments_are_cleaned_once(spark, sf001):
    """The passes of the ordered scan read the few rows written for them, not the payment log."""
    found = payments.location_frequency_alerts(spark, sf001)
    assert not [f for f in found.inputFiles() if "txn_events" in f]
