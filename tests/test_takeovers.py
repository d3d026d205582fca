"""Takeover alerts from streams whose rows arrive in any order, over restarts."""

import os
import shutil

from tests.helpers import assert_same
from tests.test_alert_feed import split
from tidepool.plans import takeovers


def test_alerts_over_late_rows_and_restarts(spark, data_root, tmp_path):
    src, inbox = os.path.join(data_root, "sf0.01"), tmp_path / "inbox"
    inbox.mkdir()
    # rows in random order: payments before the logins they follow, and days late
    files = {t: split(src, t, 'hash("offset")', 2, str(tmp_path / t)) for t in ("txn_events", "login_events")}
    for part in range(2):
        for table, names in files.items():
            shutil.copy(tmp_path / table / names[part], inbox / names[part])
        takeovers.takeover_run(spark, str(inbox), str(tmp_path / "out"), max_files=1)
    alerts = takeovers.read_takeovers(spark, str(tmp_path / "out"))
    assert alerts.count() > 0
    assert_same(alerts, src, takeovers.ACCOUNT_TAKEOVER_ALERTS_SQL)


def test_the_latest_break_in_counts_and_limits_are_exact(spark):
    day = 86_400_000

    def login(n, time, status, user="u"):
        return (f"login {n}", n, user, status, None, time, None)

    def paid(tx, time, amount=3000.5, status="success", user="u"):
        return (f"payment {tx}", 1, user, status, amount, time, tx)

    first = [login(1, 0, "fail"), login(2, 10, "fail"), login(3, 9_999, "fail"), login(4, 309_998, "success")]
    again = [login(i, day + i, "fail") for i in (5, 6, 7)] + [login(8, day + 8, "success")]
    slow = [login(i, (i - 9) * 5_000, "fail", "v") for i in (9, 10, 11)] + [login(12, 10_001, "success", "v")]
    payments = [paid("a", 309_998), paid("b", day + 8), paid("c", 309_997), paid("d", 2 * day + 8), paid("e", day, 3000.0),
                paid("f", day, status="fail"), paid("g", 20_000, user="v")]
    events = spark.createDataFrame(first + again + slow + payments, takeovers.EVENT)
    got = {r.tx_id: (r.login_offset, r.login_time) for r in takeovers.takeovers(events).collect()}
    assert got == {"a": (4, 309_998), "b": (8, day + 8)}


def test_a_busy_users_payments_do_not_meet_every_break_in(spark):
    """Made-up events: 200 break-ins of one user and a payment after each."""
    events = []
    for i in range(200):
        t = i * 1_000
        events += [(f"login {4 * i + j}", 4 * i + j, "u", "success" if j == 3 else "fail", None, t + j, None) for j in range(4)]
        events.append((f"payment {i}", i, "u", "success", 5000.0, t + 10, f"t{i}"))
    found = takeovers.takeovers(spark.createDataFrame(events, takeovers.EVENT))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.tx_id: r.login_offset for r in found.collect()} == {f"t{i}": 4 * i + 3 for i in range(200)}


def test_the_ordered_scans_do_not_read_all_events_again(spark, tmp_path):
    """Made-up events: break-ins of a known and an unknown user, and payments of them and of a third."""
    events = [(f"login {user} {i}", i, user, "success" if i == 3 else "fail", None, i, None) for user in ("u", None) for i in range(4)]
    events += [(f"payment {user}", 9, user, "success", 5000.0, 9, f"t {user}") for user in ("u", None, "v")]
    spark.createDataFrame(events, takeovers.EVENT).write.parquet(f"{tmp_path}/events")
    found = takeovers.takeovers(spark.read.parquet(f"{tmp_path}/events"))
    assert [(r.tx_id, r.login_offset) for r in found.collect()] == [("t u", 3)]
    assert not [f for f in found.inputFiles() if f"{tmp_path}/events" in f]
