"""Stream-style joins re-expressed as batch joins that scale.

* ``window_join``: pairs sharing a key and a tumbling window.
* ``interval_join``: pairs whose time difference lies in a band. The band is
  cut into buckets that join as equalities, so a busy key compares only rows
  of neighbouring buckets, never all of its pairs.
* ``as_of_latest``: each fact gets the latest dimension version at its time
  (versions and facts merged in time order by the chunked scan, no broadcast
  of a growing side).
* ``versioned_ranges``: validity ranges ``[from, to)`` of versioned rules.
* ``match_rules``: facts against every rule version in force, with the rules
  broadcast in blocks of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators import scan
from tidepool.operators.scan import Agg

RULES_AT_ONCE = 10_000


def window_join(
    left: DataFrame, right: DataFrame, keys: list[str], left_ts: Column, right_ts: Column, size: str
) -> DataFrame:
    """Inner join of rows with equal keys whose timestamps share a tumbling window.

    Adds ``window_start``/``window_end``. Null keys never match.
    """
    lw = left.select("*", F.window(left_ts, size).alias("_w"))
    rw = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys],
                      F.window(right_ts, size).alias("_rw"))
    cond = lw["_w"] == rw["_rw"]
    for k in keys:
        cond = cond & (lw[k] == rw[f"_r_{k}"])
    joined = lw.join(rw, cond, "inner")
    return joined.select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w", "_rw", *[f"_r_{k}" for k in keys])


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_ms: str,
    right_ms: str,
    lower: int,
    upper: int,
    upper_inclusive: bool = True,
    lower_inclusive: bool = True,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``lower <= right_ms - left_ms <= upper`` (bounds as chosen).

    The right side is bucketed by ``floor(right_ms / bucket_ms)``; each left row is
    copied to the few buckets its band overlaps, so the join is an equi-join on
    ``keys + bucket`` followed by the exact band test. Each pair is found once,
    because a right row lies in one bucket. Right columns keep their names;
    shared non-key names must be renamed by the caller.
    """
    width = bucket_ms or max(1, upper - lower)
    lo = F.floor((F.col(left_ms) + F.lit(lower)) / F.lit(width))
    hi = F.floor((F.col(left_ms) + F.lit(upper)) / F.lit(width))
    lb = left.withColumn("_b", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))
    rb = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
        F.floor(F.col(right_ms) / F.lit(width)).cast("long").alias("_rb"),
    )
    cond = lb["_b"] == rb["_rb"]
    for k in keys:
        cond = cond & (lb[k] == rb[f"_r_{k}"])
    diff = rb[right_ms] - lb[left_ms]
    cond = cond & ((diff >= F.lit(lower)) if lower_inclusive else (diff > F.lit(lower)))
    cond = cond & ((diff <= F.lit(upper)) if upper_inclusive else (diff < F.lit(upper)))
    return lb.join(rb, cond, "inner").drop("_b", "_rb", *[f"_r_{k}" for k in keys])


def as_of_latest(
    facts: DataFrame,
    versions: DataFrame,
    keys: list[str],
    fact_time: str,
    version_time: str,
    version_rank: list[str],
    carry: list[str],
    fact_tie: str,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Attach to each fact the ``carry`` columns of the latest version at its time.

    "Latest" is the largest ``version_rank`` among versions with ``version_time <=
    fact_time`` of the same keys (a version at the same instant applies first).
    Facts and versions are merged per key in time order and the best version is
    a running maximum, computed by the chunked scan. Adds ``_found`` (a version
    exists). Facts with a null key get no version.
    """
    fact_cols = facts.columns
    f = facts.select(
        *[F.col(k) for k in keys],
        F.col(fact_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.col(fact_tie).cast("string").alias("_tie"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"),
        F.lit(None).alias("_ver"),
    )
    ver_struct = F.struct(*[F.col(c) for c in version_rank], *[F.col(c) for c in carry])
    v = versions.select(
        *[F.col(k) for k in keys],
        F.col(version_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("_tie"),
        F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"),
        ver_struct.alias("_ver"),
    )
    f = f.withColumn("_ver", F.lit(None).cast(v.schema["_ver"].dataType))
    merged = f.unionByName(v)
    # order within a key: time, then versions before facts, then a fact tie-breaker
    merged = merged.withColumn("_tiev", F.coalesce(F.col("_tie"), F.lit("")))
    scanned = scan.running(
        merged, keys, ["_t", "_kind", "_tiev"], {"_best": Agg("max", F.col("_ver"))}, chunk_rows
    )
    out = scanned.where(F.col("_kind") == 1)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    best = F.when(~null_key, F.col("_best"))
    return out.select(
        *[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
        *[best[c].alias(c) for c in carry],
        best.isNotNull().alias("_found"),
    )


def versioned_ranges(rules: DataFrame, rule_key: str, valid_from: str, prefer: Column) -> DataFrame:
    """Add ``valid_to`` (the next version's start, or null) to each rule version.

    Versions sharing a start keep only the preferred one (largest ``prefer``).
    """
    w_dup = Window.partitionBy(rule_key, valid_from).orderBy(prefer.desc())
    unique = rules.withColumn("_pick", F.row_number().over(w_dup)).where(F.col("_pick") == 1).drop("_pick")
    w = Window.partitionBy(rule_key).orderBy(valid_from)
    return unique.withColumn("valid_to", F.lead(valid_from).over(w))


def match_rules(facts: DataFrame, rules: DataFrame, fact_time: str, breaks: Column,
                block_rules: int = RULES_AT_ONCE) -> DataFrame:
    """Pair each fact with every rule version in force at ``fact_time`` that it breaks.

    ``rules`` carries ``valid_from`` and ``valid_to`` (null = open). Every fact has to be
    checked against every rule anyway, so the rules go to the facts: in blocks of about
    ``block_rules`` versions, which bounds each broadcast however many rules there are.
    No time costs more than another, however far off it is.
    """
    in_force = (F.col("valid_from") <= F.col(fact_time)) & (
        F.col("valid_to").isNull() | (F.col(fact_time) < F.col("valid_to"))
    )
    blocks = max(1, -(-rules.count() // block_rules))
    block = F.pmod(F.xxhash64(*rules.columns), F.lit(blocks))
    found = [facts.join(F.broadcast(rules.where(block == i)), in_force & breaks) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def reserve_stock(orders: DataFrame, updates: DataFrame, key: str, order_id: str, order_time: str, quantity: str,
                  update_time: str, stock: str) -> DataFrame:
    """Confirm or refuse orders against stock levels that updates keep setting.

    Per key, updates and orders are merged in time order (updates first at equal
    times, updates by stock ascending, orders by id). An update with a stock value
    sets the level. An order is ``not_ready`` before any level (never retried),
    ``invalid`` without a quantity, ``confirmed`` when the level covers it (the level
    drops) and ``refused`` otherwise. A refusal leaves the level, so prefix sums
    cannot express this: it is a fold, which every update starts afresh.
    """
    from tidepool.operators.custom import keyed_fold

    key_type = dict(orders.dtypes)[key]
    u = updates.where(F.col(stock).isNotNull()).select(
        F.col(key), F.col(update_time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(stock).cast("long").alias("_stock"), F.lit(None).cast("string").alias("_oid"),
        F.lit(None).cast("long").alias("_qty"),
    )
    o = orders.select(
        F.col(key), F.col(order_time).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_stock"),
        F.col(order_id).cast("string").alias("_oid"), F.col(quantity).cast("long").alias("_qty"),
    )
    merged = u.unionByName(o)

    def step(level, row):
        if row["_kind"] == 0:
            return row["_stock"], []
        if level is None:
            outcome, after = "not_ready", None
        elif row["_qty"] is None:
            outcome, after = "invalid", level
        elif level >= row["_qty"]:
            level = level - row["_qty"]
            outcome, after = "confirmed", level
        else:
            outcome, after = "refused", level
        return level, [{order_id: row["_oid"], key: row[key], "outcome": outcome, "stock_after": after}]

    schema = f"`{order_id}` string, `{key}` {key_type}, outcome string, stock_after bigint"
    return keyed_fold(merged, [key], ["_t", "_kind", "_stock", "_oid"], lambda: None, step, schema,
                      fresh=F.col("_kind") == 0)
