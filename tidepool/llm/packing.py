"""Best-two-fit packing of tokenised documents into sequences of bounded length.

Only lengths decide where a piece may go, so the plan is made from the number of pieces
of each length: at most ``capacity`` numbers, however large the corpus. The plan says how
often each combination of lengths occurs. Pieces then find their sequence by their rank
among pieces of the same length, with joins and windows in Spark.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import stored


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths with the number of sequences made of each.

    A sequence is filled greedily with the longest piece that fits. Then its smallest piece
    is replaced by two unpacked ones if these fill the widened gap more tightly. Sequences
    that come out the same are planned at once, as often as the counts allow.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    sizes = sorted(left)
    plan = []

    while sizes:
        used: list[int] = []
        free = capacity
        spare = lambda n: left[n] - used.count(n)
        while free:
            i = bisect.bisect_right(sizes, free) - 1
            while i >= 0 and spare(sizes[i]) <= 0:
                i -= 1
            if i < 0:
                break
            used.append(sizes[i])
            free -= sizes[i]
        if free and len(used) > 1:
            smallest = used.pop()
            gap = free + smallest
            best, pair = smallest, None
            low, high = 0, bisect.bisect_left(sizes, gap) - 1
            while low <= high:
                a, b = sizes[low], sizes[high]
                enough = spare(a) > (a == b) and spare(b) > 0
                if a + b > gap or spare(b) <= 0:
                    high -= 1
                elif not enough:
                    low += 1
                else:
                    if a + b > best:
                        best, pair = a + b, (b, a)
                        if best == gap:
                            break
                    low += 1
            used += pair or (smallest,)
        times = min(left[n] // used.count(n) for n in set(used))
        plan.append((used, times))
        for n in set(used):
            left[n] -= times * used.count(n)
            if not left[n]:
                del left[n]
                sizes.pop(bisect.bisect_left(sizes, n))
    return plan


def cut_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut into pieces of ``capacity`` ids."""
    end = end_id.to_bytes(4, "little").hex()
    ended = encoded.select("doc_id", F.expr(f"concat(ids, X'{end}')").alias("ids"))
    count = F.expr(f"CAST((length(ids) + {capacity * 4 - 1}) DIV {capacity * 4} AS int)")
    cut = ended.select("doc_id", "ids", F.explode(F.sequence(F.lit(0), count - 1)).alias("piece"))
    part = F.expr(f"substring(ids, piece * {capacity * 4} + 1, {capacity * 4})")
    return cut.select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length(part) / 4).cast("long").alias("length"), F.crc32(part).alias("ids_crc32"),
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    An empty table gives an empty table. Equal lengths may swap places between runs.
    """
    spark: SparkSession = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(
        pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int")), "pieces"
    )
    groups = pieces.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.select("length", "_salt", F.coalesce(before, F.lit(0)).alias("_before"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for used, times in plan_sequences(counts, capacity):
        offset = 0
        for size in used:
            slots.append((size, taken[size], taken[size] + times, sequence - taken[size], offset))
            taken[size] += times
            offset += size
        sequence += times
    # Each length's slots, ordered by first rank: bounded by the number of planned combinations.
    table = spark.createDataFrame(slots or [(0, 0, 0, 0, 0)], "length long, low long, high long, shift long, at long")
    ranked = pieces.join(groups, ["length", "_salt"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    )
    table = table.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "high", "shift", "at"))).alias("_slots"))
    slot = F.expr("filter(_slots, s -> s.low <= _rank AND _rank < s.high)[0]")
    return ranked.join(F.broadcast(table), "length").withColumn("_slot", slot).select(
        *[c for c in pieces.columns if c != "_salt"],
        (F.col("_slot.shift") + F.col("_rank")).alias("sequence_id"), F.col("_slot.at").alias("offset"),
    )
