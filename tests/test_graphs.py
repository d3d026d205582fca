"""Groups of linked keys, on shapes that need many steps or have many links at one node."""

from tidepool.operators.graphs import linked_groups


def test_chains_stars_and_odd_links(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    star = [("s999", f"s{i:03}") for i in range(300)]
    odd = [("x", "x"), (None, "y"), ("z", None), ("b", "a"), ("a", "b"), ("a", "b")]
    links = spark.createDataFrame(chain[::-1] + star + odd, "p STRING, q STRING")
    got = {r.node: r.root for r in linked_groups(links, "p", "q").collect()}
    want = {n: "c000" for pair in chain for n in pair} | {n: "s000" for pair in star for n in pair} | {"a": "a", "b": "a"}
    assert got == want
    assert linked_groups(links.where("p = 'x'"), "p", "q").count() == 0
