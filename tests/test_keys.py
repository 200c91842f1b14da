from pyspark.sql import functions as F

from ticketyard.operators.keys import dense_keys, dense_keys_counted, number_in_key_order


def _members(spark, n=500):
    # Made-up plate and plate-kind pairs, with NULL plates among them.
    rows = [(f"P{i % 97:03d}" if i % 13 else None, f"T{i % 7}") for i in range(n)]
    return spark.createDataFrame(rows, "plate string, kind string").distinct()


def test_dense_unique_and_layout_free(spark):
    m = _members(spark)
    n = m.count()
    a = {(r.plate, r.kind): r.sk for r in dense_keys(m.repartition(1), ["plate", "kind"], "sk", base=10).collect()}
    b = {(r.plate, r.kind): r.sk for r in dense_keys(m.repartition(7), ["plate", "kind"], "sk", base=10).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 11 + n))


def test_groups_number_earlier_groups_first(spark):
    m = _members(spark).withColumn("g", F.when(F.col("kind") < "T3", "a").otherwise("b"))
    rows = dense_keys(m, ["plate", "kind"], "sk", groups=["g"]).collect()
    top_a = max(r.sk for r in rows if r.g == "a")
    assert all(r.sk > top_a for r in rows if r.g == "b")
    counted, added = dense_keys_counted(m, ["plate", "kind"], "sk", groups=["g"])
    assert added == len(rows)
    assert {(r.plate, r.kind, r.sk) for r in counted.collect()} == {(r.plate, r.kind, r.sk) for r in rows}


def test_natural_order_numbering(spark):
    m = _members(spark)
    got = [(r.plate, r.kind) for r in number_in_key_order(m.repartition(5), ["plate", "kind"], "sk").orderBy("sk").collect()]
    want = sorted(((r.plate, r.kind) for r in m.collect()), key=lambda t: ((t[0] is not None, t[0] or ""), t[1]))
    assert got == want
