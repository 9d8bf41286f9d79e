import contextlib
import io

from flightdeck.sinks import changes


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_newest_row_of_each_key_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_EVERY", 2)
    path = f"{scratch}/t"

    def upsert(batch, *values):
        changes.upsert(spark.createDataFrame(values, "k string, v long"), path, ["k"], "s", batch)

    assert changes.latest(spark, path, ["k"]) is None and changes.outputs(spark, path) is None
    upsert(0, ("a", 1), ("b", 2))
    upsert(1, ("b", 20), ("c", 3))  # merges, too
    upsert(1, ("b", 20), ("c", 3))  # runs again after a failure
    upsert(2, ("c", 30), (None, 0))
    assert changes.latest(spark, path, ["k"]).columns == ["k", "v"]
    assert sorted(changes.latest(spark, path, ["k"]).collect(), key=str) == [("a", 1), ("b", 20), ("c", 30), (None, 0)]
    changes.replace(spark.createDataFrame([("z", 0)], "k string, v long"), path)
    assert rows(changes.latest(spark, path, ["k"])) == rows(changes.latest(spark, path, [])) == [("z", 0)]
    changes.replace(spark.createDataFrame([], "k string, v long"), path)
    assert rows(changes.latest(spark, path, ["k"])) == []


def test_replaced_groups_lose_their_old_rows(spark, scratch):
    def table(*values):
        return spark.createDataFrame(values, "g string, k string, v long")

    changes.replace_groups(table(("a", "x", 1), ("a", "y", 2), ("b", "x", 3)), scratch + "/g", ["g", "k"], None)
    groups = spark.createDataFrame([("a",), ("c",)], "g string")
    changes.replace_groups(table(("a", "z", 9)), scratch + "/g", ["g", "k"], groups)
    assert rows(changes.latest(spark, scratch + "/g", ["g", "k"])) == [("a", "z", 9), ("b", "x", 3)]


def test_outputs_have_each_batch_once(spark, scratch):
    for writer, batch, value in (("s", 0, 1), ("s", 0, 1), ("s", 1, 2), ("t", 0, 3)):
        changes.append(spark.createDataFrame([(value,)], "v long"), scratch + "/o", writer, batch)
    assert rows(changes.outputs(spark, scratch + "/o")) == [(1,), (2,), (3,)]


def test_rows_of_a_large_batch_stay_where_they_are_read(spark, scratch):
    changes.append(spark.range(5).withColumnRenamed("id", "v"), scratch + "/o", "s", 0)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as with tables too large to broadcast
    try:
        found = changes.outputs(spark, scratch + "/o")
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            found.explain()
        assert rows(found) == [(i,) for i in range(5)]
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan.getvalue() and "SortMergeJoin" not in plan.getvalue()
