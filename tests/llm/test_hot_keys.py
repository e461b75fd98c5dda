from pyspark.sql import functions as F

from tessera.llm.hot_keys import join_facts


def test_frequent_and_rare_keys_get_their_facts(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 2000, "hot").when(F.col("id") < 4990, (F.col("id") % 997).cast("string"))
                                    .alias("key"))
    facts = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter("key != '5'")
    got = {r["id"]: r for r in join_facts(rows, facts, "key", "n", 5000, "id").collect()}
    want = {}
    for i in sorted(got):
        want.setdefault(got[i]["key"], i)
    assert len(got) == 5000 and set(got[0].asDict()) == {"id", "key", "first"}
    assert all(r["first"] == (None if r["key"] in (None, "5") else want[r["key"]]) for r in got.values())
