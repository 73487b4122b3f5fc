"""Caches end with their owner."""

from tidemark.operators.caching import CachedView


def test_a_closed_cache_gives_its_memory_back(spark):
    held = spark.sparkContext._jsc.getPersistentRDDs
    before = held().size()
    with CachedView(spark.range(1000), "numbers") as rows:
        assert rows.count() == spark.table("numbers").count() == 1000
        assert held().size() == before + 1
        assert "InMemoryRelation" in rows._jdf.queryExecution().executedPlan().toString()
    assert held().size() == before and not spark.catalog.tableExists("numbers")


def test_a_name_is_taken_over_and_closing_twice_is_harmless(spark):
    held = spark.sparkContext._jsc.getPersistentRDDs
    before = held().size()
    first, second = CachedView(spark.range(5), "numbers"), CachedView(spark.range(7), "numbers")
    assert second.rows.count() == 7 and held().size() == before + 1
    second.close()
    first.close()
    assert held().size() == before
