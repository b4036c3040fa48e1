import os

from cardrisk.session import shuffles_cleared, checkpoint_root
from cardrisk.sources.sinks import materialized, passing_tables


def test_only_lasting_tables_outlive_their_block(spark):
    with passing_tables(spark):
        passing = materialized(spark.range(5), "passing-rows")
        lasting = materialized(passing.where("id > 2"), "lasting-rows", lasting=True)
    names = os.listdir(checkpoint_root(spark).removeprefix("file:"))
    assert lasting.count() == 2
    assert not any(n.startswith("passing-rows") for n in names)


def test_shuffles_are_cleared_only_inside_the_block(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    with shuffles_cleared(spark):
        assert spark.conf.get(key) == "true"
        assert spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count().count() == 7
    assert spark.conf.get(key) == before
