"""Components of a link table, and how little small tables are shuffled."""

from tidystage.llm.components import components
from tidystage.session import PARTITION_LONGS, packed


def test_smallest_node_names_a_component(spark):
    links = [(i, i + 1) for i in range(1, 40) if i != 20] + [(70, 60), (70, 50), (5, 5)]
    found = {(r.node, r.root) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 1) for i in range(2, 21)} | {(i, 21) for i in range(22, 41)} | {(60, 50), (70, 50)}


def test_small_tables_are_joined_without_a_shuffle(spark, capsys):
    partitions = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(partitions, "false")
    try:
        links = spark.range(1, 500).selectExpr("id AS a", "id + id % 7 AS b").repartition(8, "b")
        found = components(links)
        assert found.rdd.getNumPartitions() == 1
        capsys.readouterr()
        found.hint("merge").join(packed(links).toDF("node", "b"), "node").groupBy("node").count().explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset(partitions)


def test_large_tables_keep_their_partitions(spark):
    rows = spark.range(0, 64, numPartitions=4)
    assert packed(rows, longs=PARTITION_LONGS // 16).rdd.getNumPartitions() > 1
    assert packed(rows.where("id < 0")).count() == 0
