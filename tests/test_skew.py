"""Tests for skewed joins, where one join key accounts for half the rows."""

from pyspark.sql import functions as F

from starload.operators import skew
from starload.session import overridden
from tests.support.compare import assert_same_rows


def test_salting_spreads_hot_key_across_tasks_and_preserves_join_result(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(skew, "_ROWS_PER_SALT", 3)
    df = spark.range(3000).select(
        "id", F.expr("if(id % 2 = 0, 7, nullif(id, 1))").alias("key")
    )
    dim_df = spark.range(0, 2000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = (
            skew.lookup(df, dim_df, ["key"], ["id"], "left")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows([row[:3] for row in joined], df.join(dim_df, "key", "left"))
    assert len({row.task for row in joined if row.key == 7}) > 4


def test_hot_key_count_is_bounded_when_many_keys_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(skew, "_HOT_KEYS", 10)
    monkeypatch.setattr(skew, "_ROWS_PER_SALT", 3)
    df = spark.range(3000).select(
        "id", F.expr("if(id < 900, -1, id % 100)").alias("key")
    )
    assert_same_rows(skew.hot_keys(df, ["key"]), [(-1, 300)])
    assert skew.hot_keys(df, ["id"]).isEmpty()
