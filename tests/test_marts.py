"""Team marts: later deliveries in the order history, and subtotals that add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tiermart.plans.marts import order_value_rollup, order_version_history


def test_late_versions_split_periods_and_replays_change_nothing(spark, odd, tmp_path):
    table = spark.read.parquet(f"{odd}/purchase_orders.parquet").cache()
    middle = table.selectExpr("percentile_approx(unix_micros(o_ingested_at), 0.5)").first()[0]
    late = F.unix_micros("o_ingested_at") < middle
    root, folder = str(tmp_path / "extract"), str(tmp_path / "versions")
    path = f"{root}/purchase_orders.parquet"
    table.where(~late).write.parquet(path)
    order_version_history(spark, root, folder).count()
    table.where(late).write.mode("append").parquet(path)
    order_version_history(spark, root, folder).count()
    table.limit(50).write.mode("append").parquet(path)
    grown = order_version_history(spark, root, folder)
    whole = order_version_history(spark, odd)
    assert grown.exceptAll(whole).isEmpty() and whole.exceptAll(grown).isEmpty()
    assert grown.where("is_current").count() == table.select("o_orderkey").distinct().count()


def test_every_level_adds_up_to_the_total(spark, odd):
    sums = order_value_rollup(spark, odd).groupBy("level").agg(F.sum("num_orders"), F.sum("order_value")).collect()
    assert len(sums) == 4 and len({tuple(r)[1:] for r in sums}) == 1
