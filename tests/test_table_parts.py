from mercato.sources import tables
from mercato.sources.schemas import SCHEMAS, TABLE_KEYS
from pyspark.sql import functions as F


def test_large_tables_go_into_parts_by_their_size(spark, tmp_path, monkeypatch):
    names = [f.name for f in SCHEMAS["order_payments"].fields]
    values = {"order_id": "id % 500", "payment_sequential": "1"}
    rows = spark.range(1000).selectExpr(*[f"cast({values.get(n, 'id % 500')} AS {SCHEMAS['order_payments'][n].dataType.simpleString()}) AS {n}"
                                          for n in names])
    rows.write.parquet(str(tmp_path / "order_payments.parquet"))
    read = lambda: tables.drop_repeats(tables.read_table(spark, str(tmp_path), "order_payments"), "order_payments")
    assert read().count() == 500
    monkeypatch.setattr(tables, "PART_BYTES", 500)
    assert read().rdd.getNumPartitions() > 8
    assert read().count() == 500


def test_tables_keyed_by_order_go_into_equally_many_parts(spark, monkeypatch):
    monkeypatch.setattr(tables, "PART_BYTES", 500)
    made = {name: spark.range(1000).selectExpr(*[
        f"cast({'id' if f.name in TABLE_KEYS[name] else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields])
        for name, schema in SCHEMAS.items()}
    t = tables.tables_from_frames(*(made[name] for name in (
        "customers", "shop_orders", "order_items", "order_payments", "order_reviews", "products", "sellers", "category_names")))
    some = F.lit(True)
    keyed = (t.orders, t.items, t.payments, t.reviews, t.orders_where(some), t.reviews_where(some))
    parts = {df.rdd.getNumPartitions() for df in keyed}
    assert len(parts) == 1 and parts.pop() > 8
    assert {df.count() for df in keyed} == {1000}
