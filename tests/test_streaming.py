"""How streams cut what has landed into batches.  All orders are made up for the test."""

import datetime as dt
import os

from mercato.sources.schemas import SCHEMAS
from mercato.streaming.jobs import monthly_orders


def test_small_files_share_a_batch_and_repeats_count_once(spark, tmp_path):
    source, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def land(*ids):
        for i in ids:
            day = dt.datetime(2018, 1 + i % 2, 5)
            spark.createDataFrame([(i, i, "delivered", day, None, None, None, day)], SCHEMAS["shop_orders"]) \
                .coalesce(1).write.mode("append").parquet(source)

    def counts():
        return {r["month"]: r["order_count"] for r in monthly_orders(spark, source, state).collect()}

    batches = lambda: [n for n in os.listdir(f"{state}/checkpoints/monthly_orders/commits") if n.isdigit()]
    land(1, 2, 3, 1)
    assert counts() == {"2018-01": 1, "2018-02": 2}
    assert len(batches()) == 1
    land(3, 4, 5)
    assert counts() == {"2018-01": 2, "2018-02": 3}
    assert len(batches()) == 2
