"""Days of the payment stream are emitted once, with final totals."""

import datetime as dt
import time
from decimal import Decimal

from dealflow.schemas import SHOP_PAYMENTS
from dealflow.streaming.batches import stream_table
from dealflow.streaming.jobs import closed_days, daily_payments_result, daily_payments_stream, stream_paths


def test_each_day_is_emitted_once_when_it_closes(spark, tmp_out):
    def at(day, hour=12):
        return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)

    # Made-up payments: (id, day paid, time loaded). A day closes 48 hours after its end.
    deliveries = [
        [(1, 1, at(1)), (2, 1, at(2)), (3, 2, at(3))],
        [(4, 1, at(4, 0)), (2, 1, at(2))],               # the last moment for day 1, and a copy
        [(5, 1, at(4, 1)), (6, 3, at(4, 2))],            # too late for day 1, which closes it
        [(7, 2, at(4, 23))],
        [(8, 9, at(9)), (9, 2, at(10))],                 # closes days 2 and 3
    ]
    log, checkpoint = stream_paths(spark, f"{tmp_out}/stream")
    emitted = []
    for number, rows in enumerate(deliveries):
        payments = [(i, 100 + i, "coupon", Decimal(i), at(day), loaded) for i, day, loaded in rows]
        columns = ["payment_id", "order_id", "payment_method", "amount", "paid_at", "loaded_at"]
        frame = spark.createDataFrame(payments, "payment_id long, order_id long, payment_method string, amount decimal(18,2), paid_at timestamp, loaded_at timestamp")
        frame.select(columns).coalesce(1).write.mode("append").parquet(f"{tmp_out}/payments")
        if number != 2:  # the third delivery is read together with the fourth, as a batch of its own
            for _ in range(2):
                daily_payments_stream(stream_table(spark, f"{tmp_out}/payments", SHOP_PAYMENTS, max_files_per_trigger=1), log, checkpoint)
            emitted.append(sorted((r.pay_day.day, r.payments, int(r.amount_sum)) for r in closed_days(log).collect()))
        time.sleep(0.01)
    assert emitted == [[], [], [(1, 3, 7)], [(1, 3, 7), (2, 2, 10), (3, 1, 6)]]
    result = {r.pay_day.day: (r.payments, r.dropped_late) for r in daily_payments_result(log).collect()}
    assert result == {1: (3, 1), 2: (2, 1), 3: (1, 0), 9: (1, 0)}
