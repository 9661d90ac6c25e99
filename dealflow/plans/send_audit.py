"""Were the deals that the CRM accepted right when they were sent?

Orders, payments and customers each have a history: when a row reached the shop's data, and
which version of the order or customer it was. The audit reads each history once. A row of an
order's history is put at the first send that could know it, rows at the same send are
aggregated before any shuffle by order, and running totals over an order's sends give what was
known at each. So an order with a large share of all payments costs no more than its few sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.deal import deal_status, deal_status_sql, deal_title, whole_value
from dealflow.operators.payments import dedup_payments
from dealflow.operators.sends import PAYLOAD_SCHEMA
from dealflow.plans import marts
from dealflow.schemas import MONEY

_CONTENT = ("title", "status", "value")


def _at_first_send(history: DataFrame, known_from: str, send_times: DataFrame) -> DataFrame:
    """``history`` with ``sent_at``, the order's first send at or after ``known_from``; later rows are left out."""
    return (history.join(send_times, "order_id")
            .withColumn("sent_at", F.expr(f"get(filter(send_times, t -> t >= {known_from}), 0)"))
            .where("sent_at is not null").drop("send_times"))


def deals_when_sent(sends: DataFrame, orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """For each order and send time of ``sends``: the deal that the data known by then give.

    An order counts as known from the first ``ingested_at``, a payment from its ``loaded_at``, a
    customer's version from its ``updated_at``. Returns ``order_id, sent_at, known, title, status, value``.
    """
    moments = sends.select("order_id", "sent_at").distinct()
    send_times = moments.groupBy("order_id").agg(F.sort_array(F.collect_list("sent_at")).alias("send_times"))
    versions = (_at_first_send(orders.select("order_id", "customer_id", "status", "updated_at", "ingested_at"), "ingested_at", send_times)
                .groupBy("order_id", "sent_at").agg(F.max(F.struct("updated_at", "status", "customer_id")).alias("version")))
    paid = (_at_first_send(payments.select("payment_id", "order_id", "amount", "loaded_at"), "loaded_at", send_times)
            .groupBy("order_id", "sent_at").agg(F.sum("amount").alias("paid")))
    so_far = Window.partitionBy("order_id").orderBy("sent_at")
    state = (moments.join(versions, ["order_id", "sent_at"], "left").join(paid, ["order_id", "sent_at"], "left")
             .select("order_id", "sent_at", F.max("version").over(so_far).alias("version"), F.sum("paid").over(so_far).alias("paid"))
             .select("order_id", "sent_at", F.col("version").isNotNull().alias("known"), "version.status", "version.customer_id",
                     F.when(F.col("version").isNotNull(), F.col("paid") * 2).cast(MONEY).alias("amount")))
    # A customer has few versions, but may have placed a large share of all orders.
    names = (customers.where("customer_id is not null").groupBy("customer_id")
             .agg(F.sort_array(F.collect_set(F.struct("updated_at", "last_name", "first_name"))).alias("versions")))
    return (state.join(names, "customer_id", "left")
            .withColumn("name", F.expr("try_element_at(filter(versions, v -> v.updated_at <= sent_at), -1)"))
            .select("order_id", "sent_at", "known", deal_title(F.col("name.last_name"), F.col("name.first_name")).alias("title"),
                    deal_status("status").alias("status"), whole_value("amount").alias("value")))


def audit_sends(sends: DataFrame, orders: DataFrame, payments: DataFrame, customers: DataFrame, todays_deals: DataFrame) -> DataFrame:
    """Each accepted deal beside the deal that was due when it was sent.

    ``correct`` says whether the send matched what was known then, ``still_correct`` whether it matches
    ``todays_deals`` (``order_id, title, status, value``). Sends without an order id can't be audited.
    """
    body = F.from_json("payload", PAYLOAD_SCHEMA)
    accepted = (sends.where("http_code = 200 and order_id is not null")
                .select("send_id", "order_id", "sent_at", body["title"].alias("sent_title"), body["status"].alias("sent_status"),
                        body["value"].try_cast("int").alias("sent_value")))
    due = deals_when_sent(accepted, orders, dedup_payments(payments), customers)
    due = due.select("order_id", "sent_at", "known", *(F.col(c).alias(f"due_{c}") for c in _CONTENT))
    now = todays_deals.select("order_id", F.lit(True).alias("_listed"), *(F.col(c).alias(f"_now_{c}") for c in _CONTENT))

    def same(prefix: str) -> F.Column:
        a, b, c = (F.col(f"sent_{x}").eqNullSafe(F.col(f"{prefix}_{x}")) for x in _CONTENT)
        return a & b & c

    return (accepted.join(due, ["order_id", "sent_at"]).join(now, "order_id", "left")
            .select("send_id", "order_id", *(f"sent_{c}" for c in _CONTENT), *(f"due_{c}" for c in _CONTENT), "known",
                    (F.col("known") & same("due")).alias("correct"), (F.col("_listed").isNotNull() & same("_now")).alias("still_correct")))


# Equivalent SQL (DuckDB): every send is joined to all rows known by then.
DEAL_SEND_AUDIT_SQL = f"""
with s as (select send_id, order_id, sent_at, json_extract_string(payload, '$.title') as sent_title,
                  json_extract_string(payload, '$.status') as sent_status,
                  try_cast(json_extract_string(payload, '$.value') as integer) as sent_value
           from deal_sends where http_code = 200 and order_id is not null),
o as (select * from (select s.send_id, s.sent_at, o.customer_id, o.status,
                            row_number() over (partition by s.send_id order by o.updated_at desc) as place
                     from s join shop_orders o on o.order_id = s.order_id and o.ingested_at <= s.sent_at) where place = 1),
c as (select * from (select o.send_id, c.last_name || ' ' || c.first_name as title,
                            row_number() over (partition by o.send_id order by c.updated_at desc) as place
                     from o join shop_customers c on c.customer_id = o.customer_id and c.updated_at <= o.sent_at) where place = 1),
p as (select s.send_id, cast(round(sum(p.amount) * 2, 0) as integer) as value
      from s join ({marts.DEDUP_PAYMENTS_SQL}) p on p.order_id = s.order_id and p.loaded_at <= s.sent_at group by s.send_id),
due as (select s.*, c.title as due_title, ({deal_status_sql('o.status')}) as due_status, case when o.send_id is not null then p.value end as due_value,
               o.send_id is not null as known
        from s left join o on o.send_id = s.send_id left join c on c.send_id = s.send_id left join p on p.send_id = s.send_id),
today as (select order_id, deal_title, deal_status, cast(round(deal_value, 0) as integer) as deal_value from ({marts.DEAL_MART_CLEAN_SQL}))
select d.send_id, d.order_id, sent_title, sent_status, sent_value, due_title, due_status, due_value, known,
       known and sent_title is not distinct from due_title and sent_status is not distinct from due_status
           and sent_value is not distinct from due_value as correct,
       t.order_id is not null and sent_title is not distinct from t.deal_title and sent_status is not distinct from t.deal_status
           and sent_value is not distinct from t.deal_value as still_correct
from due d left join today t on t.order_id = d.order_id
"""
