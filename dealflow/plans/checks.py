"""The 25 declared checks of the three marts, and the quarantine rules for deals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealflow.operators.quality import Check, run_checks, tag_failures
from dealflow.plans import marts
from dealflow.schemas import ORDER_STATUSES

_AMOUNTS = ("amount", "credit_card_amount", "coupon_amount", "bank_transfer_amount", "gift_card_amount")

MART_CHECKS: tuple[Check, ...] = (
    Check("customer_mart", "customer_id", "unique"),
    Check("customer_mart", "customer_id", "not_null"),
    Check("order_mart", "order_id", "unique"),
    Check("order_mart", "order_id", "not_null"),
    Check("order_mart", "customer_id", "not_null"),
    Check("order_mart", "customer_id", "relationships", to_model="customer_mart", to_field="customer_id"),
    Check("order_mart", "status", "accepted_values", values=ORDER_STATUSES),
    *(Check("order_mart", c, "not_null") for c in _AMOUNTS),
    Check("deal_mart", "order_id", "unique"),
    Check("deal_mart", "order_id", "not_null"),
    Check("deal_mart", "customer_id", "not_null"),
    Check("deal_mart", "customer_id", "relationships", to_model="customer_mart", to_field="customer_id"),
    Check("deal_mart", "status", "accepted_values", values=ORDER_STATUSES),
    *(Check("deal_mart", c, "not_null") for c in ("deal_status", "deal_title", "deal_value")),
    *(Check("deal_mart", c, "not_null") for c in _AMOUNTS),
)

# Row-level checks of a deal before it may be published.
DEAL_ROW_CHECKS: tuple[Check, ...] = (
    Check("deal_mart", "order_id", "not_null"),
    Check("deal_mart", "order_id", "unique"),
    Check("deal_mart", "customer_id", "not_null"),
    Check("deal_mart", "customer_id", "relationships", to_model="customers", to_field="customer_id"),
    Check("deal_mart", "status", "accepted_values", values=ORDER_STATUSES),
    *(Check("deal_mart", c, "not_null") for c in ("deal_status", "deal_title", "deal_value")),
    *(Check("deal_mart", c, "not_null") for c in _AMOUNTS),
)


def check_marts(deal_mart: DataFrame, order_mart: DataFrame, customer_mart: DataFrame) -> DataFrame:
    """Failure count of each of the 25 checks."""
    return run_checks({"deal_mart": deal_mart, "order_mart": order_mart, "customer_mart": customer_mart},
                      MART_CHECKS)


def quarantine(deal_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Every deal row with the checks it breaks; clean rows are publishable."""
    tagged = tag_failures(deal_mart, DEAL_ROW_CHECKS, {"customers": customers})
    return tagged.select("order_id", "customer_id", "deal_title", "deal_status", "deal_value",
                         "reasons", "publishable")


def _not_null_sql(model: str, column: str) -> str:
    return (f"select '{model}' as model, '{column}' as \"column\", 'not_null' as \"check\", "
            f"count(*) filter (where {column} is null) as failures from {model}")


def _unique_sql(model: str, column: str) -> str:
    return (f"select '{model}' as model, '{column}' as \"column\", 'unique' as \"check\", count(*) as failures from "
            f"(select {column} from {model} where {column} is not null group by {column} having count(*) > 1)")


def _relationships_sql(model: str, column: str) -> str:
    return (f"select '{model}' as model, '{column}' as \"column\", 'relationships' as \"check\", count(*) as failures from {model} m "
            f"where m.{column} is not null and not exists "
            f"(select 1 from customer_mart c where c.customer_id = m.{column})")


def _accepted_sql(model: str, column: str) -> str:
    listed = ", ".join(f"'{v}'" for v in ORDER_STATUSES)
    return (f"select '{model}' as model, '{column}' as \"column\", 'accepted_values' as \"check\", count(distinct {column}) as failures "
            f"from {model} where {column} is not null and {column} not in ({listed})")


def _suite_sql() -> str:
    parts = []
    for c in MART_CHECKS:
        if c.check == "not_null":
            parts.append(_not_null_sql(c.model, c.column))
        elif c.check == "unique":
            parts.append(_unique_sql(c.model, c.column))
        elif c.check == "relationships":
            parts.append(_relationships_sql(c.model, c.column))
        else:
            parts.append(_accepted_sql(c.model, c.column))
    body = "\nunion all\n".join(parts)
    return (f"with deal_mart as ({marts.DEAL_MART_SQL}),\norder_mart as ({marts.ORDER_MART_SQL}),\n"
            f"customer_mart as ({marts.CUSTOMER_MART_SQL}),\nchecks as ({body})\n"
            "select model, \"column\", \"check\", cast(failures as bigint) as failures, failures = 0 as passed "
            "from checks")


CHECK_SUITE_SQL = _suite_sql()

DEAL_MART_QUARANTINE_SQL = f"""
with d as ({marts.DEAL_MART_SQL}),
dup as (select order_id from d where order_id is not null group by order_id having count(*) > 1),
tagged as (
    select d.*, list_sort(list_filter([
        case when d.order_id is null then 'order_id:not_null' end,
        case when d.order_id in (select order_id from dup) then 'order_id:unique' end,
        case when d.customer_id is null then 'customer_id:not_null' end,
        case when d.customer_id is not null and not exists
             (select 1 from shop_customers c where c.customer_id = d.customer_id) then 'customer_id:relationships' end,
        case when d.status is not null and d.status not in ({", ".join(f"'{v}'" for v in ORDER_STATUSES)})
             then 'status:accepted_values' end,
        case when d.deal_status is null then 'deal_status:not_null' end,
        case when d.deal_title is null then 'deal_title:not_null' end,
        case when d.deal_value is null then 'deal_value:not_null' end,
        case when d.amount is null then 'amount:not_null' end,
        case when d.credit_card_amount is null then 'credit_card_amount:not_null' end,
        case when d.coupon_amount is null then 'coupon_amount:not_null' end,
        case when d.bank_transfer_amount is null then 'bank_transfer_amount:not_null' end,
        case when d.gift_card_amount is null then 'gift_card_amount:not_null' end
    ], lambda x: x is not null)) as reasons
    from d
)
select order_id, customer_id, deal_title, deal_status, deal_value, reasons, len(reasons) = 0 as publishable
from tagged
"""
