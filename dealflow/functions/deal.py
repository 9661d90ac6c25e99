"""Column expressions that turn an order into a CRM deal.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM. Each function accepts a column name or
a Column; with names, the expression is handed to Spark as one SQL expression,
which keeps driver-side plan construction to a single call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.schemas import DEAL_STATUS_BY_ORDER_STATUS

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ident(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    if "'" in text or "\\" in text:
        raise ValueError(f"unsupported literal {text!r}")
    return f"'{text}'"


def deal_status_sql(status: str, mapping: Mapping[str, str] | None = None) -> str:
    mapping = DEAL_STATUS_BY_ORDER_STATUS if mapping is None else mapping
    targets: dict[str, list[str]] = {}
    for source, target in mapping.items():
        targets.setdefault(target, []).append(source)
    if not targets:
        return "CAST(NULL AS STRING)"
    whens = " ".join(f"WHEN {status} IN ({', '.join(_literal(s) for s in sources)}) THEN {_literal(target)}"
                     for target, sources in targets.items())
    return f"CASE {whens} END"


def deal_status(status: Column | str, mapping: Mapping[str, str] | None = None) -> Column:
    """CRM deal status of an order status.

    Matching is exact (case and spaces matter). Values missing from ``mapping``,
    NULL included, give NULL: the CASE has no ELSE.
    """
    if isinstance(status, str):
        return F.expr(deal_status_sql(ident(status), mapping))
    mapping = DEAL_STATUS_BY_ORDER_STATUS if mapping is None else mapping
    expr = None
    for source, target in mapping.items():
        cond = status == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr if expr is not None else F.lit(None).cast("string")


def deal_title(last_name: Column | str, first_name: Column | str) -> Column:
    """Last name, one space, first name; NULL when either name is NULL.

    ``concat`` (not ``concat_ws``) so that a missing name propagates as NULL.
    """
    return F.concat(_col(last_name), F.lit(" "), _col(first_name))


def whole_value_sql(amount: str) -> str:
    rounded = f"round({amount}, 0)"
    return (f"CASE WHEN {amount} IS NULL THEN CAST(NULL AS INT) "
            f"WHEN {rounded} BETWEEN {INT32_MIN} AND {INT32_MAX} THEN CAST({rounded} AS INT) "
            f"ELSE CAST(raise_error(concat('deal value outside the 32-bit range: ', CAST({amount} AS STRING))) "
            f"AS INT) END")


def whole_value(amount: Column | str) -> Column:
    """Round a money amount half away from zero to a 32-bit integer.

    Decimal ``round`` rounds half up in magnitude (2.5 -> 3, -2.5 -> -3). A result
    outside the 32-bit range raises instead of wrapping, whatever the session's
    ANSI setting.
    """
    if isinstance(amount, str):
        return F.expr(whole_value_sql(ident(amount)))
    rounded = F.round(amount, 0)
    return (F.when(amount.isNull(), F.lit(None).cast("int"))
            .when(rounded.between(INT32_MIN, INT32_MAX), rounded.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("deal value outside the 32-bit range: "),
                                              amount.cast("string"))).cast("int")))


# JSON string escapes: the quote, and the short forms of five control characters.
JSON_SHORT_ESCAPES = {'"': '"', "\b": "b", "\f": "f", "\n": "n", "\r": "r", "\t": "t"}


def json_string_sql(text: str) -> str:
    """SQL for a JSON string literal of ``text``; NULL becomes ``null``.

    Only the quote, the backslash and control characters (U+0000 to U+001F) are
    escaped, the latter as ``\\b \\f \\n \\r \\t`` or ``\\u00xx`` in lower-case hex;
    every other character, non-ASCII included, is written as it is. Characters are
    written with ``chr`` so the SQL needs no escape sequences of its own.
    """
    backslash = "chr(92)"
    out = f"replace({text}, {backslash}, concat({backslash}, {backslash}))"
    for raw, short in JSON_SHORT_ESCAPES.items():
        escaped = f"concat({backslash}, chr({ord(short)}))"
        out = f"replace({out}, chr({ord(raw)}), {escaped})"
    for code in range(0x20):
        if chr(code) not in JSON_SHORT_ESCAPES:
            out = f"replace({out}, chr({code}), concat({backslash}, 'u{code:04x}'))"
    return f"coalesce(concat(chr(34), {out}, chr(34)), 'null')"


def json_string(text: Column | str) -> Column:
    """Encode a string column as a JSON string literal; NULL becomes ``null``."""
    if isinstance(text, str):
        return F.expr(json_string_sql(ident(text)))
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, short in JSON_SHORT_ESCAPES.items():
        out = F.replace(out, F.lit(raw), F.lit("\\" + short))
    for code in range(0x20):
        if chr(code) not in JSON_SHORT_ESCAPES:
            out = F.replace(out, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    return F.coalesce(F.concat(F.lit('"'), out, F.lit('"')), F.lit("null"))


def deal_payload_sql(title: str, status: str, value: str) -> str:
    return (f"concat('{{\"title\":', {json_string_sql(title)}, ',\"status\":', {json_string_sql(status)}, "
            f"',\"value\":', coalesce(CAST({value} AS STRING), 'null'), '}}')")


def deal_payload(title: Column | str, status: Column | str, value: Column | str) -> Column:
    """The create request body ``{"title":T,"status":S,"value":V}``, keys in that order."""
    if isinstance(title, str) and isinstance(status, str) and isinstance(value, str):
        return F.expr(deal_payload_sql(ident(title), ident(status), ident(value)))
    return F.concat(
        F.lit('{"title":'), json_string(title),
        F.lit(',"status":'), json_string(status),
        F.lit(',"value":'), F.coalesce(_col(value).cast("string"), F.lit("null")),
        F.lit("}"),
    )


def load_outcome(http_code: Column | str) -> Column:
    """'loaded' exactly when the CRM answered 200; any other code or no reply fails."""
    if isinstance(http_code, str):
        return F.expr(f"CASE WHEN {ident(http_code)} = 200 THEN 'loaded' ELSE 'failed' END")
    return F.when(F.coalesce(http_code == 200, F.lit(False)), F.lit("loaded")).otherwise(F.lit("failed"))
