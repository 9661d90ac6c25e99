"""Parse one received deal CSV line into ``title, status, value``.

A line is one CSV record: comma-separated fields, each either enclosed in double
quotes (inner quotes doubled) or bare. A bare field may contain quotes after its
first character, as common CSV readers allow. Parsing is a single anchored
regular expression with three groups, evaluated in the JVM; the patterns use
possessive quantifiers so that very long lines cannot overflow the regex stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.deal import INT32_MAX, INT32_MIN

BYTE_ORDER_MARK = "﻿"

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_BARE = r'(?:[^",][^,]*+)?+'
_FIELD = f"({_QUOTED}|{_BARE})"
THREE_FIELDS = f"^{_FIELD},{_FIELD},{_FIELD}\\z"
WHOLE_NUMBER = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line: Column | str, line_no: Column | str) -> Column:
    """Drop a byte-order mark at the start of line 1 and one trailing CR."""
    line, line_no = _col(line), _col(line_no)
    no_bom = F.when((line_no == 1) & line.startswith(BYTE_ORDER_MARK),
                    F.substr(line, F.lit(2))).otherwise(line)
    return F.regexp_replace(no_bom, "\r\\z", "")


def _unquote(field: Column) -> Column:
    """Content of a parsed field: outer quotes removed, doubled quotes halved; '' is NULL."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)
    content = F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(content == "", F.lit(None).cast("string")).otherwise(content)


def parse_deal_line(line: Column | str) -> Column:
    """Struct ``<blank, malformed, title, status, value>`` for a cleaned line.

    Blank lines are flagged and carry no fields. A line is well formed when it has
    exactly three fields and the third is empty or a whole number within the
    32-bit range; otherwise every field is NULL.
    """
    line = _col(line)
    fields = [_unquote(F.regexp_extract(line, THREE_FIELDS, i)) for i in (1, 2, 3)]
    shape_ok = line.rlike(THREE_FIELDS)
    value_text = fields[2]
    as_long = F.when(value_text.rlike(WHOLE_NUMBER), value_text.try_cast("bigint"))
    value_ok = value_text.isNull() | (as_long.isNotNull() & as_long.between(INT32_MIN, INT32_MAX))
    blank = line == ""
    well_formed = ~blank & shape_ok & value_ok
    return F.struct(
        blank.alias("blank"),
        (~blank & ~well_formed).alias("malformed"),
        F.when(well_formed, fields[0]).alias("title"),
        F.when(well_formed, fields[1]).alias("status"),
        F.when(well_formed, as_long.cast("int")).alias("value"),
    )
