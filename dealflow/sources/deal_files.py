"""Received deal CSV files, one row per line, parsed into deals.

The lines arrive as a table (``line_id, file_name, line_no, line, received_at``).
Each ``line_id`` counts once. A byte-order mark on line 1 and one trailing CR are
removed; an empty line is blank; every other line is one CSV record that is well
formed only with exactly three fields and an empty or whole-number value within
the 32-bit range. Parsing is built-in regular expressions, vectorised in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.csv_record import clean_line, parse_deal_line
from dealflow.operators.ordering import number_lines


def read_deal_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of one CSV file, or of all files below a folder, in the layout of received lines.

    ``file_name`` is the file's full path and ``received_at`` its modification time. Lines end
    at a line feed alone. A ``line_id`` names a line within one read of the files.
    """
    files = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    rows = files.select(F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("file_name"),
                        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("received_at"), "_metadata")
    return number_lines(rows).select("line_id", "file_name", F.col("line_no").cast("int").alias("line_no"), "line", "received_at")


def classify_deal_lines(lines: DataFrame) -> DataFrame:
    """Each distinct ``line_id`` with ``blank``, ``malformed``, ``title``, ``status``, ``value``."""
    distinct_lines = lines.dropDuplicates(["line_id"])
    parsed = distinct_lines.withColumn("_p", parse_deal_line(clean_line("line", "line_no")))
    return parsed.select("*", "_p.*").drop("_p")


def import_deal_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: parsed deal fields, or NULLs and ``malformed`` true."""
    return (classify_deal_lines(lines).where(~F.col("blank"))
            .select("line_id", "file_name", "line_no", "title", "status", "value", "malformed"))


_Q = '"[^"]*(?:""[^"]*)*"'
_B = '(?:[^",][^,]*)?'
_F = f"({_Q}|{_B})"
_THREE_FIELDS_RE2 = f"^{_F},{_F},{_F}$"


def _unquote_sql(f: str) -> str:
    return (f"nullif(case when starts_with({f}, '\"') then replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') "
            f"else {f} end, '')")


# Equivalent SQL (DuckDB): classification of every distinct line.
CLASSIFIED_DEAL_LINES_SQL = f"""
with l as (select * exclude (rn) from (select *, row_number() over (partition by line_id) as rn from deal_lines) where rn = 1),
c as (select line_id, file_name, line_no, received_at,
             regexp_replace(case when line_no = 1 and starts_with(line, chr(65279)) then substr(line, 2) else line end,
                            '\\r$', '') as t
      from l),
p as (select *, regexp_matches(t, '{_THREE_FIELDS_RE2}') as shape_ok,
             {_unquote_sql(f"regexp_extract(t, '{_THREE_FIELDS_RE2}', 1)")} as f1,
             {_unquote_sql(f"regexp_extract(t, '{_THREE_FIELDS_RE2}', 2)")} as f2,
             {_unquote_sql(f"regexp_extract(t, '{_THREE_FIELDS_RE2}', 3)")} as f3
      from c),
w as (select *, t = '' as blank,
             t <> '' and shape_ok and (f3 is null or (regexp_matches(f3, '^-?[0-9]+$')
                 and try_cast(f3 as bigint) between -2147483648 and 2147483647)) as well_formed
      from p)
select line_id, file_name, line_no, received_at, blank, not blank and not well_formed as malformed,
       case when well_formed then f1 end as title, case when well_formed then f2 end as status,
       case when well_formed then cast(f3 as integer) end as value
from w
"""

DEAL_CSV_IMPORT_SQL = f"""
select line_id, file_name, line_no, title, status, value, malformed from ({CLASSIFIED_DEAL_LINES_SQL}) where not blank
"""

DEAL_FILE_REPORT_SQL = f"""
select file_name, received_at, count(distinct line_id) as lines, count(*) filter (where blank) as blank,
       count(*) filter (where malformed) as malformed, count(*) filter (where not blank and not malformed) as well_formed
from ({CLASSIFIED_DEAL_LINES_SQL}) group by file_name, received_at
"""
