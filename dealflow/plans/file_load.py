"""The file loader: received deal lines to CRM deals, one request per well-formed line.

Parsing finishes before anything is sent: the parsed lines are stored first, the
malformed ones (with their raw text) go to a quarantine table, and only then are
the well-formed lines sent, each exactly once. Reading the outcomes again sends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.plans.publish_once import publish_once
from dealflow.sinks import crm
from dealflow.sinks.tables import VersionedTable, materialize
from dealflow.sources.deal_files import classify_deal_lines, read_deal_files


@dataclass(frozen=True)
class ImportedLines:
    """Stored results of parsing received lines."""

    parsed: DataFrame
    quarantine: DataFrame


def import_and_quarantine(lines: DataFrame, out_dir: str) -> ImportedLines:
    """Parse every distinct non-blank line, store the result and the malformed lines with raw text."""
    parsed = materialize(classify_deal_lines(lines).where(~F.col("blank"))
                         .select("line_id", "file_name", "line_no", "line", "received_at", "title", "status",
                                 "value", "malformed"), f"{out_dir}/parsed")
    quarantine = materialize(parsed.where("malformed").select("line_id", "file_name", "line_no", "line",
                                                               "received_at"), f"{out_dir}/quarantine")
    return ImportedLines(parsed, quarantine)


def load_deal_file(lines: DataFrame, transport: crm.Transport, tokens: crm.TokenProvider, out_dir: str,
                   parallelism: int | None = None) -> DataFrame:
    """Send each well-formed line once and return one outcome per sent line."""
    imported = import_and_quarantine(lines, out_dir)
    deals = imported.parsed.where(~F.col("malformed")).select(F.col("line_id").alias("order_id"), "title", "status", "value")
    sent = publish_once(deals, transport, tokens, f"{out_dir}/sends", parallelism=parallelism)
    return sent.select(F.col("order_id").alias("line_id"), "title", "status", "value", "http_code", "outcome")


def load_deal_folder(spark: SparkSession, path: str, transport: crm.Transport, tokens: crm.TokenProvider, out_dir: str,
                     parallelism: int | None = None) -> DataFrame:
    """Load the CSV file or folder at ``path``, with one outcome for every line that isn't blank.

    ``outcome`` is ``loaded``, ``failed`` or, for lines that are never sent, ``malformed``. A call
    with the same ``out_dir`` goes on from the lines stored there and creates no deal twice.
    """
    if VersionedTable(spark, f"{out_dir}/quarantine").read() is None:
        import_and_quarantine(read_deal_files(spark, path), out_dir)
    parsed = VersionedTable(spark, f"{out_dir}/parsed").read()
    deals = parsed.where("not malformed").select(F.col("line_id").alias("order_id"), "title", "status", "value")
    sent = publish_once(deals, transport, tokens, f"{out_dir}/sends", parallelism=parallelism)
    return (parsed.join(sent.select(F.col("order_id").alias("line_id"), "http_code", "outcome"), "line_id", "left")
            .select("file_name", "received_at", "line_no", "title", "status", "value", "http_code",
                    F.when(F.col("malformed"), "malformed").otherwise(F.col("outcome")).alias("outcome")))
