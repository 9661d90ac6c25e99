"""From raw documents to training batches, in five stages.

Each stage takes the documents that the stage before it left, and its result is stored
before the next one starts. Run it with ``run(spark, source_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.mixture import mix_sources, word_count
from dealflow.llm.near_copies import near_copies
from dealflow.llm.packing import pack
from dealflow.llm.personal_data import mask_personal_data
from dealflow.llm.quality import apply_rules
from dealflow.sinks.tables import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return apply_rules(docs, verdict_col="_rejected_by").where("_rejected_by is null").drop("_rejected_by")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id; those without an id stay.

    Rows are told apart even if they share an id. Of rows with equal id and text, one stays.
    """
    rows = cut_lineage(docs.where("doc_id is not null").withColumn("_row", F.monotonically_increasing_id()))
    places = rows.select("_row", "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_copies(rows, n=5, percent=80, id_col="_row").join(places, "_row")
    # Texts without words are in no group; only equal rows stand for each other.
    group = [F.expr("if(n_shingles > 0, component_id, null)"), *(F.expr(f"if(n_shingles > 0, null, {c})") for c in ("doc_id", "text_hash"))]
    first = groups.groupBy(*(c.alias(f"group_{i}") for i, c in enumerate(group))).agg(
        F.min(F.struct("doc_id", "text_hash", "_row")).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def mask_persons(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the kind of personal data in its place. All rows stay, those with a null text or id too."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def balance_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares.

    Documents that share an id have their own copies each, unless they agree in source and number of words too.
    """
    taken = mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_words"), F.col("copies").cast("int").alias("_copies")).distinct()
    same = F.expr("doc_id <=> _id and source <=> _source") & (word_count("text") == F.col("_words"))
    return docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the documents into training batches, each sequence with its text and the number of its copy.

    Texts without words have a row without batch; ids may be null or repeat.
    """
    return pack(docs, with_text=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("personal data", mask_persons),
    ("source mixture", balance_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, source_dir))
    return docs
