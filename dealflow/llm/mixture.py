"""Mix sources of documents to target shares by entropy balancing.

Of all ways to weigh a source's documents so that their words meet its target, the one nearest to
taking each once has the rates ``exp(tilt * size)``. The tilt is the one unknown of the convex dual and is
found by Newton steps, for all sources at once. The rates are then rounded to whole copies.

Everything runs on sums: per source, and per source and document size. Documents are
only looked at again to hand out the copies of their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.sinks.tables import cut_lineage

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A document is taken so many times at most.
MAX_COPIES = 3
_NEWTON_STEPS = 40
#: The steps end when the words of every source are so near to its target, as a share of it.
_NEAR = 1e-4
#: Copies are handed out within groups of documents of one size, so many for a size.
_GROUPS = 1024


def word_count(text) -> F.Column:
    """Words of a text, cut at spaces, tabs and line breaks; 0 for null."""
    inner = F.expr(r"trim(both ' \t\n\u000b\u000c\r' from {})".format(f"`{text}`"))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, "[\\x20\\x09-\\x0D]+"))).otherwise(0).cast("long")


def targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source`` and ``source_size`` with the ``target`` of each source.

    The total size is shared by weight; what a source can't give, at ``max_copies`` times its
    size, goes to the others by weight. There is a row per source, so one ordered pass over
    all of them is small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(max_copies))
    # Sources that fill up first come first; the rest share what is left at one rate per weight.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("rate", (F.sum("source_size").over(whole) - before) / rest)
    free = F.col("rate") * F.col("weight") < F.col("most")
    shared = F.first(F.when(free, F.col("rate")), ignorenulls=True).over(whole)
    return rows.withColumn("target", F.when(free, shared * F.col("weight")).otherwise(F.col("most"))).select(
        "source", "source_size", "target")


#: Copies of a document for a tilt; sizes count in units of ``scale``, so that tilts are of a like order for all sources.
_RATE = f"least({MAX_COPIES}D, exp(tilt * unit_size / scale))"


def find_tilts(sizes: DataFrame) -> DataFrame:
    """The ``tilt`` and ``scale`` of each source under which its words meet its target.

    ``sizes`` has ``source, unit_size, weighed`` (units of this size) and ``target``, which ``MAX_COPIES`` of all units
    must exceed. Each step sums over the sizes where they are; only a row per source goes from one step to the next.
    """
    state = cut_lineage(sizes.groupBy("source").agg(
        F.first("target").alias("target"), (F.sum(F.col("weighed") * F.col("unit_size")) / F.sum("weighed")).alias("scale"))
        .selectExpr("source", "target", "scale", "0D as tilt", "double(null) as low", "double(null) as high"))
    # Where a step leaves the bounds known so far, half the way between them is taken, or twice the way from the only one.
    within = "newton > coalesce(low, double('-inf')) and newton < coalesce(high, double('inf'))"
    tilt = f"case when off <= {_NEAR} then tilt when {within} then newton when low is null then 2 * high - 1 when high is null then 2 * low + 1 else (low + high) / 2 end"
    for _ in range(_NEWTON_STEPS):
        own = state.withColumnRenamed("source", "of_source").drop("target")
        sums = (sizes.join(own, F.expr("source <=> of_source")).withColumn("rate", F.expr(_RATE))
                .withColumn("words", F.expr("weighed * unit_size * rate"))
                .groupBy("source").agg(F.sum("words").alias("taken"), F.sum(F.expr(f"if(rate < {MAX_COPIES}, words * unit_size / scale, 0)")).alias("slope"),
                                       *(F.first(c).alias(c) for c in ("target", "scale", "tilt", "low", "high"))))
        state = cut_lineage(sums.withColumn("newton", F.expr("if(taken > 0 and slope > 0, tilt + ln(target / taken) * taken / slope, null)"))
                            .selectExpr("source", "target", "scale", "tilt", "newton", "abs(taken / target - 1) as off",
                                        "if(taken < target, tilt, low) as low", "if(taken < target, high, tilt) as high")
                            .withColumn("tilt", F.expr(tilt)).drop("newton"))
        if state.where(F.col("off") > _NEAR).isEmpty():
            break
    return state.select("source", "tilt", "scale")


def _copies_by_size(units: DataFrame, found: DataFrame) -> DataFrame:
    """Copies to take in all from the units of each source and size.

    Units larger than the target have no part in the balance, as even one copy is too much.
    """
    own = Window.partitionBy("source")
    rows = cut_lineage(units.groupBy("source", "unit_size").agg(F.count("*").alias("n"))
                       .join(found.select(F.col("source").alias("of_source"), "target"), F.expr("source <=> of_source")).drop("of_source")
                       .withColumn("weighed", F.expr("if(unit_size > 0 and unit_size <= target, n, 0)"))
                       .withColumn("usable", F.sum(F.col("weighed") * F.col("unit_size")).over(own)))
    tilts = find_tilts(rows.where(f"weighed > 0 and target < {MAX_COPIES} * usable"))
    upto = own.orderBy(F.desc("unit_size"))
    rows = (rows.join(tilts.withColumnRenamed("source", "of_source"), F.expr("source <=> of_source"), "left").drop("of_source")
            .withColumn("wanted", F.expr(f"weighed * if(target >= {MAX_COPIES} * usable, {MAX_COPIES}D, coalesce({_RATE}, 0))"))
            .withColumn("upto", F.sum("wanted").over(upto))
            .withColumn("copies", F.expr("cast(floor(upto + 0.5) as bigint)"))
            .withColumn("copies", F.col("copies") - F.coalesce(F.lag("copies").over(upto), F.lit(0)))
            .withColumn("copies", F.expr(f"greatest(0, least(copies, {MAX_COPIES} * weighed))")))
    for _ in range(5):  # what is missing or too much is less than a large document; a copy of about that size sets it right
        can = F.expr(f"if(missing > 0, copies < {MAX_COPIES} * n, copies > 0) and unit_size > 0 and unit_size < 2 * abs(missing)")
        distance = F.when(can, F.abs(F.abs("missing") - F.col("unit_size")))
        rows = (rows.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("unit_size")).over(own))
                .withColumn("best", F.min(F.when(can, F.struct(distance, F.col("unit_size").alias("size")))).over(own))
                .withColumn("copies", F.expr("if(unit_size = best.size, copies + cast(signum(missing) as bigint), copies)")))
    return rows.select("source", "unit_size", "n", "copies")


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often to take each document, so that sources reach their target shares of all words.

    Returns a row per row of ``docs``: its id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (both of its source), ``copies`` (0 to ``MAX_COPIES``) and ``taken`` (words,
    repeats counted). A null source is a source of its own, the last by name. A text without
    words has size 0. Rows that agree in id, source and size get the same number
    of copies. Reruns give the same result. Other columns are ignored.
    """
    sized = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(text_col).alias("size")))
    found = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    found = cut_lineage(found)
    units = sized.groupBy("id", "source", "size").agg((F.first("size") * F.count("*")).alias("unit_size"))
    units = cut_lineage(units.withColumn("part", F.expr(f"pmod(xxhash64(id), {_GROUPS})")))
    sizes = _copies_by_size(units, found)
    # Units of one size are numbered part by part, so that no task numbers all of a frequent size.
    numbered = Window.partitionBy("source", "unit_size").orderBy("part")
    parts = units.groupBy("source", "unit_size", "part").agg(F.count("*").alias("in_part"))
    parts = parts.withColumn("before", F.sum("in_part").over(numbered) - F.col("in_part")).drop("in_part")
    extra = (parts.alias("p").join(sizes.alias("s"), F.expr("p.source <=> s.source and p.unit_size = s.unit_size"))
             .selectExpr("p.source as of_source", "p.unit_size as of_size", "p.part as of_part", "before", "n", "copies as total"))
    place = F.row_number().over(Window.partitionBy("source", "unit_size", "part").orderBy(F.xxhash64("id", F.lit(1)), "id", "size"))
    taken = (units.withColumn("place", place)
             .join(extra, F.expr("source <=> of_source and unit_size = of_size and part = of_part"))
             .selectExpr("id as of_id", "source as of_source", "size as of_size",
                         "total div n + if(before + place <= total % n, 1, 0) as copies"))
    sources = found.select(F.col("source").alias("named"), "source_size", "target")
    return (sized.join(taken, F.expr("id <=> of_id and source <=> of_source and size = of_size"))
            .join(sources, F.expr("source <=> named"))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
