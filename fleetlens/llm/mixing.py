"""Mix sources to target weights by Pareto order sampling, in DataFrame operations only.

Every source gets a target in words: its share of the mix by weight, but no
more than a multiple of what it has.  A document is first taken as many whole
times as the source's target covers for sure.  The rest of the target is drawn
by Pareto order sampling: documents are ranked by their random odds divided by
their inclusion odds, and the lowest ranks are taken until the rest is filled.

No source is sorted as a whole.  A histogram of the ranks finds the narrow range
in which the cut lies, and only the documents in that range are ordered.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.texts import WORD

#: Sources whose rows travel to the documents; beyond that, Spark chooses how to join.
FEW_SOURCES = 100_000
#: Words of a document whose default odds are even.
TYPICAL = 300
#: Ranges of the rank histogram of each source.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Targets for rows (source, source_size): ``share`` of all sizes, split by ``weights``.

    Weights repeat over the sources in code-point order, NULL last.  A target
    stops at ``limit`` times its source's size; what that leaves over is split
    again by weight until no target is above its limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    table = sizes.withColumn("weight", weight) \
        .withColumn("fill", F.try_divide(limit * F.col("source_size"), "weight"))
    # In order of the level at which they fill up: a source is full if the sources
    # before it are full and an equal split of the rest would still fill it.
    every = Window.partitionBy()
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    mix = share * F.sum("source_size").over(every)
    rest = mix - limit * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    table = table.withColumn("mix", mix) \
        .withColumn("full", rest >= F.col("fill") * F.sum("weight").over(after))
    level = F.try_divide(
        F.col("mix") - limit * F.sum(F.when(F.col("full"), F.col("source_size")).otherwise(0)).over(every),
        F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every))
    return table.withColumn("target", F.when(F.col("full"), limit * F.col("source_size"))
                            .otherwise(F.col("weight") * level)).select("source", "source_size", "target")


def _rank(odds: Column) -> Column:
    """The Pareto rank of a document, mapped from (0, infinity) to (0, 1)."""
    chance = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    q = F.try_divide(chance / (1 - chance), odds)
    return q / (1 + q)


def copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
           weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
           odds: Column | None = None, seed: int = 17) -> DataFrame:
    """Every document (struct ``doc``) with how often the mix takes it: ``copies``.

    Also returns ``size`` (words; 0 for a NULL or empty text), ``source_size``
    and ``target``.  ``odds`` is a positive column with a document's odds within its
    source; by default they fall with the root of its size, so that the mix holds
    more different documents.  The draw depends on the seed, the id
    and the text alone, so reruns agree; rows that repeat both are taken alike.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source).alias("source"),
        words.alias("size"), F.xxhash64(F.lit(seed), F.col(id_col), F.col(text)).alias("draw"),
        (F.sqrt(TYPICAL / (1 + words)) if odds is None else odds).alias("odds"))
    # The narrow columns are read three times, the texts once for them.
    narrow = rows.select("source", "size", "draw", "odds").checkpoint()
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, limit)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("whole", whole) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")) \
        .withColumn("part", F.try_divide("rest", "source_size")).checkpoint()

    # Documents stay where they are: the few rows of the sources go to them.
    few = targets.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES

    def ranked(frame: DataFrame, sources: DataFrame) -> DataFrame:
        joined = frame.join((F.broadcast(sources) if few else sources).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        return joined.withColumn("rank", _rank(F.col("odds") * F.try_divide(F.col("part"), 1 - F.col("part")))) \
            .withColumn("range", F.floor(F.col("rank") * RANGES)).drop("of")

    drawn = ranked(narrow, targets.where("rest > 0"))
    filled = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    cut_range = drawn.groupBy("source", "range", "rest").agg(F.sum("size").alias("words")) \
        .withColumn("before", filled - F.col("words")).where("before <= rest and before + words > rest") \
        .select(F.col("source").alias("of"), F.col("range").alias("cut_range"), "before")
    # Within that range, stop where the sum comes nearest to the rest.
    edge = drawn.join(cut_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    cut = edge.withColumn("upto", F.col("before") + upto).groupBy("source", "cut_range").agg(
        F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("rank"))).alias("cut"))
    plan = targets.join(cut.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left") \
        .drop("of").checkpoint()
    extra = F.coalesce((F.col("rest") > 0) & ((F.col("range") < F.col("cut_range")) | (
        (F.col("range") == F.col("cut_range")) & (F.col("rank") <= F.col("cut")))), F.lit(False))
    return ranked(rows, plan).select(
        "doc", "size", "source_size", "target", (F.col("whole") + extra.cast("int")).cast("int").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as :func:`copies` takes it, with its own columns."""
    taken = copies(docs, **options)
    return taken.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def mixture_from(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of 150% of all words takes of every document, sources weighted 5, 2, 1."""
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet")).select("doc_id", "text", "source")
    return copies(docs).select("doc.doc_id", "size", "source_size", "target",
                               (F.col("copies") * F.col("size")).alias("taken"))
