"""Quality rules kept as a ledger of failure bits, in DataFrame operations only.

Every document is measured once and every rule judged once; the ledger stores
the measurements and one bit per failed rule.  Policies are named sets of
rules.  Applying one, comparing two, or asking what each rule alone removes
needs only bit operations on the ledger, never the texts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import WORD

#: Rule name to the condition that fails a document; a rule's bit is its place here.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
#: Windows of a document whose hashes are sorted in packed form at most.
PACKED = 1 << 16
#: Policy version to the rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": tuple(RULES),
}


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document (struct ``doc``) with its measurements; a NULL text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier one), ``n_repeat_words`` (words inside windows of three words
    found at least twice).
    """
    body = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")) \
        .withColumn("words", F.regexp_extract_all(body, F.lit(WORD), F.lit(0))) \
        .withColumn("lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)))
    # Window hashes, then their positions in the order of the hashes.  Hash and position are packed into
    # one sortable long, unless there are so many positions that the hash would lose bits that matter.
    frame = frame.withColumn("hashes", F.expr(
        "transform(sequence(0, greatest(size(words) - 3, 0)), i -> xxhash64(get(words, i), "
        "get(words, i + 1), get(words, i + 2)))")) \
        .withColumn("low", F.expr("shiftleft(1L, length(bin(size(hashes)))) - 1")) \
        .withColumn("places", F.expr(
            f"if(size(hashes) > {PACKED}, "
            "transform(sort_array(transform(hashes, (h, i) -> named_struct('h', h, 'i', i))), p -> p.i), "
            "transform(sort_array(transform(hashes, (h, i) -> (h & ~low) | i)), p -> int(p & low)))"))
    frame = frame.withColumn("found", F.expr(
        "sort_array(filter(places, (p, k) -> get(hashes, p) = get(hashes, get(places, k - 1))"
        " or get(hashes, p) = get(hashes, get(places, k + 1))))"))
    covered = F.expr("aggregate(transform(found, (p, k) -> least(3, coalesce(get(found, k + 1), p + 3) - p)),"
                     " 0L, (a, x) -> a + x)")
    return frame.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < 3, F.lit(0)).otherwise(covered).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """:func:`measured` with ``failed``: bit ``i`` is set if rule ``i`` of :data:`RULES` fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long")
            for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs, text).withColumn("failed", failed)


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    hit = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    counts = rows.groupBy(hit.alias("hit")).agg(F.count("*").alias("n"))  # at most 2^rules rows
    table = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, name in enumerate(RULES) if name in POLICIES[policy]])).alias("r")
    return counts.select("hit", "n", table).select("hit", "n", "r.*").groupBy("rule").agg(
        F.sum(F.when(F.col("hit").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("hit") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"))


def quality_rules_from(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document."""
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet")).select("doc_id", "text")
    return ledger(docs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("2").alias("kept"))
