"""Mixing sources to target weights by a low-discrepancy schedule.

Van der Corput points (bit-reversed counters) spread the slots of a mix evenly
over the sources' cumulative shares.  A source's documents, in shuffled order, form one
long line of words that is cut into equal blocks, one per slot of the source,
and starts again from the front when the mix takes more than it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from voltaic.llm.components import spare_name, stored

CHUNK_ROWS = 1 << 14


def word_count(text: Column) -> Column:
    """Runs of characters outside space and ``\\t \\n \\v \\f \\r``; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """``(source, source_size, target)`` of ``sizes(source, source_size)``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size.  A target stops at ``repeats`` times its source; what is
    over goes to the others by weight.  One row per source, so windows over
    all of them are small.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.get(turn, order % len(weights))).withColumn(
        "most", F.lit(float(repeats)) * F.col("source_size")
    )
    # sources that fill up first come first; each level is what a unit of weight
    # gets when all before are full, and the highest level is the common one
    full = Window.orderBy(F.expr("most / weight"), F.col("source").asc_nulls_last())
    every = full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = ranked.withColumn("level", level)
    top = F.max("level").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.least("most", F.col("weight") * top)).select("source", "source_size", "target")


def _running(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over earlier rows of the same ``keys``, in two levels.

    ``chunk`` splits each key's rows in order, so no task sorts a whole key.
    """
    totals = df.groupBy(*keys, "chunk").agg(F.sum(value).alias("_sum")).withColumn(
        "_before", F.coalesce(F.sum("_sum").over(Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_sum")
    own = Window.partitionBy(*keys, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_own", F.coalesce(F.sum(value).over(own), F.lit(0)))
        .join(totals, [*keys, "chunk"])
        .withColumn(name, F.col("_own") + F.col("_before"))
        .drop("_own", "_before")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, slot_words: int = 512, seed: int = 11
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, text, source)``; returns ``(documents, schedule)``.

    ``documents`` has ``doc_id, source, size, source_size, target`` of every
    document; repeated rows are one.  ``schedule`` has ``slot, doc_id, turn, words``: slots in the order of
    the mix, and how many words each takes of which document, in that source's
    ``turn``-th pass.  A source's slots take its target, rounded to words, and
    at most ``repeats`` passes.  Null sources are one source; rows without
    ``doc_id`` are left out; without words the schedule is empty.
    """
    sized = stored(
        docs.where("doc_id is not null").select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .dropDuplicates(["doc_id"]),
        "sizes",
    )
    targets = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
        .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("until", F.sum("target").over(Window.orderBy("number")))
        .withColumn("since", F.lag("until", 1, 0.0).over(Window.orderBy("number")))
        .withColumn("total", F.sum("target").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))),
        "targets",
    )
    n_docs, words = sized.agg(F.count("*"), F.sum("size")).first()
    documents = sized.join(targets, sized.source.eqNullSafe(targets.source)).select(
        "doc_id", sized.source, "size", "source_size", "target", "number"
    )

    # point k of 2**bits falls to the source whose share of the line it hits, and is slot reverse(k)
    bits = max(1, ((words or 0) // slot_words).bit_length())
    points = 1 << bits
    shares = targets.where("target >= 1").select(
        "number",
        F.expr(f"cast(ceil(since / total * {points}) as bigint)").alias("k"),
        F.expr(f"cast(ceil(until / total * {points}) as bigint)").alias("end"),
    )
    slots = (
        shares.where("k < end")
        .withColumn("k", F.explode(F.expr(f"sequence(k, end - 1, {CHUNK_ROWS}L)")))
        .repartition("number", "k")
        .withColumn("k", F.explode(F.expr(f"sequence(k, least(end, k + {CHUNK_ROWS}L) - 1)")))
        .withColumn("slot", F.expr(f"cast(conv(reverse(lpad(bin(k), {bits}, '0')), 2, 10) as bigint)"))
    )
    # a share too small to be hit gets one slot at the end
    missed = shares.where("k >= end").withColumn("slot", F.expr(f"{points}L + number"))
    slots = slots.unionByName(missed).select(
        "number", "slot", F.expr(f"slot div {CHUNK_ROWS}").alias("chunk"), F.lit(1).alias("one")
    )
    ranked = _running(slots, ["number"], ["slot"], "one", "rank")

    counts = ranked.groupBy("number").agg(F.count("*").alias("n_slots"))
    chunks = 1 + (n_docs or 0) // CHUNK_ROWS
    shuffled = (
        documents.where("size > 0 and target >= 1")
        .withColumn("shuffle", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("chunk", F.expr(f"shiftrightunsigned(shuffle, 33) * {chunks}L div {1 << 31}L"))
    )
    placed = _running(shuffled, ["number"], ["shuffle", "doc_id"], "size", "start").join(counts, "number")
    # a document stands once in each pass over its source, until the target is reached
    passes = (
        placed.withColumn("taken", F.round("target").cast("long"))
        .withColumn("block", F.expr("(taken + n_slots - 1) div n_slots"))
        .withColumn("turn", F.explode(F.expr(f"sequence(0L, {repeats - 1}L)")))
        .withColumn("a", F.expr("start + turn * source_size"))
        .withColumn("b", F.expr("least(a + size, taken)"))
        .where("a < b")
    )
    # slot r of a source takes block r of its line of words
    pieces = passes.withColumn("rank", F.explode(F.expr("sequence(a div block, (b - 1) div block)"))).withColumn(
        "words", F.expr("least(b, (rank + 1) * block) - greatest(a, rank * block)")
    )
    schedule = pieces.select("number", "rank", "doc_id", "turn", "words").join(
        ranked.select("number", "rank", "slot"), ["number", "rank"]
    ).select("slot", "doc_id", "turn", "words")
    return documents.drop("number"), schedule


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word."""
    ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1)
    return F.array_join(F.slice(ends, F.lit(1), words.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: repeated, left out, or cut at a source's last word.

    They are in the order of the mix, each where its first slot of a turn is.
    """
    documents, schedule = mix_sources(docs, **options)
    if docs.where("doc_id is not null").count() > documents.count():
        docs = docs.dropDuplicates(["doc_id"])
    use = spare_name(docs, "use")
    taken = schedule.groupBy("doc_id", "turn").agg(F.sum("words").alias("words"), F.min("slot").alias("slot")).join(
        documents.select("doc_id", "size"), "doc_id"
    ).select("doc_id", F.struct("slot", "turn", "words", "size").alias(use))
    order = [f"{use}.slot", "doc_id", f"{use}.turn"]
    mixed = docs.join(taken, "doc_id").repartitionByRange(*order).sortWithinPartitions(*order)
    words = F.col(f"{use}.words")
    text = F.when(words >= F.col(f"{use}.size"), F.col("text")).otherwise(first_words(F.col("text"), words))
    return mixed.withColumn("text", text).select(*docs.columns)
