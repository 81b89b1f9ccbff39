"""Chat training texts from logged conversations.

Chat logs often hold a conversation again after every turn.  Hashes of all
turn prefixes tell which conversations are only the beginning of a longer one;
those are left out, and the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# role names as they are written; others stay as they are
ROLES = {"human": "user", "bot": "assistant", "ai": "assistant", "gpt": "assistant", "model": "assistant"}


def role_name(role: Column) -> Column:
    plain = F.lower(F.trim(F.coalesce(role, F.lit(""))))
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.when(plain == "", F.lit("user")).otherwise(F.coalesce(F.try_element_at(names, plain), plain))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, snapshots`` of conversations that begin no longer one.

    ``turns(conv_id, turn, role, text)`` are ordered by turn, role and text,
    null turns last; repeated rows count once, rows without ``conv_id`` or text
    are left out.  Of equal conversations the smallest ``conv_id`` stays;
    ``snapshots`` counts the equal ones, itself included.
    """
    turns = (
        turns.where("conv_id is not null and text is not null")
        .select("conv_id", "turn", role_name(F.col("role")).alias("role"), "text").distinct()
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    hashed = turns.withColumn("n", F.row_number().over(order)).select(
        "conv_id", "turn", "role", "text", "n",
        F.xxhash64("n", "role", "text").alias("h1"), F.xxhash64("text", "n", "role", F.lit(1)).alias("h2"),
    )
    # a prefix's hash is the exclusive or of its turns', each hashed with its place
    prefixes = hashed.select(
        "conv_id", "n", F.bit_xor("h1").over(so_far).alias("p1"), F.bit_xor("h2").over(so_far).alias("p2"),
        F.lead("n").over(order).isNull().alias("last"),
    )
    whole = (
        prefixes.where("last").groupBy("p1", "p2", "n").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("snapshots"))
    )
    begun = prefixes.where("not last").select("p1", "p2", "n").distinct()
    return whole.join(begun, ["p1", "p2", "n"], "left_anti").select("conv_id", F.col("n").cast("long").alias("n_turns"), "snapshots")


def without_marks(text: Column) -> Column:
    """Text in which what looks like a turn's mark is broken up by spaces, so that it opens or ends no turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Maximal conversations with ``text``: each turn between role and end marks.

    Marks that a logged text or role holds itself are broken up.
    """
    kept = maximal_conversations(turns)
    rows = turns.where("text is not null").select("conv_id", "turn", role_name(F.col("role")).alias("role"), "text").distinct()
    role = F.regexp_replace(without_marks(F.col("role")), r"\s+", " ")
    line = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), without_marks(F.col("text")), F.lit("<|im_end|>\n"))
    texts = rows.join(kept, "conv_id").groupBy("conv_id", "n_turns", "snapshots").agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text", line.alias("line")))).alias("turns")
    )
    return texts.select("conv_id", "n_turns", "snapshots", F.array_join(F.col("turns")["line"], "").alias("text"))
