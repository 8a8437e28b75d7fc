"""Dialogues rendered from the view of each of their speakers.

A dialogue teaches one speaker at a time: that speaker's turns become the assistant's, which the model
learns, and all others become users with their names, which it only reads.  System turns stay as
they are for every view.  The result has a row for each turn and view, so a dialogue of any length
spreads over tasks; the segments of a view in turn order are the rendered dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.documents import read_table

SYSTEM = "system"


def rotate_views(turns: DataFrame) -> DataFrame:
    """Segments (conv_id, speaker, turn, role, name, segment, learned_from, learned_to) of every speaker's view.

    ``learned_from`` and ``learned_to`` bound the characters of the segment that count in training; they
    are equal where none do.  Turns of a NULL role belong to a speaker called "unknown", a NULL text is
    an empty turn, and a NULL turn number stays and sorts first.  Turns without a conversation have no
    dialogue to be part of and are left out.  Repeated rows are rendered each.  A dialogue of system turns
    alone has no speaker, and so no view.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = turns.where(F.col("name") != SYSTEM).select("conv_id", F.col("name").alias("speaker")).distinct()
    own = F.col("name") == F.col("speaker")
    role = F.when(own, "assistant").when(F.col("name") == SYSTEM, SYSTEM).otherwise("user")
    shown = F.when(F.col("role") == "user", F.concat(F.lit("user name="), "name")).otherwise(F.col("role"))
    head = F.concat(F.lit("<|turn|>"), shown, F.lit("\n"))
    return (turns.join(speakers, "conv_id").withColumn("role", role).withColumn("head", head)
            .withColumn("segment", F.concat("head", "text", F.lit("<|end|>\n")))
            .select("conv_id", "speaker", "turn", "role", "name", "segment",
                    F.when(F.col("role") == "assistant", F.length("head")).otherwise(0).alias("learned_from"),
                    F.when(F.col("role") == "assistant", F.length("segment") - 1).otherwise(0).alias("learned_to")))


def speaker_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from every speaker's view."""
    return rotate_views(read_table(spark, folder, "conversations"))
