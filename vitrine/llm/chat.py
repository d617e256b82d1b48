"""Training dialogues from every participant's point of view.

A conversation of several people is rendered once per participant: that
speaker becomes the assistant, the others become users with their names, and
only the assistant's words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import table

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Roles that instruct the dialogue and take no part in it.
INSTRUCTIONS = ("system",)

RENDERED = "text string, spans array<struct<begin:int,end:int>>"


def render(turns: list[dict], speaker: str | None, instructions=INSTRUCTIONS) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue with ``speaker`` as assistant, and the character spans to train on.

    A span covers the speaker's words and the marker that ends the turn.
    Markers that a message itself contains are broken up by a space.
    """
    out, spans, at = [], [], 0
    for turn in turns:
        role, said = turn["role"], (turn["text"] or "").replace("<|", "< |")
        if role in instructions:
            head = "system"
        elif role == speaker:
            head = "assistant"
        else:
            head = "user name=" + " ".join((role or "unknown").replace("<|", "< |").split())
        head = f"{BEGIN}{head}\n"
        if head == f"{BEGIN}assistant\n":
            spans.append((at + len(head), at + len(head) + len(said) + len(END)))
        out.append(f"{head}{said}{END}\n")
        at += len(out[-1])
    return "".join(out), spans


def perspectives(turns: DataFrame, instructions=INSTRUCTIONS) -> DataFrame:
    """``conv_id, speaker, turns, text, spans``: each conversation once per participant.

    ``turns`` has ``conv_id, turn, role, text``; a role is a participant's name.
    Turns with equal numbers are ordered by role and text, those without a number
    come first, and repeated rows count once.  A null text is empty, a null role is a
    participant without a name, and turns without a conversation make up one.
    Conversations of instructions only give no row.
    """
    said = turns.select("conv_id", F.struct("turn", "role", "text").alias("said")).distinct()
    dialogues = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    speakers = (
        turns.where(F.col("role").isNull() | ~F.col("role").isin(*instructions))
        .select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker"))
        .distinct()
    )

    @F.arrow_udf(RENDERED)
    def rendered(said, speaker):
        import pyarrow as pa

        found = [render(t, s, instructions) for t, s in zip(said.to_pylist(), speaker.to_pylist())]
        span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        spans = [[{"begin": b, "end": e} for b, e in s] for _, s in found]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array(spans, span)], ["text", "spans"])

    return (
        dialogues.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .select("conv_id", "speaker", F.size("said").alias("turns"), rendered("said", "speaker").alias("r"))
        .select("conv_id", "speaker", "turns", "r.text", "r.spans")
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation from the point of view of each participant."""
    return perspectives(table(spark, folder, "conversations"))
