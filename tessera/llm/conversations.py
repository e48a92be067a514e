"""Conversations as one row each, gathered from a table of turns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gathered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the turns of each conversation, sorted, as structs of turn, role and text.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    NULL role or text is empty. Turns without a number come first, and turns that
    share a number follow the order of role and text; repeated rows stay. A row
    without ``conv_id`` belongs to no other row, so it is a conversation of its own
    and needs no shuffle. An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.select("conv_id", turn.alias("t"))
    known = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return known.unionByName(rows.where("conv_id is null").select("conv_id", F.array("t").alias("turns")))
