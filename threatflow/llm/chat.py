"""Chat texts from reply trees.

Messages that answer each other form trees.  Self-joins that double their reach
in each round enumerate the paths from root to leaf; branches are ranked by the
scores of their replies, and each chosen path becomes one text with marked turns:

    <turn>role<turn-text>text</turn>

Where a role or text itself holds `<turn` or `</turn`, a backslash is put after the
`<`, also if backslashes stand there already, so taking one away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatflow.session import ensure_checkpoint_dir, stored

TURN, TEXT, END = "<turn>", "<turn-text>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Messages of conversations kept as numbered turns (`conv_id`, `turn`, `role`, `text`).

    Each turn answers the one before it.  Null turns come last; rows with the same
    turn, repeated ones too, follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("n"))
    return numbered.select(
        F.col("conv_id").alias("tree_id"),
        F.col("n").alias("message_id"),
        F.when(F.col("n") > 1, F.col("n") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best `branches` paths of each tree.

    `messages` has `tree_id`, `message_id` (unique in its tree), `parent_id` and
    `score`.  A message whose parent is null or missing is a root; messages that
    answer each other in a circle have none and are left out.  Branches rank by
    the mean score of their replies (null counts as 0), then by the leaf's id.
    Messages without a `tree_id` or `message_id` are left out.
    Returns `tree_id`, `leaf_id`, `message_id`, `depth` (0 at the root) and `rank`.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    messages = messages.where(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
    known = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"))
    linked = messages.join(known, (F.col("tree_id") == F.col("t")) & (F.col("parent_id") == F.col("m")), "left")
    is_root = F.col("m").isNull()
    climbs = [
        linked.select(
            "tree_id",
            "message_id",
            F.coalesce("m", "message_id").alias("top"),
            F.when(is_root, 0).otherwise(1).cast("long").alias("hops"),
            F.when(is_root, 0.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("total"),
        ).checkpoint()
    ]
    rounds = climbs[0].count().bit_length()
    while len(climbs) <= rounds:
        reach = 2 ** (len(climbs) - 1)
        ongoing = climbs[-1].where(F.col("hops") == reach)
        if ongoing.isEmpty():
            break
        climbs.append(climbs[-1].where(F.col("hops") < reach).union(_climb_on(ongoing, climbs[-1])).checkpoint())
    reach = 2 ** (len(climbs) - 1)
    parents = linked.where(~is_root).select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = climbs[-1].where(F.col("hops") < reach).join(parents, ["tree_id", "message_id"], "left_anti")
    best = Window.partitionBy("tree_id", "top").orderBy(F.desc("mean"), "message_id")
    chosen = (
        leaves.withColumn("mean", F.coalesce(F.try_divide("total", "hops"), F.lit(0.0)))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= branches)
    )
    # From the longest climb down to single steps, each round adds the messages halfway
    # between those found before, so every message of a path is joined once.
    place = ["tree_id", "leaf_id", "rank", "hops"]
    found = chosen.select(
        "tree_id", F.col("message_id").alias("leaf_id"), "rank", "hops", "message_id", F.lit(0).cast("long").alias("back")
    ).checkpoint()
    for k in reversed(range(len(climbs) - 1)):
        step = climbs[k].where(F.col("hops") == 2**k).select(
            F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.col("top").alias("up")
        )
        below = found.where(F.col("back") + 2**k <= F.col("hops"))
        above = below.join(step, (F.col("tree_id") == F.col("t")) & (F.col("message_id") == F.col("m")))
        found = found.union(above.select(*place, "up", F.col("back") + 2**k).checkpoint())
    return found.select("tree_id", "leaf_id", "message_id", (F.col("hops") - F.col("back")).alias("depth"), "rank")


def _climb_on(ongoing: DataFrame, climbs: DataFrame) -> DataFrame:
    """The `ongoing` climbs, each continued by the one from where it has come."""
    onward = climbs.select(
        F.col("tree_id").alias("t"),
        F.col("message_id").alias("m"),
        F.col("top").alias("next_top"),
        F.col("hops").alias("next_hops"),
        F.col("total").alias("next_total"),
    )
    return ongoing.join(onward, (F.col("tree_id") == F.col("t")) & (F.col("top") == F.col("m"))).select(
        "tree_id",
        "message_id",
        F.col("next_top").alias("top"),
        (F.col("hops") + F.col("next_hops")).alias("hops"),
        (F.col("total") + F.col("next_total")).alias("total"),
    )


def format_chats(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One text per chosen path: `tree_id`, `leaf_id`, `rank`, `text`, `loss`.

    `loss` lists the spans (`start`, `length`, in characters of `text`) that hold the
    messages of `trained_role`, as escaped, without their marks.  Null roles and
    texts count as empty.  Messages without a `tree_id` or `message_id` have no
    place in a tree and are left out.
    """
    messages = stored(messages.select("tree_id", "message_id", "parent_id", "role", "text", "score"), "chat-messages")
    empty = F.lit("")
    turns = messages.select(
        "tree_id",
        "message_id",
        (F.coalesce("role", empty) == trained_role).alias("trained"),
        F.concat(F.lit(TURN), escape(F.coalesce("role", empty)), F.lit(TEXT)).alias("head"),
        escape(F.coalesce("text", empty)).alias("body"),
    )
    in_path = Window.partitionBy("tree_id", "leaf_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = (
        reply_paths(messages, branches)
        .join(turns, ["tree_id", "message_id"])
        .withColumn("start", F.coalesce(F.sum(size).over(in_path), F.lit(0)) + F.length("head"))
    )
    turn = F.struct("depth", "trained", "start", F.length("body").alias("length"), F.concat("head", "body", F.lit(END)).alias("turn"))
    chats = placed.groupBy("tree_id", "leaf_id").agg(F.min("rank").alias("rank"), F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(
        F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))
    )
    return chats.select("tree_id", "leaf_id", "rank", F.array_join(F.col("turns.turn"), "").alias("text"), spans.alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (`role`, `text`) of a formatted chat, as they were before formatting."""
    parts = F.split(text, END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substr(turn, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(turn, TEXT, -1)).alias("text"),
        ),
    )


def read_loss(text: Column, loss: Column) -> Column:
    """The messages under the loss mask, joined, as they were before formatting."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), s["length"]))), ""
    )
