"""Formatting reply trees as training conversations.

Messages answer each other and so form trees.  Self-joins enumerate every path
from a root to a leaf, paths are ranked by the scores of their messages, and
each chosen path becomes one text:

    <|im_start|>ROLE<|im_sep|>TEXT<|im_end|>

A control string inside a role or text gets a backslash after its first
character (one more if it has some already), so none can end a turn early and
the original can always be read back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cimeter.llm.storage import staged

TURN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of the template above and of other common ones.
_CONTROL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def as_replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as messages that each answer the one before.

    Rows of equal turn are ordered by role and text; rows without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "turn", "role", "text").withColumn("message_id", F.row_number().over(order)).select(
        "conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """conv_id, leaf, message_id and height above the leaf for every message of every root-to-leaf path.

    Joining the table of ancestors with itself doubles its reach, and joining
    the paths with it doubles their length, so a tree of depth n takes about
    log n rounds.  A message whose parent is missing is a root.  Replies in a
    circle have no root and are left out.
    """
    node = F.struct("conv_id", "message_id")  # a struct also joins where conv_id is null
    links = staged(messages.select(node.alias("node"), F.struct("conv_id", F.col("parent_id").alias("message_id")).alias("up"),
                                   F.col("parent_id").isNotNull().alias("answers")), "replies")
    nodes, answers = links.select("node").distinct(), links.filter("answers").select("node", "up").distinct()
    up = staged(answers.join(nodes.withColumnRenamed("node", "up"), "up").select("node", "up"), "ancestors")
    roots = nodes.join(up, "node", "left_anti")
    leaves = nodes.join(up.select(F.col("up").alias("node")), "node", "left_anti")
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    deepest = messages.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= deepest and not up.isEmpty():
        longer = paths.join(up, "node").select("leaf", F.col("up").alias("node"), (F.col("height") + reach).alias("height"))
        paths = staged(paths.union(longer), "paths")
        further = up.select(F.col("node").alias("first"), F.col("up").alias("node")).join(up, "node")
        up, reach = staged(further.select(F.col("first").alias("node"), "up"), "ancestors"), 2 * reach
    whole = paths.join(roots, "node", "left_semi").select("leaf")
    return paths.join(whole, "leaf", "left_semi").select("leaf", "node.conv_id", "node.message_id", "height")


def format_best(messages: DataFrame, most: int = 1) -> DataFrame:
    """The ``most`` best branches of each conversation as formatted texts.

    Needs conv_id, message_id, parent_id, role, text and score.  A branch
    scores the sum of its messages; ties go to the longer branch, then to the
    smaller leaf.  Null roles and texts count as empty, null scores as 0.
    Returns conv_id, leaf_id, n_turns, formatted and loss_spans: the (start,
    end) code points of every assistant text, which training learns from.
    """
    paths = branches(messages)
    said = messages.select(F.struct("conv_id", "message_id").alias("node"), "score",
                           escape(F.coalesce("role", F.lit(""))).alias("role"),
                           escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = paths.withColumn("node", F.struct("conv_id", "message_id")).join(said, "node").withColumn(
        "head", F.concat(F.lit(TURN), "role", F.lit(SEPARATOR)))
    scored = turns.groupBy("leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("total"), F.count("*").alias("n_turns"))
    best = Window.partitionBy("leaf.conv_id").orderBy(F.desc("total"), F.desc("n_turns"), "leaf.message_id")
    chosen = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select("leaf")
    before = (Window.partitionBy("leaf").orderBy(F.desc("height"), "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.length("head") + F.length("text") + len(END)).over(before) - len(END)
    placed = turns.join(chosen, "leaf", "left_semi").withColumn("place", F.row_number().over(before)).withColumn("end", end)
    turn = F.struct("place", "head", "text", (F.col("end") - F.length("text")).cast("int").alias("start"),
                    F.col("end").cast("int").alias("end"), (F.col("role") == "assistant").alias("learn"))
    whole = placed.groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["end"]))
    return whole.select("leaf.conv_id", F.col("leaf.message_id").alias("leaf_id"), F.size("turns").cast("long").alias("n_turns"),
                        text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(
        unescape(F.substring_index(part, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, SEPARATOR, -1), END, 1)).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
