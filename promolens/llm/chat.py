"""Formatting reply trees as conversations for training.

Messages form trees by the message that each replies to. Paths from the root to a
leaf are found by joining the table of pointers to itself: after each join a
message points twice as far up, so a thread of a thousand replies takes ten joins.
Branches are ranked by the score of their messages, and each chosen path is
written as one conversation.

A turn reads ``<|start|>role<|text|>text<|end|>`` and a line feed. Inside roles and
texts a backslash follows every ``<``, ``[`` and backslash, so no text can hold a
control string of this or another common template, and ``unescape`` restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.sources.files import Workspace

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def best_paths(messages: DataFrame, top: int = 1) -> DataFrame:
    """The ``top`` best root-to-leaf paths of each tree, one row per message on a path.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent`` and
    ``score``. A message whose parent is null or missing is a root. Paths rank by
    the sum of their scores (a null score is 0), then by length, then by their
    leaf. Messages that reply to each other in a circle have no root and no path.
    Returns ``tree``, ``path`` (its rank from 1), ``depth`` (from 1) and ``message``.
    """
    work = Workspace(messages.sparkSession, "reply_paths")
    own = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    parents = own.select("tree", F.col("message").alias("parent"), F.col("message").alias("up"))
    first = own.join(parents, ["tree", "parent"], "left")
    steps = [work.keep(first.select("tree", "message", "up", "total", F.lit(1).cast("long").alias("length")))]
    rounds = max(1, steps[0].count()).bit_length()
    while len(steps) <= rounds and not steps[-1].filter("up is not null").isEmpty():
        above = steps[-1].select(
            "tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("t"), F.col("length").alias("n")
        )
        far = steps[-1].join(above, ["tree", "up"], "left")
        total, length = F.col("total") + F.coalesce("t", F.lit(0.0)), F.col("length") + F.coalesce("n", F.lit(0))
        steps.append(work.keep(far.select("tree", "message", F.col("next").alias("up"), total.alias("total"), length.alias("length"))))

    inner = steps[0].select("tree", F.col("up").alias("message")).distinct()
    leaves = steps[-1].filter("up is null").join(inner, ["tree", "message"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("length"), "message"))
    found = leaves.withColumn("path", rank).filter(F.col("path") <= top)
    found = work.keep(found.select("tree", "path", F.col("length").alias("depth"), "message"))
    for k in reversed(range(len(steps) - 1)):
        up = steps[k].filter("up is not null").select("tree", "message", "up")
        above = found.join(up, ["tree", "message"]).select("tree", "path", F.col("depth") - 2**k, F.col("up"))
        found = work.keep(found.union(above))
    return work.finish(found)


def format_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``tree``, ``path``, ``depth``, ``role`` and ``text``.

    Returns ``tree``, ``path``, ``formatted`` and ``loss_spans``: start and end
    (exclusive, in characters of ``formatted``) of each assistant text, in order.
    A null role or text is written as an empty one.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT))
    written = turns.select("tree", "path", "depth", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("tree", "path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    written = written.withColumn("start", start).withColumn("end", F.col("start") + F.length("body"))
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn"), "role", "start", "end")
    whole = written.groupBy("tree", "path").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    learned = F.filter("turns", lambda t: F.coalesce(t["role"], F.lit("")) == "assistant")
    return whole.select(
        "tree",
        "path",
        F.array_join("turns.turn", "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation, as an array of structs."""
    pattern = r"(?s)<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>"
    roles, texts = (F.regexp_extract_all(formatted, F.lit(pattern), F.lit(i)) for i in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations given turn by turn (``conv_id``, ``turn``, ``role``, ``text``),
    each turn taken as the reply to the one before.

    Turns with equal numbers follow by role and text; null numbers come first.
    Returns ``conv_id``, ``formatted`` and ``loss_spans``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    work = Workspace(conversations.sparkSession, "conversations")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("message", F.row_number().over(order))
    rows = work.keep(rows.select(F.col("conv_id").alias("tree"), "message", "role", "text"))
    paths = best_paths(rows.select("tree", "message", (F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score")))
    formatted = format_paths(paths.join(rows, ["tree", "message"]))
    return work.finish(formatted.select(F.col("tree").alias("conv_id"), "formatted", "loss_spans"))


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """What training will read from each formatted conversation, as counts and digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss spans.
    """
    done = format_conversations(conversations)
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        "loss_spans", lambda s: F.substring(F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))
    )
    read = done.select("conv_id", "formatted", turns.alias("turns"), unescape(F.array_join(learned, "")).alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
