"""Conversations for fine-tuning, from trees of replies, in plain DataFrame expressions.

Messages refer to the message that they answer. Self-joins that double their reach each time
give every message the sum of scores on the way from the root. The leaves with the best mean
score are chosen, their ancestors are marked by the same jumps in reverse, and each path
becomes one string with a mask over what the model is to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Beginnings of control strings, of this template and of others: the first character, then the rest.
CONTROL = r"([<\[])(?=\|im_|/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double all backslashes and break control strings with one; :func:`unescape` undoes it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    broken = CONTROL.replace("(?=", r"\\(?=")
    return F.replace(F.regexp_replace(text, broken, "$1"), F.lit("\\\\"), F.lit("\\"))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Rows of (``conv_id``, ``turn``, ``role``, ``text``) as messages, each answering the one before.

    Rows with equal turns are ordered by role and text; null roles and texts are empty.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", number.alias("message_id"), F.when(number > 1, number - 1).alias("parent_id"),
                       "role", "text", F.lit(0.0).alias("score"))


def choose_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has ``conv_id``, ``message_id`` (unique in its conversation), ``parent_id`` and
    ``score``. Paths rank by mean score, then by length, then by the leaf's id. Returns
    ``conv_id``, ``branch`` (from 1), ``message_id`` and ``depth`` (from 1). A message whose
    parent is missing is a root; those that answer each other in a circle are on no path. The
    number of joins grows with the logarithm of the longest path.
    """
    key = ["conv_id", "message_id"]
    messages = messages.select(*key, "parent_id", "score").checkpoint()
    ids = messages.select(F.col("conv_id"), F.col("message_id").alias("up"), F.lit(True).alias("present"))
    reach = (messages.select(*key, F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"))
             .join(ids, ["conv_id", "up"], "left")
             .select(*key, F.when(F.col("present"), F.col("up")).alias("up"), F.lit(1).alias("depth"), "total").checkpoint())
    leaves = messages.select(*key).join(
        messages.select("conv_id", F.col("parent_id").alias("message_id")), key, "left_anti")
    # Messages that have reached their root leave the loop, so that one long path doesn't move all others again.
    rooted, climbing, left, jumps = reach.where("up is null"), reach.where("up is not null"), None, []
    while (count := climbing.count()) and count != left:  # an equal count: the rest runs in circles
        left = count
        jumps.append(climbing.select(*key, "up"))
        further = rooted.union(climbing).select(
            "conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
            F.col("total").alias("added"))
        moved = climbing.join(further, ["conv_id", "up"]).select(
            *key, F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("added")).alias("total")).checkpoint()
        rooted, climbing = rooted.union(moved.where("up is null")), moved.where("up is not null")
    rooted = rooted.select(*key, "depth", "total")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(
        F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id"))
    marked = (rooted.join(leaves.distinct(), key).withColumn("branch", rank).where(F.col("branch") <= branches)
              .select("conv_id", "branch", "message_id"))
    for jump in reversed(jumps):
        above = marked.join(jump, key).select("conv_id", "branch", F.col("up").alias("message_id"))
        marked = marked.union(above).checkpoint()
    return marked.join(rooted.select(*key, "depth"), key).select("conv_id", "branch", "message_id", "depth")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row for each chosen path: ``conv_id``, ``branch``, the string ``formatted`` and its ``mask``.

    ``mask`` lists ``start`` (from 1) and ``length``, in characters of ``formatted``, of the texts
    that the assistant says. Control strings inside texts and roles are escaped, so that the
    string splits into the same turns again (:func:`read_turns`). Of rows that repeat a message's
    id, the smallest counts. Rows without conversation or message id belong to no path.
    """
    content = F.struct("parent_id", "role", "text", "score")
    messages = (messages.groupBy("conv_id", "message_id").agg(F.min(content).alias("content"))
                .select("conv_id", "message_id", "content.*"))
    chosen = choose_paths(messages, branches).join(messages.select("conv_id", "message_id", "role", "text"),
                                                   ["conv_id", "message_id"])
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(ROLE_END))
    turns = (chosen.select("conv_id", "branch", "depth", "role", head.alias("head"), escape(F.col("text")).alias("said"))
             .withColumn("turn", F.concat("head", "said", F.lit(END))))
    so_far = Window.partitionBy("conv_id", "branch").orderBy("depth")
    turns = turns.withColumn("ends", F.sum(F.char_length("turn")).over(so_far)).select(
        "conv_id", "branch", F.struct(
            "depth", "turn", (F.col("role") == LEARNED_ROLE).alias("learned"),
            (F.col("ends") - F.char_length("turn") + F.char_length("head") + 1).cast("int").alias("start"),
            F.char_length("said").alias("length")).alias("part"))
    parts = turns.groupBy("conv_id", "branch").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    learned = F.filter("parts", lambda part: part["learned"])
    return parts.select("conv_id", "branch", F.array_join(F.col("parts")["turn"], "").alias("formatted"),
                        F.transform(learned, lambda part: F.struct(part["start"], part["length"])).alias("mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (``role``, ``text``)."""
    turns = F.split(formatted, r"\Q" + END + r"\E")
    cut = lambda turn, part: unescape(F.get(F.split(turn, r"\Q" + ROLE_END + r"\E"), F.lit(part)))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        cut(F.substring(turn, len(START) + 1, 1 << 30), 0).alias("role"), cut(turn, 1).alias("text")))


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their strings and masks.

    Turns and learned texts are those that a training job would see after unescaping.
    """
    learned = F.array_join(F.transform("mask", lambda span: unescape(
        F.substring(F.col("formatted"), span["start"], span["length"]))), "")
    said = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
