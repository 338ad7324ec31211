"""Chat formatting in budgeted windows, for training on long conversations.

A conversation is cut at turn borders: the running sum of turn tokens gives each
turn its window.  Every window starts with the conversation's system turn and the
last turns of the window before, as far as the budget has room for them; both are
repeated and outside the loss.  Then come its own turns, of which the assistant's
texts are the training targets.

A turn is written ``<|role|>``, a line break, its text and ``<|end|>``.  Where a text
or role holds a control string of this or another common template, such as ``<|`` or
``[INST]``, a backslash is put after its first character, and one more where there
are some already.  So no text can contain a control string, all other text stays as
it is, and the escape is undone exactly when windows are read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window with all that it repeats.  Only a turn that is too long by itself goes beyond.
BUDGET = 2048
#: Turns of the window before that are repeated at most.
HISTORY = 2
END = "<|end|>\n"
#: What follows the first character of a control string.
CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*){CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{CONTROL}", "$1")


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format all conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; one row per turn).

    One row per window: ``conv_id``, ``window`` from 0, the ``formatted`` text, its
    ``n_tokens`` (words and signs, and three per turn), ``n_repeated`` turns at its start
    that earlier windows have too, and ``loss_spans`` (start and length in code points)
    of the target texts.

    A window has at most ``budget`` tokens, unless one turn and the system turn have more.
    A system turn of over half the budget is not repeated.  Turns are never cut.

    Turns follow ``turn``, then role and text; repeated rows are turns of their
    own.  Null roles and texts are empty; line breaks in roles become spaces.  Other
    columns are ignored.
    """
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = (rows.withColumn("tokens", F.regexp_count("text", F.lit(r"\w+|[^\w\s]")) + 3)
            .withColumn("place", F.row_number().over(order))
            .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system") & (F.col("tokens") <= budget // 2))
            .withColumn("fixed", F.first(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(so_far)))
    # Half of what the system turn leaves: a window is one turn of at most so much, and others of less in all.
    half = F.floor((budget - F.col("fixed")) / 2)
    counted = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    placed = (rows.withColumn("half", half).withColumn("counted", counted)
              .withColumn("span", F.floor(F.sum("counted").over(so_far) / F.col("half")))
              # A longer turn has a window of its own; the system turn shares that of the turn after it.
              .withColumn("new", ((F.col("span") > F.lag("span").over(order)) | (F.lag("counted").over(order) > F.col("half")))
                          & ~F.lag("system").over(order))
              .withColumn("window", F.coalesce(F.sum(F.col("new").cast("int")).over(so_far), F.lit(0)).cast("int"))
              .withColumn("last", F.max("window").over(conversation))
              .withColumn("next_tokens", F.sum("counted").over(conversation.orderBy("window").rangeBetween(1, 1))))
    backwards = Window.partitionBy("conv_id", "window").orderBy(F.desc("place"))
    placed = (placed.withColumn("from_end", F.row_number().over(backwards))
              .withColumn("tail", F.sum("counted").over(backwards.rowsBetween(Window.unboundedPreceding, 0))))
    more = F.col("last") > F.col("window")
    following = F.when(F.col("system") & more, F.sequence(F.col("window") + 1, F.col("last")))
    following = following.when((F.col("from_end") <= history) & more & (F.col("fixed") + F.col("next_tokens") + F.col("tail") <= budget),
                               F.array(F.col("window") + 1))
    copies = placed.select("conv_id", "place", "role", "text", "tokens", F.col("window").alias("own"), F.explode(
        F.concat(F.array("window"), F.coalesce(following, F.array().cast("array<int>")))).alias("window"))
    written = F.concat(F.lit("<|"), escape(F.replace("role", F.lit("\n"), F.lit(" "))), F.lit("|>\n"))
    parts = copies.select("conv_id", "window", "tokens", F.struct(
        "place", written.alias("head"), escape(F.col("text")).alias("body"), (F.col("own") < F.col("window")).alias("repeated"),
        ((F.col("role") == "assistant") & (F.col("own") == F.col("window"))).alias("target")).alias("part"))
    windows = parts.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("tokens").alias("n_tokens"))
    size = lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END)
    spans = F.aggregate(
        "parts", F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, p: F.struct(
            (state["at"] + size(p)).alias("at"),
            F.when(p["target"], F.concat(state["spans"], F.array(F.struct(
                (state["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
            .otherwise(state["spans"]).alias("spans")), lambda state: state["spans"])
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return windows.select("conv_id", "window", text.alias("formatted"), "n_tokens",
                          F.size(F.filter("parts", lambda p: p["repeated"])).alias("n_repeated"), spans.alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """Conversations read from formatted windows: every turn and every target text once.

    One row per conversation: ``conv_id``, ``turns`` (role, line break, text of each
    turn, in order), ``targets`` (all text under the loss) and ``formatted_chars``.
    """
    written = F.slice(F.split("formatted", r"<\|end\|>\n"), F.col("n_repeated") + 1, F.greatest(
        F.size(F.split("formatted", r"<\|end\|>\n")) - 1 - F.col("n_repeated"), F.lit(0)))
    turns = F.transform(written, lambda t: unescape(F.concat(
        F.substring_index(F.substr(t, F.lit(3)), "|>\n", 1), F.lit("\n"), F.substr(t, F.instr(t, "|>\n") + 3))))
    targets = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"], s["length"])))
    read = windows.select("conv_id", F.struct("window", turns.alias("turns"), targets.alias("targets"),
                                              F.length("formatted").cast("long").alias("chars")).alias("w"))
    together = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    return together.select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join(F.flatten("w.targets"), "").alias("targets"),
                           F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, c: a + c).alias("formatted_chars"))


def round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back, with digests of all turns and of all target texts."""
    back = read_back(format_windows(turns))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.concat(F.array_join("turns", "\n"), F.lit("\n")), 256).alias("turns_sha256"),
                       F.length("targets").cast("long").alias("loss_chars"), F.sha2("targets", 256).alias("loss_sha256"),
                       "formatted_chars")
