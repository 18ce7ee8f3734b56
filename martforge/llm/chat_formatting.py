r"""Formats conversations as training texts that fit a token budget.

A conversation becomes one or more windows of whole turns. The opening system turn and ``history`` tokens
are set aside from the budget. Prefix sums of the other turns' tokens place each turn on a grid of what
is left: turns within one step share a window, and a turn that crosses a step has its own. Later windows
repeat the system turn and up to ``history`` tokens of the turns before them, unless a long turn needs the
room. So a window exceeds the budget only if its single new turn does. A system turn of more than half the
budget isn't repeated. Repeated turns are masked, so each assistant text is a target once.

Tokens are counted as UTF-8 bytes unless a count is given. No byte-level vocabulary needs more, whatever the
script, so the budget holds with all of them.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``. Control strings inside roles and
texts get a backslash after their first character (one more if they have some), and reading
takes it away, so texts that quote a template come back unchanged and never end a turn.

Everything is built-in DataFrame functions. Windows are bounded by the budget, not by the length
of the conversation. Null roles and texts count as empty, and rows with the same turn number are
ordered by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of control strings of common chat templates.
CONTROL = r"\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def format_conversations(turns: DataFrame, budget: int = 8192, history: int = 1024, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text", tokens: Column | None = None) -> DataFrame:
    """One row per window: the conversation, ``window`` (from 0), ``formatted`` text, and ``turns``,
    an array with the place of each turn's text in it: ``start`` and ``length`` of role and text
    (code points, from 0), ``repeated`` and ``target`` (whether the loss counts it).

    ``tokens`` may count the tokens of each turn with its marks."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    piece = F.concat(F.lit(OPEN), escape(role), F.lit("\n"), escape(text), F.lit(CLOSE))
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
                         (F.octet_length(piece) if tokens is None else tokens).cast("long").alias("tokens"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("place", F.row_number().over(order))
    system = (F.col("place") == 1) & (F.col("role") == "system") & (2 * F.col("tokens") <= budget)
    turns = turns.withColumns({"system": system, "aside": F.first(F.when(system, F.col("tokens")).otherwise(0)).over(so_far),
                               "placed": F.when(system, 0).otherwise(F.col("tokens"))})
    turns = turns.withColumn("end", F.sum("placed").over(so_far)).withColumn("begin", F.col("end") - F.col("placed"))
    step = F.greatest(F.lit(1), budget - F.col("aside") - history)
    turns = turns.withColumn("span", F.struct(F.floor(F.col("begin") / step), F.floor(F.greatest("begin", F.col("end") - 1) / step)))
    # the first turn after the system turn joins it wherever both fit
    new = F.when(F.lag("system").over(order), F.col("aside") + F.col("tokens") > budget).otherwise(F.col("span") != F.lag("span").over(order))
    turns = turns.withColumn("new", F.coalesce(new, F.lit(False)).cast("int")).withColumn("window", F.sum("new").over(so_far))
    turns = turns.withColumns({"last": F.max("window").over(Window.partitionBy("conv")),
                               "closing": F.max("end").over(Window.partitionBy("conv", "window"))})
    back = F.col("closing") - F.col("begin")
    recent = (back <= history) & (F.col("window") < F.col("last"))
    windows = (F.when(F.col("system"), F.sequence("window", "last"))
               .when(recent, F.array("window", F.col("window") + 1)).otherwise(F.array("window")))
    placed = turns.select("conv", "place", "role", "text", "tokens", "system", "aside", back.alias("back"), F.col("window").alias("own"),
                          F.explode(windows).alias("window"))
    own_tokens = F.sum(F.when(F.col("own") == F.col("window"), F.col("tokens")).otherwise(0)).over(Window.partitionBy("conv", "window"))
    room = budget - F.col("own_tokens")
    kept_aside = F.when(F.col("aside") <= room, F.col("aside")).otherwise(0)
    fits = F.when(F.col("own") == F.col("window"), True).when(F.col("system"), F.col("tokens") <= room).otherwise(F.col("back") + kept_aside <= room)
    placed = placed.withColumn("own_tokens", own_tokens).where(fits)
    placed = placed.withColumns({"role_": escape(F.col("role")), "text_": escape(F.col("text"))})
    repeated = F.col("window") != F.col("own")
    piece = F.concat(F.lit(OPEN), "role_", F.lit("\n"), "text_", F.lit(CLOSE))
    before = Window.partitionBy("conv", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("conv", "window", "place", piece.alias("piece"), F.length("role_").alias("role_length"),
                           F.length("text_").alias("text_length"), repeated.alias("repeated"),
                           (~repeated & (F.col("role") == "assistant")).alias("target"))
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + len(OPEN)
    placed = placed.withColumn("start", start)
    turn = F.struct("place", "start", "role_length", (F.col("start") + F.col("role_length") + 1).alias("text_start"),
                    "text_length", "repeated", "target")
    return (placed.groupBy("conv", "window")
            .agg(F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                 F.array_sort(F.collect_list(turn)).alias("turns"))
            .select(F.col("conv").alias(conv_col), "window", F.array_join("pieces.piece", "").alias("formatted"), "turns"))


def read_back(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The turns of formatted windows, each once, as read from the formatted text: conversation,
    ``window``, ``place``, ``role``, ``text``, ``target``, and ``window_chars``, the length of the
    window's text at its first new turn and 0 at the others."""
    part = lambda start, length: unescape(F.substring("formatted", F.col(start) + 1, F.col(length)))
    new = F.filter("turns", lambda t: ~t["repeated"])
    return (formatted.select(conv_col, "window", "formatted", F.posexplode(new).alias("i", "t"))
            .select(conv_col, "window", "formatted", "i", "t.*")
            .select(conv_col, "window", "place", part("start", "role_length").alias("role"),
                    part("text_start", "text_length").alias("text"), "target",
                    F.when(F.col("i") == 0, F.length("formatted")).otherwise(0).alias("window_chars")))


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation the number of turns, digests of all turns and of the targets as read back
    from the formatted windows, and the code points of the targets and of the formatted text."""
    turns = read_back(formatted, conv_col).groupBy(conv_col).agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text", "target"))).alias("turns"),
        F.sum("window_chars").alias("formatted_chars"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["text"]), "")
    return (turns.select(conv_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
                         targets.alias("targets"), "formatted_chars")
            .select(conv_col, "n_turns", "turns_sha256", F.length("targets").cast("long").alias("loss_chars"),
                    F.sha2("targets", 256).alias("loss_sha256"), "formatted_chars"))
