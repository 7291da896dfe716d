"""Reply trees to training conversations.

People answer one message in several ways, so messages form trees. Self-joins that double their
reach find every message's depth and the score of its path from the root. The best leaves are
chosen in each tree, the joins run backwards mark the messages on their paths, and each path is
written as one conversation with a loss mask over what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoverfleet.session import materialize

#: A turn is OPEN role SPLIT text CLOSE.
OPEN, SPLIT, CLOSE = "<|turn|>", "<|says|>", "<|end|>"
#: Texts must not spell these, nor the control strings of other common chat templates: a backslash
#: after their first character keeps them apart, and one is added where backslashes stood already.
ESCAPE = (r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>|</?SYS>)", r"$1\\$2$3")
UNESCAPE = (r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>|</?SYS>)", "$1$2$3")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPE[0]), F.lit(ESCAPE[1]))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(UNESCAPE[0]), F.lit(UNESCAPE[1]))


def best_paths(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of each tree: tree, leaf, rank, depth, id.

    ``messages`` has the columns tree, id, parent (null at a root) and score (null: 0). Paths rank by
    mean score, then length, then the leaf's id; ``best`` paths are kept, or all if it is None. Ids
    name a message within its tree; of rows that share one, the smallest counts. A message whose
    parent is missing is a root. Messages that only answer each other in a circle, or answer such,
    have no root: each is a path of its own. The number of joins follows the logarithm of the depth.
    """
    spark = messages.sparkSession
    rows = messages.groupBy("tree", "id").agg(F.min(F.struct("parent", "score")).alias("m")).select(
        "tree", "id", F.col("m.parent").alias("parent"), F.coalesce("m.score", F.lit(0)).cast("double").alias("score")
    )
    here = rows.select("tree", F.col("id").alias("parent"), F.lit(True).alias("there"))
    # ``jump`` lies ``depth`` steps up; ``total`` adds the scores of the steps below it.
    reach = rows.join(here, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("there"), F.col("parent")).alias("jump"), F.lit(1).cast("long").alias("depth"), F.col("score").alias("total"), "score"
    )
    levels, still = [], None
    while True:
        reach = materialize(spark, reach, "reply-paths")
        open_ = reach.where("jump IS NOT NULL").count()
        if open_ in (0, still):
            break
        levels.append(reach.where("jump IS NOT NULL").select("tree", "id", "jump"))
        still = open_
        up = reach.select("tree", F.col("id").alias("jump"), F.col("jump").alias("next"), F.col("depth").alias("more"), F.col("total").alias("above"))
        further = reach.where("jump IS NOT NULL").join(up, ["tree", "jump"]).select(
            "tree", "id", F.col("next").alias("jump"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("above")).alias("total"), "score",
        )
        reach = reach.where("jump IS NULL").select(further.columns).unionByName(further)
    rootless = F.col("jump").isNotNull()
    ends = reach.select(
        "tree", "id", rootless.alias("alone"), F.when(rootless, 1).otherwise(F.col("depth")).alias("depth"),
        F.when(rootless, F.col("score")).otherwise(F.col("total")).alias("total"),
    )
    answered = levels[0].select("tree", F.col("jump").alias("id")).distinct() if levels else ends.select("tree", "id").limit(0)
    leaves = ends.join(answered.withColumn("answered", F.lit(True)), ["tree", "id"], "left").where("alone OR answered IS NULL")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "id")
    chosen = leaves.withColumn("rank", F.row_number().over(order))
    chosen = chosen if best is None else chosen.where(F.col("rank") <= best)
    marked = chosen.select("tree", F.col("id").alias("leaf"), "rank", "depth", "alone", "id")
    for k in reversed(range(len(levels))):
        above = marked.where("NOT alone").join(levels[k], ["tree", "id"]).select(
            "tree", "leaf", "rank", (F.col("depth") - 2**k).alias("depth"), "alone", F.col("jump").alias("id")
        )
        marked = marked.unionByName(above)
        marked = materialize(spark, marked, "reply-paths") if k else marked
    return marked.select("tree", "leaf", "rank", "depth", "id")


def format_paths(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """Each chosen path as one conversation: tree, leaf, rank, formatted, loss.

    ``messages`` also has the columns role and text (null counts as empty). ``loss`` lists start and
    length, in characters of ``formatted``, of what the assistant says.
    """
    own = messages.groupBy("tree", "id").agg(F.min(F.struct("parent", "score", "role", "text")).alias("m")).select(
        "tree", "id", F.coalesce("m.role", F.lit("")).alias("role"), F.coalesce("m.text", F.lit("")).alias("text")
    )
    said = best_paths(messages, best).join(own, ["tree", "id"]).select(
        "tree", "leaf", "rank", "depth", F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(SPLIT)).alias("head"), escape(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("learn"),
    )
    length = F.length("head") + F.length("body") + len(CLOSE)
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = said.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    turns = F.array_sort(F.collect_list(F.struct(
        "depth", F.concat("head", "body", F.lit(CLOSE)).alias("turn"), "learn", F.struct(F.col("start").alias("start"), F.length("body").alias("length")).alias("span")
    )))
    return placed.groupBy("tree", "leaf", "rank").agg(turns.alias("turns")).select(
        "tree", "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: t["span"]).alias("loss"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.filter(F.split(formatted, rf"\Q{CLOSE}\E"), lambda t: t != "")
    part = lambda t, k: unescape(F.split(t, rf"\Q{SPLIT}\E")[k])
    return F.transform(turns, lambda t: F.struct(
        part(F.substr(t, F.lit(len(OPEN) + 1)), 0).alias("role"), part(t, 1).alias("text")
    ))


def turns_to_messages(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Conversations without branches as reply trees: each turn answers the one before it.

    Rows that share a turn stand in order of role and text; none is left out.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    own = turns.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"), "role", "text")
    numbered = own.withColumn("id", F.row_number().over(order).cast("long"))
    return numbered.select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations given by turns and reads them back, to compare with what went in.

    conv_id; n_turns; turns_sha256: over role, line feed, text, line feed of each turn; loss_chars and
    loss_sha256: length and digest of all text under the loss mask; formatted_chars.
    """
    out = materialize(turns.sparkSession, format_paths(turns_to_messages(turns)), "formatted-chats")
    read = out.withColumns({
        "turns": parse_turns(F.col("formatted")),
        "learnt": F.array_join(F.transform("loss", lambda s: unescape(
            F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""),
    })
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
