"""Conversations from messages that quote each other.

Replies carry the text they answer as quoted lines (``>``, ``>>`` and so on).
Every quoted passage is normalised and hashed, whole and also by pairs of lines and
single lines, and joined to the earlier message of the same mailbox that wrote it.
What the fewest messages wrote decides which one is replied to, so a line that
recurs in the mailbox counts only where nothing rarer is quoted.  Following these links gives each message's thread, and the
quotes that were found can be dropped, because the messages they repeat stand before them.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.llm.batches import stored

QUOTE_MARKS = r"^\s*(>\s?)+"
ATTRIBUTION = r"(?i)^\s*(on|am|le|el)\b.{0,200}\b(wrote|schrieb|écrit|escribió)\s*:\s*$"
BLOCK = 4096  # messages of a mailbox that are searched together


def _plain(line: Column) -> Column:
    """A line without case and with single spaces."""
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def split_quotes(text: Column) -> Column:
    """A text's lines as structs: ``level`` (0 for own words), ``line`` without its quote marks, ``raw`` with them."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE_MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.regexp_replace(line, QUOTE_MARKS, "").alias("line"), line.alias("raw"))
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse)


def _passages(said: Column) -> Column:
    """What to look for: whole passages, pairs of neighbouring lines, and lines.

    ``said`` holds the lines with their levels.  A passage is a run of lines of one level.
    """
    def unit(level: Column, whole: bool, text: Column) -> Column:
        return F.struct(level.alias("level"), F.lit(whole).alias("whole"), text.alias("text"))

    def begins(line: Column, i: Column) -> Column:
        return F.when((i == 0) | (F.get(said, i - 1)["level"] != line["level"]), i)

    def pair(line: Column, i: Column) -> Column:
        before = F.get(said, i - 1)
        return F.when((i > 0) & (before["level"] == line["level"]),
                      unit(line["level"], False, F.concat_ws("\n", before["line"], line["line"])))

    def run(a: Column, b: Column) -> Column:
        lines = F.transform(F.slice(said, a + 1, b - a), lambda l: l["line"])
        return unit(F.get(said, a)["level"], True, F.array_join(lines, "\n"))

    starts = F.filter(F.transform(said, begins), lambda i: i.isNotNull())
    bounds = F.concat(starts, F.array(F.size(said)))
    wholes = F.transform(starts, lambda a, k: run(a, F.get(bounds, k + 1)))
    pairs = F.filter(F.transform(said, pair), lambda p: p.isNotNull())
    return F.concat(wholes, pairs, F.transform(said, lambda l: unit(l["level"], False, l["line"])))


def _writers(own: DataFrame, quoted: DataFrame) -> DataFrame:
    """For each quoted passage, the latest earlier message that wrote it, and how many did.

    A line may recur in very many messages of a mailbox, so the search runs in
    blocks of messages, and then over one row per earlier block.
    """
    line, at = ["box", "whole", "hash"], F.floor(F.col("turn") / BLOCK).alias("block")
    wrote = own.select(*line, at, "turn", F.col("turn").alias("wrote"), F.lit(0).alias("level"), "size")
    asks = quoted.select(*line, at, "turn", F.lit(None).cast("long").alias("wrote"), "level", "size")
    rows = wrote.union(asks)
    before = Window.partitionBy(*line, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    near = (rows.withColumn("near", F.max("wrote").over(before)).withColumn("n_near", F.count("wrote").over(before))
            .where("level > 0"))
    earlier = Window.partitionBy(*line).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    far = (rows.groupBy(*line, "block").agg(F.max("wrote").alias("last"), F.count("wrote").alias("n"))
           .withColumn("far", F.max("last").over(earlier)).withColumn("n_far", F.sum("n").over(earlier))
           .drop("last", "n"))
    return (near.join(far, [*line, "block"]).withColumn("wrote", F.coalesce("near", "far")).where("wrote IS NOT NULL")
            .select("box", "turn", "level", "whole", "wrote", "size", "hash",
                    (F.col("n_near") + F.coalesce("n_far", F.lit(0))).alias("writers")))


def _own_text(lines: Column, found: Column) -> Column:
    """A message without the quoted lines in ``found`` (hashes), and without introductions directly before them."""
    def is_found(line: Column) -> Column:
        blank = (F.trim(line["line"]) == "") & (F.size(found) > 0)
        return (line["level"] > 0) & (blank | F.array_contains(found, F.unhex(F.sha2(_plain(line["line"]), 256))))

    marked = F.transform(lines, lambda l: F.struct(l["raw"].alias("raw"), l["line"].alias("line"), is_found(l).alias("found")))

    def stays(line: Column, i: Column) -> Column:
        introduces = line["line"].rlike(ATTRIBUTION) & F.coalesce(F.get(marked, i + 1)["found"], F.lit(False))
        return ~(line["found"] | introduces)
    return F.trim(F.array_join(F.transform(F.filter(marked, stays), lambda l: l["raw"]), "\n"))


def _threads(parents: DataFrame) -> DataFrame:
    """Follow the links to each thread's first message, doubling the distance in every step.

    ``parents`` has ``box``, ``turn`` and ``reply_to`` (NULL for a first message).
    """
    replies = F.col("reply_to").isNotNull()
    state = parents.select("box", "turn", "reply_to", F.coalesce("reply_to", "turn").alias("up"),
                           replies.cast("int").alias("depth"), replies.alias("moving"))
    while True:
        state = stored(state, "threads")
        if state.where("moving").isEmpty():
            return state.select("box", "turn", "reply_to", F.col("up").alias("thread"), "depth")
        above = state.select("box", F.col("turn").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        # Only messages that have not reached a first message take part.
        moved = state.where("moving").join(above, ["box", "up"]).select(
            "box", "turn", "reply_to", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("moving"))
        state = moved.union(state.where("NOT moving").select(moved.columns))


def link_replies(messages: DataFrame, box_column: str = "conv_id", turn_column: str = "turn",
                 text_column: str = "text") -> DataFrame:
    """Replace quotes by links, and order the messages by thread.

    ``box_column`` names the mailbox or channel, ``turn_column`` the order in it.
    Returns every input row without the quoted lines that an earlier message of the mailbox wrote, and
    without the introduction directly before them; all other text stays, marks included.  It adds ``reply_to`` (the turn of the message it answers, NULL if
    none was found), ``thread`` (the turn of the thread's first message) and ``depth`` (links
    from there).  In the returned order a message always follows the one it
    answers.  Passages that the fewest earlier messages wrote decide, whole ones first; of
    equally good originals the latest is taken.  Nearest quotes
    decide; older ones count only where the nearest lead nowhere.  Rows that repeat a turn are taken
    together.  Rows without mailbox or turn are kept, as threads with NULL links.  A missing text becomes empty.
    """
    new = {"reply_to", "thread", "depth"}
    rows = messages.select(*[F.col(f"`{c}`") for c in messages.columns if c.lower() not in new],
                           split_quotes(F.col(text_column)).alias("_lines"))
    keys = rows.select(F.col(box_column).alias("box"), F.col(turn_column).cast("long").alias("turn"), "_lines")
    said = F.transform(F.filter("_lines", lambda l: (F.trim(l["line"]) != "") & ~l["line"].rlike(ATTRIBUTION)),
                       lambda l: F.struct(l["level"].alias("level"), _plain(l["line"]).alias("line")))
    passages = (keys.where("box IS NOT NULL AND turn IS NOT NULL").select("box", "turn", said.alias("_said"))
                .select("box", "turn", F.explode(_passages(F.col("_said"))).alias("p"))
                .groupBy("box", "turn", "p.level", "p.whole", F.unhex(F.sha2("p.text", 256)).alias("hash"))
                .agg(F.max(F.length("p.text")).alias("size")))
    passages = stored(passages, "quoted-passages")
    votes = (_writers(passages.where("level = 0"), passages.where("level > 0"))
             .groupBy("box", "turn", "level", "writers", "whole", "wrote").agg(F.sum("size").alias("size"), F.collect_set("hash").alias("hashes")))
    best = votes.groupBy("box", "turn").agg(F.max(F.struct(
        -F.col("level"), -F.col("writers"), "whole", "size", "wrote")).getField("wrote").alias("reply_to"),
        F.flatten(F.collect_list("hashes")).alias("found"))
    best = stored(best, "quoted-originals")
    turns = keys.select("box", "turn").where("box IS NOT NULL AND turn IS NOT NULL").distinct()
    threads = _threads(turns.join(best.drop("found"), ["box", "turn"], "left"))
    threads = threads.join(best.select("box", "turn", "found"), ["box", "turn"], "left")
    text = _own_text(F.col("_lines"), F.coalesce("found", F.array().cast("array<binary>")))
    linked = rows.join(threads, (rows[box_column] == threads["box"]) & (rows[turn_column] == threads["turn"]), "left")
    # Sorting reads its input twice, so it is stored first.
    done = stored(linked.select(
        *[text.alias(c) if c == text_column else rows[c] for c in rows.columns if c != "_lines"],
        "reply_to", "thread", "depth"), "threaded")
    return done.orderBy(box_column, "thread", turn_column)
