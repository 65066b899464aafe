"""Mix sources to target weights by a low-discrepancy schedule, in DataFrame operations only.

Each source's documents are shuffled, laid end to end and cut into blocks of
equal size.  The schedule's slots are golden-ratio points mapped through the
sources' cumulative weights, so every stretch of the mix is close to the target
weights.  A source's slots take its blocks in turn, and begin again when all are
used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.rows import WORD, packed, row_keys, running_total, saved

GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """Per source of ``sizes`` (``source``, ``size``, ``k1``): its place ``s``, ``source_size`` and ``target``.

    Sources by code point, null last, get the ``weights`` in turn and share the
    whole size by them.  No target is above ``repeats`` times its source's size;
    what that leaves goes to the others by weight.  The windows here see one row
    for each source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("s") % len(weights) + 1).cast("int"))
    most = repeats * F.col("source_size")
    by_need = Window.orderBy(most / F.col("w"), "s")
    earlier, rest = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    return (
        per_source.withColumn("s", place.cast("long")).withColumn("w", weight)
        # What is left for a source and those after it, per weight, if all before it are full.
        .withColumn("share", (F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(earlier), F.lit(0))) / F.sum("w").over(rest))
        .withColumn("share", F.max(F.when(most >= F.col("share") * F.col("w"), F.col("share"))).over(whole))
        .withColumn("target", F.least(most.cast("double"), F.coalesce(F.col("share") * F.col("w"), most.cast("double"))))
        .select("source", "s", "source_size", "target")
    )


def schedule(targets: DataFrame, block: int = 1024, blocks: int = 256, repeats: int = 3, cells: int = 4096) -> DataFrame:
    """The mix in order: ``slot``, source place ``s`` and the ``block`` of that source it takes.

    A source's blocks have ``step`` words: ``block`` at most, and less where a
    source has or gives under ``blocks`` of them.  Slots find their source by the
    cell of [0, 1) that their point lies in, an equality join.
    """
    span = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = targets.where("target > 0").withColumn("slots", F.col("target") / F.col("step"))
    total = wanted.agg(F.sum("slots")).first()[0] or 0.0
    bounds = (
        wanted.withColumn("to", F.sum("slots").over(span) / F.lit(total or 1.0))
        .withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("s")), F.lit(0.0)))
        .withColumn("to", F.when(F.lead("s").over(Window.orderBy("s")).isNull(), 2.0).otherwise(F.col("to")))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * cells), F.floor(F.least("to", F.lit(1.0)) * cells))))
        .select("s", "from", "to", "cell", F.ceil(F.col("source_size") / F.col("step")).alias("n_blocks"))
    )
    points = (
        targets.sparkSession.range(round(total)).withColumnRenamed("id", "slot")
        .withColumn("point", (F.col("slot") + 0.5) * GOLDEN % 1.0)
        .withColumn("cell", F.floor(F.col("point") * cells)).withColumn("stretch", F.floor(F.col("slot") / 65536))
        .withColumn("one", F.lit(1))
    )
    placed = points.join(bounds, "cell").where("point >= from and point < to")
    ranked = running_total(placed, ["s"], "stretch", ["slot"], "one", "rank")
    return ranked.where(F.col("rank") < repeats * F.col("n_blocks")).select("slot", "s", (F.col("rank") % F.col("n_blocks")).alias("block"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, block: int = 1024, blocks: int = 256) -> DataFrame:
    """Per document its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.

    ``size`` counts the words of the text (null: 0).  ``taken`` counts repeats,
    and is at most ``repeats`` times ``size``; a document without words gives none.
    The order of documents within a source depends only on their ids and texts,
    so reruns agree; equal rows may swap places.  The row keys ``k1`` and ``k2``
    follow.  An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs_only = saved(docs.select("doc_id", "source", size.alias("size"), *row_keys(docs["doc_id"], docs["text"])))
    def few(words: str):
        return F.floor(F.col(words) / blocks)

    targets = saved(source_targets(docs_only, weights, repeats).withColumn(
        "step", F.greatest(F.lit(1), F.least(F.lit(block), few("source_size"), few("target"))).cast("long")
    ))
    stretches = 1 + docs_only.count() // 20_000
    rows = (
        docs_only.withColumn("null_source", F.col("source").isNull()).withColumn("source", F.coalesce("source", F.lit("")))
        .join(targets.withColumn("null_source", F.col("source").isNull()).withColumn("source", F.coalesce("source", F.lit(""))), ["source", "null_source"])
        # Shuffled order: by hash, cut into stretches that follow each other.
        .withColumn("stretch", F.floor(F.shiftrightunsigned("k1", 1) / (2.0**63 / stretches)))
    )
    laid = running_total(rows.where("size > 0"), ["s"], "stretch", ["k1", "k2"], "size", "start")
    times = schedule(targets, block, blocks, repeats).groupBy("s", "block").agg(F.count("*").alias("times"))
    end = F.col("start") + F.col("size")
    pieces = (
        laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / F.col("step")), F.floor((end - 1) / F.col("step")))))
        .withColumn("words", F.least(end, (F.col("block") + 1) * F.col("step")) - F.greatest("start", F.col("block") * F.col("step")))
    )
    keys = ["doc_id", "size", "source_size", "target", "k1", "k2"]
    taken = (
        pieces.join(times, ["s", "block"], "left").groupBy("s", "start", *keys)
        .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken"))
    )
    columns = ["doc_id", "size", "source_size", "target", "taken", "k1", "k2"]
    return taken.select(columns).unionByName(rows.where("size = 0").withColumn("taken", F.lit(0).cast("long")).select(columns))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: whole copies, and a last one cut to the words that remain.

    A document's copies together have as many words as ``taken`` says; a cut copy keeps
    the text up to its last word.  ``n_chars`` is counted anew.  Documents of which
    the mix takes nothing, or that have no words, go.
    """
    copies = (
        mix(docs, **options).groupBy("k1", "k2").agg(F.sum("taken").alias("taken"), F.max("size").alias("size")).where("taken > 0")
        .select("k1", "k2", F.expr("taken div size").alias("whole"), (F.col("taken") % F.col("size")).cast("int").alias("rest"))
    )
    first = Window.partitionBy("k1", "k2").orderBy("k1")
    taken = (
        packed(docs).join(copies, ["k1", "k2"])
        .withColumn("same", F.row_number().over(first)).where("same = 1")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("whole") + (F.col("rest") > 0).cast("int"))))
    )
    worded = F.regexp_extract_all(F.col("row.text"), F.lit(f"[\\x20\\x09-\\x0D]*+{WORD}"), F.lit(0))
    text = F.when(F.col("copy") <= F.col("whole"), F.col("row.text")).otherwise(F.array_join(F.slice(worded, F.lit(1), F.col("rest")), ""))
    new = {"text": F.col("cut"), "n_chars": F.char_length("cut").cast("long")}
    return taken.withColumn("cut", text).select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))
