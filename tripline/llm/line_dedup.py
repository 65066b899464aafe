"""Remove lines that are near-copies of an earlier line, in DataFrame operations only.

An exact set-similarity join: the words of a line are ordered by rarity, and two
lines can only be alike if they share one of their first few.  Those shared words'
places and the lines' lengths rule out most pairs; the rest are checked exactly.
"""

from __future__ import annotations

from fractions import Fraction
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.rows import packed, row_keys, saved, stored

#: Words are counted in this many hashed buckets, so the table of counts has a fixed size.
BUCKETS = 1 << 17
#: Lines that a join needs are marked in so many words of 64 bits.
MARKS = 1 << 17


def _split(line: Column) -> Column:
    """Words of a line, in lower case."""
    line = F.lower(line)
    # Most lines only have spaces, and cutting at one character takes less time than at a pattern.
    cut = F.when(line.rlike("[\\x09-\\x0D]"), F.split(line, "[\\x20\\x09-\\x0D]+")).otherwise(F.split(line, " "))
    return F.array_remove(cut, "")


def _lines(docs: DataFrame) -> DataFrame:
    """The lines ``n`` of each document ``doc``: its id (null comes last) and the hash of its text."""
    doc = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.col("k1"))
    return docs.select("text", F.col("doc_id"), row_keys(docs["doc_id"], docs["text"])[0]).select(
        doc.alias("doc"), F.posexplode(F.split("text", "\n")).alias("n", "line")
    )


def rarity(docs: DataFrame) -> bytes:
    """A level for each bucket of hashed words: how often they occur, in steps of a quarter.

    One byte for each, as Spark repeats a constant in every description of a plan that it keeps.
    """
    counts = (
        docs.select(F.explode(_split(F.replace(F.col("text"), F.lit("\n"), F.lit(" ")))).alias("w"))
        .groupBy(F.xxhash64("w").bitwiseAND(BUCKETS - 1).alias("bucket")).count().collect()
    )
    levels = bytearray([1]) * BUCKETS
    for bucket, count in counts:
        levels[bucket] = min(127, 1 + round(3 * log2(count)))
    return bytes(levels)


def _alike(least: Fraction):
    """Condition on two postings ``a`` and ``b``: their lines can still be ``least`` alike.

    The length filter comes first.  Then the positional one: the words from the
    shared one on must suffice for the overlap.  At last, words that only one line
    has change a bit each of the other's 64 parity bits, so those differ in no
    more bits than the lines may differ in words.
    """
    p, q = least.numerator, least.denominator
    total = F.col("a.size") + F.col("b.size")
    return (
        (q * F.least("a.size", "b.size") >= p * F.greatest("a.size", "b.size"))
        & ((p + q) * F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at")) >= p * total)
        & ((p + q) * F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= (q - p) * total)
    )


def _marked(key: Column, wanted: DataFrame) -> Column:
    """False for most ``key`` that aren't in ``wanted`` (of one column), and true for all that are.

    Keys share the bits of a table of fixed size, so this only saves work: a join
    must follow.
    """
    bit = F.pmod(F.xxhash64(F.col(wanted.columns[0])), F.lit(64 * MARKS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    marks = wanted.select(F.floor(bit / 64).alias("place"), one.alias("bits"))
    every = wanted.sparkSession.range(MARKS).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("bits"))
    words = marks.unionAll(every).groupBy("place").agg(F.bit_or("bits").alias("bits"))
    # A subquery's value, unlike a constant, isn't part of the plan's description.
    table = words.agg(F.sort_array(F.collect_list(F.struct("place", "bits")))["bits"].alias("bits")).scalar()
    mine = F.pmod(F.xxhash64(key), F.lit(64 * MARKS))
    return F.getbit(F.get(table, F.shiftright(mine, 6).cast("int")), (mine % 64).cast("int")) == 1


def repeated_lines(docs: DataFrame, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """``doc`` and ``n`` (from 0) of every line whose words have a Jaccard similarity of ``least`` or more with an earlier line's.

    Lines come in the order of ``doc_id`` (null last) and place; documents of one
    id go by their text's hash.  A line may match one that is itself removed.
    Lines without words match nothing; repeated rows count once here.
    """
    p, q = least.numerator, least.denominator
    levels = F.lit(rarity(docs))

    def place(h: Column) -> Column:
        """Rarest first; equal levels go by hash, so all lines use one order."""
        level = F.ascii(F.substring(levels, h.bitwiseAND(BUCKETS - 1).cast("int") + 1, F.lit(1)).cast("string"))
        return F.shiftleft(level.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(h, 8))

    words = F.sort_array(F.array_distinct(F.transform(F.transform(_split(F.col("line")), lambda w: F.xxhash64(w)), place)))
    # Exploding an array of one keeps Spark from ordering the words again for each of their uses.
    ordered = _lines(docs).select("doc", "n", F.explode(F.array(words)).alias("words")).where(F.size("words") > 0)
    size = F.size("words")
    # A long is shifted by the lowest six bits of the number given.
    parity = F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(w))))
    lines = stored(ordered.select(
        F.struct("doc", "n").alias("line"), F.xxhash64("words").alias("set"), size.alias("size"), parity.alias("parity"),
        F.transform(F.slice("words", F.lit(1), (size - F.ceil(size * p / q) + 1).cast("int")), lambda w: F.hash(w)).alias("prefix"),
    ), "lines")
    # Lines of the same words match without a join; the first of them stands for all.
    # Their numbers, fixed once written, take less room in a shuffle than hashes.  As
    # ``id`` comes first, both sides of the join below are equal and are shuffled once.
    merged = lines.groupBy("set", "size", "parity", "prefix").agg(F.min("line").alias("line"))
    sets = stored(merged.select(F.monotonically_increasing_id().alias("id"), "*"), "lines")
    postings = sets.select("id", "size", "parity", F.posexplode("prefix").alias("at", "word"))
    a, b = postings.alias("a"), postings.alias("b")
    possible = saved(a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.id") != F.col("b.id")) & _alike(least), "left_semi").select("id").distinct())
    # Only lines that may have a match are looked up in the texts again.
    # Numbered in their order, they need no other key from here on.
    wanted = stored(sets.join(possible, "id").drop("id").orderBy("line").select(F.monotonically_increasing_id().alias("id"), "*"), "lines")
    marked = _marked(F.xxhash64("doc.k1", "n"), wanted.select(F.xxhash64("line.doc.k1", "line.n").alias("key")))
    found = _lines(docs).where(marked).select(
        F.struct("doc", "n").alias("line"), F.array_distinct(F.transform(_split(F.col("line")), lambda w: F.xxhash64(w))).alias("words"))
    texts = saved(found.join(wanted.select("id", "line"), "line").select("id", "words").dropDuplicates(["id"]))

    def bits(c: int) -> Column:
        """64 parity bits of the quarter ``c`` of all words."""
        mine = F.filter("words", lambda w: w.bitwiseAND(3) == c)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(w))))

    # Four times the parity bits rule out most of the pairs left, before their words are shuffled.
    sketches = saved(texts.select("id", F.size("words").alias("n"), *(bits(c).alias(f"bits{c}") for c in range(4))))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Lines ``id`` of the pairs (``id``, ``other``) that are alike indeed."""
        left, right = (sketches.select(*(F.col(c).alias(f"{c}{side}") for c in sketches.columns)) for side in (1, 2))
        apart = sum(F.bit_count(F.col(f"bits{c}1").bitwiseXOR(F.col(f"bits{c}2"))) for c in range(4))
        close = (p + q) * apart <= (q - p) * (F.col("n1") + F.col("n2"))
        pairs = saved(pairs.join(left, F.col("id") == F.col("id1")).join(right, F.col("other") == F.col("id2")).where(close).select("id", "other"))
        mine, others = (texts.where(_marked(F.col("id"), pairs.select(side))) for side in ("id", "other"))
        both = pairs.join(mine, "id").join(others.select(F.col("id").alias("other"), F.col("words").alias("others")), "other")
        shared = F.size(F.array_intersect("words", "others"))
        return both.where((p + q) * shared >= p * (F.size("words") + F.size("others"))).select("id").distinct()

    postings = wanted.select("id", "size", "parity", F.posexplode("prefix").alias("at", "word"))
    # First each line against one earlier line: of the earliest with each of its rare words, the
    # one whose parity bits are nearest. This settles large groups of near-copies in few pairs.
    earliest = postings.groupBy("word").agg(F.min(F.struct("id", "size", "parity", "at")).alias("b")).select("word", "b.*")

    def near(left: DataFrame, right: DataFrame) -> DataFrame:
        earlier = (F.col("a.word") == F.col("b.word")) & (F.col("a.id") > F.col("b.id"))
        apart = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))).alias("apart")
        return left.alias("a").join(right.alias("b"), earlier & _alike(least)).select("a.id", F.col("b.id").alias("other"), apart)

    nearest = near(postings, earliest).groupBy("id").agg(F.min(F.struct("apart", "other")).alias("b")).select("id", "b.other")
    settled = saved(confirmed(nearest))
    rest = confirmed(near(postings.join(settled, "id", "left_anti"), postings).select("id", "other").distinct())
    later = wanted.join(settled.unionAll(rest), "id").select("set", F.lit(True).alias("later"))
    firsts = sets.select("set", F.col("line").alias("first"))
    return lines.select("set", "line").join(firsts, "set").join(later, "set", "left").where((F.col("line") != F.col("first")) | F.col("later")).select("line.doc", "line.n")


def _with_removed(rows: DataFrame, docs: DataFrame, least: Fraction) -> DataFrame:
    """``rows`` (``k1``, ``worded`` and more, one for each document) with ``removed``, the places of repeated lines.

    Of repeated rows, the first is judged by its lines; the others lose all that have words.
    """
    found = repeated_lines(docs, least).groupBy("doc.k1").agg(F.sort_array(F.collect_list("n")).alias("found"))
    copy = F.row_number().over(Window.partitionBy("k1").orderBy("k1"))
    return rows.join(found, "k1", "left").withColumn("copy", copy).withColumn(
        "removed", F.coalesce(F.when(F.col("copy") > 1, F.col("worded")).otherwise(F.col("found")), F.array().cast("array<int>")))


def _worded(text: str) -> Column:
    """Places of the lines that have words."""
    places = F.transform(F.split(text, "\n"), lambda x, i: F.when(x.rlike("[^\\x20\\x09-\\x0D]"), i))
    return F.array_compact(places).alias("worded")


def removed_lines(docs: DataFrame, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """Per document ``doc_id``, ``n_lines`` and ``removed``, the places (from 0) of its repeated lines.

    Null texts have no lines.  Of repeated rows, the first is judged by its lines
    and the others lose all that have words.
    """
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines")
    rows = docs.select("doc_id", n_lines, _worded("text"), row_keys(docs["doc_id"], docs["text"])[0])
    return _with_removed(rows, docs, least).select("doc_id", "n_lines", "removed")


def without_repeated_lines(docs: DataFrame, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """``docs`` with their repeated lines taken out of ``text`` and ``n_chars`` counted anew; no row goes."""
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda x, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(kept)
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    cleaned = _with_removed(packed(docs).select("row", "k1", _worded("row.text")), docs, least)
    return cleaned.select(*(
        F.when(F.size("removed") == 0, F.col(f"row.`{c}`")).otherwise(new[c]).alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))
