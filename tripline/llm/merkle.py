"""Merkle-tree fingerprints of documents, in DataFrame operations only.

A text is a tree: sections (parted by blank lines), their paragraphs (lines), and
pieces of a few words in each.  Every branch has the hash of the branches below
it, so equal roots mean equal texts, and the branches that differ show where two
versions were edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.rows import row_keys, saved

#: A section runs to the end of its blank lines, a paragraph to its line's end, a piece over up to eight words with the spaces after.
SECTION = r"(?s).+?(?:\n(?:[ \t\r]*+\n)++|\z)"
PARAGRAPH = r"(?s)[^\n]*+(?:\n++|\z)"
PIECE = r"(?s)\s*+(?:\S{1,40}+\s*+){1,8}+|\s++"
#: How many pieces a fingerprint keeps to tell how alike two texts are.
SKETCH = 64


def tree(text: Column) -> Column:
    """The tree of a text: sections of paragraphs of piece hashes, as nested arrays."""
    def pieces(paragraph: Column) -> Column:
        return F.transform(F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))

    def paragraphs(section: Column) -> Column:
        found = F.regexp_extract_all(section, F.lit(PARAGRAPH), F.lit(0))
        return F.transform(F.filter(found, lambda p: p != ""), pieces)

    # Only texts with a blank line have more than one section.
    return F.when(text.rlike(r"\n[ \t\r]*\n"), F.transform(F.regexp_extract_all(text, F.lit(SECTION), F.lit(0)), paragraphs)).otherwise(
        F.array(paragraphs(text))
    )


def _hex(value: Column, digits: int) -> Column:
    return F.lower(F.right(F.lpad(F.hex(value), 16, "0"), F.lit(digits)))


def fingerprint(nodes: Column) -> Column:
    """The written form of a tree, in parts with colons between them.

    Its root; each section's hash and, in brackets, its paragraphs' hashes; the number of
    different pieces; and the 64 smallest of their hashes, which stand for all of them in
    :func:`likeness`.  The root is the SHA-256 of the section hashes, cut to 128 bits.
    """
    def section(paragraphs: Column) -> Column:
        below = F.transform(paragraphs, lambda p: F.xxhash64(p))
        return F.concat(_hex(F.xxhash64(below), 16), F.lit("("), F.array_join(F.transform(below, lambda h: _hex(h, 8)), " "), F.lit(")"))

    root = F.sha2(F.array_join(F.transform(nodes, lambda s: F.hex(F.xxhash64(F.transform(s, lambda p: F.xxhash64(p))))), " "), 256)
    pieces = F.array_sort(F.array_distinct(F.flatten(F.flatten(nodes))))
    kept = F.array_join(F.transform(F.slice(pieces, 1, SKETCH), lambda p: F.substring(_hex(p.bitwiseXOR(F.lit(-(1 << 63))), 16), 1, 8)), " ")
    return F.concat_ws(":", F.substring(root, 1, 32), F.array_join(F.transform(nodes, section), " "), F.size(pieces), kept)


def likeness(a: Column, b: Column) -> Column:
    """How much two texts have in common, from their fingerprints alone: 0 to 1.

    It estimates the share of the larger text's pieces that the other has too, and is
    exact while both texts together have no more than 64 different pieces.  Equal texts
    give 1, two empty ones included.
    """
    def pieces(written: Column) -> Column:
        return F.filter(F.split(F.split_part(written, F.lit(":"), F.lit(4)), " "), lambda p: p != "")

    def size(written: Column) -> Column:
        return F.split_part(written, F.lit(":"), F.lit(3)).cast("int")

    # The smallest pieces of both texts are a fair sample of all their pieces.
    sample = F.slice(F.array_sort(F.array_union(pieces(a), pieces(b))), 1, SKETCH)
    common = F.size(F.array_intersect(sample, F.array_intersect(pieces(a), pieces(b)))) / F.greatest(F.size(sample), F.lit(1))
    share = common / (1 + common) * (size(a) + size(b)) / F.greatest(size(a), size(b), F.lit(1))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def edited_branches(a: Column, b: Column) -> Column:
    """Places (``section``, ``paragraph``, from 0) at which two trees differ; equal sections are not looked into."""
    def inside(old: Column, new: Column, section: Column) -> Column:
        both = F.arrays_zip(F.coalesce(old, F.array()).alias("old"), F.coalesce(new, F.array()).alias("new"))
        marked = F.transform(both, lambda p, i: F.when(~p["old"].eqNullSafe(p["new"]), F.struct(section.alias("section"), i.alias("paragraph"))))
        return F.when(old.eqNullSafe(new), F.filter(marked, lambda x: F.lit(False))).otherwise(F.filter(marked, lambda x: x.isNotNull()))

    return F.flatten(F.transform(F.arrays_zip(a.alias("old"), b.alias("new")), lambda s, i: inside(s["old"], s["new"], i)))


def next_rows(keys: DataFrame) -> DataFrame:
    """For each distinct row of ``keys`` (``doc_id``, ``k1``, ``k2``, ...) the keys ``n1``, ``n2`` of the next by ``doc_id``.

    The last row's next is the first.  Null ids come first; rows of one id go by
    their text's hash.  The table is sorted by ranges, and only each range's
    length is summed in one place.
    """
    order = ["doc_id", "k1", "k2"]
    ranged = saved(keys.distinct().repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    sizes = {r["part"]: r["count"] for r in ranged.groupBy("part").count().collect()}  # one number for each range
    total, starts = 0, {}
    for part in sorted(sizes):
        starts[part], total = total, total + sizes[part]
    if not total:
        return ranged.select(*keys.columns, F.col("k1").alias("n1"), F.col("k2").alias("n2"))
    offsets = keys.sparkSession.createDataFrame(list(starts.items()), "part long, first long")
    placed = ranged.join(offsets, "part").withColumn("place", F.col("first") + F.col("at").bitwiseAND((1 << 33) - 1))
    after = placed.select(F.pmod(F.col("place") - 1, F.lit(total)).alias("place"), F.col("k1").alias("n1"), F.col("k2").alias("n2"))
    return placed.join(after, "place").select(*keys.columns, "n1", "n2")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edit replaces the last quarter of a text's characters by as many from the
    beginning of the next document (by ``doc_id``; the first after the last).
    ``near_edited`` and ``near_next`` compare the text's fingerprint with those of its
    edited version and of the next document.  Null texts count as empty.  Repeated rows each
    give a row and have the same next document, one unlike them if there is any.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*row_keys(docs["doc_id"], text), text.alias("text"))
    n_chars = F.char_length(text).cast("long").alias("n_chars")
    links = saved(next_rows(docs.select("doc_id", *row_keys(docs["doc_id"], text), n_chars)))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    heads = (
        links.join(rows.select(F.col("k1").alias("n1"), F.col("k2").alias("n2"), F.col("text").alias("next_text")), ["n1", "n2"])
        .select("doc_id", "k1", "k2", "n_chars", "n1", "n2", F.substring("next_text", F.lit(1), quarter).alias("head"),
                tree(F.col("next_text")).alias("next"))  # a column of its own, as a fingerprint reads its tree several times
        .select("doc_id", "k1", "k2", "n_chars", "n1", "n2", "head", fingerprint(F.col("next")).alias("next_fingerprint"))
        .dropDuplicates(["k1", "k2", "n1", "n2"])
    )
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")), "head")
    both = rows.join(heads, ["k1", "k2"]).withColumn("edited", edited).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), tree(F.col("text")).alias("own"),
        tree(F.col("edited")).alias("new"), "next_fingerprint",
    )
    written = both.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                          fingerprint(F.col("new")).alias("edited_fingerprint"), "next_fingerprint")
    own = F.col("fingerprint")
    return written.select(
        "doc_id", "n_chars", "edited_sha256", own, "edited_fingerprint",
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )
