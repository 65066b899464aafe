"""Reorder texts so that a language model learns to fill in their middle.

A text is kept as zstandard frames that can each be read alone, with the number of
lines and characters before each.  To cut a text at two line ends, only the frames
that hold the cuts are decompressed; all others move to their new place as they are.
Frames put one after the other are again a valid zstandard stream, so the reordered
text needs no further work, and can be read, hashed or restored as a stream.
"""

from __future__ import annotations

import hashlib
import io
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = re.compile("|".join((PREFIX, SUFFIX, MIDDLE)))

#: Characters after which a frame ends, at the next line end.
FRAME = 1 << 16

FRAMES = "lines long, n_chars long, marked boolean, frames array<struct<data: binary, lines: long, chars: long>>"


def compress(text: str, writer: zstandard.ZstdCompressor) -> bytes:
    return writer.compress(text.encode("utf-8", "surrogatepass"))


def framed(text: str, size: int, writer: zstandard.ZstdCompressor) -> list[tuple[bytes, int, int]]:
    """Frames of whole lines, each with the lines and characters before it."""
    frames, start, lines = [], 0, 0
    while start < len(text):
        end = text.find("\n", start + size - 1) + 1 or len(text)
        part = text[start:end]
        frames.append((compress(part, writer), lines, start))
        lines += part.count("\n")
        start = end
    return frames


def frame_texts(docs: DataFrame, size: int = FRAME) -> DataFrame:
    """``doc_id`` and the text of every document as frames of at least ``size`` characters.

    ``lines`` counts the text's lines, the last one with or without a line end, and
    ``marked`` tells whether it holds one of the marks.  Write the result as a table
    to cut texts repeatedly.  A null text counts as empty and has no frames; a line is
    never split, however long; repeated rows each give a row.
    """
    @F.pandas_udf(FRAMES)
    def frame(texts: pd.Series) -> pd.DataFrame:
        writer, rows = zstandard.ZstdCompressor(), []
        for text in texts:
            text = text or ""
            frames = framed(text, size, writer)
            lines = text.count("\n") + (text != "" and text[-1] != "\n")
            rows.append((lines, len(text), MARKS.search(text) is not None, [dict(zip(("data", "lines", "chars"), f)) for f in frames]))
        return pd.DataFrame(rows, columns=["lines", "n_chars", "marked", "frames"])

    return docs.select("doc_id", frame("text").alias("framed")).select("doc_id", "framed.*")


class Cutter:
    """One text's frames, read only where a cut falls into them."""

    def __init__(self, frames: list[dict], lines: int, chars: int, writer: zstandard.ZstdCompressor, reader: zstandard.ZstdDecompressor):
        self.frames, self.lines, self.writer, self.reader = frames, lines, writer, reader
        self.end = len(frames), 0, chars
        self.before = [f["lines"] for f in frames]

    def cut(self, line: int) -> tuple[int, int, int]:
        """Where the first ``line`` lines end: the frame, and the characters before the cut in it and in the text."""
        if line >= self.lines:
            return self.end
        at = bisect_right(self.before, line) - 1
        skip, end = line - self.before[at], 0
        if skip:
            text = self.text(at)
            for _ in range(skip):
                end = text.index("\n", end) + 1
        return at, end, self.frames[at]["chars"] + end

    def text(self, at: int) -> str:
        return self.reader.decompress(self.frames[at]["data"]).decode("utf-8", "surrogatepass")

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> bytes:
        """The text between two cuts as frames: whole ones as they are, cut ones compressed anew."""
        (first, skip, _), (last, stop, _) = start, end
        if first == last:
            return compress(self.text(first)[skip:stop], self.writer) if skip < stop else b""
        parts = [compress(self.text(first)[skip:], self.writer) if skip else self.frames[first]["data"]]
        parts += [f["data"] for f in self.frames[first + 1 : last]]
        if stop:
            parts.append(compress(self.text(last)[:stop], self.writer))
        return b"".join(parts)


def _drawn(seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(frames: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """The texts of :func:`frame_texts`, ``percent`` % of them with their middle moved to the end.

    Two cuts are drawn among the places between lines, both ends included.  ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first`` %
    of the moved) or ``plain`` for a text left as it is: one not chosen, an empty one, or
    one that holds a mark itself.  ``output`` is the new text as a zstandard stream, which
    :func:`texts_of` reads; ``prefix_chars`` and ``middle_chars`` are null for plain texts.
    The draw depends on ``seed`` and ``doc_id`` only, where a null id counts as empty.
    """
    h = _drawn(seed)
    places = F.col("lines") + 1
    form = F.when((F.col("lines") == 0) | F.col("marked") | (h[2] % 100 >= percent), "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")

    @F.pandas_udf("prefix_chars long, middle_chars long, output binary")
    def move(frames: pd.Series, lines: pd.Series, chars: pd.Series, form: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        writer, reader, rows = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor(), []
        mark = {m: compress(m, writer) for m in (PREFIX, SUFFIX, MIDDLE)}
        for frames, lines, chars, form, first, second in zip(frames, lines, chars, form, first, second):
            if form == "plain":
                rows.append((None, None, b"".join(f["data"] for f in frames)))
                continue
            text = Cutter(frames, lines, chars, writer, reader)
            a, b = text.cut(min(first, second)), text.cut(max(first, second))
            prefix, suffix = mark[PREFIX] + text.between((0, 0, 0), a), mark[SUFFIX] + text.between(b, text.end)
            moved = prefix + suffix if form == "psm" else suffix + prefix
            rows.append((a[2], b[2] - a[2], moved + mark[MIDDLE] + text.between(a, b)))
        out = pd.DataFrame(rows, columns=["prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return (
        frames.select("doc_id", "lines", "n_chars", "frames", form.alias("form"), (h[0] % places).alias("first"), (h[1] % places).alias("second"))
        .select("doc_id", "lines", "form", move("frames", "lines", "n_chars", "form", "first", "second").alias("moved"))
        .select("doc_id", "lines", "form", "moved.*")
    )


def read_stream(data: bytes) -> Iterator[bytes]:
    """The bytes of a stream of frames, piece by piece."""
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True) as stream:
        while piece := stream.read(1 << 20):
            yield piece


def restored(text: bytes, form: str) -> list[bytes]:
    """The parts of the original text, in order, from the reordered one and its form."""
    if form == "plain":
        return [text]
    rest, middle = text.split(MIDDLE.encode())
    if form == "psm":
        prefix, suffix = rest[len(PREFIX) :].split(SUFFIX.encode())
    else:
        suffix, prefix = rest[len(SUFFIX) :].split(PREFIX.encode())
    return [prefix, middle, suffix]


def texts_of(output: Column | str) -> Column:
    """The reordered text of an ``output``."""
    @F.pandas_udf("string")
    def read(output: pd.Series) -> pd.Series:
        return output.map(lambda data: b"".join(read_stream(data)).decode("utf-8", "surrogatepass"))

    return read(output)


def checksums(moved: DataFrame) -> DataFrame:
    """Per row of :func:`fill_in_middle` its cuts and the SHA-256 of the new text and of the original restored from it."""
    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def digests(output: pd.Series, form: pd.Series) -> pd.DataFrame:
        rows = []
        for data, form in zip(output, form):
            new, old, pieces = hashlib.sha256(), hashlib.sha256(), []
            for piece in read_stream(data):
                new.update(piece)
                pieces.append(piece)
            for part in restored(b"".join(pieces), form):
                old.update(part)
            rows.append((new.hexdigest(), old.hexdigest()))
        return pd.DataFrame(rows, columns=["output_sha256", "restored_sha256"])

    return moved.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        digests("output", "form").alias("sums")).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "sums.*")
