"""Pack documents into fixed token windows with Karmarkar-Karp multiway differencing.

Full windows are cut off each document first.  The rest go to groups, and each
group is spread over a number of windows: the two partial partitions of the
largest imbalance are merged again and again, the fullest windows of one with
the emptiest of the other, which leaves windows that are nearly equal.  If one
is over capacity, the group gets another window.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripline.llm.rows import stored

#: Small letters of ASCII and Latin-1, which no normaliser changes.
LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: Each byte as 1 if it is a small ASCII letter, 2 if it is ASCII punctuation, else 0.
KINDS = bytes((chr(i) in string.ascii_lowercase) + 2 * (chr(i) in string.punctuation) for i in range(256))


class WordEncoder:
    """Ids of texts under a vocabulary that never joins text across white space.

    Encodings of up to ``remembered`` words are kept, as 32-bit ids.  If the vocabulary
    also keeps letters and punctuation apart and marks the last id of a word, the
    punctuation after a word counts as a word of its own.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.remembered, self.words = remembered, {}
        # A special string never joins the text around it, so many words can be encoded as one text.
        added = self.tokenizer.get_added_tokens_decoder().items()
        self.mark, self.mark_id = next((t.content, i) for i, t in added if t.special and t.content.startswith("<|"))
        split, suffix = self.tokenizer.pre_tokenizer, getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.apart = bool(suffix and split) and len(split.pre_tokenize_str("aé,!")) == 2
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if self.apart:
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        letters = [w for w in words if LETTERS.fullmatch(w)] if self.apart else []
        self._learn_letters(letters)
        self._learn_any([*set(words).difference(letters)])

    def _learn_letters(self, words: list[str], together: int = 256) -> None:
        """Remember the ids of words of letters: each ends in the only id that is marked as a last one."""
        groups = [words[i : i + together] for i in range(0, len(words), together)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([*map(" ".join, groups)], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends, data = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist(), ids.tobytes()
            self.words.update((w, data[a:b]) for w, a, b in zip(group, [0, *ends[:-1]], ends, strict=True))

    def _learn_any(self, words: list[str], together: int = 256) -> None:
        """Remember the ids of words of any kind, set apart by a special string."""
        marked = [w for w in words if "<|" in w]  # these may hold special strings themselves
        plain = [w for w in words if "<|" not in w] if marked else words
        groups = [[w] for w in marked] + [plain[i : i + together] for i in range(0, len(plain), together)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([*map(self.mark.join, groups)], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = [*(np.flatnonzero(ids == self.mark_id) * 4).tolist(), ids.nbytes] if len(group) > 1 else [ids.nbytes]
            data = ids.tobytes()
            self.words.update((w, data[a:b]) for w, a, b in zip(group, [0, *(e + 4 for e in ends)], ends))

    def _split(self, texts: list[str]) -> pa.ListArray:
        """The words of each text."""
        # The vocabulary lower-cases, so capitals share an entry; special strings keep theirs.
        data = [d if b"<|" in d else d.lower() for d in map(str.encode, texts)]
        ends, joined = np.cumsum([0, *map(len, data)]), b"".join(data)
        if self.apart:
            kinds = np.frombuffer(joined.translate(KINDS), np.uint8)
            cuts = np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1
            special = np.array([b"<|" in d for d in data])
            cuts = cuts[~special[np.searchsorted(ends, cuts, "right") - 1]] if special.any() else cuts
            joined = np.insert(np.frombuffer(joined, np.uint8), cuts, ord(" ")).tobytes()
            ends = ends + np.searchsorted(cuts, ends)
        parted = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(joined)])
        return pc.ascii_split_whitespace(parted)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without added special tokens, as little-endian 32-bit numbers."""
        split = self._split(texts)
        coded = split.values.dictionary_encode()
        words, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if len(self.words) > self.remembered:
            self.words.clear()
        self._learn([w for w in words if w not in self.words])
        known = [*map(self.words.__getitem__, words)]
        ids, lengths = np.frombuffer(b"".join(known), "<u4"), np.fromiter(map(len, known), np.int64, len(known)) // 4
        # Each word's ids are copied from where they lie in ``ids`` to the end of the word before it.
        ends = np.concatenate([[0], np.cumsum(lengths[place])])
        shift = (np.cumsum(lengths) - lengths)[place] - ends[:-1]
        found = ids[np.repeat(shift, lengths[place]) + np.arange(ends[-1])]
        return np.split(found, ends[split.offsets.to_numpy()[1:-1]])

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a vocabulary file, one for each Python worker."""
    return WordEncoder(tokenizer_file)


def near_equal_windows(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of each piece, by Karmarkar-Karp multiway differencing."""
    if windows == 1 or not len(lengths):
        return np.zeros(len(lengths), np.int64)
    # A partial partition: spread, tie-break, sums from fullest to emptiest, and the pieces (nested) behind each sum.
    heap = []
    for i, n in enumerate(lengths.tolist()):
        sums, members = np.zeros(windows, np.int64), [None] * windows
        sums[0], members[0] = n, i
        heap.append((-n, i, sums, members))
    heapify(heap)
    while len(heap) > 1:
        _, i, sums, members = heappop(heap)
        _, _, other, others = heap[0]
        sums = sums + other[::-1]
        members = [a if b is None else b if a is None else (a, b) for a, b in zip(members, reversed(others))]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapreplace(heap, (int(sums[-1] - sums[0]), i, sums - sums[-1], [members[k] for k in order.tolist()]))
    window = np.zeros(len(lengths), np.int64)
    for k, member in enumerate(heap[0][3]):
        inside = [member]
        while inside:
            m = inside.pop()
            if isinstance(m, tuple):
                inside += m
            elif m is not None:
                window[m] = k
    return window


def fill_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Window of each piece and the number of windows, none of them over ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        found = near_equal_windows(lengths, windows)
        if np.bincount(found, lengths).max(initial=0) <= capacity:
            return found, windows
        windows += 1


CUT = "doc_id long, start long, length long, halves binary, doc_tokens long"
PIECE = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def _halves(ids: np.ndarray) -> bytes:
    """The lower 16 bits of all ids and then the upper ones, which are mostly zeros and so take next to no room compressed."""
    return ids.view("<u2").reshape(-1, 2).T.tobytes()


def _pieces(tokenizer_file: str, capacity: int, unit: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, end = encoder(tokenizer_file).encode_all, np.array([end_id], "<u4")
        # Few texts at a time, as their ids take more room than they do.
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            rows = []
            for place, found in enumerate(encode_all([text or "" for text in batch["text"].to_pylist()])):
                ids = np.concatenate([found, end])
                tokens = len(ids)
                full = tokens - tokens % capacity
                cuts = sorted({*range(0, full + 1, capacity), full + (tokens - full) // unit * unit, tokens})
                rows += [(place, a, b - a, _halves(ids[a:b]), tokens) for a, b in zip(cuts, cuts[1:])]
            places, *columns = zip(*rows) if rows else [()] * 5
            doc_ids = batch["doc_id"].take(pa.array(places, pa.int64()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "start", "length", "halves", "doc_tokens"]
            )

    return cut


def _pack_group(capacity: int):
    def pack(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("place")
        lengths = pieces["length"].to_numpy()
        full = lengths == capacity
        window = np.zeros(len(pieces), np.int64)
        window[~full], windows = fill_windows(lengths[~full], capacity) if not full.all() else (0, 0)
        window[full] = windows + np.arange(full.sum())
        ids = [np.frombuffer(h, "<u2").reshape(2, -1).T.ravel() for h in pieces["halves"].to_pylist()]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        order = np.argsort(window, kind="stable")
        before, sorted_window = np.cumsum(lengths[order]) - lengths[order], window[order]
        offset = np.zeros(len(pieces), np.int64)
        offset[order] = before - before[np.searchsorted(sorted_window, sorted_window)]
        return pa.table({
            "doc_id": pieces["doc_id"], "start": pieces["start"], "length": pieces["length"],
            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view("<i4"))),
            "doc_tokens": pieces["doc_tokens"],
            "sequence_id": pa.array(pieces["pack"].to_numpy() * (1 << 32) + window),
            "offset": pa.array(offset),
        })

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, unit: int = 512, end_id: int = 2, group: int = 200) -> DataFrame:
    """One row for each piece of a document: its ``ids``, and the sequence and offset they lie at.

    A document is its text's ids and then ``end_id``; null texts count as empty,
    and repeated rows are packed each.  It is cut at multiples of ``capacity``,
    and its rest once more at a multiple of ``unit``, as small pieces even out
    the windows.  The ids of a sequence are those of its pieces by ``offset``.
    Groups fill about ``group`` windows each; they are dealt by the place of a
    piece in the stored table, so no key makes a large one.
    """
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(tokenizer_file, capacity, unit, end_id), CUT)
        .withColumn("place", F.monotonically_increasing_id()), "packing"
    )
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (capacity * group)))
    return (
        pieces.withColumn("pack", F.pmod(F.xxhash64("place"), F.lit(groups)))
        .groupBy("pack").applyInArrow(_pack_group(capacity), PIECE)
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of a column of ids, taken as little-endian 32-bit numbers."""
    values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
