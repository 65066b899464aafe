"""Packed sequences: every id once, no gaps, little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from corpus import documents, odd_rows, prose, row
from tokenizers import Tokenizer

from tripline.llm.packing import WordEncoder, fill_windows, ids_crc32, near_equal_windows, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, packed, capacity):
    tokenizer = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    ids = defaultdict(list)
    for d in docs:
        ids[d[0]].append([*tokenizer.encode(d[1] or "", add_special_tokens=False).ids, 2])
    for doc_id, texts in ids.items():
        want = sorted((r.start, r.length, zlib.crc32(np.array(r.ids, "<u4").tobytes()), r.doc_tokens) for r in pieces.pop(doc_id))
        got = []
        for t in texts:
            starts = sorted({s for s, _, _, n in want if n == len(t)}) + [len(t)]
            got += [(a, b - a, zlib.crc32(np.array(t[a:b], "<u4").tobytes()), len(t)) for a, b in zip(starts, starts[1:])]
        assert want == sorted(got)
    assert not pieces
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    return len(sequences) * capacity / max(1, sum(n for parts in sequences.values() for _, n in parts)) - 1


def test_every_id_lies_in_one_piece(spark):
    docs = odd_rows()
    check(docs, pack_documents(documents(spark, docs), FILE, capacity=512, unit=64, group=8).collect(), 512)
    assert pack_documents(documents(spark, []), FILE).collect() == []


def test_sequences_can_be_read_back_without_the_texts(spark):
    texts = {1: prose(random.Random(2), 700), 2: "one two", 3: None}
    packed = pack_documents(documents(spark, [row(i, t) for i, t in texts.items()]), FILE, capacity=512, unit=64)
    rows = packed.withColumn("crc", ids_crc32("ids")).collect()
    tokenizer, ids = Tokenizer.from_file(FILE), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert len(r.ids) == r.length and r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    texts = ["One, one. ONE!!", "", " été, don't <|endoftext|>, end.<|endoftext|> x", "…. a≠b '' a'.s 12,3\u00a0é\u0301, \u0130."]
    encoder, tokenizer = WordEncoder(FILE), Tokenizer.from_file(FILE)
    assert [e.tolist() for e in encoder.encode_all(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    encoder.words.clear()
    encoder.encode(texts[0])
    assert set(encoder.words) - {""} == {"one", ",", ".", "!!"}


def test_little_padding(spark):
    rng = random.Random(4)
    docs = [row(i, prose(rng, int(rng.lognormvariate(4.5, 1)) + 1)) for i in range(300)]
    assert check(docs, pack_documents(documents(spark, docs), FILE, capacity=1024, unit=128).collect(), 1024) < 0.03


def test_windows_are_nearly_equal_and_rise_when_over_capacity():
    lengths = np.random.default_rng(1).integers(1, 500, 400)
    loads = np.bincount(near_equal_windows(lengths, 50), lengths)
    assert loads.max() - loads.min() <= 10 and loads.sum() == lengths.sum()
    window, count = fill_windows(np.array([60, 60, 60]), 100)
    assert count == 3 and sorted(window) == [0, 1, 2]
