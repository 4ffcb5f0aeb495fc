"""Encoding, decoding and token files against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mixcraft.llm import bpe, token_files

# made-up texts: special tokens, separators, scripts, contractions, long words and empty texts
TEXTS = ["The cat's  hat,\nthe HAT.", "", None, "   ", "a<|endoftext|>b <|startoftext|>", "x\x1cy \x1e z",
         "don't It'S 1234 ÀÉ é ß İ ΑΣ 日本語 🙂🙂 a\xa0b", "ab" * 3000, "!!!???...", "tail  \n ", "The cat's  hat,\nthe HAT."]


def documents(spark, texts=TEXTS):
    # a clashing extra column must not matter
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_vocabulary_equals_library(spark):
    rows = {r.doc_id: r for r in bpe.decoded(bpe.encoded(documents(spark))).collect()}
    known = library("word_bpe_49k.json")
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, scratch):
    folder = os.path.join(scratch, "ids")
    token_files.write_token_files(documents(spark), folder, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    known, start = library("byte_bpe_50k.json"), 0
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for r, text in zip(rows, TEXTS):
        ids = np.array(known.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    assert bpe.encoded(none).count() == 0
    folder = os.path.join(scratch, "no-ids")
    token_files.write_token_files(none, folder)
    assert token_files.read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("sizes", [[0], [3, 0, 70_000, 1], [65_536, 65_536]])
def test_block_borders(sizes, tmp_path):
    rng = np.random.default_rng(1)
    docs = [(i, rng.integers(0, 1 << 31, n).astype(np.uint32)) for i, n in enumerate(sizes)]
    path = tmp_path / "x.ids"
    with open(path, "wb") as out:
        assert token_files.write_blocks(out, iter(docs)) == (len(sizes), sum(sizes))
    with open(path, "rb") as file:
        back = list(token_files.read_blocks(file, path.stat().st_size))
    assert [k for k, _ in back] == [k for k, _ in docs]
    assert all((a == b).all() for (_, a), (_, b) in zip(back, docs))
