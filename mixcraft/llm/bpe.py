"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

A word starts as its characters. Every leaf of the tree holds the merge rank of
one adjacent pair, so the root names the leftmost pair of lowest rank. That
pair is merged, at most three leaves change, and only their paths to the root
are updated, until no pair can merge. Words of like length share the NumPy
operations: the tree has one column per word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from mixcraft.llm.arrow import PieceCodes, joined, slices

NEVER = np.iinfo(np.int64).max
#: Pieces that the library splits into words at once; each word takes some 200 bytes until then.
SPLIT_PIECES = 10_000
#: What Unicode counts as white space; Python's split() also cuts at the four separators below.
SPACES = re.compile("[\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"


class PairMerges:
    """The merge rules of a vocabulary and the tree that applies them."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [m if isinstance(m, (list, tuple)) else m.split(" ") for m in merges]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], NEVER)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where no rule merges it."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0),
                        self.order[np.minimum(at, len(self.order) - 1)], -1)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as symbol ids in a row; returns (lengths, ids in a row) in the same order."""
        starts = np.cumsum(lengths) - lengths
        out, kept = symbols.astype(np.int32).copy(), np.ones(len(symbols), bool)
        leaves = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        for size in np.unique(leaves[lengths > 1]):
            group = np.flatnonzero((leaves == size) & (lengths > 1))
            step = max(1, (1 << 20) // int(size))
            for i in range(0, len(group), step):
                part = group[i:i + step]
                place = starts[part][:, None] + np.arange(size)
                inside = np.arange(size) < lengths[part][:, None]
                words = np.where(inside, out[np.where(inside, place, 0)], -1)
                self._merge_block(words)
                out[place[inside]] = words[inside]
                kept[place[inside]] = words[inside] >= 0
        return np.add.reduceat(kept, starts).astype(np.int64) if len(starts) else lengths, out[kept]

    def _merge_block(self, words: np.ndarray) -> None:
        """Merge each row in place; -1 marks places without a symbol."""
        n, size = words.shape
        here = np.arange(size)
        after = np.tile(np.append(here[1:], size), (n, 1))
        before = np.tile(here - 1, (n, 1))
        tree = np.full((n, 2 * size), NEVER)
        rank = self.ranks(words[:, :-1], words[:, 1:])
        tree[:, size:-1] = np.where(rank >= 0, rank * size + here[:-1], NEVER)
        level = size
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        row = np.flatnonzero(tree[:, 1] < NEVER)
        while len(row):
            best = tree[row, 1]
            at, gone = best % size, after[row, best % size]
            words[row, at] = self.merged[best // size]
            words[row, gone] = -1
            follow, lead = after[row, gone], before[row, at]
            after[row, at] = follow
            inner = follow < size
            before[row[inner], follow[inner]] = at[inner]
            right = np.where(inner, words[row, np.minimum(follow, size - 1)], -1)
            left = np.where(lead >= 0, words[row, np.maximum(lead, 0)], -1)
            mine = words[row, at]
            up, down = self.ranks(mine, right), self.ranks(left, mine)
            tree[row, size + gone] = NEVER
            tree[row, size + at] = np.where(up >= 0, up * size + at, NEVER)
            has = lead >= 0
            tree[row[has], size + lead[has]] = np.where(down >= 0, down * size + lead, NEVER)[has]
            nodes = np.stack([size + gone, size + at, size + np.where(has, lead, at)])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[row, nodes] = np.minimum(tree[row, 2 * nodes], tree[row, 2 * nodes + 1])
            row = row[tree[row, 1] < NEVER]


class WordEncoder:
    """Whole texts to ids for a byte-level vocabulary whose words never span white space.

    The library's own normaliser and splitter cut texts into words; merging is
    done here. Special tokens in a text are recognised, as the library does
    unless told otherwise.
    """

    def __init__(self, definition: str):
        spec, whole = json.loads(definition), Tokenizer.from_str(definition)
        model = spec["model"]
        # only the library's normaliser and splitter are kept, not its copy of the vocabulary
        self.tokenizer = Tokenizer(BPE())
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        del whole
        if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges")):
            raise ValueError("the vocabulary isn't plain byte-pair encoding")
        if [w for w, _ in self._split("a b")] != ["a", "b"]:
            raise ValueError("the vocabulary keeps white space inside words")
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.merges = PairMerges(vocab, model["merges"])
        letters = [c for c in vocab if len(c) == 1]
        self.inner = np.full(max(map(ord, letters)) + 1, -1, np.int32)
        self.inner[[ord(c) for c in letters]] = [vocab[c] for c in letters]
        self.last = self.inner.copy()
        self.last[[ord(c) for c in letters]] = [vocab.get(c + end, -1) for c in letters]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        #: ASCII letters in a row are one lower-case word, which needs no call of the library.
        self.plain = [w for w, _ in self._split("AbcXyz")] == ["abcxyz"]
        self.codes = PieceCodes(self._encode)

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces without white space; one library call splits most of them into words."""
        letters = np.array([self.plain and p.isascii() and p.isalpha() for p in pieces], bool)
        of, rest = np.flatnonzero(letters).tolist(), np.flatnonzero(~letters).tolist()
        words = [pieces[i].lower() for i in of]
        if self.cut and self.cut.search(" ".join(pieces)):
            marked = {i for i in rest if self.cut.search(pieces[i])}
            rest = [i for i in rest if i not in marked]
            for i in marked:
                for part in filter(None, self.cut.split(pieces[i])):
                    own = ["\0" + part] if part in self.special else [w for w, _ in self._split(part)]
                    words += own
                    of += [i] * len(own)
        for i in range(0, len(rest), SPLIT_PIECES):
            part = rest[i:i + SPLIT_PIECES]
            text = " ".join([pieces[j] for j in part])
            text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
            of += np.array(part)[np.searchsorted(gaps, [place[0] for _, place in split])].tolist()
            words += [w for w, _ in split]
        lengths, flat = self._merged(words)
        by = np.argsort(np.array(of, np.int64), kind="stable")
        return (np.bincount(of, weights=lengths, minlength=len(pieces)).astype(np.int64) if of
                else np.zeros(len(pieces), np.int64), joined((np.cumsum(lengths) - lengths)[by], lengths[by], flat))

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.inner[np.minimum(letters, len(self.inner) - 1)]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[np.minimum(letters[ends], len(self.last) - 1)]
        marks = [i for i, w in enumerate(words) if w[0] == "\0"]
        if marks:  # a special token is one symbol, which no rule merges
            keep = np.ones(len(symbols), bool)
            for i in marks:
                keep[ends[i] - lengths[i] + 1:ends[i]] = False
                symbols[ends[i]] = self.special[words[i][1:]]
            symbols, lengths = symbols[keep], lengths.copy()
            lengths[marks] = 1
        return self.merges.merge(symbols, lengths)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in a row."""
        pieces, counts = [], []
        for text in texts:
            text = text or ""
            own = ([p for p in SPACES.split(text) if p] if any(c in text for c in SEPARATORS) else text.split())
            pieces += own
            counts.append(len(own))
        lengths, flat = self.codes.ids(pieces)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return np.diff(ends), flat


#: Ids that are turned into tokens at once; longer single texts are still taken whole.
DECODED_IDS = 1 << 19


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_definition(vocabulary: str | None = None) -> str:
    """Text of a tokenizer file; by default the word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encoded(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: columns ``key`` and ``ids`` (array of int), one row per input row.

    Null and empty texts have no ids. Other columns are ignored. Equal to the
    tokenizers library without added start and end tokens.
    """
    definition = read_definition(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in slices(batches, "text"):
            lengths, ids = encoder.encode(batch["text"].to_pylist())
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))],
                                             ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>")
    return out.withColumnRenamed("key", key)


def decoded(tokens: DataFrame, vocabulary: str | None = None, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that a column of ids stands for, special tokens included.

    As in the library, a vocabulary without a decoder gives its tokens joined by
    one space, and a byte-level one gives the bytes that the tokens spell. Null
    ids give an empty text; a column of the name ``into`` is replaced.
    """
    definition = read_definition(vocabulary)
    spec = json.loads(definition)
    if spec["decoder"] is not None:
        raise ValueError("only vocabularies without a decoder are supported")
    names = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = [""] * (max(names.values()) + 1)
        for token, i in names.items():
            table[i] = token
        words = pa.array(table)
        for arr in batches:
            arr = arr.cast(pa.list_(pa.int32()))
            offsets, texts = arr.offsets.to_numpy(), []
            cuts = np.flatnonzero(np.diff(offsets[:-1] // DECODED_IDS)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(arr)]):
                tokens_of = words.take(arr.values[offsets[a]:offsets[b]])
                texts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets[a:b + 1] - offsets[a]), tokens_of), " "))
            yield pa.concat_arrays(texts)

    return tokens.withColumn(into, _arrow_text(decode)(F.col(ids)))


def _arrow_text(function):
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, "string")
