"""Which tokens of one tokenizer stand for which of another, text by text.

Both tokenizers cut the same bytes. An incidence matrix has a row per token
and a one at each of its bytes, so the product of one tokenizer's matrix with
the other's transposed links the tokens that share bytes. Kept to the last
byte of every token, it links those that end together; these ends cut a text
into groups, and the matrices of tokens and groups link the tokens of a group.

Matrices are in compressed rows, and products merge the rows that each row
names (Gustavson's method), so work grows with the links that there are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dohyo.llm.batches import documents, pieces, stored

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of token ids as one number: first * PAIR + second.
PAIR = 1 << 31


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row i has ``value`` at ``column``
    from begin[i] to begin[i + 1]."""
    begin: np.ndarray
    column: np.ndarray
    value: np.ndarray


def _runs(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... (count[0] of them), begin[1], ..."""
    return np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)


def incidence(start: np.ndarray, end: np.ndarray) -> Rows:
    """One row per token with ones at its places from ``start`` to ``end``."""
    count = end - start
    return Rows(np.r_[0, np.cumsum(count)], _runs(start, count), np.ones(count.sum(), np.int64))


def transposed(matrix: Rows, columns: int) -> Rows:
    row = np.repeat(np.arange(len(matrix.begin) - 1), np.diff(matrix.begin))
    order = np.argsort(matrix.column, kind="stable")
    return Rows(np.r_[0, np.cumsum(np.bincount(matrix.column, minlength=columns))], row[order], matrix.value[order])


def product(left: Rows, right: Rows) -> Rows:
    """Row i of the result is the sum of the rows of ``right`` that row i of
    ``left`` names, each times the value there."""
    count = right.begin[left.column + 1] - right.begin[left.column]
    at = _runs(right.begin[left.column], count)
    row = np.repeat(np.repeat(np.arange(len(left.begin) - 1), np.diff(left.begin)), count)
    column, value = right.column[at], np.repeat(left.value, count) * right.value[at]
    order = np.lexsort((column, row))
    row, column, value = row[order], column[order], value[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (column[1:] != column[:-1])][:len(row)])
    return Rows(np.r_[0, np.cumsum(np.bincount(row[new], minlength=len(left.begin) - 1))], column[new],
                np.add.reduceat(value, new) if len(new) else value)


def linked(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray], size: int) -> Rows:
    """Links between two tokenizations of ``size`` bytes, given as starts and
    ends of tokens; the value of a link is the number of places shared."""
    return product(incidence(*first), transposed(incidence(*second), size))


class Vocabulary(NamedTuple):
    """The bytes of every token id, one after the other."""
    data: np.ndarray
    begin: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.r_[0, np.cumsum([len(t) for t in tokens])])

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.begin[ids + 1] - self.begin[ids]

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_runs(self.begin[ids], self.sizes(ids))]


def byte_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary whose ids follow the
    order of its merges; its special tokens are left out, as text is text."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Such files write printable Latin-1 characters as they are and all other bytes as U+0100 and on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids don't follow the order of merges")
    special = set(model["vocab"].values()) - set(merged)
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i not in special or len(token) == 1}


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(known.id_to_piece(i)[1:-1], 16)]) if known.is_byte(i) else known.id_to_piece(i).replace("▁", " ").encode()
            for i in range(known.get_piece_size())]


def _digits(most: int) -> np.ndarray:
    """Decimal digits of 0 to ``most`` as bytes, padded with zero bytes."""
    return np.arange(most + 1).astype(f"S{len(str(most))}").view(np.uint8).reshape(most + 1, -1)


def _written(ids: np.ndarray, marks: np.ndarray, digits: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """For each text its ids in decimal, with the mark after each (0: none)."""
    table = np.column_stack([digits[ids], marks])
    sizes = np.bincount(text, (table > 0).sum(axis=1), texts).astype(np.int64)
    ends = np.r_[0, np.cumsum(sizes)]
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(ends), pa.py_buffer(table[table > 0])])


def _aligned(texts: list[str | None], first: tiktoken.Encoding, second: sentencepiece.SentencePieceProcessor,
             names: tuple[Vocabulary, Vocabulary], digits: np.ndarray) -> list[pa.Array]:
    """Columns n_a, n_b, n_groups, groups, pairs and times of some texts."""
    spaced = [" " + t if t else "" for t in texts]
    tokens = [[first.encode_to_numpy(t, disallowed_special=()) for t in spaced],
              [np.array(t, np.int64) for t in second.encode([t or "" for t in texts], num_threads=1)]]
    whole = [np.frombuffer(t.encode(), np.uint8) for t in spaced]
    # Tokens that don't give back the bytes of the text, as where it was normalised, are no tokens of it.
    good = [all(np.array_equal(v.text(side[i].astype(np.int64)), own) for v, side in zip(names, tokens)) for i, own in enumerate(whole)]
    size = sum(len(w) for w, g in zip(whole, good) if g)
    ids, text, ends = [], [], []
    for v, side in zip(names, tokens):
        side = [t if g else t[:0] for t, g in zip(side, good)]
        ids.append(np.concatenate([np.zeros(0, np.int64), *side]).astype(np.int64))
        text.append(np.repeat(np.arange(len(texts)), [len(t) for t in side]))
        ends.append(np.cumsum(v.sizes(ids[-1])))
    links = linked((ends[0] - 1, ends[0]), (ends[1] - 1, ends[1]), size)
    a, b = np.repeat(np.arange(len(ids[0])), np.diff(links.begin)), links.column
    groups = np.bincount(text[0][a], minlength=len(texts))
    # Output order: the first tokenizer's tokens of a group, then the second's.
    group = [np.searchsorted(ends[0][a], e) for e in ends]
    order = np.lexsort((np.r_[np.zeros(len(ids[0])), np.ones(len(ids[1]))], np.concatenate(group)))
    marks = np.full(len(order), ord(","), np.uint8)
    marks[a], marks[len(ids[0]) + b] = ord("|"), ord(";")
    count = [np.bincount(t, minlength=len(texts)) for t in text]
    marks[len(ids[0]) + np.cumsum(count[1])[count[1] > 0] - 1] = 0
    written = _written(np.concatenate(ids)[order], marks[order], digits, np.concatenate(text)[order], len(texts))
    pair = ids[0][a] * PAIR + ids[1][b]
    by = np.lexsort((pair, text[0][a]))
    pair, where = pair[by], text[0][a][by]
    new = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (where[1:] != where[:-1])][:len(pair)])
    begin = pa.array(np.r_[0, np.cumsum(np.bincount(where[new], minlength=len(texts)))].astype(np.int32))
    lists = [pa.ListArray.from_arrays(begin, pa.array(x)) for x in (pair[new], np.diff(np.r_[new, len(pair)]))]
    return [pa.array(count[0]), pa.array(count[1]), pa.array(groups), written.cast(pa.string()), *lists]


def alignments(docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text cut by both tokenizers at the bytes where tokens of both end.

    ``first`` is the file of a byte-level vocabulary, ``second`` that of a
    sentencepiece model. Returns one row per row of ``docs``: the id, the
    numbers of tokens ``n_a`` and ``n_b`` and of groups, the ``groups`` as
    text (``a1,a2|b1;a3|b2,b3``), and ``pairs`` of token ids that end together
    (first * PAIR + second) with ``times`` each is met. Texts that are null or
    empty, or that a tokenizer changes, have no tokens and no groups. Ids are
    handed through, null and repeated ones too.
    """
    ranks = byte_ranks(first)
    with open(second, "rb") as file:
        model = file.read()
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model, tokens))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model, tokens = shared.value
        one = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        other = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = Vocabulary.of(tokens), Vocabulary.of(piece_bytes(model))
        digits = _digits(max(len(v.begin) for v in names))
        for rows, _, _ in pieces(batches):
            yield pa.record_batch([rows.column(0), *_aligned(rows.column(1).to_pylist(), one, other, names, digits)],
                                  ["id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        align, f"id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): how often two tokens end together in all texts, and
    whether none goes with the second more often. Of two tokens that end
    together one ends the other, so the vocabularies bound the number of rows."""
    counts = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.expr(f"pair % {PAIR}")))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def document_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None,
                       first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model") -> DataFrame:
    """How every document's tokens align between two vocabularies, as numbers:
    tokens, groups and links, the links that are their second token's most
    frequent ones in all documents, the sum of those frequencies, and a digest
    of the groups. ``tokenizers`` is the folder of the vocabulary files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = stored(alignments(documents(spark, base_dir), os.path.join(folder, first), os.path.join(folder, second))
                   .withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))), "alignment")
    counts = pair_counts(found).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([counts[c].to_numpy() for c in ("pair", "count", "best")])

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = shared.value
        for rows in batches:
            pairs, times = rows.column("pairs"), rows.column("times").flatten().to_numpy()
            at = np.searchsorted(pair, pairs.flatten().to_numpy())
            text = np.repeat(np.arange(rows.num_rows), pairs.value_lengths().to_numpy())
            sums = []
            for value in (times, times * best[at], times * count[at]):
                total = np.zeros(rows.num_rows, np.int64)
                np.add.at(total, text, value)
                sums.append(pa.array(total))
            yield pa.record_batch([*rows.columns[:4], *sums, rows.column("groups")],
                                  ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return found.select("id", "n_a", "n_b", "n_groups", "groups", "pairs", "times").mapInArrow(
        weigh, f"doc_id {found.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
               "count_sum long, groups_sha256 string")
