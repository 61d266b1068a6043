"""Token alignment against direct comparisons of token ends."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dohyo.llm.alignment import PAIR, alignments, document_alignment, incidence, linked, pair_counts, product, transposed

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_files = pytest.mark.skipif(not os.path.exists(FIRST), reason="no vocabulary files")

TEXTS = [None, "", " ", "a", "The quick brown fox's den.", "Café naïve — élan 漢字 \U0001F600!", "a▁b", "<|endoftext|> <s>x</s>",
         "  two  spaces\n\n\tand tabs \r\n", "nul\0byte", "1234567 89", "The quick brown fox's den.", "word " * 30_000, "x" * 50_000]


def plain(text, first, second):
    """(ids, ids, groups as text, linked pairs) of one text, or None."""
    if not text:
        return None
    table = {}
    plain_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for b in range(256):
        table[chr(b) if b in plain_bytes else chr(256 + sum(x not in plain_bytes for x in range(b)))] = b
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    parts_a = [bytes(table[c] for c in first.id_to_token(i)) for i in a]
    parts_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return None
    ends_a, ends_b = np.cumsum([len(p) for p in parts_a]).tolist(), np.cumsum([len(p) for p in parts_b]).tolist()
    i = j = 0
    groups, pairs = [], []
    for cut in sorted(set(ends_a) & set(ends_b)):
        x, y = ends_a.index(cut, i) + 1, ends_b.index(cut, j) + 1
        groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        pairs.append((a[x - 1], b[y - 1]))
        i, j = x, y
    return a, b, ";".join(groups), pairs


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(FIRST)
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=SECOND)


@needs_files
def test_texts_match_direct_comparison(spark, tokenizers):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"groups": F.lit("x"), "id": F.lit(1)})
    aligned = alignments(docs, FIRST, SECOND)
    got = aligned.collect()
    counts = Counter()
    want = []
    for key, text in rows:
        a, b, groups, pairs = plain(text, *tokenizers) or ([], [], "", [])
        counts.update(pairs)
        tally = sorted(Counter(x * PAIR + y for x, y in pairs).items())
        want.append((key, len(a), len(b), len(pairs), groups, [p for p, _ in tally], [n for _, n in tally]))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    assert {tuple(r) for r in pair_counts(aligned).collect()} == {(x * PAIR + y, n, n == most[y]) for (x, y), n in counts.items()}


@needs_files
def test_document_numbers(spark, tokenizers, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {i: plain(t, *tokenizers) or ([], [], "", []) for i, t in rows}
    counts = Counter(p for *_, pairs in found.values() for p in pairs)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    want = {i: (len(a), len(b), len(p), len(p), sum(counts[x] == most[x[1]] for x in p), sum(counts[x] for x in p),
                g and hashlib.sha256(g.encode()).hexdigest()) for i, (a, b, g, p) in found.items()}
    assert {r[0]: tuple(r[1:]) for r in document_alignment(spark, str(tmp_path)).collect()} == want


@needs_files
def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).count() == 0


def dense(rows, columns):
    out = np.zeros((len(rows.begin) - 1, columns), np.int64)
    np.add.at(out, (np.repeat(np.arange(len(out)), np.diff(rows.begin)), rows.column), rows.value)
    return out


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    cuts = [np.r_[0, np.sort(rng.choice(np.arange(1, 60), n, replace=False)), 60] for n in (14, 22)]
    a, b = (incidence(c[:-1], c[1:]) for c in cuts)
    overlap = linked((cuts[0][:-1], cuts[0][1:]), (cuts[1][:-1], cuts[1][1:]), 60)
    assert (dense(overlap, 23) == dense(a, 60) @ dense(b, 60).T).all()
    # Tokens of one group: products of the matrices of tokens and groups.
    inner = np.intersect1d(*cuts)
    groups = transposed(incidence(inner[:-1], inner[1:]), 60)
    shared = product(product(a, groups), transposed(product(b, groups), len(inner) - 1))
    assert ((dense(shared, 23) > 0) == ((dense(a, 60) @ dense(groups, len(inner) - 1)) @ (dense(b, 60) @ dense(groups, len(inner) - 1)).T > 0)).all()
