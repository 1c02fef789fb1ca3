"""Token alignment against plain loops over the tokens of both libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from ecolens.llm import token_alignment
from ecolens.session import materialize

BYTES = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
PIECES = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=PIECES)


def plain_alignment(text, a, b):
    """Ids of both, the groups as text, and the id pairs of all overlapping tokens."""
    if not text:
        return [], [], "", []
    alphabet = token_alignment.byte_alphabet()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in ids_b]
    if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return [], [], "", []
    spans_a, spans_b, links, groups = [], [], [], []
    for parts, spans in ((parts_a, spans_a), (parts_b, spans_b)):
        at = 0
        for p in parts:
            spans.append((at, at + len(p)))
            at += len(p)
    low = 0
    for i, (s, e) in enumerate(spans_a):
        while spans_b[low][1] <= s:
            low += 1
        j = low
        while j < len(spans_b) and spans_b[j][0] < e:
            links.append((ids_a[i], ids_b[j]))
            j += 1
    cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
    for s, e in zip([0, *cuts], cuts):
        inside = lambda ids, spans: ",".join(str(t) for t, (x, y) in zip(ids, spans) if s <= x and y <= e)
        groups.append(f"{inside(ids_a, spans_a)}|{inside(ids_b, spans_b)}")
    return ids_a, ids_b, ";".join(groups), links


def test_alignment_equals_plain_loops(docs, texts, nothing, libraries):
    texts = {d: t if t is None or len(t) < 60_000 else t for d, t in texts.items()}
    small = {d: t for d, t in texts.items() if d not in (66, 67)}      # groups of very long texts take loops too long
    wanted = {d: plain_alignment(t, *libraries) for d, t in small.items()}
    rows = docs.where("doc_id not in (66, 67)")
    aligned = materialize(token_alignment.align_documents(rows, BYTES, PIECES), "aligned")
    found = {r.doc_id: r for r in token_alignment.score_links(aligned).collect()}
    counts = Counter(p for *_, links in wanted.values() for p in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert found.keys() == wanted.keys()
    for d, (ids_a, ids_b, groups, links) in wanted.items():
        r = found[d]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (len(ids_a), len(ids_b), len(links), groups), d
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(counts[p] for p in links)
        assert r.n_best == sum(counts[p] == best[p[1]] for p in links)
    assert found[68].n_a == 0 and found[3].n_a > 0          # the piece model reads ▁ as a space
    empty = materialize(token_alignment.align_documents(nothing, BYTES, PIECES), "aligned")
    assert token_alignment.score_links(empty).count() == 0


def test_long_texts_keep_their_tokens(docs, texts, libraries):
    found = {r.doc_id: r for r in token_alignment.align_documents(docs.where("doc_id in (66, 67)"), BYTES, PIECES).collect()}
    for d, r in found.items():
        ids = [g.split("|") for g in r.groups.split(";")]
        assert ",".join(g[0] for g in ids) == ",".join(map(str, libraries[0].encode(" " + texts[d]).ids))
        assert ",".join(g[1] for g in ids) == ",".join(map(str, libraries[1].encode(texts[d])))


def test_walk_finds_every_overlap_from_any_starts():
    rnd = np.random.default_rng(5)
    for _ in range(200):
        n = int(rnd.integers(1, 80))
        ends = [np.union1d(rnd.integers(1, n + 1, rnd.integers(0, n + 1)), [n]) for _ in range(2)]
        starts = np.union1d(rnd.integers(0, n, rnd.integers(0, 5)), [0])
        a, b = token_alignment.walk(*ends, starts)
        begin_a, begin_b = (np.append(0, e[:-1]) for e in ends)
        overlap = (begin_a[:, None] < ends[1]) & (begin_b < ends[0][:, None])
        assert list(zip(a, b)) == list(zip(*np.nonzero(overlap)))


def test_large_ids_beside_a_missing_one_stay_exact(spark):
    rows = spark.createDataFrame([(2 ** 60 + 1, "a b"), (None, "c"), (2 ** 60 + 2, "")], "doc_id bigint, text string")
    aligned = materialize(token_alignment.align_documents(rows.coalesce(1), BYTES, PIECES), "aligned")
    assert {r.doc_id for r in token_alignment.score_links(aligned).collect()} == {2 ** 60 + 1, 2 ** 60 + 2, None}
