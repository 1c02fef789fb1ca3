"""Plain versions of the corpus operators over a dict of id to text, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingle_set(tokens, width=5):
    k = min(width, len(tokens))
    return {tuple(tokens[i:i + k]) for i in range(len(tokens) - k + 1)} if tokens else set()


def similar(a, b, threshold=0.8):
    return bool(a and b) and len(a & b) / len(a | b) >= threshold


def near_duplicates(docs):
    """id: (class id, number of links), by comparing all documents that share a shingle."""
    sets = {d: shingle_set(words(t)) for d, t in docs.items()}
    holders = defaultdict(set)
    for d, s in sets.items():
        for g in s:
            holders[g].add(d)
    linked = {d: {o for o in set().union(*(holders[g] for g in s)) if o != d and similar(s, sets[o])}
              for d, s in sets.items()}
    out = {}
    for d in sorted(docs):
        if d not in out:
            reached, todo = {d}, [d]
            while todo:
                new = linked[todo.pop()] - reached
                reached |= new
                todo += new
            out.update((r, (d, len(linked[r]))) for r in reached)
    return out


def without_repeats(docs, width=13):
    """id: (words, removed words, digest of the rest)."""
    first = {}
    for d in sorted(docs):
        w = words(docs[d])
        for i in range(len(w) - width + 1):
            first.setdefault(tuple(w[i:i + width]), d)
    out = {}
    for d, t in docs.items():
        w = words(t)
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i:i + width])] < d:
                gone.update(range(i, i + width))
        out[d] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def base_measures(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    w = words(text)
    lines = [x for x in text.split("\n") if words(x)]
    times = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    repeated = {j for i in range(len(w) - 2) if times[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def removed_lines(docs):
    """id: numbers of the lines that repeat an earlier one."""
    seen, holders, out = [], defaultdict(set), {d: [] for d in docs}
    for d in sorted(docs):
        for n, line in enumerate((docs[d] or "").split("\n")):
            s = set(words(line))
            if any(similar(s, seen[i]) for i in set().union(*(holders[g] for g in s))):
                out[d].append(n)
            for g in s:
                holders[g].add(len(seen))
            seen.append(s)
    return out
