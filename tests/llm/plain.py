"""Plain Python versions of the corpus operators, slow but easy to check."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np

SPACED = re.compile(rb"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text, pattern=SPACED):
    return pattern.findall((text or "").encode().lower())


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def repeats(docs, width):
    """{doc_id: (bytes, removed, spans, digest of the rest)}"""
    data = {i: (t or "").encode() for i, t in docs.items()}
    seen = Counter(hash(t[k:k + width]) for t in data.values() for k in range(len(t) - width + 1))
    out = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - width + 1):
            if seen[hash(t[k:k + width])] > 1:
                gone[k:k + width] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()
    return out


def near_duplicates(docs, width, percent=80):
    """{doc_id: (shingles, component)}"""
    sets, postings = {}, defaultdict(list)
    for i, t in docs.items():
        w = words(t)
        n = min(width, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    links = []
    for i, s in sets.items():
        common = Counter(j for x in s for j in postings[x])
        links += [(i, j) for j, n in common.items() if 100 * n >= percent * (len(s) + len(sets[j]) - n)]
        for x in s:
            postings[x].append(i)
    root = components(sets, links)
    return {i: (len(s), root[i]) for i, s in sets.items()}


def contamination(docs, items, window=13):
    """{doc_id: (words, hit, items, digest, contaminated)}"""
    wanted = defaultdict(set)
    for item, text in items:
        w = words(text, ALPHANUMERIC)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            wanted[tuple(w[k:k + n])].add(str(item))
    sizes = {len(k) for k in wanted}
    out = {}
    for i, t in docs.items():
        w = words(t, ALPHANUMERIC)
        hit, found = set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if (x := wanted.get(tuple(w[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= x
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[i] = len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)
    return out


def licenses(docs, phrases):
    """{doc_id: (words, places, first, last, labels)}"""
    out = {}
    for i, t in docs.items():
        w = [x.decode() for x in words(t, ALPHANUMERIC)]
        at = [(k, label) for phrase, label in phrases.items()
              for k in range(len(w)) if w[k:k + len(phrase.split())] == phrase.split()]
        out[i] = (len(w), len(at), min(at, default=(None,))[0], max(at, default=(None,))[0],
                  ",".join(sorted({label for _, label in at})))
    return out


def embedding_links(rows, least=0.93):
    """{vec_id: (links, component)} from (vec_id, vector, label) rows."""
    good = [(i, np.array(v, float), label) for i, v, label in rows
            if label is not None and v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v)]
    links = []
    for k, (i, v, label) in enumerate(good):
        links += [(i, j) for j, u, other in good[k + 1:] if label == other and len(u) == len(v)
                  and v @ u / math.sqrt((v @ v) * (u @ u)) >= least]
    n = Counter(x for link in links for x in link)
    root = components([i for i, *_ in rows], links)
    return {i: (n[i], root[i]) for i, *_ in rows}


def word_scores(docs, held_out):
    """{doc_id: (tokens, known, training tokens, log10 probability from word counts)}"""
    tokens = {i: [*words(t), b" "] for i, t in docs.items()}
    counts = Counter(w for i, ws in tokens.items() if not held_out(i) for w in ws)
    total = sum(counts.values())
    mass = total + 0.1 * (len(counts) + 1)
    return {i: (len(ws), sum(w in counts for w in ws), total, sum(math.log10((counts[w] + 0.1) / mass) for w in ws))
            for i, ws in tokens.items()}


def sequence_scores(docs, held_out, order=3, prior=5.0):
    """{doc_id: log10 probability} where shorter histories smooth longer ones, from counts of whole word sequences."""
    tokens = {i: [*words(t), b" "] for i, t in docs.items()}
    counts = Counter(tuple(ws[a:a + k]) for i, ws in tokens.items() if not held_out(i)
                     for k in range(1, order + 1) for a in range(len(ws) - k + 1))
    single = [n for gram, n in counts.items() if len(gram) == 1]
    mass = sum(single) + 0.1 * (len(single) + 1)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / mass
        return (counts[gram] + prior * probability(gram[1:])) / (counts[gram[:-1]] + prior)
    return {i: sum(math.log10(probability(tuple(ws[max(0, a - order + 1):a + 1]))) for a in range(len(ws)))
            for i, ws in tokens.items()}
