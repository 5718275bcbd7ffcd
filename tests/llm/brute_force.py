"""Plain-Python versions of the operators' rules, for comparison on small tables."""

import hashlib
import re
from collections import defaultdict
from math import floor, isfinite


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def secret_spans(text):
    text, found = text or "", []
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(pattern, text, re.I | re.A)
              if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)
              if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def words(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def overlap(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[i:i + size])].add(str(item))
    sizes = {len(w) for w in windows}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        yield (doc, len(own), len(hit), len(found), sha(",".join(sorted(found))),
               len(hit) > 0 and 20 * len(hit) >= len(own))


def nearest(rows, is_query, k=5):
    whole = [(i, [floor(256 * float(x)) for x in v]) for i, v in rows
             if v is not None and all(x is not None and isfinite(x) for x in v)]
    for query, vector in whole:
        if is_query(query):
            scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i)
                            for i, v in whole if i != query)[:k]
            yield from ((query, rank, i, -s) for rank, (s, i) in enumerate(scored, 1))


def archive(rows):
    firsts = {}
    for page, html in sorted(rows, key=lambda r: r[0]):
        firsts.setdefault(html or "", page)
    for page, html in rows:
        size, first = len((html or "").encode()), firsts[html or ""]
        again = size >= 100 and first != page
        yield page, size, sha(html or ""), "revisit" if again else "response", first if again else None


def targets(sizes):
    """Source targets by repeated sharing: full sources stop, the rest share what is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, done = sum(sizes.values()), {}
    while True:
        still = [s for s in order if s not in done]
        share = sum(weight[s] for s in still)
        full = [s for s in still if left * weight[s] / share > 3 * sizes[s]]
        if not full:
            return done | {s: left * weight[s] / share for s in still}
        done |= {s: 3 * sizes[s] for s in full}
        left = sum(sizes.values()) - sum(done.values())
