"""Plain Python versions of the corpus operators, for small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def url_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
        host = host.translate(LOWER)
    fitting = [
        (len(h + p), len(h), h + p, action)
        for h, p, action in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, _, rule, action = max(fitting, default=(0, 0, None, "allow"))
    return host, path, rule, action


def fingerprint(text) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def simhash_groups(docs):
    prints = {d: fingerprint(t) for d, t in docs}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = components(prints, links)
    return {(d, f"{prints[d]:016x}", groups[d]) for d in prints}


def kept_lines(docs):
    def key(line):
        return line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(LOWER)

    first = {}
    for d, text in docs:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), d), d)
    out = set()
    for d, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == d]
        out.add((d, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    return out


def kept_words(docs, size=13):
    first, words_of = {}, {d: WORD.findall(t or "") for d, t in docs}
    for d, words in words_of.items():
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            first[window] = min(first.get(window, d), d)
    out = set()
    for d, words in words_of.items():
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] < d:
                gone.update(range(i, i + size))
        out.add((d, len(words), len(gone), digest(" ".join(w for i, w in enumerate(words) if i not in gone))))
    return out


def text_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = Counter(x for x in text.split("\n") if WORD.search(x))
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(x) for x in "#*$%&|<>"),
        sum(n - 1 for n in lines.values()),
        len(covered),
    )


def bigram_model(texts):
    """Counts of words and of neighbouring words."""
    split = [WORD.findall(x) for x in texts]
    return Counter(w for x in split for w in x), Counter(p for x in split for p in zip(x, x[1:]))


def bigram_loss(text, words, pairs, vocabulary, smoothing=4.0):
    """Mean negative log-probability of a text's words."""
    found, total, loss = WORD.findall(text), sum(words.values()), 0.0
    for before, word in zip([None, *found], found):
        chance = (words[word] + 1) / (total + vocabulary)
        if before is not None:
            chance = (pairs[before, word] + smoothing * chance) / (words[before] + smoothing)
        loss -= math.log(chance)
    return loss / max(len(found), 1)
