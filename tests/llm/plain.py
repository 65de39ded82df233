"""Plain single-machine versions of the text-corpus operators, written for clarity; tests compare with them."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import xxhash

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOT_BLANK = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text, pattern):
    return pattern.findall((text or "").translate(LOWER))


def top_k(vectors, queries, k):
    """{query id: [(vector id, score), ...]} from {id: vector}."""
    def product(a, b):
        return sum(x * y for x, y in zip(a, b))

    return {q: sorted(((v, product(vectors[q], vectors[v])) for v in vectors if v != q), key=lambda p: (-p[1], p[0]))[:k] for q in queries}


def passages(text, items, window):
    """(number of words, set of hit word positions, sorted ids of the items found)."""
    own = words(text, ALPHANUMERIC)
    places = {}
    hit, found = set(), set()
    for item_id, item in items:
        item = words(item, ALPHANUMERIC)
        width = min(window, len(item))
        if not width:
            continue
        if width not in places:
            places[width] = {}
            for at in range(len(own) - width + 1):
                places[width].setdefault(tuple(own[at:at + width]), []).append(at)
        for start in range(len(item) - width + 1):
            for at in places[width].get(tuple(item[start:start + width]), ()):
                hit.update(range(at, at + width))
                found.add(item_id)
    return len(own), hit, sorted(i for i in found if i is not None)


def simhash(text, shingle):
    own = words(text, NOT_BLANK)
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(own[at:at + shingle]).encode(), 42) for at in range(max(1, len(own) - shingle + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    """{key: smallest key reachable} from {key: fingerprint}, by comparing all pairs of fingerprints."""
    distinct = np.array(sorted(set(prints.values())), dtype=np.uint64)
    group = list(range(len(distinct)))

    def root(a):
        while group[a] != a:
            a = group[a]
        return a

    for a in range(len(distinct)):
        for b in np.flatnonzero(np.bitwise_count(distinct[a + 1:] ^ distinct[a]) <= max_bits) + a + 1:
            group[root(a)] = root(int(b))
    place = {int(p): root(k) for k, p in enumerate(distinct)}
    lowest = {}
    for key, value in prints.items():
        lowest[place[value]] = min(key, lowest.get(place[value], key))
    return {key: lowest[place[value]] for key, value in prints.items()}


def word_scores(texts, training):
    """Per text (tokens, known tokens, base score), and the number of training tokens."""
    counts = Counter(w for text in training for w in [*words(text, NOT_BLANK), None])  # None ends a text
    total = sum(counts.values())
    result = []
    for text in texts:
        own = [*words(text, NOT_BLANK), None]
        result.append((len(own), sum(counts[w] > 0 for w in own),
                       sum(math.log10((counts[w] + 1) / (total + 1 * (len(counts) + 1))) for w in own)))
    return result, total


def lattice_log(word, logs):
    """Log of the summed probability of all ways to cut ``word`` into pieces, listed one by one."""
    def ways(rest):
        if not rest:
            yield 0.0
        for end in range(1, len(rest) + 1):
            if rest[:end] in logs:
                for tail in ways(rest[end:]):
                    yield logs[rest[:end]] + tail

    return math.log(sum(map(math.exp, ways(word))))


def source_targets(sizes, weights, budget, max_passes):
    """Share ``budget`` among sources by weight, none above ``max_passes`` times its size; the excess is shared again."""
    targets, left, free = {}, budget, {s for s in sizes if weights.get(s)}
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > max_passes * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: max_passes * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def filter_steps(rows, names, order):
    """(kept, removed, redundant, unique failures, flagged removals) per step, from [(set of failed filters, flag)]."""
    alive, steps = rows, []
    for name in order:
        removed = [r for r in alive if name in r[0]]
        alive = [r for r in alive if name not in r[0]]
        failing = sum(name in r[0] for r in rows)
        steps.append((len(alive), len(removed), failing - len(removed), sum(r[0] == {name} for r in rows), sum(r[1] for r in removed)))
    return steps


def trie(conversations):
    """Sorted (smallest member, depth, parent's, members, children, leaves, saved bytes, digest of the ends) per node."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, ids in members.items())
