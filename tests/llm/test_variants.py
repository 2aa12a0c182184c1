"""SimHash groups and spelling variants against brute force, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from touchcredit.llm import simhash, spelling

DDL = "doc_id bigint, text string, fingerprint string, word string"


def _documents(spark, texts):
    return spark.createDataFrame([(k, t, "extra", "extra") for k, t in enumerate(texts)], DDL).repartition(3)


# -- SimHash -----------------------------------------------------------------
def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if linked(i, j) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprint_groups(spark):
    draw = random.Random(3)
    long = [draw.choice(["the", "House", "É", "a", "stone.", "river"]) + str(draw.randint(0, 9)) for _ in range(3000)]
    texts = [None, "", " \n", "One", "one\ttwo", "ONE  two", "one two three", "x" * 5000]
    for k in range(40):
        copy = long[:]
        for _ in range(k % 4):
            copy[draw.randrange(3000)] = "new"
        texts.append((" " if k % 2 else "\n\n ").join(copy))
    prints = {k: _fingerprint(t) for k, t in enumerate(texts)}
    roots = _components(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    rows = simhash.fingerprint_groups(_documents(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == sorted((k, f"{prints[k]:016x}", roots[k]) for k in prints)
    assert simhash.fingerprint_groups(_documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("block", [4096, 40])
def test_close_fingerprints_are_joined_in_blocks_of_any_size(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(30)] + list(range(80))
    for v in values[:20]:
        for _ in range(3):
            v ^= 1 << draw.randrange(64)
            values.append(v)
    values = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    links = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2
    pairs = {(r.a, r.b) for r in links}
    assert _components(values, near) == _components(values, lambda a, b: (a, b) in pairs or (b, a) in pairs)


def test_bit_planes_find_the_same_pairs_as_counting():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 1 << 8, 500).astype(np.uint64) << np.uint64(20)
    ends = np.repeat([3, 4, 130, 500], [3, 1, 126, 370])
    pairs = {(i, j) for i in range(500) for j in range(i + 1, ends[i]) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert set(zip(*(x.tolist() for x in simhash.close_pairs(prints, ends)))) == pairs


# -- spelling ----------------------------------------------------------------
def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(texts):
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs if len(r) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((-counts[v], v) for v in counts if _one_edit(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= 10 * counts[w] else None for w, v in near.items()}
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("words_at_once", [4_000_000, 40])
def test_spelling_variants(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(spelling, "FILTER_WORDS", words_at_once)
    draw = random.Random(9)
    words = ["spelling", "Straßen", "ÉLANVITAL", "élanvital", "aaaaaaaa", "x" * 3000, "x" * 3001]
    counts = {}
    for w in words:
        n = 400
        while n > 1:
            counts[w] = max(counts.get(w, 0), n)
            i = draw.randrange(len(w))
            w = draw.choice([w[:i] + w[i + 1 :], w[:i] + draw.choice("abzÿ") + w[i + 1 :], w[:i] + "q" + w[i:]])
            n //= draw.choice([2, 11])
    runs = [w for w, n in counts.items() for _ in range(n if len(w) < 100 else 2)]
    draw.shuffle(runs)
    texts = [draw.choice([" ", "-", "\n1"]).join(runs[i : i + 100]) for i in range(0, len(runs), 100)] + [None, "", " ", "once-only-words"]
    got = sorted(map(tuple, spelling.spelling_variants(_documents(spark, texts)).collect()), key=repr)
    assert got == _variants(texts)


def test_no_documents_have_no_words(spark):
    assert spelling.spelling_variants(_documents(spark, [None])).count() == 0
