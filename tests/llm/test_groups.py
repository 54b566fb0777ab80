"""Similar sets, collocations and the trie of conversations against brute-force versions.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from skysift.llm import jaccard, phrases, prefix_trie
from skysift.llm.spread import numbered


def _edited(words: list[str], draw: random.Random, changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def near_copies() -> list[tuple]:
    draw = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "one two"), (None, "one two"), (6, "a " * 300)]
    for size in (11, 12, 20, 35, 90, 400):
        for _ in range(3):
            base = [f"w{draw.randrange(500)}" for _ in range(size)]
            for _ in range(14):
                rows.append((len(rows), " ".join(_edited(base, draw, draw.randrange(max(2, size // 25)))[draw.randrange(2):])))
    return rows + rows[-3:]


def _groups(rows: list[tuple], percent: int) -> dict[int, int]:
    sets = []
    for doc, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = collections.defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        least[find(i)] += [doc] if doc is not None else []
    return collections.Counter((doc, len(sets[i]), min(least[find(i)], default=None)) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("percent", [90, 80])
def test_groups_of_similar_sets_match_brute_force(spark, near_copies, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in near_copies], "doc_id long, text string, content string").repartition(4)
    found = jaccard.similar_sets(docs, 3, percent).collect()
    assert collections.Counter(map(tuple, found)) == _groups(near_copies, percent)
    assert jaccard.similar_sets(docs.limit(0)).count() == 0


def test_linked_sets_share_a_key():
    draw = np.random.default_rng(3)
    for size in [9, 10, 11, 17, 18, 19, 40, 41, 120] * 40:
        whole = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
        apart = size // 9
        other = np.sort(np.append(whole, draw.integers(0, 1 << 63, apart, np.uint64)))
        assert set(jaccard.part_keys(whole, 90)) & set(jaccard.part_keys(other, 90))
    assert len(jaccard.part_keys(np.unique(draw.integers(0, 1 << 63, 10**6, np.uint64)), 90)) < 400_000


def _collocations(rows: list[tuple], least: int, top: int, share: int) -> list[tuple]:
    counts, totals, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        ranked = []
        for phrase, a in frequent.items():
            if any(100 * b >= share * a and len(q) > len(phrase) and phrase in {q[i:i + len(phrase)] for i in range(len(q))}
                   for q, b in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_collocations_match_brute_force(spark):
    draw = random.Random(7)
    words = ["New", "york", "city", "of", "the", "é", "漢字", "a-b", "x"]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n"])
                                                      for _ in range(draw.randrange(60)))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", "...!"), ("en", "tick tock " * 200), ("en", "tick tock " * 200)]
    rows += [("en", " ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(900))) for _ in range(4)]
    assert any(own < len(chunk.split()) for chunk, own in phrases.chunks(rows[-1][1]))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n long")
    for share in (100, 60):
        found = sorted(map(tuple, phrases.collocations(docs, 8, 20, share).collect()))
        assert found == _collocations(rows, 8, 20, share)
    assert phrases.collocations(docs.limit(0)).count() == 0


def _trie(rows: list[tuple], ids: set[int]) -> list[tuple]:
    talks = {i: [] for i in ids}
    for talk, turn, role, text in rows:
        if talk is not None:
            talks.setdefault(talk, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [turn[2:] for turn in sorted(turns)] for i, turns in talks.items()}
    members = collections.defaultdict(list)
    for i, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    out = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(o) > len(other) and o[:len(other)] == other for o in below)]
        ends = ",".join(str(i) for i in ids if len(talks[i]) == len(node))
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves),
                    sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("segment", [4, 256])
def test_the_trie_of_beginnings_matches_brute_force(spark, segment):
    draw = random.Random(9)
    rows = []
    for talk in range(60):
        for turn in range(draw.randrange(12)):
            rows.append((talk, turn or None, draw.choice(["user", "user", None]), draw.choice(["hi", "hi", "hi", "é", None, ""])))
    rows += rows[:9] + [(None, 1, "user", "lost")] + [(99, i, "user", "on") for i in range(23)] + [(98, i, "user", "on") for i in range(23)]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, size long").repartition(5)
    more = spark.createDataFrame([(100,), (3,), (None,)], "conv_id long")
    found = sorted(map(tuple, prefix_trie.prefix_trie(turns, more, segment).collect()), key=str)
    assert found == _trie(rows, {100, 3})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_rows_are_numbered_across_ranges(spark):
    from pyspark.sql import functions as F
    rows = numbered(spark.range(3000).selectExpr("id % 2 * (id % 7) as g", "id"), "g", [F.col("id")], [F.col("id")]).collect()
    groups = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: r["id"]):
        groups[row["g"]].append(row["at"])
    assert all(places == list(range(len(places))) for places in groups.values())
