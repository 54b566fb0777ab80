"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import itertools
import math
import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skysift.llm import (byte_bpe, decision_list, katz, language, packing, quality_model, sharding, simhash,
                         substring, winnowing)
from skysift.operators import graph
from skysift.llm.text import MIX, RATES, hash_words, mix, split_by_ids, statistics, stored_statistics

SCHEMA = "doc_id long, text string, lang string, source string, extra string, run long, size string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ta", "ri", "mo", "ke", "lu", "sen"]) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Rows with NULLs, empty and blank texts, repeated rows and ids, a long text, and other scripts."""
    rows = [(i, prose(i)) for i in range(40)]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one"), (44, prose(3)), (3, prose(3)), (45, prose(45, 30_000)),
             (46, "naïve 漢字 😀 it's <|endoftext|> we'll go  \n\n x"), (None, prose(50)), (None, None), (47, "a " * 500),
             (48, prose(5, 119) + " changed"), (44, prose(3))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", None, None, 1, "s") for i, t in texts], SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(docs, texts, none):
    rows = packing.pack_documents(docs, VOCABULARY, group_windows=8).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    wanted = collections.Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in texts)
    by_length = collections.defaultdict(list)
    for row in rows:
        by_length[row["doc_id"], row["doc_tokens"]].append((row["start"], tuple(np.frombuffer(row["ids"], "<u4").tolist())))
    for (doc, size), parts in by_length.items():
        copies = sum(n for (i, ids), n in wanted.items() if i == doc and len(ids) == size)
        assert sum(len(ids) for _, ids in parts) == copies * size
        if copies == 1:
            assert (doc, tuple(itertools.chain(*(ids for _, ids in sorted(parts))))) in wanted
    windows = collections.defaultdict(list)
    for row in rows:
        windows[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(none, VOCABULARY).count() == 0


def test_balancing_gives_near_equal_windows():
    draw = random.Random(1)
    lengths = [draw.randint(1, 512) for _ in range(400)]
    windows = packing.balance(lengths, 50)
    sums = [sum(lengths[i] for i in window) for window in windows]
    assert sorted(i for window in windows for i in window) == list(range(400))
    assert max(sums) - min(sums) <= 20


def test_pieces_and_merges_match_the_library():
    codec = byte_bpe.Codec(RANKS)
    library = tiktoken.Encoding("t", pat_str=packing.SPLIT, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))})
    draw = random.Random(2)
    parts = ["'", "s", "re", "ll", "ve", "d", " ", "  ", "\n", "\t", "1", "!", "é", "漢", "😀", " ", "Ᲊ", "Word"]
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 16))) for _ in range(5000)] + ["ab" * 3000, "x" * 70]
    for text, (ids, ends) in zip(made, codec.encode(made)):
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert codec.decode(ids, ends) == text.encode()


def test_encoded_documents_decode_to_their_texts(docs, texts, none):
    stored = byte_bpe.encode_documents(docs, RANKS)
    for rows in (byte_bpe.decode_documents(stored, RANKS).collect(), byte_bpe.encode_documents(docs, RANKS, True).collect()):
        assert collections.Counter((r["doc_id"], bytes(r["decoded"])) for r in rows) == collections.Counter(
            (i, (t or "").encode()) for i, t in texts)
    assert byte_bpe.encode_documents(none, RANKS, True).count() == 0


def test_winnowing_selects_the_rightmost_smallest_hash():
    for text in (prose(1), "a" * 200, "short", "é漢" * 40):
        hashes = (winnowing.gram_hashes(text) >> np.uint64(32)).tolist()
        width = min(winnowing.WINDOW, len(hashes))
        wanted = sorted({max(range(i, i + width), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - width + 1)})
        chosen, positions = winnowing.winnow(text)
        assert positions.tolist() == wanted and chosen.tolist() == [hashes[i] for i in wanted]
    shared = prose(9, 12)[:winnowing.GRAM + winnowing.WINDOW - 1]
    assert set(winnowing.winnow("x" * 90 + shared)[0].tolist()) & set(winnowing.winnow(shared + prose(8))[0].tolist())


def test_each_text_is_edited_from_the_next(docs, texts, none):
    import hashlib
    ordered = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    wanted = collections.Counter()
    for (doc, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        quarter = len(text) // 4
        wanted[doc, len(text), hashlib.sha256((text[:len(text) - quarter] + after[:quarter]).encode()).hexdigest()] += 1
    rows = winnowing.compare_with_edits(docs).collect()
    assert collections.Counter((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in rows) == wanted
    assert winnowing.compare_with_edits(none).count() == 0


def test_simhash_follows_its_definition():
    for text in (prose(4), "One Two", "é x é x é x", "solo"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % (1 << 64) == bits
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_near_links_connect_what_brute_force_connects(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(60)]
    for value in values[:40]:
        for _ in range(4):
            values.append(values[-1] ^ 1 << draw.randrange(64) if draw.random() < 0.5 else value ^ 3 << draw.randrange(62))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r["node"]: r["component"] for r in graph.components(links).collect()}
    group = {v: v for v in values}
    for _ in values:
        for a, b in itertools.combinations(values, 2):
            if ((a ^ b) % (1 << 64)).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
        if all(group[group[v]] == group[v] for v in values):
            break
    assert {v: found.get(v, v) for v in values} == group


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in graph.components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_one_document_of_each_group_stays(docs, texts, none):
    kept = simhash.keep_first_of_each(docs)
    rows = kept.collect()
    assert kept.columns == docs.columns and len([r for r in rows if r["doc_id"] == 3]) == 1
    assert not {r["doc_id"] for r in rows} & {44, 41, 42} and {r["doc_id"] for r in rows} >= set(range(41))
    assert simhash.keep_first_of_each(none).count() == 0


def test_shards_are_equal_and_gapless(docs, texts, none):
    rows = sharding.shard_by_size(docs, 4).collect()
    assert len(rows) == len(texts)
    for shard, own in itertools.groupby(sorted(rows, key=lambda r: (r["shard"], r["slot"])), key=lambda r: r["shard"]):
        assert [r["slot"] for r in own] == list(range(len([r for r in rows if r["shard"] == shard])))
    assert sharding.shard_by_size(none).count() == 0


def test_equal_texts_share_a_shard(spark):
    many = spark.createDataFrame([(i, prose(i % 3000, 30)) for i in range(6000)], "doc_id long, text string")
    rows = sharding.shard_by_size(many, 8)
    sizes = [r["size"] for r in rows.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.01 * max(sizes)
    assert rows.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0


def test_shared_passages_are_found_and_cut(spark, none):
    passage = prose(100, 70).split()
    edited = [*passage[:33], "other", *passage[34:]]
    rows = [(i, prose(200 + i, 90)) for i in range(20)]
    rows[4] = (4, f"{prose(300, 40)} {' '.join(passage)} {prose(301, 40)}")
    rows[9] = (9, f"{prose(302, 60)} {' '.join(passage).upper()} é {prose(303, 10)}")
    rows[15] = (15, f"é {' '.join(edited)}\n{prose(304, 50)}")
    rows += [(20, None), (21, ""), (None, prose(204, 90)), (22, "same " * 400), (4, rows[4][1])]
    docs = spark.createDataFrame([(i, t, "xx", None, None, 1, "s") for i, t in rows], SCHEMA)
    found = {r["doc_id"]: r for r in substring.repeated_passages(docs).collect()}
    assert set(found) == {9, 15} and {r["source_doc_id"] for r in found.values()} == {4}
    raw = rows[9][1].encode()
    assert raw[found[9]["start"]:found[9]["end"]].decode().lower() == " ".join(passage)
    assert found[15]["words"] == 70 and 0.8 <= found[15]["similarity"] < 1
    cut = substring.remove_repeated_passages(docs)
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert texts[4] == rows[4][1] and texts[15] == f"é \n{prose(304, 50)}" and texts[9].split() == (
        f"{prose(302, 60)} é {prose(303, 10)}".split())
    assert substring.repeated_passages(none).count() == 0 and substring.remove_repeated_passages(none).count() == 0


def test_passages_with_other_words_between_them_are_all_found(spark):
    one, two = prose(400, 60), prose(401, 60)
    rows = [(1, f"{one} {prose(402, 100)} {two}"), (2, f"{one} {prose(403, 100)} {two}"),
            (3, f"{prose(404, 90)} {prose(405, 25)} {prose(406, 90)}"), (4, f"{prose(404, 90)} {prose(406, 90)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = collections.defaultdict(list)
    for r in substring.repeated_passages(docs).orderBy("start").collect():
        found[r["doc_id"], r["source_doc_id"]].append(rows[r["doc_id"] - 1][1][r["start"]:r["end"]])
    assert found == {(2, 1): [one, two], (4, 3): [prose(404, 90), prose(406, 90)]}
    assert {r["doc_id"]: (r["text"] or "").split() for r in substring.remove_repeated_passages(docs).collect()} == {
        1: rows[0][1].split(), 2: prose(403, 100).split(), 3: rows[2][1].split()}


@pytest.mark.parametrize("copies", [1, 2])
def test_passages_held_in_parts_by_earlier_documents_are_found(spark, copies):
    rows = []
    for n in range(0, 40, 4):
        words = prose(500 + n, 60).split()
        rows += [(n, f"{prose(600 + n, 30)} {' '.join(words[:40])}"), (n + 1, f"{' '.join(words[20:])} {prose(601 + n, 30)}"),
                 (n + 2, f"{prose(602 + n, 30)} {' '.join(words)}"), (n + 3, f"{' '.join(words)} {prose(603 + n, 30)}")]
    docs = spark.createDataFrame(rows * copies, "doc_id long, text string")
    found = {r["doc_id"]: r for r in substring.repeated_passages(docs).collect()}
    assert {i: r["source_doc_id"] for i, r in found.items()} == {n + 3: n + 2 for n in range(0, 40, 4)}
    for i, r in found.items():
        passage = rows[i][1].encode()[r["start"]:r["end"]]
        assert r["words"] == len(passage.split()) == 60
        assert passage == rows[i - 1][1].encode()[r["source_start"]:r["source_end"]]
    texts = {r["doc_id"]: r["text"].split() for r in substring.remove_repeated_passages(docs).collect()}
    assert texts == {i: prose(600 + i, 30).split() if i % 4 == 3 else text.split() for i, text in rows}


def test_runs_that_return_to_one_place_are_one_link():
    words = np.arange(10, 30)
    runs = np.where(words % 2, 8, 5)  # made-up hashes of a text that says two words in turn
    earlier = {"own": False, "source": 7, "words": np.array([124, 125]), "runs": np.array([5, 8]),
               "starts": np.array([600, 605]), "ends": np.array([850, 855])}
    links, rest = substring._settle(words, runs, words * 5, words * 5 + 250, np.ones(20, bool), [earlier])
    assert links == [(7, 10, 29, 50, 395, 124, 600, 855)] and rest == []
    links, rest = substring._settle(words, runs, words * 5, words * 5 + 250, np.ones(20, bool), None)
    assert links == [] and len(rest) == 20


def test_katz_matches_a_plain_model_and_sums_to_one(spark, docs, texts, none):
    made = [(i, prose(i % 7, 40 + i) if i % 9 else None) for i in range(60)]
    frame = spark.createDataFrame(made, "doc_id long, text string").repartition(4)
    rows = {r["doc_id"]: r for r in katz.score_documents(frame, F.col("doc_id") % 5 != 1).collect()}

    tokens = {i: ["<end>", *(t or "").lower().split(), "<end>"] for i, t in made}
    words = collections.Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t[1:])
    pairs = collections.Counter(p for i, t in tokens.items() if i % 5 != 1 for p in zip(t, t[1:]))
    def tally(counts):
        return [sum(n == r for n in counts.values()) for r in range(1, 7)] + [len(counts), sum(counts.values())]
    model = katz._Model.fit(tally(words), tally(pairs))
    single = {w: float(model.word(np.array([n]))[0]) for w, n in words.items()}
    assert math.isclose(sum(single.values()) + model.unknown, 1, rel_tol=1e-9)
    seen = collections.defaultdict(dict)
    for (a, b), n in pairs.items():
        seen[a][b] = float(model.pair(np.array([n]), np.array([words[a]]))[0])

    def probability(a: str, b: str) -> float:
        if b in seen.get(a, {}):
            return seen[a][b]
        weight = (1 - sum(seen[a].values())) / (1 - sum(single[w] for w in seen[a])) if a in words else 1
        return weight * single.get(b, model.unknown)

    for a in list(words)[:20]:
        assert math.isclose(sum(probability(a, b) for b in [*words, "<new>"]), 1, rel_tol=1e-9)
    total, distinct = sum(words.values()), len(words)
    for i, t in tokens.items():
        row = rows[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(t) - 1, sum(w in words for w in t[1:]), total)
        assert math.isclose(row["score"], sum(math.log10(probability(a, b)) for a, b in zip(t, t[1:])), rel_tol=1e-6)
        assert math.isclose(row["base_score"], sum(
            math.log10((words[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t[1:]), rel_tol=1e-9)
    assert katz.score_documents(docs, F.col("doc_id") > 5).count() == len(texts)
    assert katz.score_documents(none, F.lit(True)).count() == 0


def test_katz_tells_pairs_apart_by_their_whole_hash(spark):
    names = [f"w{i}" for i in range(2400)]
    words = hash_words([w.encode() for w in names])
    keys = mix(words[:, None] * MIX + words).ravel()
    order = np.argsort(keys)
    alike = np.flatnonzero(np.diff(keys[order] >> np.uint64(24)) == 0)  # equal in 40 of 64 bits
    pairs = ((*divmod(order[k], 2400), *divmod(order[k + 1], 2400)) for k in alike)
    a, b, c, d = next(p for p in pairs if len(set(p)) == 4)

    def score(frequent: str) -> float:
        rows = [(1, f"{names[a]} {names[b]}"), (2, f"{frequent} " * 50), (3, f"{names[a]} {names[a]}")]
        scored = katz.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3)
        return scored.filter("doc_id = 3").first()["score"]

    assert math.isclose(score(f"{names[c]} {names[d]}"), score("ta ri"), rel_tol=1e-9)


def test_katz_leaves_something_to_new_pairs_of_frequent_words(spark):
    rows = [(1, "ta ri " * 2000), (2, "lu mo " * 2000), (3, "ta lu " * 50)]
    scored = katz.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3)
    row = scored.filter("doc_id = 3").first()
    assert row["score"] > row["base_score"] + 1.1 * row["n_tokens"] * math.log10(katz.LEFT)
    assert katz.LEFT >= 0.01


def test_statistics_of_odd_texts():
    assert statistics(None) == statistics("") == (0,) * 10
    text = "A b c\nA b c\n\n x#1! é b c A"
    assert statistics(text)[:5] == (11, 14, 1, 1, 9)


def test_learned_rules_separate_and_spare_good_rows():
    draw = np.random.default_rng(3)
    table = draw.random((3000, len(RATES)))
    bad = (table[:, 1] > 0.8) | (table[:, 3] > 0.9) & (table[:, 4] < 0.5)
    rules = decision_list.learn_rules(table, bad)
    hit = np.any([decision_list._matches(table, rule) for rule in rules], axis=0)
    assert rules and (hit & bad).sum() > 0.9 * bad.sum() and (hit & ~bad).sum() < 0.02 * len(bad)


def test_quality_model_learns_from_good_and_unlabelled_rows():
    draw = np.random.default_rng(4)
    good, bad = draw.normal(0, 1, (33_000, len(RATES))), draw.normal(0, 1, (3000, len(RATES)))
    bad[:, 2:5] += 6
    model = quality_model.fit(good[:16_000], np.concatenate([good[16_000:32_000], bad[:2000]]))
    kept, failed = model.score(good[32_000:]), model.score(bad[2000:])
    assert (kept >= 0.5).mean() > 0.97 and (failed < 0.5).mean() > 0.8
    assert (np.searchsorted(np.sort(failed), kept) / len(failed)).mean() > 0.99  # a good row outranks a bad one


def test_rules_and_model_without_labels(spark, docs, none, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for frame, size in ((docs, len(texts)), (none, 0)):
        measured, name = stored_statistics(frame)
        assert decision_list.fit_rules(measured, name, labels) == []
        model = quality_model.fit_quality_model(measured, name, labels)
        assert model is None and measured.select(quality_model.quality_score(model, name)).count() == size


def test_languages(spark, docs, none):
    sets = {"aa": ["lor", "min", "tes", "ud"], "bb": ["źra", "ćwi", "olk", "ep"], "cc": ["жук", "дом", "ря", "лес"]}
    draw = random.Random(6)
    made = [(i, lang, " ".join("".join(draw.choices(sets[lang], k=3)) for _ in range(30)))
            for i, lang in enumerate(itertools.islice(itertools.cycle(sets), 300))]
    frame = spark.createDataFrame(made + [(900, None, "x"), (901, "aa", None)], "doc_id long, lang string, text string")
    model = language.learn_languages(frame.filter("doc_id < 200 or doc_id > 899"))
    rows = language.identify_languages(frame.select("doc_id", "text"), model).select("doc_id", "found.*").collect()
    truth = {i: lang for i, lang, _ in made}
    assert all(r["lang_pred"] == truth[r["doc_id"]] for r in rows if r["doc_id"] in truth)
    assert {r["lang_pred"] for r in rows if r["doc_id"] == 901} == {"und"}
    odd = language.identify_languages(docs, model).select("text", "found.*").collect()
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in odd)
    assert language.learn_languages(none).languages == []


def test_splitting_by_ids_loses_no_row(spark, docs, texts):
    within, beyond = split_by_ids(docs, spark.createDataFrame([(3,), (44,)], "doc_id long"))
    assert within.count() + beyond.count() == len(texts)
    assert beyond.filter("doc_id in (3, 44)").count() == 0 and within.filter("doc_id is null").count() == 0
