"""Passages that documents share, found by chaining common runs of words, and their removal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.llm.spread import lookup
from skysift.llm.text import free_name, hash_words, shingle_hashes, split_by_ids
from skysift.plans.common import materialize

SEED = 5
#: One seed is selected in every 16 neighbouring ones, so 20 equal words always share one.
WINDOW = 16
#: A passage has at least this many words, and this similarity (Jaccard) of its five-word runs.
WORDS = 50
SIMILARITY = 0.8
#: Bytes, over both texts, between two matches of a chain that outweigh a match.
REACH = 800
#: Bytes quoted on either side of a chain, where the passage may go on.
MARGIN = 600
#: Runs of WORDS words that are looked up together, at most.
SEQUENCE = 64
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def words_of(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of UTF-8 text, and the bytes at which they start and end."""
    edges = np.diff(np.pad(~_SPACE[np.frombuffer(raw, np.uint8)], 1).astype(np.int8))
    return hash_words(raw.lower().split()), np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def select_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The selected seeds of a text, their places and first windows: the smallest hash in each window of five-word runs.

    Of neighbours with one hash, as in a text that repeats a word, only the
    first counts. The windows of a seed end where those of the next begin; the
    last array has one more entry, the number of windows.
    """
    hashes = shingle_hashes(words, SEED)
    if not len(hashes):
        return hashes, np.empty(0, np.int64), np.zeros(1, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, len(hashes)))
    places, first = np.unique(np.arange(len(windows)) + windows.argmin(1), return_index=True)
    new = np.append(True, np.diff(hashes[places].view(np.int64)) != 0)
    return hashes[places[new]], places[new], np.append(first[new], len(windows))


def _seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), 1000):
            docs, seeds, places, windows, ends = [], [], [], [], []
            for doc, text in zip(frame["doc_id"][at:at + 1000], frame["text"][at:at + 1000]):
                words, starts, _ = words_of((text or "").encode("utf-8", "replace"))
                hashes, chosen, bounds = select_seeds(words)
                docs.append(np.full(len(hashes), doc))
                seeds.append(hashes.view(np.int64))
                places.append(starts[chosen])
                windows.append(bounds[:-1])
                ends.append(bounds[1:])
            yield pd.DataFrame({name: np.concatenate(parts) for name, parts in (
                ("seed", seeds), ("doc", docs), ("at", places), ("window", windows), ("until", ends))})


def chain(matches: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that are in order in both texts, best first.

    `matches` has a row for each common seed: its place in one text and in the
    other. A match is worth 1, and the distance to the one before costs up to
    that. The best chain that a match can continue is the largest of all with
    a smaller place in the other text, which a Fenwick tree keeps. Returns the
    matches of each chain of two and more, in order.
    """
    matches = matches[np.lexsort((-matches[:, 1], matches[:, 0]))]
    places, ranks = np.unique(matches[:, 1], return_inverse=True)
    tree = [(-np.inf, -1)] * (len(places) + 1)
    worth, previous = [], []
    for i, ((x, y), rank) in enumerate(zip(matches.tolist(), ranks.tolist())):
        best, at = (-np.inf, -1), rank
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - (x + y) / REACH
        worth.append(1 + max(gain, 0.0))
        previous.append(best[1] if gain > 0 else -1)
        entry, at = (worth[-1] + (x + y) / REACH, i), rank + 1
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    out, used = [], [False] * len(worth)
    for last in np.argsort(np.negative(worth), kind="stable").tolist():
        links, at = [], last
        while at >= 0 and not used[at]:
            used[at] = True
            links.append(at)
            at = previous[at]
        if len(links) > 1:
            out.append(matches[links[::-1]])
    return out


def shared_stretches(windows: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where runs of WORDS words may start that a text shares, as first and end word of each stretch.

    All seeds of such a run are found elsewhere too: each that is smallest in
    a window inside it. `windows` and `ends` bound the windows of the text's
    common seeds. Runs whose seeds are all the `first` of their kind are left
    out, since every later copy links to them alone, as are those in a part
    with a single seed.
    """
    order = np.argsort(windows, kind="stable")
    windows, ends, first = windows[order], ends[order], first[order]
    inside = WORDS - SEED - WINDOW + 1
    parts = np.flatnonzero(np.append(True, windows[1:] != ends[:-1]))
    sizes = np.diff(np.append(parts, len(windows)))
    start = np.maximum(np.repeat(windows[parts], sizes), windows - inside)
    end = np.minimum(np.repeat(ends[parts + sizes - 1] - inside, sizes), ends)
    wanted = ~first & (end > start) & (np.repeat(sizes, sizes) > 1)
    start, end = start[wanted], end[wanted]
    apart = start[1:] > end[:-1]
    return np.stack([start[np.append(True, apart)[:len(start)]], end[np.append(apart, True)[:len(end)]]], 1)


def _chains(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chains to other documents and, without one, the stretches in which a text may share runs of words."""
    for frame in frames:
        rows = []
        for doc, *seeds in frame[["doc", "at", "other", "other_at", "window", "until"]].itertuples(index=False):
            at, other, other_at, windows, ends = map(np.asarray, seeds)
            first = (other == doc) & (at == other_at)
            stretches = shared_stretches(windows, ends, first)
            if len(stretches):
                rows.append((doc, None, *stretches.T))
            order = np.flatnonzero(~first)
            order = order[np.argsort(other[order], kind="stable")]
            for part in np.split(order, np.flatnonzero(np.diff(other[order])) + 1):
                if len(part) > 1:
                    rows += [(doc, int(other[part[0]]), *found.T) for found in chain(np.stack([at[part], other_at[part]], 1))]
        yield pd.DataFrame(rows, columns=["doc", "other", "at", "other_at"]).astype({"other": "Int64"})


def _walk(x: np.ndarray, y: np.ndarray, near_x: np.ndarray, near_y: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal words from the start of both, each with its places and length, over small differences.

    `near_x` and `near_y` are hashes of the three-word runs of both.
    """
    runs, i, j = [], 0, 0
    while i < len(x) and j < len(y):
        start, size = i, 256
        while True:
            a, b = x[i:i + size], y[j:j + size]
            common = min(len(a), len(b))
            other = np.flatnonzero(a[:common] != b[:common])
            step = int(other[0]) if len(other) else common
            i, j = i + step, j + step
            if step < size:
                break
        if i > start:
            runs.append((start, j - (i - start), i - start))
        meet = np.argwhere(near_x[i:i + 16, None] == near_y[None, j:j + 16])
        if not len(meet):
            break
        skip = meet[meet.sum(1).argmin()]
        i, j = i + int(skip[0]), j + int(skip[1])
    return runs


def _align(x: np.ndarray, y: np.ndarray, near_x: np.ndarray, near_y: np.ndarray, i: int, j: int
           ) -> tuple[list[tuple[int, int, int, int, float]], np.ndarray]:
    """Passages around the equal words x[i] and y[j]: first and end word in each text, and similarity.

    Runs of equal words join, from left to right, while the whole stays
    similar enough; what is long enough then is a passage. Comes with all
    runs of equal words on the way: their places in both texts and lengths.
    """
    back = [(i - a - size, j - b - size, size) for a, b, size in _walk(
        x[:i][::-1], y[:j][::-1], near_x[:max(0, i - 2)][::-1], near_y[:max(0, j - 2)][::-1])][::-1]
    ahead = [(i + a, j + b, size) for a, b, size in _walk(x[i:], y[j:], near_x[i:], near_y[j:])]
    if back and ahead and sum(back[-1][::2]) == ahead[0][0] and back[-1][1] + back[-1][2] == ahead[0][1]:
        a, b, size = back.pop()
        ahead[0] = (a, b, size + ahead[0][2])
    passages: list[tuple[int, int, int, int, float]] = []
    shared = 0
    for a, b, size in back + ahead:
        own = max(0, size - SEED + 1)
        if passages:
            first, _, other, _, _ = passages[-1]
            both = shared + own
            spans = a + size - first + b + size - other - 2 * (SEED - 1)
            if both >= SIMILARITY * (spans - both):
                passages[-1], shared = (first, a + size, other, b + size, both / max(1, spans - both)), both
                continue
        passages.append((a, a + size, b, b + size, 1.0))
        shared = own
    return [p for p in passages if p[1] - p[0] >= WORDS], np.array(back + ahead)


def align(x: np.ndarray, y: np.ndarray, matches: np.ndarray) -> Iterator[tuple[list, np.ndarray]]:
    """Passages and runs of equal words around each of the `matches` that no run before has covered."""
    near_x, near_y = shingle_hashes(x, 3), shingle_hashes(y, 3)
    while len(matches):
        i, j = matches[0].tolist()
        passages, runs = _align(x, y, near_x, near_y, i, j)
        yield passages, runs
        a, b, size = runs[np.maximum(0, np.searchsorted(runs[:, 0], matches[:, 0], "right") - 1)].T
        on = (matches[:, 0] >= a) & (matches[:, 0] < a + size) & (matches[:, 0] - a == matches[:, 1] - b)
        matches = matches[~on]


def passages_of(text: str | None, quotes) -> tuple[list[tuple], list[tuple]]:
    """The passages of a text that its quotes from earlier documents repeat, and runs of words to look up elsewhere.

    Places are in bytes of UTF-8. A passage that an earlier one of the list
    covers is left out. The runs have WORDS words each: a hash, the first word,
    the bytes where they start and end, and whether no passage covers them.
    They lie in the stretches that come as a quote without a text, except
    where a quote holds the very same words.
    """
    if not text or quotes is None or not len(quotes):
        return [], []
    words, starts, ends = words_of(text.encode("utf-8", "replace"))
    found, equal = [], []
    stretches = [quote for quote in quotes if quote["quote"] is None]
    for quote in sorted((q for q in quotes if q["quote"] is not None), key=lambda q: (q["at"][0], q["other"], q["other_at"][0])):
        theirs, their_starts, their_ends = words_of(quote["quote"])
        matches = np.stack([np.searchsorted(starts, quote["at"]),
                            np.searchsorted(their_starts, np.subtract(quote["other_at"], quote["begin"]))], 1)
        matches = matches[(matches < (len(words), len(theirs))).all(1)]
        for passages, runs in align(words, theirs, matches[words[matches[:, 0]] == theirs[matches[:, 1]]]):
            equal += [(a, a + size) for a, _, size in runs.tolist() if size >= WORDS]
            for a, b, c, d, alike in passages:
                found.append((int(starts[a]), int(ends[b - 1]), b - a, quote["other"],
                              int(their_starts[c]) + quote["begin"], int(their_ends[d - 1]) + quote["begin"], alike))
    found.sort(key=lambda p: (p[0], -p[1]))
    out: list[tuple] = []
    for passage in found:
        if not out or passage[1] > out[-1][1]:
            out.append(passage)
    return out, _open_runs(words, starts, ends, stretches, equal, out) if stretches else []


def _open_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, stretches: list, equal: list, passages: list) -> list[tuple]:
    """Runs of WORDS words that start in the stretches and are not in an `equal` part; never one word over and over.

    The first of equal ones also has their number, and the first free one is marked to be asked for.
    """
    wanted = np.zeros(max(0, len(words) - WORDS + 1), bool)
    for stretch in stretches:
        for first, end in zip(stretch["at"], stretch["other_at"]):
            wanted[first:end] = True
    for first, end in equal:
        wanted[first:end - WORDS + 1] = False
    changes = np.append(0, np.cumsum(words[1:] != words[:-1]))
    wanted &= changes[WORDS - 1:] > changes[:len(wanted)]
    bounds = np.flatnonzero(np.diff(np.pad(wanted, 1).astype(np.int8))).reshape(-1, 2)
    out = []
    for first, end in bounds.tolist():
        places = np.arange(first, end)
        begin, stop = starts[places], ends[places + WORDS - 1]
        free = np.ones(len(places), bool)
        for passage in passages:
            free &= (begin < passage[0]) | (stop > passage[1])
        hashes = shingle_hashes(words[first:end + WORDS - 1], WORDS).view(np.int64)
        out.append((hashes, places, begin, stop, free))
    if not out:
        return []
    hashes, places, begin, stop, free = map(np.concatenate, zip(*out))
    _, first, times = np.unique(hashes, return_index=True, return_counts=True)
    _, first_free = np.unique(hashes[free], return_index=True)
    found, asked = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    found[first], asked[np.flatnonzero(free)[first_free]] = times, True
    return list(zip(*(values.tolist() for values in (hashes, places, begin, stop, free, found, asked))))


def _with_quotes(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` that may repeat passages, with the parts of earlier documents that they may repeat, and that column's name."""
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    seeds = materialize(docs.sparkSession, texts.mapInPandas(_seeds, "seed long, doc long, at int, window int, until int"), "seeds")
    firsts = seeds.groupBy("seed").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    common = seeds.join(firsts, "seed").select(
        "doc", F.struct("at", F.col("first.doc").alias("other"), F.col("first.at").alias("other_at"), "window", "until").alias("m"))
    lists = common.groupBy("doc").agg(F.collect_set("m").alias("m")).filter(F.size("m") > 1)  # rows may repeat
    chains = lists.select("doc", "m.at", "m.other", "m.other_at", "m.window", "m.until").mapInPandas(
        _chains, "doc long, other long, at array<int>, other_at array<int>")
    chains = materialize(docs.sparkSession, chains, "chains")

    begin = F.greatest(F.col("other_at")[0] - MARGIN, F.lit(0))
    linked = chains.filter("other is not null")
    sources, _ = split_by_ids(texts, linked.select(F.col("other").alias("doc_id")))
    quoted = linked.join(sources.withColumnRenamed("doc_id", "other"), "other").select(
        "doc", "other", "at", "other_at", begin.alias("begin"),
        F.substring(F.col("text").cast("binary"), begin + 1, F.element_at("other_at", -1) + MARGIN - begin).alias("quote"))
    stretches = chains.filter("other is null").select(
        "doc", "other", "at", "other_at", F.lit(None).cast("int").alias("begin"), F.lit(None).cast("binary").alias("quote"))
    name, key = free_name(docs, "quotes"), free_name(docs, "quoting_doc")
    lists = quoted.union(stretches).groupBy(F.col("doc").alias(key)).agg(
        F.collect_list(F.struct("at", "other", "other_at", "begin", "quote")).alias(name))
    within, _ = split_by_ids(docs, chains.select(F.col("doc").alias("doc_id")))
    return within.join(lists, F.col("doc_id").cast("long") == F.col(key)).drop(key), name


_PASSAGE = ("start: long, end: long, words: long, source_doc_id: long, source_start: long, source_end: long, "
            "similarity: double")
_RUN = "run: long, word: int, start: long, end: long, free: boolean, times: int, asked: boolean"


def _passages(docs: DataFrame) -> DataFrame:
    """The repeated passages of `docs`, with a hash of the text as `version`, since rows may share an id."""
    quoting, name = _with_quotes(docs.select("doc_id", "text"))
    kind = (f"struct<passages: array<struct<{_PASSAGE}>>, "
            f"runs: array<struct<{_RUN}>>>")

    def run(texts: pd.Series, quotes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([passages_of(*row) for row in zip(texts, quotes)], columns=["passages", "runs"])

    found = materialize(docs.sparkSession, quoting.select(
        "doc_id", F.xxhash64("text").alias("version"), F.pandas_udf(run, kind)("text", name).alias("found")).select(
        "doc_id", "version", "found.*").filter("size(passages) + size(runs) > 0"), "passages")
    aligned = found.select("doc_id", "version", F.explode("passages").alias("p")).select("doc_id", "version", "p.*")
    return aligned.union(_equal_passages(found)).distinct()


def _settle(words: np.ndarray, runs: np.ndarray, starts: np.ndarray, ends: np.ndarray, free: np.ndarray, met
            ) -> tuple[list[tuple], list[tuple]]:
    """Stretches of a text's free runs that the `met` sequences hold in the same order, and the free runs left over.

    A sequence is looked for wherever its first run is. Where the text itself
    is the first to have it, its runs are settled without a link. Links that
    return to the same place at once, as in a text that says a few words over
    and over, become one.
    """
    links, left = [], np.array(free, bool)
    places = [(seq, i) for seq in (() if met is None else met) for i in np.flatnonzero(runs == seq["runs"][0])]
    for seq, i in places:
        theirs = seq["words"]
        wanted = words[i] + theirs - theirs[0]
        at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
        same = left[at] & (words[at] == wanted) & (runs[at] == seq["runs"])
        left[at[same]] = False
        if not (seq["own"] and starts[i] == seq["starts"][0]):
            for a, b in np.flatnonzero(np.diff(np.pad(same, 1).astype(np.int8))).reshape(-1, 2).tolist():
                links.append((seq["source"], int(wanted[a]), int(wanted[b - 1]), int(starts[at[a]]), int(ends[at[b - 1]]),
                              int(theirs[a]), int(seq["starts"][a]), int(seq["ends"][b - 1])))
    joined: list[tuple] = []
    for link in sorted(links):
        last = joined[-1] if joined else None
        if last and link[0] == last[0] and link[1] == last[2] + 1 and last[6] <= link[6] < last[7] and link[5] <= last[5] + last[2] - last[1]:
            joined[-1] = (*last[:2], link[2], last[3], link[4], *last[5:7], max(last[7], link[7]))
        else:
            joined.append(link)
    return joined, list(zip(*(values[left].tolist() for values in (runs, words, starts, ends))))


def _equal_passages(found: DataFrame) -> DataFrame:
    """Passages made of the free runs that an earlier place has word for word; neighbours join.

    Runs that follow each other at their first place and are in equally
    many texts form a sequence. A text looks up sequences by their first run, so that a
    common passage costs each text that holds it one row, not one for each of
    its runs. Runs that this leaves open are looked up one by one.
    """
    spark = found.sparkSession
    found = found.filter("size(runs) > 0").select("doc_id", "version", "runs").dropDuplicates(["doc_id", "version"])
    runs = found.select("doc_id", "version", F.inline(F.filter("runs", lambda r: (r["times"] > 0) | r["asked"])))
    firsts = materialize(spark, runs.filter("times > 0").groupBy("run").agg(
        F.min(F.struct("doc_id", "start", "end", "word")).alias("first"), F.count("*").alias("n"), F.sum("times").alias("times")).filter("times > 1").select(
        "run", "n", F.col("first.doc_id").cast("long").alias("source"), F.col("first.word").alias("source_word"),
        F.col("first.start").alias("source_start"), F.col("first.end").alias("source_end")), "first_places")

    text = Window.partitionBy("source").orderBy("source_word", "run")
    follows = (F.col("source_word") == F.lag("source_word").over(text) + 1) & (F.col("n") == F.lag("n").over(text))
    sequences = firsts.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("sequence", F.sum("new").over(text)).groupBy(
        "source", "sequence", F.expr(f"source_word div {SEQUENCE}")).agg(
        F.sort_array(F.collect_list(F.struct("source_word", "run", "source_start", "source_end"))).alias("all")).select(
        "source", "all", F.col("all")[0]["run"].alias("run"))
    met = lookup(runs.filter("asked"), sequences, ["run"], "doc_id").groupBy("doc_id", "version").agg(F.collect_list(F.struct(
        (F.col("doc_id") == F.col("source")).alias("own"), "source", F.col("all.source_word").alias("words"), F.col("all.run").alias("runs"),
        F.col("all.source_start").alias("starts"), F.col("all.source_end").alias("ends"))).alias("met"))

    link = ("source: long, word: int, until: int, start: long, end: long, source_word: int, source_start: long, "
            "source_end: long")

    def run(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_settle(*row) for row in zip(*columns)], columns=["links", "rest"])

    settle = F.pandas_udf(run, f"struct<links: array<struct<{link}>>, "
                               "rest: array<struct<run: long, word: int, start: long, end: long>>>")
    settled = materialize(spark, found.join(met, ["doc_id", "version"], "left").select("doc_id", "version", settle(
        "runs.word", "runs.run", "runs.start", "runs.end", "runs.free", "met").alias("s")).select("doc_id", "version", "s.*"), "equal_runs")
    single = lookup(settled.select("doc_id", "version", F.inline("rest")), firsts, ["run"], "doc_id").filter(
        "doc_id != source or start != source_start").withColumn("until", F.col("word"))
    links = settled.select("doc_id", "version", F.inline("links"))
    links = links.union(single.select(links.columns)).withColumn("shift", F.col("word") - F.col("source_word"))

    whole = ["doc_id", "version", "source", "shift"]
    order = Window.partitionBy(*whole).orderBy("word")
    joins = F.col("word") == F.lag("until").over(order) + 1
    return links.withColumn("new", F.when(joins, 0).otherwise(1)).withColumn("part", F.sum("new").over(order)).groupBy(*whole, "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("word").alias("word"), F.max("until").alias("until"),
        F.min("source_start").alias("source_start"), F.max("source_end").alias("source_end")).select(
        "doc_id", "version", "start", "end", (F.col("until") - F.col("word") + WORDS).cast("long").alias("words"),
        F.col("source").alias("source_doc_id"), "source_start", "source_end", F.lit(1.0).alias("similarity"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage of 50 or more words that repeats one of an earlier document, or an earlier one of its own.

    Each text gives five-word seeds, chosen by their hash alone so that equal
    passages give equal seeds. A seed links its places to its first one in the
    corpus (by id), never all places to each other. Links between two
    documents are chained, and the texts are aligned word by word around every
    link of a chain, so that long gaps in it hide nothing; a passage
    may differ in a few words, as long as four fifths of all five-word runs
    are common. Letters A-Z match in either case.

    The first places of a passage's seeds may be spread over documents that
    hold only parts of it. So where all seeds of 50 words are found elsewhere
    but no link led to the same words, every run of 50 words is looked up as a
    whole: what an earlier place has word for word is always found.

    Returns one row per passage: `doc_id`, `start` and `end` in bytes of the
    UTF-8 text, its `words`, the earlier place as `source_doc_id`,
    `source_start` and `source_end`, and the `similarity`. Texts that are NULL
    or too short, and rows without an id, have no passages; rows that repeat
    one id count as one document. A word that is merely said over and over is
    one seed, so such stretches are no passages.
    """
    return _passages(docs).drop("version").distinct()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` with every repeated passage cut out of the text; its first occurrence stays.

    Documents without a repeated passage are returned as they are, and those
    that have no words left are dropped.
    """
    found = materialize(docs.sparkSession, _passages(docs).select("doc_id", "version", "start", "end"), "cuts")
    name, key, version = (free_name(docs, n) for n in ("cuts", "cut_doc", "cut_version"))
    lists = found.groupBy(F.col("doc_id").alias(key), F.col("version").alias(version)).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name))
    within, others = split_by_ids(docs, found.select("doc_id"))
    cutting = within.join(lists, (F.col("doc_id") == F.col(key)) & (F.xxhash64("text") == F.col(version)), "left")

    def run(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, cuts):
            if places is not None:
                raw, kept, at = text.encode("utf-8", "replace"), [], 0
                for place in places:
                    kept.append(raw[at:max(at, place["start"])])
                    at = max(at, place["end"])
                text = b"".join([*kept, raw[at:]]).decode("utf-8")
                text = text if text.strip() else None
            out.append(text)
        return pd.Series(out, dtype=object)

    new = free_name(cutting, "new_text")
    cut = cutting.withColumn(new, F.pandas_udf(run, "string").asNondeterministic()("text", name))
    return cut.filter(F.col(new).isNotNull() | F.col("text").isNull()).withColumn(
        "text", F.col(new)).select(*docs.columns).union(others)
