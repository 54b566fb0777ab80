"""Phrases whose words occur together far more often than by chance, counted over a dictionary of chunks."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.llm.text import mix, shingle_hashes
from skysift.plans.common import materialize

#: Words of a phrase at most.
LONGEST = 5
#: A chunk ends, on average, after this many words without a mark.
CHUNK = 32
#: Words that are counted together in memory before Spark adds up the counts.
BLOCK = 1_000_000
#: Places of the bitmap that rules out rare pairs of words.
PLACES = 1 << 27
_MARKS = re.compile(rb"[.,;:!?\x0A-\x0D]")


class _Begins(dict):
    """Whether a word begins a new chunk, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        value = self[word] = int(xxhash.xxh64_intdigest(word, 1) % CHUNK == 0)
        return value


_begins = _Begins()


def chunks(text: str | None) -> list[tuple[bytes, int]]:
    """A text cut into chunks of words, each with the number of its words at which phrases are counted.

    Marks and line ends part a text. Within a part, each word of which the
    hash says so begins a new chunk, so equal passages are cut alike wherever
    they stand. A chunk runs on over the first words of the next, so that it
    holds every phrase that starts in it whole; phrases that start in the
    overlap count with the next chunk alone.
    """
    out = []
    for part in _MARKS.split((text or "").encode("utf-8", "replace").lower()):
        words = part.split()
        begins, start = bytes(map(_begins.__getitem__, words)), 0
        while start < len(words):
            end = begins.find(1, start + 1) if len(words) > LONGEST else -1
            end = len(words) if end < 0 else end
            out.append((b" ".join(words[start:end + LONGEST - 1]), end - start))
            start = end
    return out


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(lang, chunk, own) for lang, text in zip(frame["lang"], frame["text"]) for chunk, own in chunks(text)]
        yield pd.DataFrame(rows, columns=["lang", "chunk", "own"])


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The dictionary in blocks of one language: distinct words and, place by place, a word's number, its weight and reach.

    The weight is the frequency of the chunk, and the reach the number of
    words from this one to the chunk's end; 0 in the overlap, where no phrase
    starts.
    """
    def block(rows: list[pd.DataFrame]):
        for lang, part in pd.concat(rows).groupby("lang"):
            chunks = [chunk.split() for chunk in part["chunk"]]
            sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
            numbers, words = pd.factorize(np.array(list(itertools.chain.from_iterable(chunks)), dtype=object))
            reach = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(numbers))
            reach[np.repeat(sizes - part["own"].to_numpy(), sizes) >= reach] = 0
            yield lang, words, numbers, np.repeat(part["n"].to_numpy(), sizes), reach

    rows, held = [], 0
    for frame in frames:
        rows.append(frame)
        held += int(frame["own"].sum())
        if held > BLOCK:
            yield from block(rows)
            rows, held = [], 0
    if rows:
        yield from block(rows)


def _pair_hashes(lang: str, words: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A hash of every two neighbouring words in a language."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[numbers]
    return mix(shingle_hashes(hashes, 2) + np.uint64(xxhash.xxh64_intdigest(lang)))


def _count_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lang, words, numbers, weights, reach in _blocks(frames):
        inside = reach[:-1] > 1
        at, pairs = pd.factorize(_pair_hashes(lang, words, numbers)[inside].view(np.int64))
        yield pd.DataFrame({"pair": pairs, "n": np.bincount(at, weights[:-1][inside], len(pairs)).astype(np.int64)})


def _count_phrases(frames: Iterator[pd.DataFrame], bitmap: np.ndarray) -> Iterator[pd.DataFrame]:
    """Counts of all words, and of the phrases in which every pair of neighbours may be frequent."""
    for lang, words, numbers, weights, reach in _blocks(frames):
        own = np.where(reach > 0, weights, 0)
        words = np.array([word.decode("utf-8") for word in words], dtype=object)
        counts = np.bincount(numbers, own, len(words)).astype(np.int64)
        yield pd.DataFrame({"lang": lang, "phrase": np.append(words, ""), "n": np.append(counts, own.sum())})
        places = _pair_hashes(lang, words, numbers) % np.uint64(PLACES)
        common = (bitmap[places // np.uint64(64)] >> places % np.uint64(64) & np.uint64(1)).astype(bool)
        holds = reach > 0
        for size in range(2, LONGEST + 1):
            ends = len(numbers) - size + 1
            if ends < 1:
                break
            holds = holds[:ends] & (reach[:ends] >= size) & common[size - 2:]
            at = np.flatnonzero(holds)
            found, phrases = pd.factorize(np.array([" ".join(words[numbers[i:i + size]]) for i in at.tolist()], dtype=object))
            yield pd.DataFrame({"lang": lang, "phrase": phrases, "n": np.bincount(found, weights[at], len(phrases)).astype(np.int64)})


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of all `pair` hashes."""
    place = F.pmod(F.expr(f"pair & {PLACES - 1}"), F.lit(PLACES))
    marked = pairs.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("marks")).toPandas()
    bitmap = np.zeros(PLACES // 64, np.uint64)
    bitmap[marked["word"].to_numpy(np.int64)] = marked["marks"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """How often each word and each frequent phrase of two to five words occurs per language.

    The texts are parsed into a dictionary of distinct chunks with their
    frequencies, so what many documents repeat is counted once and weighted.
    A phrase can only be frequent if all its pairs of neighbouring words are:
    their hashes are counted first, and rare ones rule out longer phrases.

    Returns `lang`, `phrase` and `n`; the empty phrase stands for all words.
    All words are there, and all longer phrases that occur `least` times or more.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    dictionary = texts.mapInPandas(_parse, "lang string, chunk binary, own int").groupBy("lang", "chunk", "own").agg(
        F.count("*").alias("n"))
    dictionary = materialize(spark, dictionary, "chunks")
    pairs = dictionary.mapInPandas(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    bitmap = spark.sparkContext.broadcast(_bitmap(pairs.filter(F.col("n") >= least)))  # of fixed size
    found = dictionary.mapInPandas(lambda frames: _count_phrases(frames, bitmap.value), "lang string, phrase string, n long")
    counts = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return materialize(spark, counts.filter((F.col("n") >= least) | ~F.col("phrase").contains(" ")), "phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, share: int = 100) -> DataFrame:
    """The `top` phrases of each language whose words attract each other most.

    A phrase of two to five words counts if it occurs `least` times. Cut in
    two anywhere, it has a score: how many thousandths more often it occurs
    than its parts would meet by chance, `1000 * a * n / (l * r)`, rounded
    down; the weakest cut decides, and of equal ones the first. A phrase is
    left out if a longer one contains it and has at least `share` percent of
    its occurrences.

    Returns `lang`, `rank` (from 1), `phrase`, its count `a`, the counts `l`
    and `r` of the parts at the deciding cut, `n` words of the language and
    the `score`. Equal scores are ranked by count, then by the phrase's bytes.
    A-Z are lower-cased. A NULL language is `und`; NULL and empty texts have no
    words; repeated rows count each time; an empty table gives no rows.
    """
    counts = phrase_counts(docs, least)
    frequent = counts.filter((F.col("n") >= least) & (F.col("phrase") != ""))
    phrases = frequent.filter(F.col("phrase").contains(" ")).select(
        "lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: str, size: str):
        return F.array_join(F.expr(f"slice(words, {first}, {size})"), " ")

    inner = phrases.filter("size(words) > 2").select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.expr(
        "transform(sequence(1, size(words) - size + 1), i -> array_join(slice(words, i, size), ' '))")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("first"), part("k + 1", "size(words) - k").alias("rest"))
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    totals = counts.filter("phrase = ''").select("lang", "n")
    scored = cuts.join(F.broadcast(totals), "lang").withColumn(  # one row for each language
        "score", F.expr("(1000 * cast(a as decimal(15,0)) * cast(n as decimal(18,0))) div "
                        "(cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select(
        "lang", "phrase", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return weakest.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
