"""Language identification by which languages know a text's character trigrams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.text import LETTER, character_classes, codepoints, mix

#: A trigram belongs to a language in which it makes up this share of all, so at most 1 / FLOOR of them do.
FLOOR = 2e-5
#: ... and at least this share of its highest rate in any language, since texts quote other languages.
RELATIVE = 0.05
SLOTS = 1 << 20
_BLOCK = 4_000_000


def trigrams(text: str) -> np.ndarray:
    """All runs of three characters around a letter, lower-cased, with anything but letters as a blank.

    Three code points fill 63 bits, so the numbers stand for exact trigrams.
    """
    points = codepoints(f" {text.lower()} ")
    letters = character_classes()[points] == LETTER
    points = np.where(letters, points, np.uint32(0x20)).astype(np.int64)
    return ((points[:-2] << 42) | (points[1:-1] << 21) | points[2:])[letters[1:-1]]


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: dict[str, list[np.ndarray]] = defaultdict(list)
    size = 0

    def counts() -> pd.DataFrame:
        parts = [pd.DataFrame({"lang": lang, "gram": found, "n": n}) for lang, grams in waiting.items()
                 for found, n in [np.unique(np.concatenate(grams), return_counts=True)]]
        waiting.clear()
        return pd.concat(parts)

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            waiting[lang].append(trigrams(text))
            size += len(waiting[lang][-1])
            if size > _BLOCK:
                yield counts()
                size = 0
    if waiting:
        yield counts()


@dataclass
class LanguageFilter:
    """Bloom filters of all languages, sliced by bit: a slot holds one bit for each language.

    One look at a trigram's two slots tells every language that has it.
    `chance` is the share of unknown trigrams that a language's bits let pass.
    """
    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(grams.astype(np.uint64))
        return (spread % SLOTS).astype(np.int64), ((spread >> np.uint64(32)) % SLOTS).astype(np.int64)

    @classmethod
    def build(cls, languages: list[str], known: list[np.ndarray]) -> LanguageFilter:
        slots = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
        chance = np.zeros(len(languages))
        for i, grams in enumerate(known):
            bit = np.uint64(1 << i % 64)
            for places in cls.places(grams):
                slots[i // 64, places] |= bit
            chance[i] = ((slots[i // 64] & bit) != 0).mean() ** 2
        return cls(languages, slots, chance)

    def shares(self, text: str) -> np.ndarray | None:
        """For each language the share of the text's trigrams that it has, less those let pass by chance."""
        grams = trigrams(text)
        if not len(grams):
            return None
        first, second = self.places(grams)
        hits = np.zeros(len(self.languages))
        for row, slots in enumerate(self.slots):
            masks = slots[first] & slots[second]
            for i in range(row * 64, min(len(hits), row * 64 + 64)):
                hits[i] = np.count_nonzero(masks & np.uint64(1 << i % 64))
        return np.clip((hits / len(grams) - self.chance) / (1 - self.chance), 0, 1)


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Count the trigrams of all `docs` with a `lang`, and keep those that belong to each language."""
    counts = (docs.filter("lang is not null and text is not null").select("lang", "text")
              .mapInPandas(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilter([], np.zeros((0, SLOTS), np.uint64), np.zeros(0))
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    rated = counts.withColumn("rate", F.col("n") / total[F.col("lang")]).filter(F.col("rate") >= FLOOR)
    highest = rated.groupBy("gram").agg(F.max("rate").alias("highest"))
    known = rated.join(highest, "gram").filter(F.col("rate") >= RELATIVE * F.col("highest")).select("lang", "gram").toPandas()
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    return LanguageFilter.build(languages, [known["gram"][known["lang"] == lang].to_numpy(np.int64) for lang in languages])


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Adds to each document `lang_pred` and `score`, the share of its trigrams that the language has.

    The language with the largest share wins, the commoner one of equals. A
    NULL text, and one without a letter, is `und` with score 0.
    """
    def run(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            shares = model.shares(text) if text and model.languages else None
            best = None if shares is None else int(np.argmax(shares))
            out.append(("und", 0.0) if best is None else (model.languages[best], float(shares[best])))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.withColumn("found", F.pandas_udf(run, "lang_pred string, score double")("text"))
