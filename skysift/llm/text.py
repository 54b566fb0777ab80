"""Words, characters and statistics of texts, as NumPy arrays for use inside tasks."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.plans.common import materialize
from skysift.sources.tables import read_table

#: Words are runs of bytes outside these six; bytes.split() parts at exactly them.
WHITE = b" \t\n\r\x0b\x0c"
MIX = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 100_000

# Letters and numbers that Unicode 16 added, missing from older tables of the Python library.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
    (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
    (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
OTHER, LETTER, NUMBER, SPACE = range(4)


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand at most a thousand texts at a time to Python, since single ones can be long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= 1000:
        spark.conf.set(key, "1000")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of tables."""
    small_batches(spark)
    return read_table(spark, folder, "documents", ["doc_id", "text"])


def fold(modulus: int):
    """A document's fold: the CRC-32 of its id, written as text, modulo `modulus` (NULL ids: as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit of the result depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words; none when there are fewer words."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = words[:count].copy()
    for i in range(1, size):
        total *= MIX
        total += words[i:i + count]
    return mix(total)


def codepoints(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACE for each code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    table[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85]] = SPACE
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first:last + 1] = kind
    return table


STATISTICS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters that are one of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word runs that the text holds more than once",
    "n_lines": "lines with a word",
    "n_distinct": "distinct words",
    "n_upper": "capitals A-Z",
    "n_digits": "digits 0-9",
    "n_marks": "exclamation and question marks",
}
STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)


def _count(raw: bytes, wanted: bytes) -> int:
    return len(raw) - len(raw.translate(None, wanted))


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts that STATISTICS names, of one whole text (NULL counts as empty)."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    runs = shingle_hashes(hash_words(words), 3)
    repeated = 0
    if len(runs) > 1:
        order = np.argsort(runs)
        ranked = runs[order]
        same = ranked[1:] == ranked[:-1]
        if same.any():
            often = np.zeros(len(runs) + 1, bool)
            often[1:-1] = same
            often[:-2] |= same
            covered = np.zeros(len(words), bool)
            at = order[often[:-1]]
            for i in range(3):
                covered[at + i] = True
            repeated = int(covered.sum())
    return (len(words), len(text) - _count(raw, WHITE), _count(raw, b"#*$%&|<>"), len(lines) - len(set(lines)), repeated,
            len(lines), len(set(words)), _count(raw, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _count(raw, b"0123456789"),
            _count(raw, b"!?"))


RATES = ["word_length", "symbol_rate", "repeated_line_rate", "repeated_word_rate", "distinct_word_rate", "capital_rate",
         "digit_rate", "mark_rate", "words_per_line", "words"]


def rates(counts=F.col):
    """The RATES of a text as Spark columns over its STATISTICS; an empty text has zeros."""
    def over(part, whole):
        return counts(part) / F.greatest(counts(whole), F.lit(1))
    return {
        "word_length": over("word_chars", "n_words"),
        "symbol_rate": over("n_symbols", "word_chars"),
        "repeated_line_rate": over("n_dup_lines", "n_lines"),
        "repeated_word_rate": over("n_repeat_words", "n_words"),
        "distinct_word_rate": over("n_distinct", "n_words"),
        "capital_rate": over("n_upper", "word_chars"),
        "digit_rate": over("n_digits", "word_chars"),
        "mark_rate": over("n_marks", "n_words"),
        "words_per_line": over("n_words", "n_lines"),
        "words": counts("n_words").cast("double"),
    }


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores added until `frame` has no such column."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def with_statistics(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a struct of the STATISTICS of each whole text, and the struct's name."""
    def measure(texts: pa.Array) -> pa.Array:
        counts = np.array([statistics(text.as_py()) for text in texts], np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in counts.T], list(STATISTICS))

    name = free_name(docs, "statistics")
    # Declared nondeterministic, or a filter on the counts would measure every text once more.
    return docs.withColumn(name, F.arrow_udf(measure, STATISTICS_TYPE).asNondeterministic()("text")), name


def stored_statistics(docs: DataFrame) -> tuple[DataFrame, str]:
    """The ids and STATISTICS of `docs`, written once so that models can be fitted on them in several passes."""
    measured, name = with_statistics(docs.select("doc_id", "text"))
    return materialize(docs.sparkSession, measured.select("doc_id", name), "statistics"), name


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with a quality label; contradicting and missing labels are left out."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most"))
    return labels.filter("doc_id is not null and quality = most").select("doc_id", "quality")


def bounded_sample(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """About `limit` rows, or all if there are fewer, chosen by a hash of `doc_id`."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(share * (1 << 20)))


def split_by_ids(docs: DataFrame, ids: DataFrame, bits: int = 1 << 24) -> tuple[DataFrame, DataFrame]:
    """`docs` that may have a `doc_id` of `ids`, and those that surely don't, without moving a text.

    A joining step then shuffles only the first part. The ids are marked in a
    bitmap of fixed size, of which at most `bits` / 64 rows reach the driver.
    The fuller it is, the more other documents the first part holds; nothing
    else changes. Rows without an id are always in the second part.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits))
    marked = ids.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("marks")).toPandas()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[marked["place"].to_numpy(np.int64)] = marked["marks"]

    def run(slots: pd.Series) -> pd.Series:
        return pd.Series((bitmap[slots // 64] >> (slots % 64).to_numpy()) & 1 == 1)

    among = F.col("doc_id").isNotNull() & F.pandas_udf(run, "boolean")(slot)
    return docs.filter(among), docs.filter(~among)
