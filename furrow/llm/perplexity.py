"""Rejecting documents by the perplexity of a character n-gram model of their language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from furrow.llm.hashing import window_hashes, word_hashes
from furrow.llm.storage import stored

#: Characters of the longest n-grams. At 16 bits each they fill one 64-bit key.
ORDER = 4
#: Characters whose n-grams are counted together in a task.
SLICE = 1 << 20
#: Words of a repeated passage inside one text, and the limits of the base rules.
REPEAT_WORDS, LEAST_WORDS, MOST_REPEATED_PERCENT = 5, 10, 20
SYMBOLS, WHITE = "#*$%&|<>", " \t\n\r\x0b\x0c"
#: Texts with more symbols than this teach the model their words, but not their symbols.
MOST_SYMBOLS_PERCENT = 2
#: How far the band of log perplexities reaches below and above the quartiles, in interquartile
#: ranges, and the text length (in characters) below which it widens. Set on half of a labelled
#: sample: clean texts lie at most 2.8 ranges below; from 12 ranges above on hardly any more
#: of them stay, and no more junk does.
BAND_BELOW, BAND_ABOVE, SHORT_CHARACTERS = 4.0, 12.0, 300


class Level(NamedTuple):
    """The n-grams of one length: sorted hashes, log probabilities, log back-off weights."""

    hashes: np.ndarray
    scores: np.ndarray
    backoffs: np.ndarray


def _codes(text: str) -> np.ndarray:
    """16-bit numbers of the characters, after a margin of `ORDER - 1` spaces.

    Words have single spaces between them. A character's number is its code point; emoji take places in the private
    range, and the rare characters beyond the basic plane share the 2,048 places of surrogates.
    """
    padded = " " * (ORDER - 1) + " ".join(text.split())
    codes = np.frombuffer(padded.encode("utf-32-le", "replace"), dtype="<u4")
    if codes.max() > 0xFFFF:
        emoji = codes >> 12 == 0x1F
        codes = np.where(codes > 0xFFFF, np.where(emoji, 0xE000 | codes & 0xFFF, 0xD800 | codes & 0x7FF), codes)
    return codes.astype("uint64")


def _keys(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each character after the margin, packed with the last one lowest."""
    count = len(codes) - ORDER + 1
    keys = np.zeros(count, dtype="uint64")
    for at in range(ORDER - order, ORDER):
        keys = keys << np.uint64(16) | codes[at : at + count]
    return keys


def _slots(keys: np.ndarray, lang: str | None) -> np.ndarray:
    """64-bit hashes of n-grams."""
    mixed = (keys ^ np.uint64(xxh3_64_intdigest(repr(lang)))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """`lang, gram, n`: how often each n-gram of `ORDER` characters occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str | None, list[np.ndarray]] = {}
        sizes: dict[str | None, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                if not text or text.isspace():
                    continue
                codes = _codes(text)
                for first in range(0, len(codes) - ORDER + 1, SLICE):
                    keys = _keys(codes[first : first + SLICE + ORDER - 1], ORDER)
                    waiting.setdefault(lang, []).append(keys)
                    sizes[lang] = sizes.get(lang, 0) + len(keys)
                    if sizes[lang] >= SLICE:
                        yield counted_slice(lang, waiting.pop(lang))
                        sizes[lang] = 0
        for lang, keys in waiting.items():
            yield counted_slice(lang, keys)

    def counted_slice(lang: str | None, keys: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(keys), return_counts=True)
        columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view("int64")), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """`order, lang, gram, score, backoff` of the interpolated modified Kneser-Ney model.

    Shorter n-grams count the distinct characters before them instead of their occurrences. Each
    language and length has its own three discounts. `score` is the log probability of the last
    character after the others, `backoff` the log weight with which the n-gram, as a context,
    passes to the next shorter one.
    """
    levels = {ORDER: stored(counts, "ngram-counts")}
    for order in range(ORDER - 1, 0, -1):
        gram = F.col("gram").bitwiseAND((1 << 16 * order) - 1)
        levels[order] = levels[order + 1].groupBy("lang", gram.alias("gram")).agg(F.count("*").alias("n"))

    shorter, model = None, None
    for order in range(1, ORDER + 1):
        n = F.col("n")
        # One row per language, built from partial sums.
        figures = levels[order].groupBy(F.col("lang").alias("of_lang")).agg(
            F.count("*").alias("grams"), *[F.sum((n == k).cast("double")).alias(f"seen_{k}") for k in (1, 2, 3, 4)]
        )
        seen = [F.col(f"seen_{k}") for k in (1, 2, 3, 4)]
        share = seen[0] / F.greatest(seen[0] + 2 * seen[1], F.lit(1.0))
        discounts = [
            F.greatest(F.lit(0.1 * k), k - (k + 1) * share * F.coalesce(F.try_divide(seen[k], seen[k - 1]), F.lit(0.0)))
            for k in (1, 2, 3)
        ]
        discount = F.when(n == 1, discounts[0]).when(n == 2, discounts[1]).otherwise(discounts[2])
        level = (
            levels[order]
            .join(figures, F.col("lang").eqNullSafe(F.col("of_lang")))
            .withColumn("discount", F.least(discount, n - 0.05))
            .withColumn("context", F.shiftrightunsigned("gram", 16))
            .select("lang", "gram", "n", "discount", "context", "grams")
        )
        of_context = Window.partitionBy("lang", "context")
        level = level.withColumn("total", F.sum("n").over(of_context)).withColumn(
            "weight", F.sum("discount").over(of_context) / F.col("total")
        )
        if shorter is None:
            # One more character than were seen stands for all others.
            level = level.withColumn("below", 1 / (F.col("grams") + 1))
        else:
            tails = shorter.select("lang", F.col("gram").alias("tail"), F.col("p").alias("below"))
            tail = F.col("gram").bitwiseAND((1 << 16 * (order - 1)) - 1)
            level = level.withColumn("tail", tail).alias("l").join(
                tails.alias("t"), F.expr("l.tail = t.tail AND l.lang <=> t.lang")
            ).select("l.*", "below")
        level = stored(
            level.withColumn("p", (n - F.col("discount")) / F.col("total") + F.col("weight") * F.col("below")).select(
                "lang", "gram", "context", "p", "weight"
            ),
            "ngram-model",
        )
        scores = level.select(F.lit(order).alias("order"), "lang", "gram", F.log("p").alias("score"), F.lit(None).cast("double").alias("backoff"))
        weights = level.groupBy("lang", "context").agg(F.first("weight").alias("weight")).select(
            F.lit(order - 1).alias("order"), "lang", F.col("context").alias("gram"), F.lit(None).cast("double").alias("score"), F.log("weight").alias("backoff")
        )
        model = scores.union(weights) if model is None else model.union(scores).union(weights)
        shorter = level
    return model


def hash_arrays(model: DataFrame) -> list[Level]:
    """The model as sorted arrays, one `Level` for each n-gram length from 0.

    N-grams of all languages share the arrays, which grow with their number. Should two n-grams
    have the same 64-bit hash, the likelier one's score counts.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            keys, found = np.asarray(batch.column("gram")).view("uint64"), np.zeros(batch.num_rows, dtype="uint64")
            codes = np.asarray(langs.indices.fill_null(-1))
            for code, lang in [(-1, None), *enumerate(langs.dictionary.to_pylist())]:
                found[codes == code] = _slots(keys[codes == code], lang)
            columns = [batch.column("order"), pa.array(found.view("int64")), batch.column("score"), batch.column("backoff")]
            yield pa.RecordBatch.from_arrays(columns, ["order", "slot", "score", "backoff"])

    rows = (
        model.mapInArrow(slots, "order int, slot long, score double, backoff double")
        .groupBy("order", "slot")
        .agg(F.max("score").cast("float").alias("score"), F.max("backoff").cast("float").alias("backoff"))
        .toArrow()
    )
    order, slot, score, backoff = (rows[name].to_numpy() for name in ("order", "slot", "score", "backoff"))
    levels = []
    for length in range(ORDER + 1):
        at = np.flatnonzero(order == length)
        at = at[np.argsort(slot[at].view("uint64"))]
        levels.append(Level(slot[at].view("uint64"), score[at], np.nan_to_num(backoff[at])))
    return levels


def log_perplexity(text: str, lang: str | None, model: list[Level]) -> float | None:
    """Mean negative log probability of the text's characters; null for a text without words."""
    if text.isspace() or not text:
        return None
    codes = _codes(text)
    total, backoff = np.zeros(len(codes) - ORDER + 1), np.zeros(len(codes) - ORDER + 1)
    waiting = np.arange(len(total))
    for order in range(ORDER, 0, -1):
        at, found = _find(model[order].hashes, _slots(_keys(codes, order)[waiting], lang))
        scores = np.where(found, model[order].scores[at], np.nan) if len(model[order].scores) else np.full(len(waiting), np.nan)
        known = ~np.isnan(scores)
        total[waiting[known]] = scores[known] + backoff[waiting[known]]
        waiting = waiting[~known]
        if not len(waiting):
            break
        contexts = _keys(codes, order)[waiting] >> np.uint64(16)
        at, found = _find(model[order - 1].hashes, _slots(contexts, lang))
        if found.any():
            backoff[waiting] += np.where(found, model[order - 1].backoffs[at], 0)
    # A character never seen in the language is one of 65,536.
    total[waiting] = backoff[waiting] - 16 * np.log(2)
    return float(-total.mean())


def _find(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(hashes, wanted), max(0, len(hashes) - 1))
    return at, (hashes[at] == wanted if len(hashes) else np.zeros(len(wanted), dtype=bool))


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated passages."""
    words = text.encode("utf-8", "replace").split()
    characters = len(text) - sum(map(text.count, WHITE))
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line.strip(WHITE):
            repeated_lines += line in seen
            seen.add(line)
    windows = window_hashes(word_hashes(words), REPEAT_WORDS)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1) if len(windows) else np.empty(0, dtype=int)
    size = len(words) + 1
    covered = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + REPEAT_WORDS, minlength=size)) > 0
    return len(words), characters, sum(map(text.count, SYMBOLS)), repeated_lines, int(covered.sum())


def _half_of(lang: str, half: Column) -> Column:
    """The name of the model of a language that is counted over one half of the texts."""
    return F.concat(half.cast("string"), F.coalesce(F.concat(F.lit(" "), lang), F.lit("")))


def quality(docs: DataFrame) -> DataFrame:
    """Judge every document by base rules and by the perplexity band of its language.

    Returns `doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, log_perplexity` and `row`, a hash of id, language and text that finds the row again.

    The texts are split by hash into two halves, copies together, and each half is scored by the
    model of the other, so that no text vouches for itself. Texts full of symbols are counted
    without these, since junk would else make junk likely. A language's band reaches `BAND_BELOW` and
    `BAND_ABOVE` interquartile ranges beyond the quartiles of its documents that pass the base rules,
    and is wider for short texts, whose perplexity varies more. Text below the band strings
    together the commonest words, text above it is not of the language. Texts without a language form one of their own. A null text has no words and
    fails; rows that are repeated are judged alike; other columns are ignored.
    """
    docs = docs.select("doc_id", "lang", "text", F.xxhash64("doc_id", "lang", "text").alias("row"))
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    symbols = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    taught = F.when(100 * symbols <= MOST_SYMBOLS_PERCENT * F.length("text"), F.col("text")).otherwise(F.translate("text", SYMBOLS, ""))
    counted = docs.select(_half_of("lang", half).alias("lang"), taught.alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(hash_arrays(kneser_ney(ngram_counts(counted))))
    docs = docs.withColumn("model", _half_of("lang", 1 - half))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            models = batch.column("model").to_pylist()
            rows = [(*base_counts(text), log_perplexity(text, name, shared.value)) for text, name in zip(texts, models)]
            columns = map(pa.array, zip(*rows), [pa.int64()] * 5 + [pa.float64()])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, ("doc_id", "lang", "row")), *columns], ["doc_id", "lang", "row", *names]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in names[:5])
    judged = stored(docs.mapInArrow(judge, f"doc_id {kind}, lang string, row long, {counts}, log_perplexity double"), "quality")
    shared.unpersist()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1_000)
    bands = judged.where(~failed).groupBy(F.col("lang").alias("of_lang")).agg(quartiles.alias("q"))
    return (
        judged.join(bands, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & _inside("log_perplexity", "q", "word_chars"))
        .select("doc_id", *names[:5], "base_failed", "kept", "log_perplexity", "row")
    )


def _inside(value: str, quartiles: str, characters: str) -> Column:
    low, high = F.element_at(quartiles, 1), F.element_at(quartiles, 3)
    # With few or equal documents the range is near zero; a fiftieth is the least that matters.
    spread = F.greatest(high - low, F.lit(0.02)) * F.sqrt(1 + SHORT_CHARACTERS / F.greatest(F.col(characters), F.lit(1)))
    return F.col(value).between(low - BAND_BELOW * spread, high + BAND_ABOVE * spread)
