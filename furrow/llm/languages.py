"""Telling the language of a text by how few phrases of known texts it takes to write it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled text to learn a language from: so many documents, and of these so many passages.
SAMPLE_TEXTS, SAMPLE_PASSAGES, PASSAGE_CHARACTERS = 400, 150, 200
#: Bits for a character that a language's sample lacks: any code point.
UNKNOWN_BITS = 21
#: Words whose costs a worker remembers, and the longest that it does.
MOST_WORDS, LONGEST_WORD = 600_000, 50
#: Words of one text that are looked up together.
STEP = 5_000
UNDETERMINED = "und"

Samples = tuple[tuple[str, str], ...]


def learn(labelled: DataFrame) -> Samples:
    """Pairs of language and sample text from `lang, text`, in the order of the languages.

    A sample holds at most `SAMPLE_PASSAGES` passages of `PASSAGE_CHARACTERS` from about
    `SAMPLE_TEXTS` distinct texts, both chosen by hash, so reruns agree and copies count once. Rows
    with a null are ignored. The driver gets this bounded sample of each language and nothing else.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text", (F.pmod(F.xxhash64("text"), F.lit(1 << 31)) / (1 << 31)).alias("hash")
    )
    counts = known.groupBy("lang").agg(F.approx_count_distinct("hash")).collect()
    if not counts:
        return ()
    shares = F.create_map(*[F.lit(x) for lang, texts in counts for x in (lang, SAMPLE_TEXTS / max(texts, 1))])
    chosen = known.where(F.col("hash") < F.element_at(shares, F.col("lang"))).dropDuplicates(["lang", "hash"])
    passage = F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}"), F.lit(0)))
    passages = chosen.select("lang", passage.alias("passage")).where(F.col("passage").rlike(r"\p{L}")).distinct()
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    rows = passages.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE_PASSAGES).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: (row.lang, row.place)):
        samples.setdefault(row.lang, []).append(row.passage)
    return tuple((lang, " ".join(parts)) for lang, parts in samples.items())


def detect(docs: DataFrame, samples: Samples) -> DataFrame:
    """Add `lang_pred` and `score` to each row of `docs`, judging by the whole `text` alone.

    A text is cut into the longest phrases that stand somewhere in a language's sample, word by
    word. A phrase costs the bits that number its places there, so that large samples have no
    advantage; the language with the lowest sum wins, ties to the first by name. `score` is the
    share by which the next language costs more (1 where there is none). A text that is null or
    has no letters is `und` with score 0; so is every text where nothing was learnt. Repeated rows are
    judged alike; columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    kept = [name for name in docs.columns if name not in ("lang_pred", "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = word_costs(shared.value)
        for batch in batches:
            found = [costs.judge(text) for text in batch.column("text").to_pylist()]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *new], [*kept, "lang_pred", "score"])

    rows = docs.select(*kept)
    schema = rows.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(judge, schema)


def _words(text: str) -> list[str]:
    """Runs of letters in lower case."""
    if text.isalpha():
        return [text.lower()]
    return "".join(letter if letter.isalpha() else " " for letter in text.lower()).split()


def suffix_automaton(text: str) -> dict:
    """The root of an automaton that reads every part of `text` and nothing else.

    A state is a dictionary from the next character to the next state.
    """
    states, links, lengths, last = [{}], [-1], [0], 0
    for letter in text:
        new = len(states)
        states.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and letter not in states[at]:
            states[at][letter] = new
            at = links[at]
        if at >= 0:
            after = states[at][letter]
            if lengths[after] > lengths[at] + 1:
                # Only the shorter of the parts that end in this state also end here: split it.
                states.append(dict(states[after]))
                links.append(links[after])
                lengths.append(lengths[at] + 1)
                links[after] = split = len(states) - 1
                while at >= 0 and states[at].get(letter) == after:
                    states[at][letter] = split
                    at = links[at]
                after = split
            links[new] = after
        last = new
    for state in states:
        for letter, after in state.items():
            state[letter] = states[after]
    return states[0]


def phrases(text: str, automaton: dict) -> tuple[int, int]:
    """How many longest matches it takes to write `text`, and its characters that never match."""
    found, unknown, state = 0, 0, automaton
    for letter in text:
        if letter in state:
            state = state[letter]
            continue
        found += state is not automaton
        unknown += letter not in automaton
        state = automaton.get(letter, automaton)
    return found + (state is not automaton), unknown


class WordCosts:
    """The bits that a text costs in each language, with a memory of the words met before."""

    def __init__(self, samples: Samples) -> None:
        self.languages = [lang for lang, _ in samples]
        texts = [f" {' '.join(_words(text))} " for _, text in samples]
        self.automata = [(suffix_automaton(text), math.log2(len(text))) for text in texts]
        self.places: dict[str, int] = {}
        self.costs = np.zeros((MOST_WORDS, len(samples)))

    def _cost(self, written: str) -> list[float]:
        """Costs of what stands between spaces; zero without letters."""
        words = [f" {word} " for word in _words(written)]
        costs = []
        for automaton, bits in self.automata:
            cost = 0.0
            for word in words:
                found, unknown = phrases(word, automaton)
                cost += found * bits + unknown * UNKNOWN_BITS
            costs.append(cost)
        return costs

    def _remembered(self, words: list[str]) -> np.ndarray:
        if len(self.places) + len(words) > MOST_WORDS:
            # Common words are met early, so the older half is the one worth keeping.
            self.places = dict(islice(self.places.items(), MOST_WORDS // 2))
        if new := set(words).difference(self.places):
            first = len(self.places)
            self.costs[first : first + len(new)] = list(map(self._cost, new))
            self.places.update(zip(new, range(first, first + len(new))))
        return self.costs[list(map(self.places.__getitem__, words))].sum(axis=0)

    def judge(self, text: str | None) -> tuple[str, float]:
        words = (text or "").split()
        short = [word for word in words if len(word) <= LONGEST_WORD]
        total = sum((self._cost(word) for word in words if len(word) > LONGEST_WORD), np.zeros(len(self.languages)))
        for first in range(0, len(short), STEP):
            total += self._remembered(short[first : first + STEP])
        if not total.any():
            return UNDETERMINED, 0.0
        best = int(total.argmin())
        others = np.delete(total, best)
        return self.languages[best], float(1 - total[best] / others.min()) if len(others) else 1.0


@lru_cache(maxsize=1)
def word_costs(samples: Samples) -> WordCosts:
    """This worker's costs for these samples; tasks that follow find their words known."""
    return WordCosts(samples)
