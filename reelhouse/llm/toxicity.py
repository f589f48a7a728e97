"""Toxicity scores from a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelhouse.llm.tables import text_of
from reelhouse.sources.warehouse import stored

#: A score from here on counts as toxic.
CUT = 0.3
#: Most labelled documents that a lexicon is learned from.
SAMPLE_ROWS = 20_000
#: An entry occurs in at least this share of the toxic documents, and so many times as often there as elsewhere.
MIN_SHARE, MIN_RATIO = 0.01, 20
SHORTEST, LONGEST = 3, 12
#: Entries within this distance of a document's heaviest one count as needed there.
NEARLY = 1.5

#: Letters of other scripts, digits and signs that are written for a Latin letter.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
}


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters occur."""

    def __missing__(self, code: int) -> str:
        base = [c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)]
        folded = "".join(LOOKALIKES.get(c, c if c.isalpha() else " ") for c in base)
        return self.setdefault(code, folded)


_folding = _Folding()


def fold(text: str) -> str:
    """Lower-case words in plain letters, each after one or more blanks.

    Accents go, look-alike characters become the letter they stand for (``l``
    and ``1`` both become ``i``), and everything else separates words.
    """
    return f" {text.lower().translate(_folding)} "


@dataclass(frozen=True)
class Lexicon:
    """Beginnings of folded words with their weights, exception phrases, and the evidence that reaches ``CUT``."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    cut: float = 1.0
    _automaton: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "exceptions": self.exceptions, "cut": self.cut, "_automaton": []}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)

    def _matcher(self) -> ahocorasick.Automaton:
        if not self._automaton:
            entries = {f" {w}": x for w, x in self.weights.items()}
            plain = ahocorasick.Automaton()
            for w, x in entries.items():
                plain.add_word(w, x)
            plain.make_automaton()
            for phrase in map(fold, self.exceptions):
                phrase = f" {' '.join(phrase.split())} "
                if entries:
                    entries[phrase] = entries.get(phrase, 0) - sum(x for _, x in plain.iter(phrase))
            both = ahocorasick.Automaton()
            for w, x in entries.items():
                both.add_word(w, x)
            both.make_automaton()
            self._automaton.append(both)
        return self._automaton[0]

    def heaviest(self, text: str) -> list[str]:
        """The entries in the text that weigh about as much as the heaviest one there."""
        folded = fold(text)
        found = {}
        for end, x in self._matcher().iter(folded):
            if x > 0:
                word = folded[folded.rfind(" ", 0, end) + 1 :].split(" ", 1)[0]
                found.update((w, x) for n in range(len(word) + 1) if self.weights.get(w := word[:n]) == x)
        return [w for w, x in found.items() if x >= max(found.values()) - NEARLY]

    def evidence(self, text: str) -> float:
        """Weights of all entries found, less those in exception phrases, by the root of the length in words."""
        if not self.weights:
            return 0.0
        folded = fold(text)
        found = sum(x for _, x in self._matcher().iter(folded))
        return max(found, 0.0) / math.sqrt(folded.count(" ")) if found else 0.0

    def score(self, text: str) -> float:
        """From 0 (no entry found, or no text) towards 1; ``CUT`` where the evidence reaches ``cut``."""
        return 1 - (1 - CUT) ** (self.evidence(text) / self.cut)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Column of scores; a null text scores as the empty one."""

    @pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return of(F.coalesce(text.cast("string"), F.lit("")))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """A lexicon from the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    At most ``sample_rows`` labels are used, chosen by a hash of their id.
    Entries are beginnings of words that occur far more often in toxic than in
    other documents, weighted by the log of that ratio; of those that begin
    alike the heaviest stays, and those that are far lighter than another one in
    every toxic document go. The cut lies midway between the toxic and the other documents, where
    fewest fall on the wrong side. Equal texts count once, null labels and ids
    not at all. Without toxic or without other documents the lexicon is empty
    and every score 0.
    """

    @pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({w for w in fold(t).split() if len(w) >= SHORTEST}) for t in texts])

    chosen = (
        labels.select(labels[id_col].alias("id"), labels["toxic"].cast("int").alias("toxic"))
        .where("id is not null and toxic is not null")
        .orderBy(F.xxhash64("id"), "toxic")
        .limit(sample_rows)
    )
    texts = docs.select(docs[id_col].alias("id"), text_of(docs, text_col).alias("text"))
    sample = stored(
        # No larger than the sample, whatever the size of the tables.
        texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("toxic").alias("toxic")),
        "labelled",
    )
    toxic, rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not toxic or toxic == rows:
        return Lexicon({}, tuple(exceptions))
    bad, good = F.sum("bad").alias("bad"), F.sum("good").alias("good")
    label = [F.col("toxic").alias("bad"), (1 - F.col("toxic")).alias("good")]
    starts = F.transform(
        F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))), lambda n: F.substring("word", F.lit(1), n)
    )
    ratio = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("good") + 0.5) / (rows - toxic + 1))
    found = (
        sample.select(*label, F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(bad, good)
        .select("bad", "good", F.explode(starts).alias("start"))
        .groupBy("start")
        .agg(bad, good)
        .where((F.col("bad") >= max(3, MIN_SHARE * toxic)) & (ratio >= MIN_RATIO))
        .select("start", F.log(ratio).alias("weight"))
        .collect()
    )
    weights: dict[str, float] = {}
    for x in sorted(found, key=lambda x: (-round(x.weight, 1), -len(x.start), x.start)):
        if not any(x.start.startswith(w) or w.startswith(x.start) for w in weights):
            weights[x.start] = x.weight
    first = Lexicon(weights, tuple(exceptions))
    heaviest = pandas_udf(lambda texts: pd.Series([first.heaviest(t) for t in texts], dtype="object"), "array<string>")
    needed = {x[0] for x in sample.where("toxic = 1").select(F.explode(heaviest("text"))).distinct().collect()}
    lexicon = Lexicon({w: x for w, x in weights.items() if w in needed}, tuple(exceptions))
    evidence = pandas_udf(lambda texts: pd.Series([lexicon.evidence(t) for t in texts], dtype="float64"), "double")
    seen = sorted(map(tuple, sample.select(evidence("text"), "toxic").collect()))
    wrong, best = rows - toxic, (math.inf, 1.0)
    for k, (value, is_toxic) in enumerate(seen):
        # Everything from this value on would be called toxic.
        if value > 0 and (k == 0 or seen[k - 1][0] < value):
            best = min(best, (wrong, (value + (seen[k - 1][0] if k else 0)) / 2))
        wrong += 1 if is_toxic else -1
    return Lexicon(lexicon.weights, tuple(exceptions), best[1])


def without_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``CUT``, all columns unchanged."""
    return docs.where(toxicity(docs[text_col], lexicon) < CUT)
