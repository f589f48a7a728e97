"""Quality scores by naive Bayes support vectors over indicators of n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelhouse.llm.tables import text_of
from reelhouse.sources.warehouse import stored

#: A score from here on counts as good.
CUT = 0.3
#: Most labelled documents that a model is fitted to.
SAMPLE_ROWS = 20_000
#: N-grams are told apart by so many bits of their hash.
FEATURE_BITS = 18
#: One labelled document in so many sets the scale of the scores instead of the weights.
SCALING_SHARE = 5

TOKENS = re.compile(r"\w+|[^\w\s]+")
#: Tokens that a worker remembers.
CACHED_TOKENS = 1_000_000


class _Tokens(dict):
    """Hash of a lower-cased token, and of its shape: letter case of words, other tokens as they are."""

    def __missing__(self, token: str) -> tuple[int, int]:
        if token[0].isalnum():
            cased = token.upper() != token.lower()
            shape = "A" if cased and token.isupper() and len(token) > 1 else "Aa" if token[0].isupper() else "a" if cased else "0"
        else:
            shape = token
        pair = (xxhash.xxh32_intdigest(token.lower()), xxhash.xxh32_intdigest("shape " + shape))
        return self.setdefault(token, pair)


_tokens = _Tokens()


def _ngrams(ids: np.ndarray, most: int, salt: int) -> list[np.ndarray]:
    """Hashes of all runs of one to ``most`` successive ids."""
    found, run = [], np.full(len(ids), salt, np.uint64)
    for n in range(most):
        run = (run[: len(ids) - n] ^ ids[n:]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
        found.append(run)
    return found


def indicators(text: str, bits: int = FEATURE_BITS) -> np.ndarray:
    """The n-grams that occur in a text, as sorted distinct numbers below ``2 ** bits``.

    Taken are one and two successive tokens (words and runs of signs, in lower
    case) and up to three successive shapes. A shape tells a word's letter case
    and whether the same word stood up to two words before, so texts
    that repeat themselves look alike whatever they repeat.
    """
    if len(_tokens) > CACHED_TOKENS:
        _tokens.clear()
    found = TOKENS.findall(text)
    if not found:
        return np.zeros(0, np.int32)
    ids, shapes = np.array([_tokens[t] for t in found], np.uint64).T
    again = np.zeros(len(ids), np.uint64)
    for back in (2, 1):
        again[back:][ids[back:] == ids[:-back]] = back
    runs = np.concatenate(_ngrams(ids, 2, 1) + _ngrams(shapes + again, 3, 2))
    return np.unique(runs >> np.uint64(64 - bits)).astype(np.int32)


def log_count_ratios(features: list[np.ndarray], good: np.ndarray, size: int) -> np.ndarray:
    """For each n-gram, the log of how much larger its share of good documents' indicators is than of the others'."""
    counts = [np.ones(size) + sum_of([f for f, g in zip(features, good) if g == side], size) for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def sum_of(features: list[np.ndarray], size: int) -> np.ndarray:
    return np.bincount(np.concatenate([np.zeros(0, np.int32), *features]), minlength=size)


def fit_hinge(
    features: list[np.ndarray],
    ratios: np.ndarray,
    good: np.ndarray,
    cost: float = 1.0,
    rounds: int = 40,
    tolerance: float = 1e-3,
    seed: int = 3,
) -> np.ndarray:
    """Weights of a linear hinge-loss model, by dual coordinate descent.

    A document's features are the ratios of the n-grams that it has, scaled to
    length 1. Each step solves the dual problem for one document exactly; the
    costs of the two sides are balanced. Documents that a round moves by less than
    ``tolerance`` are passed over until the others are settled. The last weight is the constant's.
    """
    rows = [ratios[f] for f in features]
    rows = [r / max(np.sqrt(r @ r), 1e-12) for r in rows]
    sign = np.where(good, 1.0, -1.0)
    most = cost * np.where(good, len(good) / (2 * max(good.sum(), 1)), len(good) / (2 * max((~good).sum(), 1)))
    alpha, weights = np.zeros(len(rows)), np.zeros(len(ratios) + 1)
    rng = np.random.default_rng(seed)
    active, everything = np.arange(len(rows)), True
    for _ in range(rounds):
        moving = []
        for k in rng.permutation(active).tolist():
            f, r, y = features[k], rows[k], sign[k]
            slope = y * (weights[f] @ r + weights[-1]) - 1
            new = min(max(alpha[k] - slope / 2, 0.0), most[k])  # 2: length 1, and 1 for the constant
            step = new - alpha[k]
            if step:
                weights[f] += step * y * r
                weights[-1] += step * y
                alpha[k] = new
                if abs(step) > tolerance * cost:
                    moving.append(k)
        if not moving and everything:
            break
        active, everything = (np.array(moving), False) if moving else (np.arange(len(rows)), True)
    return weights


def fit_scale(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """(slope, shift) of the logistic curve from margins to the chance of being good, each side weighing the same."""
    slope, shift = 1.0, 0.0
    sides = good.sum(), (~good).sum()
    if not min(sides):
        return slope, shift
    target = np.where(good, (sides[0] + 1) / (sides[0] + 2), 1 / (sides[1] + 2))
    weight = np.where(good, 0.5 / sides[0], 0.5 / sides[1])
    x = np.stack([margins, np.ones(len(margins))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-6 * np.eye(2), x @ (weight * (target - p)))
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        slope, shift = slope + step[0], shift + step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(slope), float(shift)


@dataclass(frozen=True)
class QualityModel:
    """Weight of each n-gram before the text's features are scaled to length 1, the ratios that scale them, and the curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        r = self.ratios[features]
        length = float(np.sqrt(r @ r))
        return float(self.weights[features] @ r) / max(length, 1e-12) + float(self.weights[-1])

    def score(self, text: str) -> float:
        """From 0 to 1, higher for better texts; the empty text gets what the constant alone says."""
        at = self.slope * self.margin(indicators(text, len(self.ratios).bit_length() - 1)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


def fit(features: list[np.ndarray], good: np.ndarray, bits: int = FEATURE_BITS) -> QualityModel:
    """A model of labelled indicator lists; every ``SCALING_SHARE``-th document only sets the scale of the scores.

    Without labels, or with labels of one side only, every text scores 1, or 0 if all are poor.
    """
    size = 1 << bits
    if len(good) == 0 or good.all() or not good.any():
        return QualityModel(np.zeros(size), np.zeros(size + 1), 0.0, 30.0 if len(good) == 0 or good.all() else -30.0)
    scaling = np.zeros(len(good), bool)
    for side in (True, False):
        scaling[np.flatnonzero(good == side)[::SCALING_SHARE][1:]] = True
    fitted = np.flatnonzero(~scaling).tolist()
    ratios = log_count_ratios([features[k] for k in fitted], good[fitted], size)
    weights = fit_hinge([features[k] for k in fitted], ratios, good[fitted])
    model = QualityModel(ratios, weights)
    # Few labels leave none aside on one side; the fitted documents then set the scale as well.
    judged = np.flatnonzero(scaling) if min(good[scaling].sum(), (~good[scaling]).sum()) >= 10 else np.arange(len(good))
    return QualityModel(ratios, weights, *fit_scale(np.array([model.margin(features[k]) for k in judged]), good[judged]))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    bits: int = FEATURE_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """A model from the documents that ``labels`` marks as good (``quality`` 1) or not (0).

    At most ``sample_rows`` labels are used, chosen by a hash of their id. Equal
    texts count once and are good if any of them is; null labels and ids don't
    count, and a null text is empty. N-grams are found where the texts are, and
    one task fits the model to the sample.
    """

    @pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([indicators(t, bits) for t in texts], dtype="object")

    def fit_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(np.asarray(f), g) for batch in batches for f, g in zip(batch["features"], batch["good"])]
        model = fit([f for f, _ in rows], np.array([g for _, g in rows], bool), bits)
        yield pd.DataFrame(
            {
                "ratios": [model.ratios.tobytes()],
                "weights": [model.weights.tobytes()],
                "slope": [model.slope],
                "shift": [model.shift],
            }
        )

    chosen = (
        labels.select(labels[id_col].alias("id"), labels["quality"].cast("int").alias("good"))
        .where("id is not null and good is not null")
        .orderBy(F.xxhash64("id"), "good")
        .limit(sample_rows)
    )
    texts = docs.select(docs[id_col].alias("id"), text_of(docs, text_col).alias("text"))
    sample = stored(
        # No larger than the sample, whatever the size of the tables.
        texts.join(F.broadcast(chosen), "id")
        .groupBy("text")
        .agg(F.max("good").alias("good"))
        .select(F.xxhash64("text").alias("place"), found("text").alias("features"), (F.col("good") > 0).alias("good")),
        "labelled",
    )
    schema = "ratios binary, weights binary, slope double, shift double"
    x = sample.repartition(1).sortWithinPartitions("place").drop("place").mapInPandas(fit_sample, schema).first()
    if x is None:
        return fit([], np.zeros(0, bool), bits)
    return QualityModel(np.frombuffer(x["ratios"]), np.frombuffer(x["weights"]), x["slope"], x["shift"])


def quality(text: Column, model: QualityModel) -> Column:
    """Column of scores; a null text scores as the empty one."""

    @pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return of(F.coalesce(text.cast("string"), F.lit("")))


def without_poor(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``CUT``, all columns unchanged."""
    return docs.where(quality(docs[text_col], model) >= CUT)
