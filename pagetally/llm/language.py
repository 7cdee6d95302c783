"""Language identification with character language models.

Every language has an interpolated Kneser-Ney model of the characters in its words, all in
shared sorted arrays of hashes: a hash stands for a character with the characters before it,
and its row has the log probability in each language. A text gets the language in which its
letters have the lowest cross-entropy. Texts that no language explains about as well as its
own texts are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.common import WHITE
from pagetally.llm.hashing import mixed

#: Words remembered per task; beyond it, the memory starts afresh.
REMEMBERED = 400_000
#: Longer words aren't remembered: in text with few spaces, they are nearly whole texts.
LONGEST = 32
#: What a character no language has seen costs: one of so many.
_CHARACTERS = 2 ** 14
#: Short texts are judged as if so many further characters had the language's usual cost.
_SHRINK = 60


def letters(word: str) -> str:
    return "".join(filter(str.isalpha, word.lower()))


def _grams(words: list[str], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each letter and word end: the number of its word; and for each length up to
    ``order`` a hash of the so many characters that end there."""
    sizes = np.array([len(w) + order for w in words], np.int64)
    pad = "\x02" * (order - 1)
    codes = np.frombuffer("".join([f"{pad}{w}\x03" for w in words]).encode("utf-32-le"), "<u4").astype(np.uint64)
    first = np.cumsum(sizes) - sizes
    at = np.ones(len(codes), bool)
    for k in range(order - 1):
        at[first + k] = False
    at, out, whole = np.flatnonzero(at), [], np.zeros(len(codes), np.uint64)
    for k in range(order):
        # The character k places back, mixed into the hash of those after it.
        whole[k:] = mixed(whole[k:] ^ (codes[:len(codes) - k] + np.uint64((k + 1) << 32)))
        out.append(whole[at])
    before = np.zeros(len(codes), np.uint64)
    contexts = [np.zeros(len(at), np.uint64)]
    for k in range(1, order):
        before[k:] = mixed(before[k:] ^ (codes[:len(codes) - k] + np.uint64((k + 1) << 40)))
        contexts.append(before[at])
    return np.repeat(np.arange(len(words)), sizes - order + 1), [out, contexts]


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


@dataclass
class LanguageModels:
    """``languages`` in order; per length the sorted hashes with their log probabilities,
    and those of contexts with the log weight of what lies beyond them; and the highest
    cross-entropy that each language accepts."""

    languages: list[str]
    order: int
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    usual: np.ndarray | None = None
    accepted: np.ndarray | None = None

    def costs(self, words: list[str]) -> np.ndarray:
        """For each word: minus log probability in every language, then its characters."""
        word, (grams, contexts) = _grams(words, self.order)
        total = np.zeros((len(word), len(self.languages)), np.float32)
        open_ = np.arange(len(word))
        for k in range(self.order - 1, -1, -1):
            at, found = _find(self.grams[k][0], grams[k][open_])
            total[open_[found]] += self.grams[k][1][at[found]]
            open_ = open_[~found]
            at, found = _find(self.contexts[k][0], contexts[k][open_])
            total[open_[found]] += self.contexts[k][1][at[found]]
        total[open_] -= np.log(_CHARACTERS)
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        first = np.searchsorted(word, np.arange(len(words)))
        if len(words):
            out[:, :-1] = -np.add.reduceat(total, first)
            out[:, -1] = np.diff(np.append(first, len(word)))
        return out


def fit_models(counts: list[tuple[str, str, int]], order: int = 5) -> LanguageModels:
    """Models from ``(language, word, count)`` rows."""
    languages = sorted({x[0] for x in counts})
    models = LanguageModels(languages, order)
    words = sorted({w for _, x, _ in counts if (w := letters(x))})
    place = {w: i for i, w in enumerate(words)}
    weight = np.zeros((len(languages), len(words)), np.int64)
    for language, word, n in counts:
        if (w := letters(word)) in place:
            weight[languages.index(language), place[w]] += n
    word, (grams, contexts) = _grams(words, order)
    # Per language and length: counts of different characters-in-context and where each stands.
    tables = []
    for own in weight:
        at = np.flatnonzero(own[word])
        per_length, amounts = [None] * order, own[word[at]]
        for k in range(order - 1, -1, -1):
            keys, first, group = np.unique(grams[k][at], return_index=True, return_inverse=True)
            n = np.bincount(group, amounts, len(keys))
            per_length[k] = keys, n
            # Shorter ones count by how many different characters precede them.
            at, amounts = at[first], np.ones(len(keys))
            keys_context, group = np.unique(contexts[k][at], return_inverse=True)
            total, kinds = np.bincount(group, n, len(keys_context)), np.bincount(group, minlength=len(keys_context))
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            per_length[k] += (keys_context, np.log(discount * kinds / total), (n - discount) / total[group])
        tables.append(per_length)
    for k in range(order):
        keys, first = np.unique(grams[k], return_index=True)
        context_keys = np.unique(contexts[k])
        weights = np.zeros((len(context_keys), len(languages)), np.float32)
        values = np.empty((len(keys), len(languages)), np.float32)
        shorter = np.full((len(keys), len(languages)), -np.log(_CHARACTERS))
        if k:
            shorter = models.grams[k - 1][1][np.searchsorted(models.grams[k - 1][0], grams[k - 1][first])]
        for i, per_length in enumerate(tables):
            own, _, own_contexts, beyond, direct = per_length[k]
            weights[np.searchsorted(context_keys, own_contexts), i] = beyond
            at, found = _find(own, keys)
            below = weights[np.searchsorted(context_keys, contexts[k][first]), i] + shorter[:, i]
            values[:, i] = np.logaddexp(np.where(found, np.log(np.append(direct, 1)[at]), -np.inf), below)
        models.grams.append((keys, values))
        models.contexts.append((context_keys, weights))
    return models


def train(docs: DataFrame, sample: int = 400, order: int = 5, slack: float = 0.25) -> LanguageModels:
    """Models of the languages in ``lang``, from about ``sample`` texts of each.

    Texts are chosen by a hash of their id, whole, and at most seven tenths of a language's
    texts, so the models' size doesn't follow the corpus; as many others, or what is left,
    serve for calibration. A language accepts cross-entropies up to that of its worst
    calibration text and ``slack`` times more. Rows without language or text are left out.
    """
    docs = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModels([], order)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 31)) / F.lit(2.0 ** 31)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(0.7, sample / n))])[F.col("lang")]
    words = (docs.where(draw < share).select("lang", F.explode(F.split("text", WHITE)).alias("word"))
             .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    models = fit_models([(r.lang, r.word, r.n) for r in words.collect()], order)
    if not models.languages:
        return models
    held = (docs.where((draw >= share) & (draw < share * 2)).select("lang", costs(models)("text").alias("c"))
            .where((F.col("c.characters") > 0) & (F.col("c.lang") == F.col("lang")))
            .select("lang", "c.characters", "c.cross_entropy").collect())
    models.usual, models.accepted = np.zeros(len(models.languages)), np.full(len(models.languages), np.inf)
    for i, name in enumerate(models.languages):
        if own := np.array([(r.characters, r.cross_entropy) for r in held if r.lang == name]).T.tolist():
            n, entropy = map(np.array, own)
            models.usual[i] = entropy.mean()
            models.accepted[i] = (1 + slack) * ((entropy * n + models.usual[i] * _SHRINK) / (n + _SHRINK)).max()
    return models


def costs(models: LanguageModels):
    """A column function from a text to ``lang`` with the lowest cross-entropy, a ``score``
    from 0 to 1 for how clearly it leads, ``characters`` judged, the ``cross_entropy`` and
    that ``judged`` against what the language accepts."""
    remembered: dict[str, bytes | None] = {}
    width = len(models.languages) + 1

    @F.arrow_udf("lang string, score double, characters long, cross_entropy double, judged double, rejected boolean")
    def run(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), width))
        for row, text in enumerate(texts):
            words = (text.as_py() or "").split()
            if len(remembered) > REMEMBERED:
                remembered.clear()
            found = list(map(remembered.get, words))
            if None in found:
                new = list({w for w, x in zip(words, found) if x is None})
                plain = [letters(w) for w in new]
                some = [w for w in plain if w]
                values = iter(models.costs(some)) if some and width > 1 else iter([np.zeros(width, np.float32)] * len(some))
                for w, own in zip(new, plain):
                    remembered[w] = next(values).tobytes() if own else bytes(4 * width)
                found = list(map(remembered.get, words))
                for w in new:
                    if len(w) > LONGEST:
                        del remembered[w]
            if found:
                totals[row] = np.frombuffer(b"".join(found), np.float32).reshape(-1, width).sum(0, np.float64)
        n = totals[:, -1]
        if width == 1:
            best, entropy, score, judged, limit = np.zeros(len(n), int), n * 0, n * 0, n * 0, np.inf
        else:
            each = totals[:, :-1] / np.maximum(n, 1)[:, None]
            best = each.argmin(1)
            entropy = each[np.arange(len(n)), best]
            score = 1 / np.exp(-(each - entropy[:, None]) * np.minimum(n, 50)[:, None]).sum(1)
            usual = models.usual[best] if models.usual is not None else entropy
            judged = (entropy * n + usual * _SHRINK) / (n + _SHRINK)
            limit = models.accepted[best] if models.accepted is not None else np.inf
        none = (n == 0) | (width == 1)
        names = [None if x else models.languages[b] for x, b in zip(none, best)]
        return pa.StructArray.from_arrays([
            pa.array(["und" if x is None else x for x in names], pa.string()), pa.array(np.where(none, 0.0, score)),
            pa.array(n.astype(np.int64)), pa.array(entropy.astype(float)), pa.array(judged.astype(float)),
            pa.array(none | (judged > limit))],
            names=["lang", "score", "characters", "cross_entropy", "judged", "rejected"])
    return run


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, which replace columns of those
    names.

    A text that is null or has no letter gets ``und``, score 0, and is rejected, as is every
    text when there was no labelled text to learn from. Of equally good languages the first
    in alphabetical order wins. Texts count whole.
    """
    return (docs.withColumn("_language", costs(models)(F.col(text).cast("string")))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score"),
                          "rejected": F.col("_language.rejected")}).drop("_language"))
