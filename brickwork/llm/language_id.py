"""Language identification with character language models.

One interpolated Kneser-Ney model per language, over runs of letters. The n-gram counts cover
all documents to learn from and are summed by Spark. The models are sorted arrays of hashed
n-grams with one column per language, so one search serves all of them. A text gets the
language of the lowest cross-entropy per character. Each model also knows how high that
usually is and how much it varies, which tells texts in none of the languages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.llm.common import blocks

ORDER = 4
# A character takes 16 bits of an n-gram's 64; those beyond are folded into them.
_BITS = 16
_MASKS = [(1 << _BITS * n) - 1 for n in range(ORDER + 1)]
# Unseen characters share the lowest order's leftover mass evenly with this many others.
ALPHABET = 1 << _BITS
WORKER_WORDS = 300_000
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> Iterator[list[str]]:
    """Lower-cased runs of letters, a bounded part of the text at a time.

    The pattern also finds fractions and raised digits; runs of nothing else are no words.
    """
    for part in blocks(text):
        yield [w for w in _LETTERS.findall(part.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each character of each word and at its end; starts by word."""
    codes = np.frombuffer("".join(f"\2\2\2{w}\3" for w in words).encode("utf-32-le"), "<u4")
    codes = ((codes ^ codes >> _BITS) & _MASKS[1]).astype(np.uint64)
    grams = codes.copy()
    for back in range(1, ORDER):
        grams[back:] |= codes[:-back] << np.uint64(_BITS * back)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    keep = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(words) + 1) * (ORDER - 1), sizes)
    return grams[keep], starts


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over all rows of ``docs`` (``lang``, ``text``)."""

    def flush(seen: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in seen.items():
            grams, starts = ngrams(list(words))
            sizes = np.diff(np.append(starts, len(grams)))
            keys, at = np.unique(grams, return_inverse=True)
            n = np.bincount(at, np.repeat(np.fromiter(words.values(), float, len(words)), sizes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])
        seen.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for words in words_of(text or ""):
                    if words:
                        seen[lang].update(words)
                if sum(map(len, seen.values())) > WORKER_WORDS:
                    yield from flush(seen)
        yield from flush(seen)

    found = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted keys, the sum of their values and the number of their rows."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, values, len(distinct)), np.bincount(at, minlength=len(distinct)).astype(float)


@dataclass
class LanguageModels:
    """Per order: sorted n-grams with their discounted share, sorted contexts with the mass
    they leave to the next lower order; one column per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def log_likelihood(self, grams: np.ndarray) -> np.ndarray:
        """Natural log of each n-gram's last character given the others, by language."""
        p = np.full((len(grams), len(self.languages)), 1 / ALPHABET)
        for n in range(1, ORDER + 1):
            p *= _lookup(*self.contexts[n - 1], (grams & np.uint64(_MASKS[n])) >> np.uint64(_BITS), 1.0)
            p += _lookup(*self.grams[n - 1], grams & np.uint64(_MASKS[n]), 0.0)
        return np.log(p)


def _lookup(keys: np.ndarray, rows: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = rows[at]
    found[keys[at] != wanted] = default
    return found


def _merged(tables: list[tuple[np.ndarray, np.ndarray]], default: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    rows = np.full((len(keys), len(tables)), default)
    for i, (k, v) in enumerate(tables):
        rows[np.searchsorted(keys, k), i] = v
    return keys, rows


def fit(docs: DataFrame) -> LanguageModels:
    """Models of every non-null ``lang`` in ``docs``, from the counts of all its texts.

    Every n-gram counts, also one seen once: discounts and the mass left to unseen n-grams
    depend on the rare ones. A model's size is its language's number of distinct n-grams.
    """
    table = count_ngrams(docs.where("lang IS NOT NULL")).toArrow()
    models = LanguageModels(sorted(pc.unique(table["lang"]).to_pylist()))
    if not models.languages:
        return models
    grams: list[list] = [[] for _ in range(ORDER)]
    contexts: list[list] = [[] for _ in range(ORDER)]
    own = []
    for lang in models.languages:
        rows = table.filter(pc.equal(table["lang"], lang))
        keys, n = rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy().astype(float)
        own.append((keys, n))
        for order in range(ORDER, 0, -1):
            keys, n, _ = _summed(keys, n)
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = np.clip(once / max(1, once + 2 * twice), 0.1, 0.9)
            context = keys >> np.uint64(_BITS)
            known, total, kinds = _summed(context, n)
            at = np.searchsorted(known, context)
            grams[order - 1].append((keys, np.maximum(n - discount, 0) / total[at]))
            left = np.bincount(at, np.minimum(n, discount), len(known)) / total
            contexts[order - 1].append((known, left))
            # The next lower order counts in how many contexts an n-gram was seen.
            keys, n = keys & np.uint64(_MASKS[order - 1]), np.ones(len(keys))
    models.grams = [_merged(x, 0.0) for x in grams]
    models.contexts = [_merged(x, 1.0) for x in contexts]
    usual, spread = [], []
    for i, (keys, n) in enumerate(own):
        cost = -models.log_likelihood(keys)[:, i]
        usual.append(np.average(cost, weights=n))
        spread.append(np.sqrt(np.average((cost - usual[-1]) ** 2, weights=n)))
    models.usual, models.spread = np.array(usual), np.array(spread)
    return models


def identify(docs: DataFrame, models: LanguageModels, slack: float = 0.35) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``rejected`` of every row of ``docs``.

    The whole text counts. Ties go to the first language by name. ``score`` is the chosen
    language's share of the likelihood of 20 average characters. ``rejected`` marks texts
    whose cross-entropy lies above the language's usual one by more than its own variation
    explains plus the share ``slack``; their score is halved. A null text, or one without a letter, gets
    ``und``, score 0 and no rejection, as does every text if there is no model. Repeated rows
    each give a row, an empty table none; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        known: dict[str, int] = {}
        table = np.zeros((0, len(m.languages) + 1))

        def learn(words: list[str]) -> None:
            nonlocal table
            missing = [w for w in set(words) if w not in known]
            if not missing:
                return
            if len(known) + len(missing) > WORKER_WORDS:
                known.clear()
                missing = list(set(words))
            if len(table) < len(known) + len(missing):
                grown = np.zeros((2 * (len(known) + len(missing)), table.shape[1]))
                grown[: len(known)] = table[: len(known)]
                table = grown
            grams, starts = ngrams(missing)
            new = slice(len(known), len(known) + len(missing))
            table[new, :-1] = np.add.reduceat(m.log_likelihood(grams), starts)
            table[new, -1] = np.diff(np.append(starts, len(grams)))
            known.update(zip(missing, range(new.start, new.stop), strict=True))

        def judge(text: str) -> tuple[str, float, bool]:
            total = np.zeros(len(m.languages) + 1)
            for words in words_of(text):
                if words:
                    learn(words)
                    total += table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
            if not total[-1]:
                return UNKNOWN, 0.0, False
            cost = -total[:-1] / total[-1]
            best = int(cost.argmin())
            odd = cost[best] > m.usual[best] * (1 + slack) + 4 * m.spread[best] / np.sqrt(total[-1])
            return m.languages[best], float(1 / np.exp(20 * (cost[best] - cost)).sum()) * (0.5 if odd else 1.0), bool(odd)

        for batch in batches:
            rows = [judge(t) if t and m.languages else (UNKNOWN, 0.0, False) for t in batch.column(1).to_pylist()]
            found = pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"]).astype({"score": float, "rejected": bool})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found["lang_pred"], pa.string()), pa.array(found["score"]), pa.array(found["rejected"])], ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
