"""Toxicity of texts from their nearest labelled examples.

Texts are TF-IDF vectors over the words, and beginnings of words, that toxic examples have
far more often than others; all remaining words share one light term, so that a lone hit in a
long text weighs little. An inverted index holds the examples in blocks with each term's
largest weight there. These bound the cosine with every example of a block, so that blocks
without a near example are skipped and the nearest ones are still exact. Neighbours vote by
distance, and the votes are calibrated on the examples themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from brickwork.llm.common import blocks, written

# At most this many labelled documents serve as examples, and this many terms tell them apart.
EXAMPLES = 8_000
TERMS = 512
# Standard errors by which a term's share of the toxic examples must exceed that of the others.
SURPRISE = 5.0
HEADS = (4, 5, 6, 7)
# Weight of a word that is no term.
PLAIN = 0.05
NEIGHBOURS = 9
# Examples in a block of the index.
BLOCK = 32
# Votes fall with the distance beyond this much.
_NEAR = 0.02
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> Iterator[list[str]]:
    """Words in lower case, of a long text part by part."""
    for part in blocks(text or ""):
        yield _WORD.findall(part.lower())


def terms_of(word: str) -> list[str]:
    """The word, and its beginnings marked with a dash."""
    return [word, *(word[:k] + "-" for k in HEADS if len(word) > k)]


class Vocabulary:
    """Terms and their places; finds them in texts."""

    def __init__(self, terms: list[str]) -> None:
        self.terms = terms
        self._places = {t: i for i, t in enumerate(terms)}
        self._starts = {t.rstrip("-")[: HEADS[0]] for t in terms}

    def count(self, text: str | None) -> tuple[list[int], list[int], int]:
        """Terms in a text, ascending, how often each occurs, and the number of all words."""
        found: dict[int, int] = {}
        total, starts, head = 0, self._starts, HEADS[0]
        for words in words_of(text):
            total += len(words)
            for word, n in Counter([w for w in words if w[:head] in starts]).items():
                for place in [self._places[t] for t in terms_of(word) if t in self._places]:
                    found[place] = found.get(place, 0) + n
        terms = sorted(found)
        return terms, [found[t] for t in terms], total


def _examples(labels: DataFrame, examples: int) -> DataFrame:
    rows = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(examples)


def _distinctive(chosen: DataFrame, terms: int) -> list[str]:
    """Terms with a far larger share of toxic than of other examples, most surprising first."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        texts = [0, 0]
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = set().union(*words_of(text))
                seen[toxic].update({t for w in own for t in terms_of(w)})
                texts[toxic] += 1
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_pydict({"term": [None, *names], "toxic": [texts[1], *(seen[1][t] for t in names)], "clean": [texts[0], *(seen[0][t] for t in names)]})

    counts = chosen.select("text", "toxic").mapInArrow(tally, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, clean = totals[0], totals[1] - totals[0]
    if not toxic or not clean:
        return []
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    surprise = (F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
    found = counts.where("term IS NOT NULL AND toxic > 2").withColumn("surprise", surprise)
    best = found.where((F.col("surprise") > SURPRISE) & (F.col("toxic") / toxic > 3 * F.col("clean") / clean))
    return [r.term for r in best.orderBy(F.desc("surprise"), "term").limit(terms).collect()]


def choose_terms(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, terms: int = TERMS) -> Vocabulary:
    """The terms that tell toxic examples from others; see ``fit`` for the examples."""
    return Vocabulary(_distinctive(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(_examples(labels, examples)), "doc_id"), terms))


def count_terms(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``terms``, ``counts`` and ``words`` (null without a text) for every row of ``docs``.

    The result is written, as texts are long and these rows short.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            terms, counts, words = zip(*map(vocabulary.count, texts), strict=True) if texts else ([], [], [])
            words = [None if t is None else n for t, n in zip(texts, words, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64())), pa.array(words, pa.int64())], ["doc_id", "terms", "counts", "words"])

    fields = [StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(LongType())), StructField("words", LongType())]
    return written(docs.select("doc_id", "text").mapInArrow(count, StructType([docs.schema["doc_id"], *fields])))


def vector(terms: list[int], counts: list[int], words: int, weights: np.ndarray) -> np.ndarray:
    """Unit vector over ``terms`` and, last, all other words."""
    made = np.append(np.array(counts, float) * weights[terms], PLAIN * words + 1e-3)
    return made / math.sqrt(made @ made)


@dataclass
class ExampleIndex:
    """Distinct example vectors by block, with the postings of each block and term in a run.

    Examples with equal vectors are one entry with as many votes.
    """

    starts: np.ndarray  # run of block b and term t: starts[b, t] up to starts[b, t + 1]
    entries: np.ndarray
    values: np.ndarray
    largest: np.ndarray  # terms x blocks
    votes: np.ndarray
    toxic: np.ndarray
    names: list

    @classmethod
    def build(cls, vectors: list[tuple[list[int], np.ndarray]], votes: np.ndarray, toxic: np.ndarray, names: list, terms: int) -> ExampleIndex:
        """``vectors`` holds terms and values; the last value is that of other words (term ``terms``)."""
        rows = [np.append(t, terms).astype(int) for t, _ in vectors]
        # Entries that share their heaviest term lie together, so that few blocks are near a text.
        heaviest = [(int(t[v.argmax()]), -float(v.max())) for t, (_, v) in zip(rows, vectors, strict=True)]
        order = sorted(range(len(rows)), key=lambda i: (heaviest[i], names[i] is None, names[i]))
        count = -(-len(rows) // BLOCK)
        entry = np.repeat(np.arange(len(order)), [len(rows[i]) for i in order])
        term = np.concatenate([rows[i] for i in order])
        value = np.concatenate([vectors[i][1] for i in order])
        run = entry // BLOCK * (terms + 1) + term
        sort = np.argsort(run, kind="stable")
        largest = np.zeros((terms + 1, count))
        np.maximum.at(largest, (term, entry // BLOCK), value)
        bounds = np.searchsorted(run[sort], np.arange(count * (terms + 1) + 1))
        starts = np.stack([bounds[b * (terms + 1) : (b + 1) * (terms + 1) + 1] for b in range(count)])
        return cls(starts, entry[sort], value[sort], largest, votes[order], toxic[order], [names[i] for i in order])

    def cosines(self, terms: np.ndarray, values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Cosines with all entries; only those of the ``chosen`` blocks are filled in."""
        low, high = self.starts[chosen][:, terms].ravel(), self.starts[chosen][:, terms + 1].ravel()
        sizes = high - low
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(low - (ends - sizes), sizes)
        return np.bincount(self.entries[places], self.values[places] * np.repeat(np.tile(values, len(chosen)), sizes), len(self.votes))

    def nearest(self, terms: list[int], values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries of largest cosine, in order, and their cosines; ties by place."""
        own = np.append(terms, len(self.largest) - 1).astype(int)
        bounds = values @ self.largest[own] + 1e-9
        order = np.argsort(-bounds, kind="stable")
        first = -(-k // BLOCK) + 1
        found = self.cosines(own, values, order[:first])
        least = np.partition(found, -k)[-k] if len(found) > k else 0.0
        rest = order[first:][bounds[order[first:]] >= least]
        if len(rest):
            found += self.cosines(own, values, rest)
        # Entries of skipped blocks stay at zero, below all that count.
        if len(found) > 4 * k:
            near = np.flatnonzero(found >= np.partition(found, -k)[-k])
        else:
            near = np.arange(len(found))
        best = near[np.argsort(-found[near], kind="stable")][:k]
        return best, np.minimum(found[best], 1.0)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    index: ExampleIndex | None
    slope: float = 1.0
    offset: float = 0.0
    prior: float = 0.0
    _plain: tuple[float, list[tuple]] | None = None

    def vote(self, best: np.ndarray, cosines: np.ndarray, left_out: tuple[int, int] | None = None) -> float:
        """Share of toxic votes, each weighted by nearness. ``left_out``: an entry and its label, less one vote."""
        votes, toxic = self.index.votes[best].astype(float), self.index.toxic[best].astype(float)
        if left_out:
            own = best == left_out[0]
            votes, toxic = votes - own, toxic - own * left_out[1]
        # The nearest examples vote until NEIGHBOURS have; equal ones share what is left.
        cast = np.clip(NEIGHBOURS - (np.cumsum(votes) - votes), 0, votes)
        weight = cast / (1 - cosines + _NEAR)
        # One more vote of the usual kind keeps shares off zero and one.
        return float((weight @ (toxic / np.maximum(votes, 1)) + self.prior) / (weight.sum() + 1))

    def calibrated(self, vote: float) -> float:
        vote = min(max(vote, 1e-6), 1 - 1e-6)
        return 1 / (1 + math.exp(-(self.slope * math.log(vote / (1 - vote)) + self.offset)))

    def score(self, terms: list[int], counts: list[int], words: int) -> tuple[float, list[tuple]]:
        """Probability that a text is toxic, and its nearest examples: id, cosine, toxic share."""
        if self.index is None:
            return self.prior, []
        if not terms and self._plain:  # all texts without a term point the same way
            return self._plain
        best, cosines = self.index.nearest(terms, vector(terms, counts, words, self.weights), NEIGHBOURS)
        shares = self.index.toxic[best] / self.index.votes[best]
        found = self.calibrated(self.vote(best, cosines)), [(self.index.names[b], float(c), float(s)) for b, c, s in zip(best[:3], cosines, shares, strict=False)]
        if not terms:
            self._plain = found
        return found


def _calibrate(model: ToxicityModel, vectors: list[tuple[list[int], np.ndarray]], order: dict) -> None:
    """Fit slope and offset of the votes' log odds to the examples, each judged without itself."""
    odds, labels, weights = [], [], []
    for name, (terms, values) in vectors:
        entry = order[name]
        best, cosines = model.index.nearest(terms, values, NEIGHBOURS)
        for label in (0, 1):
            n = model.index.toxic[entry] if label else model.index.votes[entry] - model.index.toxic[entry]
            if n:
                vote = min(max(model.vote(best, cosines, (entry, label)), 1e-6), 1 - 1e-6)
                odds.append(math.log(vote / (1 - vote)))
                labels.append(label)
                weights.append(n)
    x, y, w = np.column_stack([odds, np.ones(len(odds))]), np.array(labels), np.array(weights, float)
    b = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        # A weak pull towards the plain votes keeps separable examples finite.
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (w * (y - p)) - (b - [1, 0]))
        b = b + np.clip(step, -1, 1)
        if abs(step).max() < 1e-9:
            break
    model.slope, model.offset = max(float(b[0]), 0.1), float(b[1])


def fit(profiles: DataFrame, labels: DataFrame, vocabulary: Vocabulary, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of documents counted by ``count_terms``.

    Of the labelled documents, the ``examples`` whose id hashes lowest are used, with their
    whole texts. Term weights come from all documents. Rows without a label, id or text teach
    nothing. Without toxic or without other examples every text gets the examples' toxic
    share (zero if there are none).
    """
    learned = profiles.where("words IS NOT NULL").join(F.broadcast(_examples(labels, examples)), "doc_id").collect()  # one short row each
    prior = sum(r.toxic for r in learned) / max(len(learned), 1)
    if not vocabulary.terms or not learned:
        return ToxicityModel(np.zeros(0), None, prior=prior)
    frequency = np.zeros(len(vocabulary.terms))
    for r in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[r.term] = r["count"]
    weights = np.log((1 + profiles.count()) / (1 + frequency))

    entries: dict[tuple, list] = {}
    for r in sorted(learned, key=lambda r: r.doc_id):
        values = vector(r.terms, r.counts, r.words, weights)
        own = entries.setdefault((tuple(r.terms), values.round(9).tobytes()), [r.doc_id, (r.terms, values), 0, 0])
        own[2] += 1
        own[3] += r.toxic
    names, vectors, votes, toxic = (list(c) for c in zip(*entries.values(), strict=True))
    index = ExampleIndex.build(vectors, np.array(votes), np.array(toxic), names, len(weights))
    model = ToxicityModel(weights, index, prior=prior)
    _calibrate(model, list(zip(names, vectors, strict=True)), {name: i for i, name in enumerate(index.names)})
    return model


def score(profiles: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``evidence`` for every counted document.

    ``evidence`` holds the three nearest kinds of examples: the smallest ``doc_id`` of each, its
    ``cosine`` and the ``toxic_share`` of its labels. Null and empty texts are scored like any
    text without a telling word.
    """
    shared = profiles.sparkSession.sparkContext.broadcast(model)
    ids = profiles.schema["doc_id"]
    evidence = StructType([StructField("doc_id", ids.dataType), StructField("cosine", DoubleType()), StructField("toxic_share", DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("terms", "counts", "words")), strict=True)
            found = [model.score(terms, counts, words or 0) for terms, counts, words in rows]
            kind = pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("cosine", pa.float64()), ("toxic_share", pa.float64())]))
            near = pa.array([[{"doc_id": d, "cosine": c, "toxic_share": s} for d, c, s in f[1]] for f in found], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.float64()), near], ["doc_id", "score", "evidence"])

    return profiles.mapInArrow(judge, StructType([ids, StructField("score", DoubleType()), StructField("evidence", ArrayType(evidence))]))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` of every row of ``docs`` by a model learned from ``labels``. Each text is read once
    (those of examples twice); repeated rows are scored alike, other columns are ignored."""
    vocabulary = choose_terms(docs, labels)
    profiles = count_terms(docs, vocabulary)
    return score(profiles, fit(profiles, labels, vocabulary))
