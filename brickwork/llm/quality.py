"""Text quality from a small byte-level convolutional network in NumPy.

Learned filters slide over overlapping chunks that cover the whole document. They see each
byte's embedding and how many bytes repeat at each short distance, which gives away looped
text. The largest response of each filter anywhere in the document enters one logistic
output: the probability that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# A chunk is two adjacent blocks; chunks start at every block.
BLOCK = 12
LAGS = 24
EMBEDDING = 6
FILTERS = 32
# The network learns from at most this many labelled documents, with their whole texts.
TRAINING_ROWS = 4_000


def blocks_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in blocks, the share of them that repeats at each lag, first block by text.

    Each text is padded with zeros to whole blocks and two more, so that no chunk with text
    and no lag reaches into another text.
    """
    sizes = np.array([len(t) // BLOCK + 3 for t in texts])
    data = np.frombuffer(b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, sizes.tolist(), strict=True)), np.uint8)
    # Padding gets bytes that differ from those up to 255 places before.
    own = np.where(data == 0, np.arange(len(data), dtype=np.uint64).astype(np.uint8), data)
    repeats = np.zeros((len(data) // BLOCK, LAGS), np.float32)
    for lag in range(1, LAGS + 1):
        same = np.zeros(len(data), np.uint8)
        same[lag:] = own[lag:] == own[:-lag]
        total = np.cumsum(same, dtype=np.uint32)[BLOCK - 1 :: BLOCK]
        repeats[:, lag - 1] = np.diff(total, prepend=np.uint32(0)) / np.float32(BLOCK)
    return data.reshape(-1, BLOCK), repeats, np.cumsum(sizes) - sizes


@dataclass
class QualityNet:
    bytes_: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # BLOCK * EMBEDDING x 2 * FILTERS: for a chunk's first and second block
    repeats: np.ndarray  # LAGS x FILTERS, for both blocks
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, data: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Of each filter to the chunk that starts at each block."""
        parts = self.bytes_[data].reshape(len(data), -1) @ self.filters
        found = parts[:, :FILTERS] + repeats @ self.repeats + self.bias
        found[:-1] += parts[1:, FILTERS:] + repeats[1:] @ self.repeats
        return found

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ self.out + self.out_bias, -30, 30)))


def train(texts: list[bytes], good: np.ndarray, steps: int = 1_500, batch: int = 64, rate: float = 4e-3, seed: int = 7) -> QualityNet:
    """Fit the network by Adam on log loss. Gradients reach only each filter's best chunk."""
    rng = np.random.default_rng(seed)
    net = QualityNet(
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        rng.normal(0, 0.1, (BLOCK * EMBEDDING, 2 * FILTERS)).astype(np.float32),
        rng.normal(0, 0.3, (LAGS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.2, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    if not len(texts):
        return net
    share = np.clip(good.mean(), 0.01, 0.99)
    net.out_bias[:] = np.log(share / (1 - share))
    names = list(vars(net))
    first, second = ({k: np.zeros_like(v) for k, v in vars(net).items()} for _ in range(2))
    # Repeats as counts take a quarter of the room.
    prepared = [(data, np.rint(repeats * BLOCK).astype(np.uint8)) for data, repeats, _ in (blocks_of([t]) for t in texts)]
    step = 0
    while step < steps:
        order = rng.permutation(len(texts))
        for rows in (order[i : i + batch] for i in range(0, len(order), batch)):
            data, repeats = (np.concatenate([prepared[r][k] for r in rows]) for k in (0, 1))
            repeats = repeats / np.float32(BLOCK)
            starts = np.cumsum([0, *(len(prepared[r][0]) for r in rows)])
            found = net.responses(data, repeats)
            best = np.stack([found[a : b - 2].argmax(axis=0) + a for a, b in zip(starts[:-1], starts[1:], strict=True)])
            pooled = np.take_along_axis(found, best, 0)
            off = (net.probability(pooled) - good[rows]).astype(np.float32) / len(rows)
            grads = {"out": np.maximum(pooled, 0).T @ off + 1e-4 * net.out, "out_bias": off.sum(keepdims=True)}
            into = off[:, None] * net.out * (pooled > 0)
            grads["bias"] = into.sum(axis=0)
            grads["repeats"] = np.einsum("df,dfl->lf", into, repeats[best] + repeats[best + 1])
            grads["filters"], grads["bytes_"] = np.zeros_like(net.filters), np.zeros_like(net.bytes_)
            for half in (0, 1):
                seen = data[best + half]
                own = slice(half * FILTERS, (half + 1) * FILTERS)
                grads["filters"][:, own] = np.einsum("df,dfk->kf", into, net.bytes_[seen].reshape(*best.shape, -1))
                back = into[:, :, None] * net.filters[:, own].T
                flat, back = seen.ravel(), back.reshape(-1, EMBEDDING)
                for e in range(EMBEDDING):
                    grads["bytes_"][:, e] += np.bincount(flat, back[:, e], 256)
            step += 1
            now = rate * (1 - step / (steps + 1))
            for k in names:
                first[k] += 0.1 * (grads[k] - first[k])
                second[k] += 0.01 * (grads[k] ** 2 - second[k])
                vars(net)[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return net


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityNet:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents in ``docs``.

    Uses the ``rows`` labelled documents whose id hashes lowest. Rows without a label, id or
    text teach nothing. Without any row the network is untrained and near its prior.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
    found = found.select("doc_id", "quality", "text").toPandas().sort_values(["doc_id", "quality", "text"])
    return train([t.encode() for t in found["text"]], found["quality"].to_numpy(np.float32))


def score(docs: DataFrame, net: QualityNet, part: int = 1 << 19) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) for the whole ``text`` of every row.

    A null text counts as empty. All rows and other columns stay, but for an old ``score``.
    Texts are run together up to ``part`` bytes, longer ones in parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            best = np.full((batch.num_rows, FILTERS), -np.inf, np.float32)
            texts: list[bytes] = []
            owners: list[int] = []
            held = 0

            def pool() -> None:
                data, repeats, starts = blocks_of(texts)
                found = net.responses(data, repeats)
                ends = np.append(starts[1:], len(data))
                found[ends - 1] = found[ends - 2] = -np.inf
                np.maximum.at(best, np.array(owners), np.maximum.reduceat(found, starts))
                texts.clear()
                owners.clear()

            for k, text in enumerate(batch.column("text").to_pylist()):
                whole = (text or "").encode()
                # Parts overlap by a chunk and the lags, so every chunk is seen with its lags.
                for at in range(0, max(1, len(whole)), part):
                    lead = min(at, 4 * BLOCK)
                    texts.append(whole[at - lead : at + part])
                    owners.append(k)
                    held += len(texts[-1])
                    if held >= part:
                        pool()
                        held = 0
            if texts:
                pool()
            yield batch.append_column("score", pa.array(net.probability(best).astype(float)))

    rest = docs.drop("score")
    return rest.mapInArrow(predict, StructType([*rest.schema.fields, StructField("score", DoubleType())]))
