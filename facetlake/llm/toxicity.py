"""Toxicity by a support vector machine over a gap-weighted subsequence kernel.

The kernel compares two words by the subsequences of ``LENGTH`` characters that they share, each
weighted down by the gap it spans, so an insult still looks like itself with a character
inserted, dropped or changed, or with another ending. Landmark words turn the kernel into features
(Nyström), in which the machine is linear; its weights fold back into one weight a subsequence,
which makes the score of a word a sum of look-ups. A text is as toxic as its worst word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from facetlake.llm.words import contains, mix

#: Characters of a subsequence, the widest stretch it may come from, and the weight of each skipped character.
LENGTH, SPAN, DECAY = 4, 5, 0.6
#: Bound of the learning sample: labelled documents of each class. Their whole texts are read.
SAMPLE_DOCS = 1000
#: Words that the machine is trained on, of each class; the clean ones that it finds worst join them in every round.
LANDMARKS, NEGATIVES, ROUNDS = 256, 4000, 3
#: Words scored in one go.
SCORED = 20_000

_spelled = re.compile(r"(?<!\S)(?:\S[ ._-]){3,}\S(?!\S)")
_signs = re.compile(r"[\W_]+")
_edges = "\"'.,;:!?()[]{}«»…"


def distinct_words(text: str) -> set[str]:
    """Lower-case words without outer punctuation, also freed of inner signs; letters spelled out make a word too."""
    text = text.lower()
    words = {w.strip(_edges) for w in set(text.split())}
    words.update([_signs.sub("", w) for w in words if not w.isalpha()])
    words.update(re.sub(r"[ ._-]", "", m[0]) for m in _spelled.finditer(text))
    words.discard("")
    return words


def _picks() -> list[tuple[int, ...]]:
    """Offsets of the subsequences that start at a character, the closest together first."""
    out = [(0,)]
    for _ in range(LENGTH - 1):
        out = [(*p, q) for p in out for q in range(p[-1] + 1, SPAN)]
    return sorted(out, key=lambda p: p[-1])


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, key, weight) of every gapped subsequence; each word's weights have length one."""
    text = "".join([f"^{w}$" + "\0" * SPAN for w in words])
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 + SPAN for w in words])
    at, keys, weights = [], [], []
    n = len(chars) - SPAN + 1
    for pick in _picks() if n > 0 else []:
        whole = np.flatnonzero((chars[:n] > 0) & (chars[pick[-1] : pick[-1] + n] > 0))
        key = np.zeros(len(whole), np.uint64)
        for p in pick:
            key = key * np.uint64(0x110001) + chars[whole + p]
        at.append(owner[whole])
        keys.append(mix(key))
        weights.append(np.full(len(whole), DECAY ** (pick[-1] + 1 - LENGTH)))
    if not at:
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0)
    at, keys, weights = map(np.concatenate, (at, keys, weights))
    norm = np.sqrt(np.bincount(at, weights**2, len(words)))
    return at, keys, weights / norm[at]


@dataclass
class ToxicWords:
    keys: np.ndarray  # sorted subsequences of the landmarks
    weights: np.ndarray
    bias: float
    slope: float  # of the probability over the worst word's score
    middle: float

    def scores(self, words: list[str]) -> np.ndarray:
        at, keys, weights = subsequences(words)
        known = np.flatnonzero(contains(self.keys, keys))
        found = self.weights[np.searchsorted(self.keys, keys[known])] if len(known) else np.zeros(0)
        return np.bincount(at[known], weights[known] * found, len(words)) + self.bias

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.slope * (worst - self.middle), -60, 60)))


def _kernel(words: list[str], keys: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark, whose subsequence weights are the columns of ``landmarks``."""
    out = []
    for low in range(0, len(words), 1000):
        part = words[low : low + 1000]
        at, found, weights = subsequences(part)
        known = np.flatnonzero(contains(keys, found))
        own = np.zeros((len(part), len(keys)))
        np.add.at(own, (at[known], np.searchsorted(keys, found[known])), weights[known])
        out.append(own @ landmarks)
    return np.vstack(out)


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps over its support vectors."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(np.eye(len(w)) + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def fit_toxic_words(texts: list[str], toxic: list[int]) -> ToxicWords | None:
    """Learn which words make a text toxic from labelled texts; None if either class is missing.

    No label says which word is at fault. Each toxic text is first represented by the word most
    typical of toxic texts, then by whichever word the machine finds worst; clean texts add their
    worst words as counterexamples in every round. A word that clean texts have too weighs less the
    more of them have it, so a wrong label or a quotation does not clear an insult.
    """
    bags = [sorted(distinct_words(t)) for t in texts]
    labels = np.array(toxic, bool)
    if labels.all() or not labels.any():
        return None
    seen = Counter(w for bag, bad in zip(bags, labels, strict=True) if not bad for w in bag)
    typical = Counter(w for bag, bad in zip(bags, labels, strict=True) if bad for w in bag)
    rate = labels.sum() / (~labels).sum()
    share = {w: n / (1 + n + 20 * rate * seen[w]) for w, n in typical.items()}
    guilt = {w: share[w] * np.log1p(n) for w, n in typical.items()}
    guilty = Counter(max(bag, key=lambda w: (guilt[w], w)) for bag, bad in zip(bags, labels, strict=True) if bad and bag)
    clean = sorted(seen, key=lambda w: (crc32(w.encode()), w))
    negatives = clean[:NEGATIVES]
    every = sorted({*typical, *seen})
    for _ in range(ROUNDS):
        positives = [w for w, _ in guilty.most_common(NEGATIVES)]
        blamed = {w for w in positives if share[w] >= 0.5}
        negatives = [w for w in negatives if w not in blamed]
        half = LANDMARKS // 2
        landmarks = [*positives[:half], *negatives[: LANDMARKS - min(half, len(positives))]]
        if not positives:
            return None
        at, found, weights = subsequences(landmarks)
        keys, row = np.unique(found, return_inverse=True)
        table = np.zeros((len(keys), len(landmarks)))
        np.add.at(table, (row, at), weights)
        values, vectors = np.linalg.eigh(table.T @ table)
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        x = np.hstack([_kernel([*positives, *negatives], keys, table) @ root, np.ones((len(positives) + len(negatives), 1))])
        y = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        counts = np.array([np.sqrt(guilty[w]) * share[w] for w in positives])
        w = _svm(x, y, np.concatenate([10 * counts / counts.mean(), np.full(len(negatives), 10.0)]))
        model = ToxicWords(keys, table @ (root @ w[:-1]), float(w[-1]), 1.0, 0.0)
        scored = dict(zip(every, np.concatenate([model.scores(every[i : i + SCORED]) for i in range(0, len(every), SCORED)]), strict=True))
        guilty = Counter(max(bag, key=lambda w: (scored[w], w)) for bag, bad in zip(bags, labels, strict=True) if bad and bag)
        worst = sorted(seen, key=lambda w: (-scored[w], w))[: NEGATIVES // 8]
        negatives = list(dict.fromkeys([*negatives, *worst]))
    top = np.array([max((scored[w] for w in bag), default=model.bias) for bag in bags])
    cuts, at = np.unique(top, return_inverse=True)
    missed = np.cumsum(np.bincount(at, labels))[:-1]
    alarms = np.sum(~labels) - np.cumsum(np.bincount(at, ~labels))[:-1]
    errors, gaps = missed + alarms, np.diff(cuts)
    if len(gaps):  # the widest gap among cuts about as good as the best
        good = errors <= errors.min() + len(top) // 200
        best = np.argmax(np.where(good, gaps, 0))
        model.middle, model.slope = float(cuts[best] + gaps[best] / 2), 6.0
    return model


#: A fitted model as a row, in the order of its fields.
_MODEL = pa.schema(
    {"keys": pa.list_(pa.int64()), "weights": pa.list_(pa.float64()), "bias": pa.float64(), "slope": pa.float64(), "middle": pa.float64()}
)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicWords | None:
    """Fit on a bounded sample of ``docs`` (doc_id, text), the same rows on every run.

    ``labels`` has doc_id and toxic. The sample is drawn from it alone, ``SAMPLE_DOCS`` ids of each class, so only
    the sampled documents' texts leave their tasks. One task fits the model, and the driver gets its weights.
    """
    drawn = [
        labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
        for label in (0, 1)
    ]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # two classes of SAMPLE_DOCS rows at most
    texts = docs.where("text is not null").select("doc_id", "text")

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("toxic", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
        model = fit_toxic_words(sample["text"].to_pylist(), sample["toxic"].to_pylist())
        found = [{**vars(model), "keys": model.keys.view(np.int64)}] if model else []
        return pa.Table.from_pylist(found, _MODEL)

    sample = texts.join(chosen, "doc_id").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    found = sample.groupBy().applyInArrow(fit, from_arrow_schema(_MODEL)).first()
    if found is None:
        return None
    keys, weights, *rest = found
    return ToxicWords(np.array(keys, np.int64).view(np.uint64), np.array(weights), *rest)


def score_toxicity(docs: DataFrame, model: ToxicWords | None) -> DataFrame:
    """``docs`` with a column ``toxicity``: the probability that the whole ``text`` is toxic.

    Texts that are null or have no words score 0, as do all texts without a model. A column that is called
    ``toxicity`` already is replaced.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            worst = np.full(batch.num_rows, -np.inf)
            for low in range(0, batch.num_rows if model else 0, 256):
                bags = [distinct_words(x.as_py() or "") for x in batch["text"][low : low + 256]]
                if len(known) > 1 << 20:
                    known.clear()
                new = list(set().union(*bags).difference(known))
                for at in range(0, len(new), SCORED):
                    part = new[at : at + SCORED]
                    known.update(zip(part, model.scores(part).tolist(), strict=True))
                worst[low : low + 256] = [max(map(known.__getitem__, bag), default=-np.inf) for bag in bags]
            scores = model.probability(worst) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.where(np.isinf(worst), 0.0, scores))], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
