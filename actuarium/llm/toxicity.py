"""Toxic text detection with a gapped-subsequence string kernel.

Two character sequences are similar when they share three-letter subsequences,
also with letters between them; each gap lowers the weight. An insult therefore
stays close to its disguised forms (``i.d.i.o.t``, ``idxiot``, ``i d i o t``) and to
inflected ones. A linear support vector machine is trained in the space that a few
landmark words span (Nystroem approximation), from labelled texts. A text is judged by
its most insulting word, by how much of it insults, and by its length: one word that
happens to resemble an insult says little in a long text.

The trained machine collapses into one weight per hashed subsequence, so scoring a
word costs a few table lookups, and each task scores a distinct word once.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_BITS = 16
MAX_SPAN = 5          # letters from the first to the last of a subsequence, less one
GAP_DECAY = 0.6
CHUNK = 32            # longer words are scored as overlapping chunks of this length
CACHED_WORDS = 500_000
TEXTS_HELD = 500      # texts whose words are held at once
_OFFSETS = [(a, b) for b in range(2, MAX_SPAN + 1) for a in range(1, b)]
_SPACED = re.compile(r" \S \S \S(?: \S)+(?!\S)")
_NOT_LETTERS = re.compile(r"[\W_]+")


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words; a run of single spaced letters also counts joined."""
    if not text:
        return set()
    low = text.lower()
    words = set(low.split())
    for run in _SPACED.findall(f" {low}"):
        words.add(run.replace(" ", ""))
    return words


def _chunks(word: str) -> list[str]:
    letters = _NOT_LETTERS.sub("", word)
    if len(letters) <= CHUNK:
        return [letters]
    return [letters[i:i + CHUNK] for i in range(0, len(letters) - CHUNK // 2, CHUNK // 2)]


def subsequences(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences of each chunk and their weights, scaled to length one.

    Word ends count as letters, so that short words have subsequences too.
    """
    longest = max(map(len, chunks), default=0) + 2
    padded = "".join(("^" + c + "$").ljust(longest, "\0") for c in chunks)
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(chunks), longest)
    keys, weights = [], []
    for mid, end in _OFFSETS:
        if end >= longest:
            continue
        first, second, third = codes[:, :-end], codes[:, mid:longest - end + mid], codes[:, end:]
        mixed = (first * np.uint32(0x9E3779B1) ^ second * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
        mixed = (mixed ^ mixed >> np.uint32(15) ^ third) * np.uint32(0x27D4EB2F)
        keys.append(mixed >> np.uint32(32 - HASH_BITS))
        weights.append(np.where(third > 0, np.float32(GAP_DECAY ** end), np.float32(0)))
    if not keys:
        return np.zeros((len(chunks), 1), np.uint32), np.zeros((len(chunks), 1), np.float32)
    key, weight = np.concatenate(keys, 1), np.concatenate(weights, 1)
    norm = np.sqrt((weight * weight).sum(1, keepdims=True))
    return key, weight / np.maximum(norm, 1e-9)


def evidence(margins: np.ndarray) -> tuple[float, float, float]:
    """What the margins of a text's distinct words say: the highest, the sum of those above 0, their number."""
    return max(margins.max(initial=-5.0), -5.0), np.log1p(np.maximum(margins, 0).sum()), np.log1p(len(margins))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights per hashed subsequence, and those of a text's evidence (offset last)."""

    weights: np.ndarray
    bias: float
    line: np.ndarray

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's margin of each word: its highest over the word's chunks."""
        out = np.full(len(words), -np.inf, np.float32)
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        for at in range(0, len(words), 2048):
            block = [(i, c) for i in by_length[at:at + 2048] for c in _chunks(words[i])]
            key, weight = subsequences([c for _, c in block])
            np.maximum.at(out, [i for i, _ in block], (self.weights[key] * weight).sum(1) + self.bias)
        return out

    def probability(self, found: np.ndarray) -> np.ndarray:
        """Probability that texts with this evidence, one row each, are toxic."""
        return 1 / (1 + np.exp(-np.clip(found @ self.line[:-1] + self.line[-1], -30, 30)))

    def scores(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Probability of each text; one without words scores like one without insults."""
        known: dict[str, float] = {}
        for batch in texts:
            found = []
            for at in range(0, len(batch), TEXTS_HELD):
                bags = [words_of(t) for t in batch[at:at + TEXTS_HELD]]
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = list(set().union(*bags) - known.keys())
                known.update(zip(new, self.margins(new).tolist(), strict=True))
                found += [evidence(np.fromiter(map(known.__getitem__, bag), float, len(bag))) for bag in bags]
            yield pd.Series(self.probability(np.array(found).reshape(-1, 3)))


def _numbered(texts: list[str]) -> tuple[list[str], list[np.ndarray]]:
    """All words in order, and each text's distinct words as places in that list."""
    numbers: dict[str, int] = {}
    bags = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words_of(t)), np.int32) for t in texts]
    words = sorted(numbers)
    place = np.empty(len(words), np.int32)
    place[[numbers[w] for w in words]] = np.arange(len(words))
    return words, [place[bag] for bag in bags]


def _without_copies(words: list[str], bags: list[np.ndarray], toxic: list[int]) -> list[int]:
    """Places of one text of each group of copies, told by their five lowest checksums.

    Every word of a text that was copied often would otherwise look like an insult.
    """
    sums = np.array([crc32(w.encode("utf-8", "replace")) for w in words], np.int64)
    first: dict[tuple, int] = {}
    for i, (bag, label) in enumerate(zip(bags, toxic, strict=True)):
        first.setdefault((label, *np.sort(sums[bag])[:5].tolist()), i)
    return list(first.values())


def _disguised(word: str, rng: np.random.Generator) -> str:
    """The word with one character put between two of its letters."""
    at = int(rng.integers(1, max(2, len(word))))
    return word[:at] + "abcdefghijklmnopqrstuvwxyz0123456789"[int(rng.integers(36))] + word[at:]


def _descend(v: np.ndarray, loss, newton, steps: int = 40) -> np.ndarray:
    """Newton's method on a convex ``loss``, each step halved until the loss falls."""
    now = loss(v)
    for _ in range(steps):
        step = newton(v)
        size = 1.0
        while size > 1e-6 and (then := loss(v + size * step)) >= now:
            size /= 2
        if size <= 1e-6 or now - then < 1e-7 * now:
            break
        v, now = v + size * step, then
    return v


def _svm(z: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss."""
    z1 = np.hstack([z, np.ones((len(z), 1))]).astype(np.float32)
    ridge = np.r_[np.ones(z.shape[1]), 1e-3]

    def loss(v):
        return ridge @ (v * v) + cost * (np.maximum(0, 1 - y * (z1 @ v)) ** 2).sum()

    def newton(v):
        miss = 1 - y * (z1 @ v)
        a, t = z1[miss > 0], (y * miss)[miss > 0]
        return np.linalg.solve(np.diag(ridge) + cost * (a.T @ a), cost * (a.T @ t) - ridge * v)

    return _descend(np.zeros(z1.shape[1]), loss, newton)


def _line(found: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (offset last) that turn evidence into probabilities, by logistic regression.

    More insults never make a text less toxic: a negative weight of their sum becomes 0.
    """
    x = np.c_[found, np.ones(len(found))]
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))

    def loss(v):
        return (np.logaddexp(0, x @ v) - goal * (x @ v)).sum() + 1e-3 * v @ v

    def newton(v):
        p = 1 / (1 + np.exp(-np.clip(x @ v, -30, 30)))
        return np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 2e-3 * np.eye(4), x.T @ (goal - p) - 2e-3 * v)

    line = _descend(np.zeros(4), loss, newton)
    if line[1] < 0:
        x[:, 1] = 0
        line = _descend(np.zeros(4), loss, newton)
    return line


def _similarity(words: list[str], table: np.ndarray) -> np.ndarray:
    """Kernel values between words and the landmarks, whose subsequences are in ``table``."""
    out = np.empty((len(words), table.shape[1]), np.float32)
    for at in range(0, len(words), 64):
        key, weight = subsequences([_chunks(w)[0] for w in words[at:at + 64]])
        out[at:at + 64] = np.einsum("nf,nfl->nl", weight, table[key])
    return out


def fit(texts: list[str], toxic: list[int], landmarks: int = 320, rounds: int = 4,
        seed: int = 7) -> ToxicityModel:
    """Train on labelled texts.

    A label belongs to a whole text, so the machine learns which words earn it. Its
    examples are the words that best tell toxic texts from others, and each toxic text's
    highest-scoring word, plain and with a character inserted. Counterexamples are words
    of harmless texts, those that score highest among them. Without texts of both kinds
    every text scores 0.
    """
    words, bags = _numbered(texts)
    kept = _without_copies(words, bags, toxic)
    bags, y = [bags[i] for i in kept], np.array([toxic[i] for i in kept])
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), 0.0, np.array([0.0, 0.0, 0.0, -30.0]))
    n0, n1 = np.zeros(len(words)), np.zeros(len(words))  # harmless and toxic texts with each word
    for bag, label in zip(bags, y, strict=True):
        (n1 if label else n0)[bag] += 1
    all0, all1 = (y == 0).sum() + 1, (y == 1).sum() + 1
    lift = n1 * np.log((n1 + .5) / all1 / ((n0 + .5) / all0))
    ranked = np.argsort(-lift, kind="stable")
    harmless, rng = np.flatnonzero(n0), np.random.default_rng(seed)
    chosen = np.r_[ranked[:landmarks * 2 // 3], rng.permutation(harmless)[:landmarks // 3]]
    marks = [words[i] for i in dict.fromkeys(chosen.tolist())]
    table = np.zeros((1 << HASH_BITS, len(marks)), np.float32)
    key, weight = subsequences([_chunks(w)[0] for w in marks])
    np.add.at(table, (key, np.arange(len(marks))[:, None]), weight)
    gram = _similarity(marks, table).astype(float)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    keep = values > 1e-6 * values.max()
    whiten = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)

    bad = [bag for bag, label in zip(bags, y, strict=True) if label and len(bag)]
    telling = np.flatnonzero(n1 > np.maximum(max(4, all1 / 100), 10 * (n0 + .5) / all0 * all1))
    counter = np.union1d(harmless[np.argsort(-n0[harmless], kind="stable")[:1500]], rng.permutation(harmless)[:4000])
    score = lift
    for _ in range(rounds):
        examples = [words[i] for i in [*np.repeat(telling, 8), *(bag[np.argmax(score[bag])] for bag in bad)]]
        positive = examples + [_disguised(w, rng) for w in examples]
        target = np.r_[np.ones(len(positive)), -np.ones(len(counter))]
        v = _svm(_similarity(positive + [words[i] for i in counter], table) @ whiten, target, 10.0)
        model = ToxicityModel((table @ (whiten @ v[:-1])).astype(np.float32), float(v[-1]), np.zeros(4))
        score = model.margins(words)
        counter = np.union1d(counter, harmless[np.argsort(-score[harmless], kind="stable")[:1500]])

    found = [evidence(score[bag]) for bag in bags]
    alone = [evidence(score[[i]]) for i in telling]  # texts that are nothing but an insult
    line = _line(np.array(found + alone), np.r_[y, np.ones(len(alone), int)])
    return ToxicityModel(model.weights, model.bias, line)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 8000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on the texts of at most ``max_texts`` labelled ids, of at most ``max_chars`` each.

    ``labels`` has doc_id and toxic (0 or 1). The ids are those with the lowest hash, so
    the choice is repeatable and small enough for one task, which trains the model. Rows
    without a text or label are left out.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    rows = (docs.select("doc_id", "text").where(F.char_length("text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").distinct()
            .orderBy("doc_id", "text").limit(max_texts).select("text", "toxic"))

    def fit_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            toxic += batch["toxic"].to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, toxic))], pa.binary())], names=["model"])

    fitted = rows.coalesce(1).mapInArrow(fit_here, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that each whole text is toxic, as ``column``.

    Every row is kept, repeated ones too. Null and empty texts score near 0. A column
    of that name in the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from shared.value.scores(texts)

    return docs.withColumn(column, score("text"))
