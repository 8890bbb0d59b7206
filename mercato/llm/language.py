"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Texts become hashed counts of one to three characters, letters in lower case and
everything else as a space.  Inverse document frequencies come from all training
documents.  The classifier is trained by follow-the-regularised-leader with an
elastic-net penalty, which keeps most weights at zero, on a bounded sample per
language; a part of that sample, left out of the training, sets the temperature
that calibrates its probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import slices, utf8_buffer
from mercato.llm.frames import map_batches

BUCKETS = 1 << 15  # hashed n-grams
SAMPLE_PER_LANGUAGE = 1_000  # expected training documents of each language
UNKNOWN = "und"
_SPACE = 32


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, _SPACE, dtype=np.uint32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            low = c.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def _ngram_counts(column):
    """For each text the hashed n-grams it holds and their counts."""
    data, offsets = utf8_buffer(column)
    for a, b in slices(offsets):
        part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        points = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        ends = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[own]
        letters = _folded()[points].astype(np.uint64)
        grams = np.full((3, len(letters)), BUCKETS, dtype=np.int64)
        is_letter, code = letters != _SPACE, letters
        for n in range(3):
            if n:
                code = code[:-1] * np.uint64(0x100000001B3) + letters[n:]
                is_letter = is_letter[:-1] | (letters[n:] != _SPACE)
            hashed = ((code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
            grams[n, :len(code)] = np.where(is_letter, hashed, BUCKETS)
            if n:  # those that would reach into the next text
                for back in range(1, n + 1):
                    grams[n, (ends[1:] - back)[ends[1:] >= back]] = BUCKETS
        for i in range(b - a):
            counts = np.bincount(grams[:, ends[i]:ends[i + 1]].ravel(), minlength=BUCKETS + 1)[:BUCKETS]
            present = np.flatnonzero(counts)
            yield present, counts[present]


def _weighted(present: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[present]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # n-gram x language; the last row is the bias
    temperature: float

    def scores(self, present: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[present] + self.weights[-1]

    def predict(self, present: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not len(present) or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.scores(present, _weighted(present, counts, self.idf)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int, epochs: int = 3, rate: float = 0.5,
               smoothing: float = 1.0, lasso: float = 0.02, ridge: float = 0.1) -> np.ndarray:
    """Weights of a multinomial logistic regression, by follow-the-regularised-leader."""
    shape = (BUCKETS + 1, n_languages)
    linear, squares = np.zeros(shape), np.zeros(shape)
    order = np.random.default_rng(7)

    def leader(at):
        z, n = linear[at], squares[at]
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / ((smoothing + np.sqrt(n)) / rate + ridge)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            present, values, language = rows[i]
            at, x = np.append(present, BUCKETS), np.append(values, 1.0)
            weights = leader(at)
            error = _softmax(x @ weights)
            error[language] -= 1
            gradient = x[:, None] * error
            n = squares[at]
            linear[at] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / rate * weights
            squares[at] = n + gradient ** 2
    return leader(slice(None))


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature under which held-back rows are likeliest."""
    if not len(scores):
        return 1.0
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(scores)), languages] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of all rows whose language is known.

    Document frequencies cover every row; the classifier sees about
    ``per_language`` rows of each language, chosen by a hash of the id.
    """
    known = labelled.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                            F.col("lang").cast("string")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS + 1, 0)), 1.0)

    def document_frequency(batch):
        seen = np.zeros(BUCKETS, dtype=np.int64)
        for present, _ in _ngram_counts(batch.column(1)):
            seen[present] += 1
        return {"gram": np.flatnonzero(seen), "n": seen[seen > 0]}

    frequency = np.zeros(BUCKETS)
    for r in map_batches(known, document_frequency, "gram int, n bigint").groupBy("gram").agg(F.sum("n")).collect():
        frequency[r[0]] = r[1]
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1

    def gather(batch):
        grams = list(_ngram_counts(batch.column(1)))
        return {"lang": batch.column(2), "present": [g.astype(np.int32).tobytes() for g, _ in grams],
                "n": [n.astype(np.int32).tobytes() for _, n in grams]}

    steps = 1 << 20
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(steps * min(1, per_language / sizes[lang])) + 1)])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share[F.col("lang")])
    ints = lambda raw: np.frombuffer(raw, dtype=np.int32)
    rows = []
    for r in map_batches(sample, gather, "lang string, present binary, n binary").collect():
        if len(r["present"]):
            rows.append((ints(r["present"]), _weighted(ints(r["present"]), ints(r["n"]), idf), languages.index(r["lang"])))
    kept, held = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    model = LanguageModel(languages, idf, train_ftrl(kept, len(languages)), 1.0)
    temperature = fit_temperature(np.array([model.scores(p, v) for p, v, _ in held]).reshape(-1, len(languages)),
                                  np.array([lang for *_, lang in held], dtype=np.int64))
    return LanguageModel(languages, idf, model.weights, temperature)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score``.

    ``documents`` needs ``doc_id`` and ``text``; nothing else is looked at.  A
    null text, or one without a letter, gets ``und`` with score 0; repeated
    documents each get their row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch):
        found = [shared.value.predict(*grams) for grams in _ngram_counts(batch.column(1))]
        return {"doc_id": batch.column(0), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(texts, predict, "doc_id bigint, lang_pred string, score double")


def is_held_out(doc_id):
    """Whether a document is kept for evaluation: a quarter, chosen by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
