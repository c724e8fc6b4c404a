"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over the terms that mark toxic examples: words, and the first few
bytes of words, which cover inflected forms.  Its nearest examples by cosine vote with their
similarity.  The examples lie in an inverted index of blocks; the largest weight of each
term in each block bounds what the block can score, and blocks that cannot reach the
current best are skipped, so the neighbours found are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faunaflow.llm.common import lowest_linked, mix, session_of, shingle_hashes, stored, texts_by_volume, word_hashes
from faunaflow.operators.joins import broadcast_if_small

EXAMPLES = 20_000  # labelled documents that the classifier is fitted on, at most
MOST_TERMS = 16_384
STARTS = (4, 5, 6)
NEIGHBOURS = 15
BLOCK = 64
LEAST_Z = 6.0
SUPPORT = 5  # toxic examples that hold a term at least, near copies counted once
COPY_BANDS, BAND_ROWS = 16, 5  # examples that share 80 % of their five-word shingles agree in a band in 99.8 % of cases
PRIOR_VOTES = 0.5  # similarity that the rate among all examples counts for in a vote

# words end at every ASCII character that is neither a letter nor a digit
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SEEDS = mix(np.arange(1, COPY_BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _document_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """All terms of each text: its words and word starts, with repeats."""
    for first, last, data, starts in texts_by_volume(texts):
        words, at, *heads = word_hashes(data, BETWEEN, STARTS)
        cuts = np.append(np.searchsorted(at, starts), len(words))
        # a word start is another term than the same word standing alone
        terms = np.stack([words, *(h ^ np.uint64(n) for n, h in zip(STARTS, heads))])
        for i in range(last - first):
            yield terms[:, cuts[i] : cuts[i + 1]].ravel()


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples to the number of them that hold each term, summed over the batch."""
    for whole in batches:
        for first in range(0, len(whole), 1000):  # bounds the terms held at once
            each = [np.unique(t) for t in _document_terms(whole.slice(first, 1000).column("text"))]
            terms, n = np.unique(np.concatenate(each), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])


def _copy_keys(terms: np.ndarray, bands: int = COPY_BANDS) -> np.ndarray:
    """One hash for each band of a text's smallest shingles; near copies agree in some band."""
    shingles = shingle_hashes(terms[: len(terms) // (1 + len(STARTS))], 5)
    low = np.array([(shingles * seed).min() for seed in _SEEDS[: bands * BAND_ROWS]]).reshape(bands, BAND_ROWS)
    return np.array([shingle_hashes(band, BAND_ROWS)[0] for band in low])


def _example_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        keys = [_copy_keys(t).view(np.int64) for t in _document_terms(b.column("text")) if len(t)]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.list_(pa.int64()))], names=["keys"])


def _copy_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted first keys of all examples, and the group of near copies that each belongs to."""
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    group = lowest_linked(len(keys), np.repeat(np.arange(len(keys)), COPY_BANDS), first[place.ravel()] // COPY_BANDS)
    names, at = np.unique(keys[:, 0], return_index=True)
    return names, group[at]


def _term_groups(names: np.ndarray, group: np.ndarray):
    """Examples to each term with the groups of near copies that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for terms in _document_terms(b.column("text")):
                if len(terms):
                    held = np.unique(terms).view(np.int64)
                    own = group[np.searchsorted(names, _copy_keys(terms, 1).view(np.int64)[0])]
                    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(np.full(len(held), own))], names=["term", "group"])

    return run


def _known(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the sorted vocabulary of the terms found there, and how often each occurs."""
    at = np.searchsorted(vocabulary, terms)
    at = at[vocabulary[np.minimum(at, len(vocabulary) - 1)] == terms]
    return np.unique(at, return_counts=True)


def _frequencies(vocabulary: np.ndarray):
    """Documents to the number of them that hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for b in batches:
            for terms in _document_terms(b.column("text")):
                total[_known(terms, vocabulary)[0]] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["position", "n"])

    return run


@dataclass
class Model:
    """Fitted terms and the index of examples; its size is bounded by ``EXAMPLES`` and ``MOST_TERMS``."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    weights: list[tuple[np.ndarray, np.ndarray]]  # of each term: the examples that hold it, in order, and its weight there
    block_most: list[tuple[np.ndarray, np.ndarray]]  # of each term: the blocks of examples that hold it, and its largest weight there
    n_blocks: int
    rate: float  # of toxic examples
    rate_without: float  # of toxic examples among those without any term

    def vector(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and weights of the unit TF-IDF vector of a text."""
        at, times = _known(terms, self.vocabulary)
        weight = (1 + np.log(times)) * self.idf[at]
        return at, weight / math.sqrt(weight @ weight) if len(at) else weight

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines, exactly; ties go to earlier examples, whose order comes from their texts."""
        bound = np.zeros(self.n_blocks)
        for t, w in zip(at, weight):
            held, most = self.block_most[t]
            bound[held] += w * most
        order = np.argsort(-bound, kind="stable")
        best, score, done = np.empty(0, np.int64), np.empty(0), 0
        while done < len(order) and bound[order[done]] > 0 and (len(score) < k or bound[order[done]] >= score[-1] - 1e-9):
            blocks = np.zeros(len(bound), bool)
            blocks[order[done : done + 32]] = True
            done += 32
            total = np.zeros(len(self.labels))
            for t, w in zip(at, weight):
                rows, values = self.weights[t]
                inside = blocks[rows // BLOCK]
                total[rows[inside]] += w * values[inside]
            found = np.flatnonzero(total)
            best, score = np.append(best, found), np.append(score, total[found])
            top = np.lexsort((best, -score.round(12)))[:k]
            best, score = best[top], score[top]
        return best, score

    def score(self, terms: np.ndarray, seen: dict) -> tuple[float, np.ndarray]:
        """The share of toxic votes among the nearest examples, and these examples."""
        at, weight = self.vector(terms) if len(self.vocabulary) else (terms[:0], None)
        if not len(at):
            return self.rate_without, self.ids[:0]
        key = at.tobytes() + weight.tobytes()
        if key not in seen:
            best, cosine = self.nearest(at, weight)
            votes = cosine @ self.labels[best] + PRIOR_VOTES * self.rate
            seen[key] = float(votes / (cosine.sum() + PRIOR_VOTES)), self.ids[best]
        return seen[key]


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on documents with a 0/1 ``toxic`` label; at most about ``EXAMPLES`` of them are used.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``.  Null labels
    and ids are left out; a document labelled twice counts with its larger label, equal
    examples count once.  Term frequencies come from all documents.
    """
    session_of(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labels = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = EXAMPLES / max(EXAMPLES, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.join(broadcast_if_small(labels), "doc_id")
    one = F.min_by(F.struct("doc_id", "text"), "doc_id")
    examples = stored(rows.groupBy(F.xxhash64("text"), "toxic").agg(one.alias("row")).select("row.*", "toxic"), "toxic-examples")
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    hits, sources = _independent_counts(examples.where("toxic = 1").select("text"))
    others = examples.where("toxic = 0").select("text").mapInArrow(_term_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("other"))
    counts = hits.where(F.col("toxic") >= SUPPORT).join(others, "term", "left").fillna(0, ["other"])
    # terms that toxic examples hold more often than chance allows
    every = max(1, sources + n - toxic)
    a, b, m = F.col("toxic") / max(1, sources), F.col("other") / max(1, n - toxic), (F.col("toxic") + F.col("other")) / every
    z = (a - b) / F.sqrt(m * (1 - m) * (1 / max(1, sources) + 1 / max(1, n - toxic)) + 1e-12)
    marked = counts.where((z >= min(LEAST_Z, math.sqrt(n) / 3)) & (a >= 4 * b))
    vocabulary = np.sort(np.array([r[0] for r in marked.orderBy(z.desc(), "term").limit(MOST_TERMS).select("term").collect()], np.int64).view(np.uint64))
    frequency = np.ones(len(vocabulary))
    total = docs.count()
    if len(vocabulary):
        for at, k in docs.select("text").mapInArrow(_frequencies(vocabulary), "position long, n long").groupBy("position").agg(F.sum("n")).collect():
            frequency[at] = k
    idf = np.log((1 + total) / frequency) + 1
    model = Model(vocabulary, idf, np.empty(0, np.int64), np.empty(0), [], [], 0, toxic / max(1, n), 0.0)
    found = examples.mapInArrow(_example_vectors(model), "doc_id long, toxic int, at array<long>, weight array<double>").orderBy(F.xxhash64("at", "weight"), "toxic", "doc_id").toArrow().to_pylist()
    model.ids, model.labels = np.array([r["doc_id"] for r in found], np.int64), np.array([r["toxic"] for r in found], float)
    held = [np.array([i for r in found for i in r["at"]], np.int64), np.repeat(np.arange(len(found)), [len(r["at"]) for r in found]), np.array([w for r in found for w in r["weight"]])]
    order = np.argsort(held[0], kind="stable")
    terms, rows_, weights = (x[order] for x in held)
    cuts = np.searchsorted(terms, np.arange(len(vocabulary) + 1))
    model.weights = [(rows_[i:j], weights[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    model.n_blocks = -(-len(found) // BLOCK)
    starts = [np.flatnonzero(np.diff(r // BLOCK, prepend=-1)) for r, _ in model.weights]
    model.block_most = [(r[s] // BLOCK, np.maximum.reduceat(w, s) if len(s) else w) for s, (r, w) in zip(starts, model.weights)]
    # one vote for either side keeps the rate off 0 and 1
    model.rate_without = (toxic - model.labels.sum() + model.rate) / (n - len(found) + 1)
    return model


def _independent_counts(examples: DataFrame) -> tuple[DataFrame, int]:
    """``term, toxic``: how many examples hold each term, and how many there are; near copies count once.

    A rare word of one text would otherwise mark toxicity because the text was copied.
    """
    keys = examples.mapInArrow(_example_keys, "keys array<long>").toArrow().column("keys").combine_chunks()
    names, group = _copy_groups(keys.flatten().to_numpy().reshape(-1, COPY_BANDS))
    held = examples.mapInArrow(_term_groups(names, group), "term long, group long").distinct()
    return held.groupBy("term").agg(F.count("*").alias("toxic")), len(np.unique(group))


def _example_vectors(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = [model.vector(t) if len(model.vocabulary) else ([], []) for t in _document_terms(b.column("text"))]
            at, weight = (pa.array([v[k] for v in vectors], pa.list_(t)) for k, t in enumerate((pa.int64(), pa.float64())))
            keep = pa.array([len(v[0]) > 0 for v in vectors], pa.bool_())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("toxic"), at, weight], names=["doc_id", "toxic", "at", "weight"]).filter(keep)

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its ``score`` and ``evidence``.

    ``score`` is between 0 and 1, higher for texts that are likelier toxic.  ``evidence``
    holds the ids of the nearest examples.  Only ``text`` is read; null counts as empty, and
    texts without any marked term get the rate of toxic examples among such texts.
    """
    spark = session_of(docs)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict = {}
        for b in batches:
            scored = [shared.value.score(t, seen) for t in _document_terms(b.column("text"))]
            if len(seen) > 50_000:
                seen.clear()
            columns = [b.column("row"), pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "score", "evidence"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(run, schema)
