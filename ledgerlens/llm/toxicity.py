"""Toxicity scores by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over terms that mark
toxic examples: words and word beginnings, which also catch inflected and
compound forms.  An inverted index over the examples finds the nearest ones
exactly: it holds the largest weight of each term in each block of examples,
so whole blocks are passed over once no example in them can be near enough.
The nearest examples vote, weighted by their distance, and the share of votes
is mapped to the rate of toxic texts that the examples had at such a share.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import stored

# Labelled texts that are learnt from; more are sampled down to about this number.
MAX_EXAMPLES = 20_000
# Log-likelihood ratio from which a term counts as a mark of toxic texts.
MIN_EVIDENCE = 25.0
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
BEGINNINGS = range(4, 9)
WORD = re.compile(r"[^\W\d_]+")
# Words whose terms a task remembers.
REMEMBERED_WORDS = 500_000


def terms_of(word: str) -> list[str]:
    """A lower-case word and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Log-likelihood ratio of a term's presence; 0 if toxic texts have it no more often than others."""
    share = (toxic + clean) / float(all_toxic + all_clean)
    cells = (
        (toxic, all_toxic * share),
        (clean, all_clean * share),
        (all_toxic - toxic, all_toxic * (1 - share)),
        (all_clean - clean, all_clean * (1 - share)),
    )
    ratio = 2 * sum(F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells)
    return F.when(toxic * all_clean > clean * all_toxic, ratio).otherwise(0.0)


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of toxic and clean texts of a batch that have each term."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update({term for word in set(WORD.findall(text.lower())) for term in terms_of(word)})
        terms = list(counts[0] | counts[1])
        yield pd.DataFrame({"term": terms, "toxic": [counts[1][x] for x in terms], "clean": [counts[0][x] for x in terms]})


def find_terms(vocabulary: dict[str, int]):
    """Terms of the vocabulary in each text with their frequencies, as parallel arrays."""

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            rows = []
            for text in texts:
                found: Counter = Counter()
                for word, n in Counter(WORD.findall(text.lower())).items():
                    if (numbers := known.get(word)) is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        numbers = known[word] = tuple(vocabulary[x] for x in terms_of(word) if x in vocabulary)
                    for number in numbers:
                        found[number] += n
                rows.append(sorted(found.items()))
            yield pd.DataFrame({"terms": [[t for t, _ in row] for row in rows], "counts": [[n for _, n in row] for row in rows]})

    return F.pandas_udf(find, "terms array<int>, counts array<int>")


def direction(terms, counts) -> tuple[tuple, tuple]:
    """Terms and counts as a key; with a single term, its count does not turn the vector."""
    return tuple(terms), tuple(counts) if len(terms) > 1 else (1,) * len(terms)


class Examples:
    """An inverted index over labelled examples with the largest weight of each term per block.

    Examples with equal terms are one entry with a number of texts, so neither
    their ids nor their order can tell them apart.
    """

    def __init__(self, ids: list, toxic: list[int], terms: list, counts: list, idf: np.ndarray):
        self.idf = idf
        alike: dict[tuple, list[tuple]] = {}
        for i, label, *vector in zip(ids, toxic, terms, counts):
            alike.setdefault(direction(*vector), []).append((i, label))
        # Similar examples stand together, which makes the blocks' bounds tight.
        vectors = sorted(alike)
        self.place = {vector: place for place, vector in enumerate(vectors)}
        self.ids = [sorted(i for i, _ in alike[vector]) for vector in vectors]
        self.texts = np.array([len(alike[vector]) for vector in vectors], float)
        self.toxic = np.array([sum(label for _, label in alike[vector]) for vector in vectors], float)
        blocks = -(-len(vectors) // BLOCK_EXAMPLES)
        self.highest = np.zeros((len(idf), blocks))
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for place, vector in enumerate(vectors):
            block = place // BLOCK_EXAMPLES
            for term, weight in zip(vector[0], self.weights(*vector)):
                places, weights = self.postings.setdefault((block, term), ([], []))
                places.append(place % BLOCK_EXAMPLES)
                weights.append(weight)
                self.highest[term, block] = max(self.highest[term, block], weight)
        self.postings = {key: (np.array(a), np.array(b)) for key, (a, b) in self.postings.items()}

    def weights(self, terms, counts) -> np.ndarray:
        """TF-IDF weights of length 1."""
        weights = (1 + np.log(np.asarray(counts, float))) * self.idf[np.asarray(terms, int)]
        return weights / np.linalg.norm(weights)

    def nearest(self, terms, counts, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the entries with the ``NEIGHBOURS`` nearest texts and all that tie with the last."""
        weights = self.weights(terms, counts)
        bounds = weights @ self.highest[np.asarray(terms, int)]
        places, cosines, last = np.array([], int), np.array([]), 0.0
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or bounds[block] < last - 1e-9:
                break
            scores = np.zeros(BLOCK_EXAMPLES)
            for term, weight in zip(terms, weights.tolist()):
                if (posting := self.postings.get((block, term))) is not None:
                    scores[posting[0]] += weight * posting[1]
            found = np.flatnonzero(scores)
            found = found[texts[found + block * BLOCK_EXAMPLES] > 0]
            places = np.concatenate([places, found + block * BLOCK_EXAMPLES])
            # Equal vectors of the same direction may differ in the last digits.
            cosines = np.concatenate([cosines, scores[found].round(9)])
            best = np.argsort(-cosines, kind="stable")
            enough = np.flatnonzero(np.cumsum(texts[places[best]]) >= NEIGHBOURS)
            if len(enough):
                last = cosines[best[enough[0]]]
                near = cosines >= last
                places, cosines = places[near], cosines[near]
        return places, cosines

    def vote(self, terms, counts, own: int | None = None) -> tuple[float, list]:
        """Share of toxic votes, each weighted by 1 / distance, and the ids of the first voters.

        ``own`` is the label of an example that is to be judged by the others.
        """
        texts, toxic = self.texts, self.toxic
        if own is not None:
            place = self.place[direction(terms, counts)]
            texts, toxic = texts.copy(), toxic.copy()
            texts[place] -= 1
            toxic[place] -= own
        places, cosines = self.nearest(terms, counts, texts)
        if not len(places):
            return 0.0, []
        votes = 1 / (0.05 + 1 - np.minimum(cosines, 1))
        # Summed in the order of the vectors, whatever the order of the blocks.
        order = np.argsort(places)
        places, votes = places[order], votes[order]
        nearest = [i for place in places[np.argsort(-votes, kind="stable")] for i in self.ids[place]]
        return float(votes @ toxic[places] / (votes @ texts[places])), nearest[:NEIGHBOURS]


def calibration(shares: np.ndarray, toxic: np.ndarray) -> tuple[list[float], list[float]]:
    """Rates of toxic texts that rise with the share of votes, as points of a line."""
    steps: list[list[float]] = []
    for share, label in sorted(zip(shares.tolist(), toxic.tolist())):
        steps.append([label, 1.0, share, share])
        while len(steps) > 1 and (steps[-2][0] / steps[-2][1] >= steps[-1][0] / steps[-1][1] or steps[-2][3] == steps[-1][2]):
            more = steps.pop()
            steps[-1] = [steps[-1][0] + more[0], steps[-1][1] + more[1], steps[-1][2], more[3]]
    # Half a toxic and half a clean text more keep small steps from certainty.
    return [s[2] / 2 + s[3] / 2 for s in steps], [(s[0] + 0.5) / (s[1] + 1) for s in steps]


def score_texts(docs: DataFrame, labelled: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, ``predicted`` and ``evidence`` in place of ``text``.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1); about
    ``MAX_EXAMPLES`` of its rows are learnt from, drawn by a hash of the id.
    ``score`` estimates how likely a text is toxic, ``predicted`` is 1 from
    ``threshold`` on, and ``evidence`` lists the ids of the nearest examples that
    voted.  All examples as near as the last of the nearest vote as well.

    A text without any marking term, such as a null or empty one, gets the rate
    of toxic texts among the examples without one, and no evidence.  Without
    labelled rows all scores are 0.  Repeated rows are scored alike.  Columns
    already named like a result are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "score", "predicted", "evidence")]
    usable = labelled.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").where("toxic in (0, 1)")
    every = max(1.0, usable.count() / MAX_EXAMPLES)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int((1 << 32) / every)
    examples = stored(usable.where(draw), "toxicity_examples")
    totals = dict(examples.groupBy("toxic").count().collect())
    all_toxic, all_clean = totals.get(1, 0), totals.get(0, 0)

    counted = (
        examples.select("text", "toxic")
        .mapInPandas(count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        # A rarer term cannot reach the evidence, even if only toxic texts have it.
        .where(F.col("toxic") * (2 * math.log((all_toxic + all_clean + 1) / max(1, all_toxic)) + 2) >= MIN_EVIDENCE)
    )
    marks = [row[0] for row in counted.where(evidence(F.col("toxic"), F.col("clean"), all_toxic, all_clean) >= MIN_EVIDENCE).select("term").sort("term").collect()]
    vocabulary = {term: number for number, term in enumerate(marks)}

    find = find_terms(vocabulary)
    found = docs.select(*others, find(F.coalesce("text", F.lit(""))).alias("_found"))
    vectors = stored(found, "toxicity_vectors")
    frequency = dict(vectors.select(F.explode("_found.terms").alias("term")).groupBy("term").count().collect())
    n = vectors.count()
    idf = np.array([1 + math.log((n + 1) / (frequency.get(number, 0) + 1)) for number in range(len(marks))])

    marked = stored(
        examples.select("doc_id", "toxic", find("text").alias("found")).select("doc_id", "toxic", "found.terms", "found.counts"),
        "toxicity_examples",
    )
    plain = dict(marked.where(F.size("terms") == 0).groupBy("toxic").count().collect())
    base = plain.get(1, 0) / max(1, plain.get(0, 0) + plain.get(1, 0))
    rows = marked.where(F.size("terms") > 0).toPandas()
    index = Examples(*[rows[c].tolist() for c in ("doc_id", "toxic", "terms", "counts")], idf)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = [index.vote(*row)[0] for row in zip(batch["terms"], batch["counts"], batch["toxic"])]
            yield pd.DataFrame({"share": shares, "toxic": batch["toxic"]})

    held = marked.where(F.size("terms") > 0).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    votes = held.mapInPandas(vote, "share double, toxic int").toPandas()
    at, rates = calibration(votes["share"].to_numpy(), votes["toxic"].to_numpy()) if len(votes) else ([0.0], [base])

    @F.pandas_udf("score double, evidence array<long>")
    def score(terms: pd.Series, counts: pd.Series) -> pd.DataFrame:
        known: dict[tuple, tuple[float, list]] = {}
        scores = []
        for row in zip(terms, counts):
            key = direction(*row)
            if key not in known:
                share, voters = index.vote(*key) if len(row[0]) else (0.0, [])
                known[key] = float(np.interp(share, at, rates)) if voters else base, voters
            scores.append(known[key])
        return pd.DataFrame(scores, columns=["score", "evidence"])

    scored = vectors.select(*others, score("_found.terms", "_found.counts").alias("_scored"))
    predicted = (F.col("_scored.score") >= threshold).cast("int").alias("predicted")
    return scored.select(*others, "_scored.score", predicted, "_scored.evidence")


def is_held_out() -> Column:
    """Whether a document's label is set aside for measuring: a third of them by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have a label; of several labels the toxic one counts."""
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    scored = score_texts(docs.select("doc_id", "text"), labelled_documents(docs, labels.where(~is_held_out())))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "evidence")
