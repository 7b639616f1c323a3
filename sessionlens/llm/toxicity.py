"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what single terms say. The factorization machine also
learns a short vector per term, whose products weigh pairs of terms, such as
an insult together with the mention of a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.columns import any_columns
from sessionlens.llm.storage import stored
from sessionlens.llm.words import LETTERS, text_blocks, word_hashes

#: Besides whole words, their first bytes are terms: stems, in languages that inflect.
STEMS = (4, 6)
#: Labelled documents that the model is fitted on, at most; only their telling terms go to the driver.
FIT_DOCUMENTS = 8_000
#: A term is used if its share of toxic documents is so many standard errors from the average.
LEAST_Z = 5.0
#: Terms are chosen among all labelled documents first, then among those that the model takes for toxic. That finds
#: words that say nothing alone, but tell an insult from a harmless use of the same word. So often at most:
LOOKS = 3
FACTORS, STEPS, RATE, DECAY = 4, 400, 0.05, 1e-2


def text_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and stems in a block of texts, and the number of the text that each is from."""
    hashes, counts = word_hashes(data, bounds, LETTERS, STEMS)
    return np.concatenate(hashes), np.tile(np.repeat(np.arange(len(counts)), counts), len(hashes))


@dataclass
class FactorizationMachine:
    """``terms`` ascending, with a weight and a vector each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, term: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sums of its terms' vectors; ``term`` numbers ``terms``."""
        sums = np.stack([np.bincount(text, v, texts) for v in self.vectors.T[:, term]], axis=1)
        squares = np.bincount(text, (self.vectors[term] ** 2).sum(axis=1), texts)
        return self.bias + np.bincount(text, self.weights[term], texts) + ((sums ** 2).sum(axis=1) - squares) / 2, sums

    def known(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's terms among ``hashes``, once for each text."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = self.terms[at] == hashes
        pairs = np.unique(text[hit] * len(self.terms) + at[hit])
        return pairs % len(self.terms), pairs // len(self.terms)

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text of a block."""
        term, text = self.known(*text_terms(data, bounds))
        return 1 / (1 + np.exp(-self.margin(term, text, len(bounds) - 1)[0]))

    @classmethod
    def fit(cls, terms: np.ndarray, term: np.ndarray, text: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        """Fits weights and vectors of ``terms``; text number ``text[i]`` holds term number ``term[i]``."""
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        n = len(terms)
        start = np.random.default_rng(6).normal(0, 0.01, (n, FACTORS))
        model = cls(terms, 0.0, np.zeros(n), start)
        balance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / len(labels)  # both labels weigh the same
        mean, spread = np.zeros((n + 1, FACTORS + 1)), np.zeros((n + 1, FACTORS + 1))
        for step in range(1, STEPS + 1):  # Adam over all sampled texts
            margin, sums = model.margin(term, text, len(labels))
            error = (1 / (1 + np.exp(-margin)) - labels) * balance
            slope = np.zeros((n + 1, FACTORS + 1))
            slope[n, 0] = error.sum()
            slope[:n, 0] = np.bincount(term, error[text], n) + DECAY * model.weights / len(labels)
            for f in range(FACTORS):
                pull = error[text] * (sums[text, f] - model.vectors[term, f])
                slope[:n, 1 + f] = np.bincount(term, pull, n) + DECAY * model.vectors[:, f] / len(labels)
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            move = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
            model.bias -= move[n, 0]
            model.weights -= move[:n, 0]
            model.vectors -= move[:n, 1:]
        return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> FactorizationMachine:
    """Fits a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic), held-out documents excepted.

    Uses at most ``most`` labelled documents, picked by a hash of their id.
    Rows with a null id or label are left out; without any label the model
    scores every text alike.
    """
    sample = (labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches):
        for batch in batches:
            for first, data, bounds in text_blocks(batch["text"]):
                hashes, text = text_terms(data, bounds)
                lists = [np.unique(hashes[text == i]).view(np.int64) for i in range(len(bounds) - 1)]
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(first, len(lists)),
                                                  pa.array(lists, pa.list_(pa.int64()))], ["toxic", "terms"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    rows = stored(texts.mapInArrow(run, "toxic double, terms array<bigint>")
                  .withColumn("row", F.monotonically_increasing_id()), "labelled-terms")
    marked = rows.select("row", "toxic").toArrow().sort_by("row")
    if not marked.num_rows:
        return FactorizationMachine(np.zeros(0, np.uint64), 0.0, np.zeros(0), np.zeros((0, FACTORS)))
    ids, toxic = marked["row"].to_numpy(), marked["toxic"].to_numpy()
    places = rows.select("row", "toxic", F.explode("terms").alias("term"))
    among, found = np.ones(len(ids), bool), None
    for look in range(LOOKS):
        more = telling_terms(places, ids[among], toxic[among], slack=min(look, 1))
        found = pa.concat_tables([found, more]).group_by(["row", "term"]).aggregate([]) if look else more
        terms, term = np.unique(found["term"].to_numpy().view(np.uint64), return_inverse=True)
        if look and len(terms) == len(model.terms):
            break
        text = np.searchsorted(ids, found["row"].to_numpy())
        model = FactorizationMachine.fit(terms, term, text, toxic)
        among = model.margin(term, text, len(ids))[0] >= 0
        if toxic[among].all():
            break
    return model


def telling_terms(places: DataFrame, rows: np.ndarray, toxic: np.ndarray, slack: int) -> pa.Table:
    """Where the terms occur whose share of toxic documents stands out among the documents ``rows``.

    ``slack`` is added to the variance: among documents that are nearly all
    toxic, a single clean one would make each of its terms stand out.
    """
    share = float((toxic.sum() + 0.5) / (len(toxic) + 1))
    among = F.broadcast(places.sparkSession.createDataFrame(pa.table({"row": rows})))  # a part of the bounded sample
    apart = (F.abs(F.sum("toxic") - F.count("*") * share)
             >= LEAST_Z * F.sqrt(F.count("*") * share * (1 - share) + slack))
    telling = places.join(among, "row").groupBy("term").agg(apart.alias("apart")).where("apart").select("term")
    return places.join(telling, "term").select("row", "term").toArrow()


def score_documents(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with a column ``_toxicity``, the score of the whole text from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # terms of a bounded sample

    def run(batches):
        for batch in batches:
            scores = [shared.value.scores(data, bounds) for _, data, bounds in text_blocks(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))],
                                             [*batch.schema.names, "_toxicity"])

    schema = docs.drop("_toxicity").schema.add("_toxicity", "double")
    return docs.drop("_toxicity").mapInArrow(run, schema)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learns from ``labels`` and scores every text: doc_id, held_out, score, predicted (1 from 0.5 on)."""
    scored = score_documents(docs.select(F.col("doc_id").cast("long"), "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_toxicity").alias("score"),
                         (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"))


@any_columns
def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that score 0.5 or more; all columns stay."""
    return score_documents(docs, fit_toxicity(docs, labels)).where("_toxicity < 0.5").select(docs.columns)
