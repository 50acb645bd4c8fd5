"""Toxicity scores by weak supervision.

Many simple voters look at a text: lexicons of insults, and patterns such as an
insult aimed at "you" or one written with digits.  A generative model explains
how often each combination of votes occurs by a hidden toxic or clean state: it
estimates how readily each voter fires in either state, and which voters fire
together beyond that.  Its probabilities then label a sample of texts, except
those whose label is known.  On these texts a linear classifier over words and
their beginnings is trained, so it also learns what no voter looks for.  Only the
classifier scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.llm.common import read_table
from versionline.sources.sinks import materialize

#: Words that insult or show contempt, by kind and language.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb fool fools imbecile dimwit halfwit dunce brainless",
    "contempt": "pathetic worthless loser losers clown clowns useless coward cowards joke ridiculous failure nobody",
    "disgust": "trash scum disgusting garbage filth filthy vermin vile repulsive pig pigs parasite parasites",
    "abuse": "bastard bastards bitch crap damn jerk jerks creep creeps freak freaks hate hateful ugly shut",
    "german": "idioten vollidiot dummkopf dumm trottel abschaum versager dreck widerlich erbärmlich wertlos hass hässlich",
    "french": "imbécile crétin connard salaud ordure minable débile abruti dégoûtant pourriture lamentable haine",
    "spanish": "idiota imbécil estúpido estúpida basura escoria asqueroso asquerosa inútil patético payaso perdedor odio",
}
#: Words that address a reader.
ADDRESS = "you your youre u du dein ihr euch tu toi vous ton tú usted tus eres"
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
VOTERS = [*LEXICONS, "aimed", "repeated", "disguised"]

#: Texts that the classifier is fitted on, about; a sample of all.
TRAINING_ROWS = 60_000
VOCABULARY = 1 << 15
#: What a text with an estimated label counts in training; one with a known label
#: counts 1.
ESTIMATED_WEIGHT = 0.1
#: Lengths of the beginnings of words, which the forms of a word share.
BEGINNINGS = (4, 6)
_WORD = re.compile(r"[^\W\d_]+")
_MIXED = re.compile(r"(?<![a-z])[a-z]*+[013457@$!]+[a-z][a-z013457@$!]*")
_INSULTS = {word: 1 << nth for nth, words in enumerate(LEXICONS.values()) for word in words.split()}
_ADDRESS = frozenset(ADDRESS.split())


def votes(text: str | None) -> int:
    """The voters that call a text toxic, as bits in the order of VOTERS.  A
    voter that doesn't fire says nothing."""
    lower = (text or "").lower()
    words = _WORD.findall(lower)
    hits = [at for at, word in enumerate(words) if word in _INSULTS]
    found = 0
    for at in hits:
        found |= _INSULTS[words[at]]
    aimed = any(not _ADDRESS.isdisjoint(words[max(0, at - 3) : at + 4]) for at in hits)
    disguised = any(word.translate(DISGUISE) in _INSULTS for word in _MIXED.findall(lower))
    for nth, fires in enumerate((aimed, len(hits) > 1, disguised), len(LEXICONS)):
        found |= fires << nth
    return found


def with_votes(docs: DataFrame, *columns: str) -> DataFrame:
    """`columns` and the votes of every row of `docs` (text, and `columns`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([votes(text.as_py()) for text in batch["text"]], pa.int32())
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in columns], found], [*columns, "votes"])

    kept = docs.select(*dict.fromkeys([*columns, "text"]))
    return kept.mapInArrow(run, "".join(f"{name} {kept.schema[name].dataType.simpleString()}, " for name in columns) + "votes int")


class LabelModel:
    """How votes come about in a toxic and in a clean text.

    Votes of either state follow a log-linear model: a readiness to fire per
    voter, and a link per pair of voters that fire together more or less often
    than independent ones would.  With m voters there are 2**m combinations, so
    the model sums over them exactly, and its input is one count for each.
    """

    def __init__(self, voters: int, least_correlation: float = 0.1, smoothing: float = 1.0):
        self.least_correlation, self.smoothing = least_correlation, smoothing
        self.bits = (np.arange(1 << voters)[:, None] >> np.arange(voters) & 1).astype(float)
        self.pairs: list[tuple[int, int]] = []
        self.chance = np.full((2, 1 << voters), 0.5)
        self.toxic_share = 0.5

    def _fit_state(self, counts: np.ndarray) -> np.ndarray:
        """Chances of all combinations, fitted to expected counts by Newton steps."""
        features = np.hstack([self.bits, *[self.bits[:, [a]] * self.bits[:, [b]] for a, b in self.pairs]])
        weights, total = np.zeros(features.shape[1]), counts.sum() + 2 * self.smoothing
        # Smoothing adds one text in which every voter fires with a chance of a half.
        wanted = (counts @ features + self.smoothing * features.mean(0)) / total
        for _ in range(50):
            logits = features @ weights
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            mean = chance @ features
            spread = (features * chance[:, None]).T @ features - np.outer(mean, mean)
            step = np.linalg.solve(spread + np.eye(len(mean)) / total, wanted - mean - weights / total)
            weights += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-6:
                break
        return chance

    def _expect(self, unknown: np.ndarray, known: np.ndarray, rounds: int) -> np.ndarray:
        for _ in range(rounds):
            toxic = self.posterior()
            split = np.stack([unknown * (1 - toxic), unknown * toxic]) + known
            self.toxic_share = (split[1].sum() + self.smoothing) / (split.sum() + 2 * self.smoothing)
            self.chance = np.stack([self._fit_state(state) for state in split])
        return split

    def fit(self, unknown: np.ndarray, known: np.ndarray, rounds: int = 25) -> LabelModel:
        """Fit to the number of unlabelled texts per combination of votes, and to
        those of texts known to be clean (first row) and toxic (second)."""
        # Without labels, the toxic state starts as the one in which voters fire.
        start = self.bits.sum(1)
        self.chance = np.stack([0.1**start * 0.9 ** (self.bits.shape[1] - start), np.full(len(start), 1 / len(start))])
        split = self._expect(unknown, known, rounds)
        for counts in split:
            share = counts / max(counts.sum(), 1)
            mean = share @ self.bits
            spread = (self.bits * share[:, None]).T @ self.bits - np.outer(mean, mean)
            scale = np.sqrt(np.outer(np.diag(spread), np.diag(spread))) + 1e-9
            linked = np.abs(spread / scale) > self.least_correlation
            self.pairs += [(a, b) for a, b in combinations(range(len(mean)), 2) if linked[a, b] and (a, b) not in self.pairs]
        self._expect(unknown, known, rounds)
        return self

    def posterior(self) -> np.ndarray:
        """The chance that a text is toxic, for each combination of votes."""
        toxic, clean = self.toxic_share * self.chance[1], (1 - self.toxic_share) * self.chance[0]
        return toxic / (toxic + clean)


def known_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, toxic) of the documents that `labels` calls clean or toxic.  Labels
    other than 0 and 1 count as none; of several for one document, the greatest
    counts."""
    return labels.where("toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))


def fit_label_model(voted: DataFrame, known: DataFrame) -> LabelModel:
    """Fit to the votes of all documents, and to the `known` labels (doc_id,
    toxic) where there are any."""
    counts = np.zeros((3, 1 << len(VOTERS)))
    # At most three rows for each combination of votes.
    for row in voted.join(known, "doc_id", "left").groupBy("votes", F.coalesce("toxic", F.lit(2)).alias("state")).count().collect():
        counts[row["state"], row["votes"]] = row["count"]
    return LabelModel(len(VOTERS)).fit(counts[2], counts[:2])


def _words(text: Column) -> Column:
    """The different words of a text, and the beginnings of longer ones, marked by a hyphen."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    longer = lambda n: F.transform(F.filter(words, lambda word: F.length(word) > n), lambda word: F.concat(F.substring(word, 1, n), F.lit("-")))
    return F.array_distinct(F.concat(words, *[longer(n) for n in BEGINNINGS]))


def fit_classifier(docs: DataFrame, label_model: LabelModel, vocabulary: int = VOCABULARY) -> PipelineModel:
    """A logistic regression over the words of `docs` (text, votes, toxic).  Where
    the label `toxic` is NULL, a text counts as toxic and as clean, by the label
    model's chance of either."""
    chances = F.array(*[F.lit(float(p)) for p in label_model.posterior()])
    weight = F.when(F.col("toxic").isNull(), ESTIMATED_WEIGHT).otherwise(1.0)
    toxic = F.coalesce(F.col("toxic").cast("double"), F.element_at(chances, F.col("votes") + 1))
    states = F.array(*[F.struct(F.lit(label).alias("label"), (F.col("sure") * share).alias("weight")) for label, share in ((1.0, F.col("toxic")), (0.0, 1 - F.col("toxic")))])
    texts = materialize(docs.select(_words(F.col("text")).alias("words"), toxic.alias("toxic"), weight.alias("sure")))
    counted = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, minDF=3, binary=True).fit(texts)
    both = counted.transform(texts).select("features", F.explode(states).alias("state")).select("features", "state.*")
    linear = LogisticRegression(weightCol="weight", regParam=1e-4, elasticNetParam=1.0, standardization=False, maxIter=40, tol=1e-4)
    return PipelineModel([counted, linear.fit(both)])


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) of every row of `docs` (doc_id, text): the chance, from 0
    to 1, that its text is toxic.

    The label model counts the votes on all documents.  It and the classifier use
    `labels` (doc_id, toxic) where there are any; without labels they work from the
    votes alone.
    The classifier is fitted on a sample of about `training_rows` documents,
    drawn from those that meet `learn_from`.  A NULL or empty text gets the
    score of a text without known words.  Repeated rows are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    voted = materialize(with_votes(texts, "doc_id"))
    known = known_labels(labels)
    label_model = fit_label_model(voted, known)
    million = 1_000_000
    share = min(million, training_rows * million // max(1, voted.count()) + 1)
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(million)) < share
    sample = texts.where(drawn if learn_from is None else drawn & learn_from)
    sample = materialize(with_votes(sample.join(known, "doc_id", "left"), "text", "toxic"))
    if sample.isEmpty():
        return texts.select("doc_id", F.lit(float(label_model.posterior()[0])).alias("score"))
    scored = fit_classifier(sample, label_model).transform(texts.select("doc_id", _words(F.col("text")).alias("words")))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score and whether it counts as toxic.  A
    third of the documents is held out: their labels are not used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), labels, learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
