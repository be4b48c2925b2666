"""Quality rules: counts of each text and a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels every line.  It is fitted on
lines of a bounded number of labelled documents, and the best label sequence
of a document (Viterbi) gives the share of its words that are content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
FEATURES = 17
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, content_share double, kept boolean")
FIT_DOCUMENTS = 1000  # labelled documents that the labeller is fitted on, half of each label
FIT_LINES = 40  # lines of one such document; longer ones are passed over in fitting only


@dataclass(frozen=True)
class LineLabeller:
    """Weights of the field; label 1 is content.  All zero: every line is content."""
    emission: np.ndarray  # FEATURES x 2
    transition: np.ndarray  # from x to

    def content(self, features: np.ndarray) -> np.ndarray:
        """Viterbi: whether each line is content on the best path; ties go to content."""
        scores = (features @ self.emission).tolist()
        (t00, t01), (t10, t11) = self.transition.tolist()
        junk, good = scores[0]
        back = []
        for s0, s1 in scores[1:]:
            stay, leave = junk + t00, good + t10
            enter, keep = junk + t01, good + t11
            back.append((leave >= stay, keep >= enter))
            junk, good = max(stay, leave) + s0, max(enter, keep) + s1
        label = good >= junk
        path = [label]
        for step in reversed(back):
            label = step[label]
            path.append(label)
        return np.array(path[::-1], dtype=bool)


def word_ids(words: list[bytes]) -> np.ndarray:
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def repeated_window_words(ids: np.ndarray, width: int = 3) -> int:
    """Words inside windows of ``width`` words that the text holds at least twice."""
    n = len(ids) - width + 1
    if n < 2:
        return 0
    window = ids[:n]
    for k in range(1, width):  # number the windows step by step, so that codes never overflow
        _, window = np.unique(window * (ids.max() + 1) + ids[k:n + k], return_inverse=True)
    again = np.bincount(window)[window] > 1
    covered = np.zeros(len(ids), dtype=bool)
    for k in range(width):
        covered[k:n + k] |= again
    return int(covered.sum())


def line_features(line: str, words: list[bytes], seen: bool) -> tuple:
    n = len(words)
    if not n:
        return (1, 1) + (0,) * (FEATURES - 2)
    symbols = sum(map(line.count, SYMBOLS)) / n
    shouts = line.count("!") / n
    distinct = len(set(words)) / n
    letters = sum(map(len, words)) / n
    last = line.rstrip()[-1:]
    return (1, 0, n <= 3, 3 < n <= 10, 10 < n <= 40, n > 40, 0 < symbols <= 0.2, 0.2 < symbols <= 0.8, symbols > 0.8,
            0 < shouts <= 0.3, shouts > 0.3, line.isupper(), n >= 8 and distinct < 0.4, n >= 8 and 0.4 <= distinct < 0.7,
            letters > 14, last not in ".!?:\"'", seen)


def measure(text: str | None) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Counts of a whole text, and features and word counts of its lines."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at exactly the six ASCII blanks
    seen: set[str] = set()
    repeated, features, sizes = 0, [], []
    for line in text.split("\n"):
        own = line.encode("utf-8", "surrogatepass").split()
        again = bool(own) and line in seen
        repeated += again
        if own:
            seen.add(line)
        features.append(line_features(line, own, again))
        sizes.append(len(own))
    counts = (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)), repeated,
              repeated_window_words(word_ids(words)))
    return counts, np.array(features, dtype=np.float64), np.array(sizes)


def judge(text: str | None, labeller: LineLabeller, least_share: float) -> tuple:
    counts, features, sizes = measure(text)
    n_words, repeat_words = counts[0], counts[4]
    failed = n_words < 50 or 100 * repeat_words > 50 * n_words
    share = float(sizes[labeller.content(features)].sum() / n_words) if n_words else 0.0
    return *counts, failed, share, not failed and share >= least_share


def fit_labeller(sequences: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 0.15,
                 penalty: float = 1e-3) -> LineLabeller:
    """Fit the field on (line features, label of the document) by gradient ascent on its likelihood."""
    emission, transition = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    if len({label for _, label in sequences}) < 2:
        return LineLabeller(emission, transition)
    n, longest = len(sequences), max(len(f) for f, _ in sequences)
    x, there = np.zeros((n, longest, FEATURES)), np.zeros((n, longest), dtype=bool)
    for i, (features, _) in enumerate(sequences):
        x[i, :len(features)], there[i, :len(features)] = features, True
    flat = x.reshape(-1, FEATURES)
    labels = np.array([label for _, label in sequences])
    weight = there / there.sum(axis=1, keepdims=True)  # a long document counts as much as a short one
    truth = np.eye(2)[labels]
    moments = [np.zeros(FEATURES * 2 + 4) for _ in range(2)]
    for step in range(1, steps + 1):
        score = (flat @ emission).reshape(n, longest, 2)
        local, move = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(transition)
        forward, backward, scale = np.zeros((n, longest, 2)), np.ones((n, longest, 2)), np.ones((n, longest, 1))
        forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            through = (forward[:, t - 1] @ move) * local[:, t]
            scale[:, t] = through.sum(axis=1, keepdims=True)
            forward[:, t] = np.where(there[:, t, None], through / scale[:, t], forward[:, t - 1])
        ahead = local / scale
        for t in range(longest - 2, -1, -1):
            through = (ahead[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] = np.where(there[:, t + 1, None], through, 1.0)
        state = forward * backward * weight[..., None]
        by_emission = flat.T @ (truth[:, None, :] * weight[..., None] - state).reshape(-1, 2)
        pair = move * np.einsum("nti,ntj->ij", forward[:, :-1] * weight[:, 1:, None], (ahead * backward)[:, 1:])
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels, labels), weight[:, 1:].sum(axis=1))
        slope = np.concatenate([by_emission.ravel(), (seen - pair).ravel()]) / n
        slope -= penalty * np.concatenate([emission.ravel(), transition.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope ** 2]
        change = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-9)
        emission, transition = emission + change[:-4].reshape(-1, 2), transition + change[-4:].reshape(2, 2)
    return LineLabeller(emission, transition)


def train_line_labeller(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> LineLabeller:
    """Fit on at most ``documents`` labelled documents, the same ones in every run.

    Lines take the quality label of their document.  Labels other than 0 and 1
    and documents without text are passed over; without both labels every line
    counts as content.
    """
    chosen = None
    for label in (0, 1):
        some = (labels.where(F.col("quality") == label).select("doc_id", F.col("quality").cast("int").alias("quality"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents // 2))
        chosen = some if chosen is None else chosen.union(some)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [measure(text)[1].astype(np.uint8).ravel().tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": found, "quality": batch["quality"]})

    rows = (docs.select("doc_id", "text")
            .where(F.length("text") - F.length(F.replace("text", F.lit("\n"))) < FIT_LINES)
            .join(F.broadcast(chosen), "doc_id")  # at most ``documents`` ids
            .mapInPandas(features, "doc_id long, features binary, quality int").collect())
    return fit_labeller([(np.frombuffer(row.features, np.uint8).reshape(-1, FEATURES).astype(float), row.quality)
                         for row in sorted(rows, key=lambda r: (r.doc_id, bytes(r.features)))])


def quality_column(labeller: LineLabeller, least_share: float = 0.5):
    """Pandas UDF from a text to its counts and verdict (a struct of ``MEASURES``)."""
    names = re.findall(r"(\w+) \w+", MEASURES)

    @F.pandas_udf(MEASURES)
    def quality(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(text, labeller, least_share) for text in texts], columns=names)

    return quality


def judge_documents(docs: DataFrame, labels: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Counts and verdict of every document: doc_id and ``MEASURES``.

    A document stays when it has 50 words or more, at most half of its words
    lie in repeated three-word windows, and at least ``least_share`` of its
    words lie in lines labelled as content.  A null text counts as empty and is
    rejected; every input row gives one output row, repeated rows included.
    """
    quality = quality_column(train_line_labeller(docs, labels), least_share)
    return docs.select("doc_id", quality("text").alias("q")).select("doc_id", "q.*")


def keep_good_documents(docs: DataFrame, labels: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    quality = quality_column(train_line_labeller(docs, labels), least_share)
    return docs.where(quality("text")["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for the whole ``documents`` table."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
