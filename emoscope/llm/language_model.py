"""A hashed maximum-entropy language model, trained and applied by Spark.

The next word is predicted in two steps. A softmax over ``CLASSES`` word classes
weighs hashed features of the context: the word before, the one before that
(a skip feature), and both together. Within its class a word has its smoothed
share of the class's training count. The most common words are classes of their
own, other listed words share classes with words that follow the same common
words, and all unlisted words form one class.

* All words of the training texts are counted. The most common ones are listed, and
  what they follow, counted over all training texts as well, decides their class.
* Each training task runs gradient updates over its share of the texts, and the
  weights are averaged, feature by feature, by how often each task met the feature.
  The number of features grows with the square root of the training tokens, about as
  the number of different words does.
* Listed words are scored inside the task that reads a text. The others are looked
  up in the table of all words by a join, which Spark splits where a word is frequent.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.llm.batches import id_and_text, rows_and_texts, words
from emoscope.session import materialize

#: The most words a task can score by itself, and the bytes of the longest of them.
LISTED_WORDS, LISTED_BYTES = 1 << 16, 64
#: Pieces of text whose words a task counts before it hands the counts on.
PIECES_COUNTED = 32
CLASSES, OWN_CLASS = 64, 30
END, UNLISTED = 0, 1
#: The fewest slots for context features, as a power of two.
FEATURE_BITS = 12
#: Unlisted words in a context are told apart by their ending only.
ENDINGS = 256
#: Tokens per gradient update, its step, and the count that damps rare features.
UPDATE_TOKENS, STEP, DAMPING = 8192, 0.6, 4.0


class WordList(dict):
    """Listed word -> number from 1; the end of a text is 0. Unlisted words get numbers by their ending."""

    def __init__(self, listed: list[bytes]):
        super().__init__(zip(listed, range(1, len(listed) + 1)))
        self.size = len(listed) + 1
        self.classes = np.zeros(self.size + ENDINGS, np.int64)
        self.classes[self.size:] = UNLISTED

    def classify(self, follows: np.ndarray) -> None:
        """Give every word its class; ``follows`` holds how strongly it follows each of the most common words."""
        shared = UNLISTED + 1 + OWN_CLASS
        nearest, known = follows.argmax(axis=1), follows.any(axis=1)
        for word, i in self.items():
            near = int(nearest[i]) if known[i] else zlib.crc32(word[-2:])
            self.classes[i] = UNLISTED + i if i <= OWN_CLASS else shared + near % (CLASSES - shared)

    def __missing__(self, word: bytes) -> int:
        return self.size + zlib.crc32(word[-2:]) % ENDINGS

    def __reduce__(self):
        return _restore_word_list, (dict(self), self.size, self.classes)

    def tokens(self, texts: list[str]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
        """The words of each text, the numbers of all tokens in a row, and where each text starts."""
        parsed = [words(t) for t in texts]
        sizes = np.array([len(w) + 1 for w in parsed])
        starts = np.cumsum(sizes) - sizes
        numbers = np.zeros(sizes.sum(), np.int64)
        for start, w in zip(starts.tolist(), parsed):
            numbers[start:start + len(w)] = np.fromiter(map(self.__getitem__, w), np.int64, len(w))
        return parsed, numbers, starts


def _restore_word_list(known: dict, size: int, classes: np.ndarray) -> WordList:
    restored = WordList.__new__(WordList)
    restored.update(known)
    restored.size, restored.classes = size, classes
    return restored


def context_features(numbers: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    """Three features for each token, hashed to ``bits`` bits: the word before, the second before, and both."""
    first = np.r_[-1, numbers[:-1]]
    second = np.r_[-1, -1, numbers[:-2]][:len(numbers)]
    first[starts] = second[starts] = -1
    inner = starts[1:] - 1 if len(starts) > 1 else starts[:0]
    later = starts + 1
    later = later[(later < len(numbers)) & ~np.isin(later, starts, assume_unique=True)] if len(inner) else later[later < len(numbers)]
    second[later] = -1
    mixed = np.stack([first * 3 + 1, second * 3 + 2, (first << 20 ^ second) * 3]).astype(np.uint64)
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


class ClassModel:
    """The softmax over word classes."""

    def __init__(self, bias: np.ndarray, bits: int):
        self.bias, self.bits = bias.astype(np.float32), bits
        self.weights = np.zeros((1 << bits, CLASSES), np.float32)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = self.weights.take(features[0], axis=0)
        for f in features[1:]:
            z += self.weights.take(f, axis=0)
        z += self.bias
        z -= z.max(axis=1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z

    def update(self, features: np.ndarray, classes: np.ndarray) -> None:
        """One gradient step; each feature moves by the mean error of its tokens."""
        error = self.probabilities(features)
        error[np.arange(len(classes)), classes] -= 1
        times = np.bincount(features.ravel(), minlength=len(self.weights))
        used = np.flatnonzero(times)
        place, met = np.zeros(len(times), np.int64), times[used, None]
        place[used] = np.arange(len(used))
        places = place[features]
        total = np.stack([sum(np.bincount(p, e, len(used)) for p in places)
                          for e in np.ascontiguousarray(error.T).astype(np.float64)], axis=1)
        self.weights[used] -= (total * (STEP / (met + DAMPING))).astype(np.float32)


def _word_counts(training: DataFrame) -> DataFrame:
    """(word, count) of all words in the training texts."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for piece, (_, texts) in enumerate(rows_and_texts(batches), 1):
            for text in texts:
                found.update(words(text))
            if piece % PIECES_COUNTED == 0:
                yield counted()
                found.clear()
        yield counted()

    return training.mapInArrow(each, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))


def _summed(rows: Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]], training: DataFrame,
            shape: tuple[int, int]) -> np.ndarray:
    """The sum of all tasks' tables of the given shape; a task gives the numbers of its rows and the rows."""
    columns = [f"x{i}" for i in range(shape[1])]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, values = rows(batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots.astype(np.int64)), *(pa.array(np.ascontiguousarray(v, np.float32)) for v in values.T)],
            ["slot", *columns])

    found = training.mapInArrow(each, "slot long, " + ", ".join(f"{c} float" for c in columns))
    sums = found.groupBy("slot").agg(*[F.sum(c) for c in columns]).toPandas().to_numpy(np.float64)
    table = np.zeros(shape)
    table[sums[:, 0].astype(np.int64)] = sums[:, 1:]
    return table


def _followed(training: DataFrame, listed: WordList) -> np.ndarray:
    """How often each listed word follows each of the OWN_CLASS most common ones."""
    shared = training.sparkSession.sparkContext.broadcast(listed)

    def rows(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        listed = shared.value
        total = np.zeros(listed.size * OWN_CLASS, np.int64)
        for _, texts in rows_and_texts(batches):
            _, numbers, _ = listed.tokens(texts)
            before, after = numbers[:-1], numbers[1:]
            # The end of a text is no common word, so no pair reaches over it.
            pair = (before > END) & (before <= OWN_CLASS) & (after > END) & (after < listed.size)
            total += np.bincount(after[pair] * OWN_CLASS + before[pair] - 1, minlength=len(total))
        table = total.reshape(-1, OWN_CLASS)
        some = np.flatnonzero(table.any(axis=1))
        return some, table[some]

    return _summed(rows, training, (listed.size, OWN_CLASS))


def _fit(training: DataFrame, listed: WordList, bias: np.ndarray, bits: int) -> ClassModel:
    """The average of the models that the tasks train, each feature weighted by its occurrences."""
    shared = training.sparkSession.sparkContext.broadcast((listed, bias))

    def rows(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        listed, bias = shared.value
        model, met = ClassModel(bias, bits), np.zeros(1 << bits)
        for _, texts in rows_and_texts(batches):
            _, numbers, starts = listed.tokens(texts)
            features, classes = context_features(numbers, starts, bits), listed.classes[numbers]
            met += np.bincount(features.ravel(), minlength=len(met))
            for i in range(0, len(numbers), UPDATE_TOKENS):
                model.update(features[:, i:i + UPDATE_TOKENS], classes[i:i + UPDATE_TOKENS])
        used = np.flatnonzero(met)
        return used, np.c_[met[used], model.weights[used] * met[used, None]]

    sums = _summed(rows, training, (1 << bits, CLASSES + 1))
    model = ClassModel(bias, bits)
    model.weights = (sums[:, 1:] / np.maximum(sums[:, :1], 1)).astype(np.float32)
    return model


SUMS = ["n_tokens", "known", "rare", "base", "score"]


def _score_rows(docs: DataFrame, listed: WordList, model: ClassModel, counts: np.ndarray) -> DataFrame:
    """A summary row for each text and a row for each of its distinct unlisted words.

    The word of a summary row starts with a space, which no word does, and is
    unique. It holds the token count, known listed tokens, unlisted tokens, the
    base sum over listed tokens, and the model's score without the unlisted
    words' shares of their class; these are 0 in the other rows.
    """
    of_class = np.bincount(listed.classes[:listed.size], counts + 1, CLASSES)
    share = np.zeros(listed.size + ENDINGS)
    share[:listed.size] = np.log10((counts + 1) / of_class[listed.classes[:listed.size]])
    base = np.r_[np.log10(counts + 1), np.zeros(ENDINGS)]
    known = np.r_[counts > 0, np.zeros(ENDINGS, bool)].astype(float)
    shared = docs.sparkSession.sparkContext.broadcast((listed, model, share, base, known))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, model, share, base, known = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch, texts in rows_and_texts(batches):
            parsed, numbers, starts = listed.tokens(texts)
            features, classes = context_features(numbers, starts, model.bits), listed.classes[numbers]
            score = share[numbers]
            for i in range(0, len(numbers), UPDATE_TOKENS):
                p = model.probabilities(features[:, i:i + UPDATE_TOKENS])
                score[i:i + UPDATE_TOKENS] += np.log10(p[np.arange(len(p)), classes[i:i + UPDATE_TOKENS]] + 1e-12)
            rare = numbers >= listed.size
            sums = [np.add.reduceat(x, starts) for x in
                    (np.ones(len(numbers)), known[numbers], rare.astype(float), base[numbers], score)]
            found = [Counter(compress(ws, rare[start:start + len(ws)].tolist()))
                     for start, ws in zip(starts.tolist(), parsed)]
            rows = np.arange(row, row + len(texts))
            per_doc = [len(f) for f in found]
            others = np.zeros(sum(per_doc))
            trained = batch.column(batch.schema.get_field_index("trained")).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array([b" %d" % r for r in rows.tolist()] + [w for f in found for w in f], pa.binary()),
                pa.array(np.r_[rows, np.repeat(rows, per_doc)]),
                pa.array(np.r_[np.zeros(len(rows), np.int64), [n for f in found for n in f.values()]].astype(np.int64)),
                pa.array(np.r_[trained, np.repeat(trained, per_doc)].astype(bool)),
                pa.array(batch.column(0).to_pylist() + [None] * sum(per_doc), pa.int64()),
                *(pa.array(np.r_[x, others]) for x in sums),
            ], ["word", "row", "n", "trained", "doc_id", *SUMS])
            row += len(texts)

    return docs.mapInArrow(each, "word binary, row long, n long, trained boolean, doc_id long, "
                           + ", ".join(f"{c} double" for c in SUMS))


def score_documents(docs: DataFrame, trained: F.Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, next to that of a smoothed word-frequency model.

    ``trained`` is a condition on ``doc_id``: the texts to learn from. Columns: doc_id,
    trained, n_tokens (words and one end), n_known (tokens met in training),
    train_tokens, base_score, score. A null or empty text is one end token.
    Without training texts every token is unknown. Rows that repeat an id are
    scored one by one.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("trained", F.coalesce(trained, F.lit(False)))
    training = rows.where("trained")
    texts = training.count()
    vocabulary = materialize(_word_counts(training))
    distinct, tokens = vocabulary.agg(F.count("word"), F.coalesce(F.sum("count"), F.lit(0))).first()
    common = vocabulary.where((F.col("count") > 1) & (F.octet_length("word") <= LISTED_BYTES)).orderBy(
        F.desc("count"), "word").limit(LISTED_WORDS - 1).collect()
    listed = WordList([bytes(r.word) for r in common])
    counts = np.array([texts, *(r["count"] for r in common)], np.float64)
    rare_words, rare_tokens = distinct - len(common), tokens + texts - int(counts.sum())

    own = np.ones(OWN_CLASS)
    own[:len(common)] = counts[1:OWN_CLASS + 1]
    listed.classify(_followed(training, listed) / own)
    seen = np.bincount(listed.classes[:listed.size], counts, CLASSES) + 0.5
    seen[UNLISTED] += rare_tokens
    bits = max(FEATURE_BITS, math.ceil(math.log2(tokens + 1) / 2))
    model = _fit(training, listed, np.log(seen / seen.sum()), bits)

    # A merge join at every size: its hot words can be split, and the vocabulary needn't fit in memory.
    count = F.coalesce("count", F.lit(0))
    scored = _score_rows(rows, listed, model, counts).join(vocabulary.hint("merge"), "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("trained").alias("trained"), *[F.sum(c).alias(c) for c in SUMS],
        F.sum(F.col("n") * F.log10(count + 1)).alias("rare_log"),
        F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("rare_known"))
    whole = tokens + texts + distinct + (texts > 0) + 1
    return scored.select(
        "doc_id", "trained", F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("known").cast("long") + F.col("rare_known")).alias("n_known"),
        F.lit(tokens + texts).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_log") - F.col("n_tokens") * math.log10(whole)).alias("base_score"),
        (F.col("score") + F.col("rare_log") - F.col("rare") * math.log10(rare_tokens + rare_words + 1)).alias("score"),
    )
