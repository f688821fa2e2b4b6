"""Mixing a corpus to target weights with soft domain membership.

Most documents have no domain label. A classifier, learned from the labelled
ones, gives every other document a probability for each domain. Then each
document gets a rate, how often it should be used, such that the expected
tokens of every domain, summed over documents by rate, tokens and probability,
meet the targets. They are found by projected gradient steps from even use on.

The classifier has two layers. Every word has a log weight for each domain, from
the labelled texts that have it; words met in fewer than two texts share one. A
text is described by the mean and the largest weight of its words, its length
and how much it repeats itself, and a softmax turns that into probabilities.
Labelled texts are dealt into two halves, and each text is described by the
weights of the half it is not in. So the softmax is fitted to texts that the
weights don't know, and its probabilities hold for new texts.

Documents are only worked on by DataFrame functions. A document's words are
looked up and summed in the task that reads it, so nothing is shuffled by word,
and each step is one aggregate over a narrow table that brings a few numbers per
domain to the driver. The softmax is fitted there, to a few numbers for each of
a bounded number of texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.session import materialize

#: Labelled documents that the classifier learns from at most (about).
LABELLED_DOCS = 20_000
#: Texts of usual domains that are added to those with a word, and the pull of the softmax towards even odds.
SMOOTHING, RIDGE = 5.0, 1.0
#: Runs of letters and digits, and runs of other signs: punctuation and markup are words of their own.
WORD = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
#: The rates are final once a step moves less than this share of all tokens, or after so many steps.
TOLERANCE, MOST_STEPS = 1e-5, 40


class Classifier(NamedTuple):
    """What tells domains apart."""

    #: The share of each domain among the labelled texts.
    priors: dict[str, float]
    #: slot, w0, w1, ...: a word's log weight by domain.
    weights: DataFrame
    #: The log weights of all other words.
    unlisted: list[float]
    #: A row for each domain: factors of a text's description, and a constant.
    softmax: np.ndarray


def count_tokens(text: F.Column) -> F.Column:
    """The number of words between white space."""
    words = F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+")
    return (F.size(words) - F.when(F.element_at(words, 1) == "", 1).otherwise(0)
            - F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)).cast("long")


def _word_slots(docs: DataFrame, *keep: str, learn: bool = False) -> DataFrame:
    """A row for each distinct word of each text, and one with a null slot for a text without words.

    The slot is a hash of the word and of a half: to look weights up the one the
    text is in, and to ``learn`` them the other.
    """
    half = F.pmod(F.xxhash64("text") + int(learn), F.lit(2))
    found = docs.select(*keep, half.alias("half"), F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
    # The counts stand in a step of their own: beside explode they would be worked out for every word.
    distinct = found.select(*keep, "half", F.size("words").alias("n_words"), F.array_distinct("words").alias("words"))
    single = distinct.select(*keep, "half", "n_words", F.explode_outer("words").alias("word"))
    return single.select(*keep, "n_words", F.when(
        F.col("word").isNotNull(), F.xxhash64("word", "half")).alias("slot"))


def learn_domains(docs: DataFrame, labelled: DataFrame) -> Classifier | None:
    """The classifier for the domains of ``labelled`` (doc_id, domain); none without labelled documents.

    ``docs`` has doc_id and text. A hash of the id draws about LABELLED_DOCS
    documents; equal texts of a domain count once.
    """
    known = labelled.select("doc_id", "domain").where("doc_id IS NOT NULL AND domain IS NOT NULL").distinct()
    n = known.count()
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(float(1 << 63))
    texts = materialize(docs.select("doc_id", "text").join(known.where(draw * n < LABELLED_DOCS), "doc_id")
                        .select("domain", "text").distinct())
    share = {r.domain: r.n for r in texts.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(share)
    if not names:
        return None
    priors = {d: share[d] / sum(share.values()) for d in names}
    columns = [f"n{i}" for i in range(len(names))]
    counts = materialize(_word_slots(texts, "domain", learn=True).where("slot IS NOT NULL").groupBy("slot").agg(
        F.count(F.lit(1)).alias("seen"),
        *[F.count(F.when(F.col("domain") == d, 1)).alias(c) for c, d in zip(columns, names)]))
    sums = {r.listed: [r[c] for c in columns] for r in counts.groupBy((F.col("seen") > 1).alias("listed")).agg(
        *[F.sum(c).alias(c) for c in columns]).collect()}
    once, often = (np.array(sums.get(listed, [0] * len(names))) + SMOOTHING * np.array([*priors.values()])
                   for listed in (False, True))
    usual = often / often.sum()
    unlisted = np.log(once / once.sum() / usual).tolist()
    weights = materialize(counts.where("seen > 1").select("slot", *[
        F.log((F.col(c) + SMOOTHING * u) / (F.col("seen") + SMOOTHING) / u).alias(f"w{i}")
        for i, (c, u) in enumerate(zip(columns, usual.tolist()))]))
    described = _describe(texts, weights, unlisted, "domain").where("n_words > 0").select("domain", "description").collect()
    softmax = fit_softmax(np.array([r.description for r in described]).reshape(len(described), 2 * len(names) + 2),
                          np.array([names.index(r.domain) for r in described], int), len(names))
    return Classifier(priors, weights, unlisted, softmax)


def _describe(docs: DataFrame, weights: DataFrame, unlisted: list[float], *keep: str) -> DataFrame:
    """``keep``, n_words and the description of each text: mean and largest weights, length, repetition."""
    slots = _word_slots(docs.withColumn("row", F.monotonically_increasing_id()), "row", *keep)
    weight = [F.coalesce(f"w{i}", F.lit(x)) for i, x in enumerate(unlisted)]
    sums = slots.join(F.broadcast(weights), "slot", "left").groupBy("row").agg(
        *[F.first(c).alias(c) for c in (*keep, "n_words")], F.count(F.lit(1)).alias("n_distinct"),
        *[F.avg(w).alias(f"mean{i}") for i, w in enumerate(weight)],
        *[F.max(w).alias(f"most{i}") for i, w in enumerate(weight)])
    return sums.select(*keep, "n_words", F.array(
        *[f"{kind}{i}" for kind in ("mean", "most") for i in range(len(unlisted))], F.log("n_distinct"),
        F.log(F.col("n_distinct") / F.greatest("n_words", F.lit(1)))).alias("description"))


def fit_softmax(points: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """A row for each class, the factors of a point and a constant, by Newton's method with halved steps."""
    if not len(points):
        return np.zeros((n_classes, points.shape[1] + 1))
    centre, spread = points.mean(axis=0), points.std(axis=0) + 1e-9
    x = np.c_[(points - centre) / spread, np.ones(len(points))]
    hit = np.eye(n_classes)[classes]
    pull = np.tile(np.r_[np.full(points.shape[1], RIDGE), 1e-3], (n_classes, 1))

    def loss(factors: np.ndarray) -> tuple[float, np.ndarray]:
        z = x @ factors.T
        z -= z.max(axis=1, keepdims=True)
        z -= np.log(np.exp(z).sum(axis=1, keepdims=True))
        return (pull * factors ** 2).sum() / 2 - (z * hit).sum(), np.exp(z)

    factors = np.zeros(pull.shape)
    now, p = loss(factors)
    for _ in range(100):
        slope = ((p - hit).T @ x + pull * factors).ravel()
        bend = np.block([[(x * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x for b in range(n_classes)]
                         for a in range(n_classes)]) + np.diag(pull.ravel())
        step = np.linalg.solve(bend, slope)
        size, gain = 1.0, slope @ step
        while size > 1e-6 and (then := loss(factors - size * step.reshape(pull.shape)))[0] > now - size * gain / 4:
            size /= 2
        if gain < 1e-6 * len(points) or size <= 1e-6:
            break
        factors, (now, p) = factors - size * step.reshape(pull.shape), then
    scaled = factors[:, :-1] / spread
    return np.c_[scaled, factors[:, -1] - scaled @ centre]


def with_memberships(docs: DataFrame, labelled: DataFrame, known: Classifier) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_tokens and membership, one probability per domain.

    A labelled document belongs to the domain of its label, or evenly to those of its labels.
    """
    names = list(known.priors)
    counted = docs.withColumn("n_tokens", count_tokens(F.col("text")))
    described = _describe(counted, known.weights, known.unlisted, "doc_id", "n_tokens")
    logs = described.select("doc_id", "n_tokens", "n_words", *[
        sum((F.col("description")[j] * f for j, f in enumerate(factors[:-1])), F.lit(factors[-1])).alias(f"log{i}")
        for i, factors in enumerate(known.softmax.tolist())])
    columns = [f"log{i}" for i in range(len(names))]
    odds = logs.withColumn("top", F.greatest(*columns) if len(names) > 1 else F.col("log0")).select(
        "doc_id", "n_tokens", "n_words", *[F.exp(F.col(c) - F.col("top")).alias(c) for c in columns])
    whole = sum((F.col(c) for c in columns[1:]), F.col(columns[0]))
    likely = F.when(F.col("n_words") > 0, F.array(*[F.col(c) / whole for c in columns])).otherwise(
        F.array(*map(F.lit, known.priors.values())))
    labels = labelled.where(F.col("domain").isin(names)).select("doc_id", "domain").distinct().groupBy("doc_id").agg(
        F.array(*[F.avg((F.col("domain") == d).cast("double")) for d in names]).alias("label"))
    return odds.select("doc_id", "n_tokens", likely.alias("likely")).join(labels, "doc_id", "left").select(
        "doc_id", "n_tokens", F.coalesce("label", "likely").alias("membership"))


def fit_rates(members: DataFrame, targets: list[float]) -> F.Column:
    """The rate of a row of ``members`` (n_tokens, membership) as an expression.

    ``targets`` are token totals, one per domain. Projected gradient steps lower
    the squared misses of the totals: each step adds to a document's rate what its
    memberships say of the misses, and a rate that would be negative becomes 0.
    Steps are scaled by the domain matrix, the tokens that two domains have in
    common in documents in use, and end when the rates no longer move. Targets
    that no rates meet are approached slowly, for MOST_STEPS steps at most.

    A document starts with the share of it that isn't of a domain with target 0,
    and only the totals of other domains are fitted. So it loses what it probably
    has of an unwanted domain; what can't be told from wanted text stays.
    """
    wanted = [i for i, t in enumerate(targets) if t > 0]
    whole = members.agg(F.sum("n_tokens")).first()[0] or 0
    if not wanted or not whole:
        return F.lit(0.0 if whole else 1.0)
    share = [F.col("membership")[i] for i in wanted]
    aim = np.array([targets[i] for i in wanted]) / whole
    pairs = [(i, j) for i in range(len(wanted)) for j in range(i + 1)]

    def moved(rate: F.Column, by: np.ndarray) -> F.Column:
        return F.greatest(F.lit(0.0), rate - sum((s * x for s, x in zip(share, by.tolist())), F.lit(0.0)))

    def measure(before: F.Column, rate: F.Column) -> tuple[np.ndarray, np.ndarray, float]:
        """The misses, the domain matrix, and how far the rates moved, as shares of all tokens."""
        used = members.select("membership", "n_tokens", before.alias("before"), rate.alias("rate"))
        live = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        sums = np.array([x or 0.0 for x in used.agg(
            F.sum(F.col("n_tokens") * F.abs(F.col("rate") - F.col("before"))),
            *[F.sum(F.col("rate") * F.col("n_tokens") * s) for s in share],
            *[F.sum(live * share[i] * share[j]) for i, j in pairs]).first()], float) / whole
        common = np.zeros((len(wanted), len(wanted)))
        for (i, j), x in zip(pairs, sums[1 + len(wanted):]):
            common[i, j] = common[j, i] = x
        return sums[1:1 + len(wanted)] - aim, common, sums[0]

    rate = sum(share[1:], share[0])
    miss, common, _ = measure(rate, rate)
    for _ in range(MOST_STEPS):
        # The plain step never overshoots, since memberships are 1 at most; the scaled one is longer.
        for by in (np.linalg.pinv(common, 1e-9, hermitian=True) @ miss, miss):
            new_miss, new_common, way = measure(rate, moved(rate, by))
            if new_miss @ new_miss <= miss @ miss:
                break
        rate, miss, common = moved(rate, by), new_miss, new_common
        if way < TOLERANCE:
            break
    return rate


def mix_to_targets(docs: DataFrame, labelled: DataFrame, weights: dict[str, float],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, domain (the likeliest), membership (a map) and rate.

    ``weights`` are the wanted shares of the domains' tokens; the corpus keeps
    its size. A domain without a weight gets none of it. An empty or null text
    has no tokens and, without a label, the domains' prior probabilities. Without any labelled
    document there are no domains, n_tokens is null and every rate is 1.
    """
    def targets(tokens: dict[str, float]) -> dict[str, float]:
        wanted = sum(weights.get(d, 0.0) for d in tokens) or 1.0
        return {d: sum(tokens.values()) * weights.get(d, 0.0) / wanted for d in tokens}

    return _mix(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), labelled, targets)


def mix_without(docs: DataFrame, labelled: DataFrame, unwanted: str) -> DataFrame:
    """Like ``mix_to_targets``, but one domain gets no tokens and every other keeps those it has."""
    return _mix(docs.select("doc_id", "text"), labelled,
                lambda tokens: {d: 0.0 if d == unwanted else n for d, n in tokens.items()})


def _mix(docs: DataFrame, labelled: DataFrame, targets: Callable[[dict[str, float]], dict[str, float]]) -> DataFrame:
    """The rates for the ``targets`` that follow from the tokens of each domain."""
    known = learn_domains(docs, labelled)
    if known is None:
        return docs.select("doc_id", F.lit(None).cast("long").alias("n_tokens"),
                           F.lit(None).cast("string").alias("domain"),
                           F.lit(None).cast("map<string,double>").alias("membership"), F.lit(1.0).alias("rate"))
    names = list(known.priors)
    members = materialize(with_memberships(docs, labelled, known))
    tokens = members.agg(*[F.sum(F.col("n_tokens") * F.col("membership")[i]) for i in range(len(names))]).first()
    wanted = targets({d: n or 0.0 for d, n in zip(names, tokens)})
    rate = fit_rates(members, [wanted[d] for d in names])
    labels = F.array(*map(F.lit, names))
    likeliest = F.array_position("membership", F.array_max("membership")).cast("int")
    return members.select("doc_id", "n_tokens", F.element_at(labels, likeliest).alias("domain"),
                          F.map_from_arrays(labels, "membership").alias("membership"), rate.alias("rate"))
