"""Toxicity score: character n-gram vectors averaged into a linear softmax.

Words are split into n-grams of three to six characters with their borders.
Every n-gram has a vector; a document is the average of its n-grams' vectors,
and a softmax over that average gives the classes.  Vectors and softmax are
trained together in numpy.  A misspelt insult still shares most of its n-grams
with known ones.

The softmax is linear in the average, so each n-gram ends up with one number,
its pull towards the toxic class, and scoring needs one small table.  A few
insults vanish in the average of a long text.  So a text is scored by its
strongest word: the average over that word's n-grams, put through a logistic
curve that is fitted on documents the vectors have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import checkpointed, table

SIZES = (3, 4, 5, 6)
BUCKET_BITS = 17
PART_CHARS = 1 << 19
#: Most labelled documents that the classifier is fitted on.
SAMPLE_DOCS = 4000
TOXIC_FROM = 0.7
SCALE = 30.0
RIDGE = 0.1


def _stretches(text: str):
    """The n-grams that start in each ``PART_CHARS`` characters of ``text``, which is lower-case with a border at both ends.

    Gives, for each n-gram size, the bucket at every character and whether an
    n-gram starts there, and then whether a word does, at the border before it.
    An n-gram may have a border as its first or last character, not inside.
    """
    import numpy as np

    letter = np.array([chr(i).isalnum() or i == 255 for i in range(256)])
    step, spread = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
    for at in range(0, len(text), PART_CHARS):
        # The last n-grams reach into the next stretch.
        part = text[at : at + PART_CHARS + max(SIZES) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        border = ~letter[np.minimum(codes, 255)]
        codes = np.where(border, 32, codes).astype(np.uint64)
        count = np.concatenate([[0], np.cumsum(border)])
        found, hashed = [], codes.copy()
        for size in range(2, max(SIZES) + 1):
            n = len(codes) - size + 1
            if n <= 0:
                break
            hashed = hashed[:n] * step + codes[size - 1 :]
            if size in SIZES:
                inside = count[size - 1 : size - 1 + n] == count[1 : n + 1]
                buckets = (hashed * spread) >> np.uint64(64 - BUCKET_BITS)
                found.append((buckets[:PART_CHARS], inside[:PART_CHARS]))
        yield found, np.append(border[:-1] & ~border[1:], False)[:PART_CHARS]


def gram_shares(text: str):
    """Sorted buckets of ``text`` and the share of its n-grams in each."""
    import numpy as np

    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for found, _ in _stretches(f" {text.lower()} "):
        for buckets, valid in found:
            counts += np.bincount(buckets[valid].astype(np.int64), minlength=len(counts))
    at = np.flatnonzero(counts)
    return at.astype(np.int32), (counts[at] / max(1, counts.sum())).astype(np.float32)


@dataclass
class Model:
    """``pull`` of every bucket towards the toxic class; ``slope`` and ``start`` turn a text's strongest pull into its score."""

    pull: object
    slope: float = 1.0
    start: float = 0.0

    def strengths(self, texts: list[str]):
        """The strongest word of each text: the average pull of the word's n-grams.  0 without words."""
        import numpy as np

        strongest = np.zeros(len(texts))
        first, size = 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text) > PART_CHARS:
                strongest[first:i] = self._strongest(texts[first:i])
                first, size = i, 0
            size += len(text)
        if texts:
            strongest[first:] = self._strongest(texts[first:])
        return strongest

    def _strongest(self, texts: list[str]):
        import numpy as np

        padded = [f" {t.lower()} " for t in texts]
        ends = np.cumsum([len(t) for t in padded])
        strongest = np.zeros(len(texts))
        # The word that the last stretch ended in: whose it is, its pulls and its n-grams so far.
        open_word = np.zeros(3)
        at = 0
        for found, begins in _stretches("".join(padded)):
            pulls, grams = np.zeros(len(begins)), np.zeros(len(begins))
            for buckets, valid in found:
                pulls[: len(buckets)] += np.where(valid, self.pull[buckets], 0)
                grams[: len(buckets)] += valid
            word = np.cumsum(begins)
            pulls, grams = np.bincount(word, pulls), np.bincount(word, grams)
            pulls[0] += open_word[1]
            grams[0] += open_word[2]
            owners = np.append(int(open_word[0]), np.searchsorted(ends, at + np.flatnonzero(begins), "right"))
            np.maximum.at(strongest, owners[:-1], pulls[:-1] / np.maximum(grams[:-1], 1))
            open_word = np.array([owners[-1], pulls[-1], grams[-1]])
            at += len(begins)
        last = int(open_word[0])
        strongest[last] = max(strongest[last], open_word[1] / max(open_word[2], 1))
        return strongest

    def scores(self, texts: list[str]):
        """Score between 0 and 1 of each text."""
        import numpy as np

        return 1 / (1 + np.exp(-np.clip(self.slope * self.strengths(texts) + self.start, -30, 30)))

    def calibrated(self, strengths, labels) -> Model:
        """The same pulls, with the logistic curve that fits 0/1 ``labels`` of texts the pulls were not trained on."""
        import numpy as np

        s, y = np.asarray(strengths, float), np.asarray(labels, float)
        share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
        if not 0 < y.sum() < len(y) or s.std() == 0:
            return Model(self.pull, 0.0, float(np.log(share / (1 - share))))
        x = np.stack([(s - s.mean()) / s.std(), np.ones(len(s))], 1)
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([RIDGE, 1e-6])
            w -= np.linalg.solve(bend, x.T @ (p - y) + np.array([RIDGE * w[0], 0]))
        return Model(self.pull, float(w[0] / s.std()), float(w[1] - w[0] * s.mean() / s.std()))


def train(examples, labels, width: int = 8, steps: int = 400, batch: int = 64, rate: float = 0.05, seed: int = 1) -> Model:
    """Fit n-gram vectors and softmax together on ``(buckets, shares)`` examples with 0/1 labels (Adam, ``steps`` batches)."""
    import numpy as np

    rng = np.random.default_rng(seed)
    y = np.asarray(labels, np.int64)
    size = 1 << BUCKET_BITS
    share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    state = [
        rng.normal(0, 0.1, (width, size)).astype(np.float32),
        rng.normal(0, 0.5, (2, width)).astype(np.float32),
        np.log(np.array([1 - share, share], np.float32)),
    ]
    first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    step = 0
    while step < steps and 0 < y.sum() < len(y):
        order = rng.permutation(len(y))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            buckets = np.concatenate([examples[i][0] for i in rows])
            shares = np.concatenate([examples[i][1] for i in rows]) * SCALE
            of = np.repeat(np.arange(len(rows)), [len(examples[i][0]) for i in rows])
            vectors, softmax, bias = state
            mean = np.stack([np.bincount(of, shares * v[buckets], len(rows)) for v in vectors], 1)
            out = mean @ softmax.T + bias
            out = np.exp(out - out.max(1, keepdims=True))
            error = out / out.sum(1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ softmax
            slopes = [
                np.stack([np.bincount(buckets, shares * back[of, k], size) for k in range(width)]),
                error.T @ mean,
                error.sum(0),
            ]
            step += 1
            pace = rate * max(0.1, 1 - step / steps)
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope.astype(np.float32)
                second[k] = 0.99 * second[k] + 0.01 * (slope * slope).astype(np.float32)
                state[k] -= pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    vectors, softmax, _ = state
    return Model((softmax[1] - softmax[0]) @ vectors)


def held_out() -> F.Column:
    """Documents whose labels are never learnt from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit on at most ``sample_docs`` labelled documents, chosen by hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, other values are skipped).
    Three quarters of the sample train the n-gram vectors; the last quarter
    sets the curve from a text's strongest word to its score.
    """
    import numpy as np

    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_docs)
        .withColumn("trains", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4)) > 0)
    )
    # At most ``sample_docs`` short rows are broadcast.
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    @F.arrow_udf("buckets binary, shares binary")
    def shares(texts):
        import pyarrow as pa

        found = [gram_shares(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[k].tobytes() for x in found], pa.binary()) for k in (0, 1)], ["buckets", "shares"]
        )

    trained = sample.where("trains").select("toxic", shares("text").alias("grams")).collect()
    examples = [(np.frombuffer(r.grams.buckets, np.int32), np.frombuffer(r.grams.shares, np.float32)) for r in trained]
    model = train(examples, [r.toxic for r in trained])
    rest = sample.where("not trains").select("toxic", _per_text(model.strengths)("text").alias("s")).collect()
    return model.calibrated([r.s for r in rest], [r.toxic for r in rest])


def _per_text(judge):
    @F.arrow_udf("double")
    def judged(texts):
        import pyarrow as pa

        return pa.array(judge([t or "" for t in texts.to_pylist()]), pa.float64())

    return judged


def toxicity(docs: DataFrame, model: Model, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, from its whole text (null: empty)."""
    return docs.select("doc_id", held_out().alias("held_out"), _per_text(model.scores)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= toxic_from).cast("int")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learnt from the stored labels."""
    docs = table(spark, folder, "documents")
    return toxicity(docs, fit(docs, table(spark, folder, "labels")))


def drop_toxic(docs: DataFrame, model: Model, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` with all columns, less the documents scored ``toxic_from`` or higher."""
    return docs.where(_per_text(model.scores)("text") < toxic_from)
