"""Three-parameter item model, fitted from students' answers by maximum marginal likelihood.

A student of a given ability answers an item right with probability
c + (1 - c) / (1 + exp(-a * (ability - b))): discrimination a, difficulty b, guessing c.
Abilities are standard normal. Expectation-maximisation alternates between the share of
every ability level in each student's answers and the items that fit these shares best.

Answers are packed once into blocks of a few bytes a student. One task fits each answer
key on a bounded number of its students. Where that leaves students out, further passes
over all blocks follow: tasks sum their blocks' shares (a fixed number of values per key),
and only these sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.answers import ANSWERS, CANCELLED, KEY, scored_items, well_formed
from examlake.sources.workspace import fresh_folder

#: Smallest and largest discrimination, difficulty and guessing.
LOW, HIGH = np.array([0.05, -6.0, 0.0]), np.array([5.0, 6.0, 0.5])
#: Ability levels and the logarithm of the share of students at each.
LEVELS = np.linspace(-6, 6, 61)
LOG_SHARES = -(LEVELS**2) / 2 - np.log(np.exp(-(LEVELS**2) / 2).sum())
#: A fit ends when a pass raises the log-likelihood by less than this per student.
LEAST_GAIN = 1e-6
#: Students whose shares are worked out at once.
CHUNK = 20_000


def _scored(key: str) -> np.ndarray:
    return np.flatnonzero([c != CANCELLED for c in key])


def _curve(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per ability level and item (a row a, b, c): the logistic part and the chance of a right answer."""
    a, b, c = items.T
    s = 1 / (1 + np.exp(-a * (LEVELS[:, None] - b)))
    return s, np.clip(c + (1 - c) * s, 1e-12, 1 - 1e-12)


def expected_levels(right: np.ndarray, items: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of the answers, expected students per level, and of these the right ones per item."""
    p = _curve(items)[1]
    known, students, correct = 0.0, np.zeros(len(LEVELS)), np.zeros(p.shape)
    for at in range(0, len(right), CHUNK):
        x = right[at : at + CHUNK].astype(float)
        share = x @ np.log(p / (1 - p)).T + (np.log(1 - p).sum(1) + LOG_SHARES)
        top = share.max(1, keepdims=True)
        share = np.exp(share - top)
        total = share.sum(1, keepdims=True)
        known += float((top + np.log(total)).sum())
        share /= total
        students += share.sum(0)
        correct += share.T @ x
    return known, students, correct


def better_items(items: np.ndarray, students: np.ndarray, correct: np.ndarray, steps: int = 4) -> np.ndarray:
    """Items under which the expected answers are more likely: scoring steps within the bounds."""
    n = students[:, None]

    def fit(p: np.ndarray) -> np.ndarray:
        return (correct * np.log(p) + (n - correct) * np.log(1 - p)).sum(0)

    for _ in range(steps):
        s, p = _curve(items)
        a, b, c = items.T
        rise = (1 - c) * s * (1 - s)
        slopes = np.stack([rise * (LEVELS[:, None] - b), -rise * a, 1 - s], axis=2)
        weight = 1 / (p * (1 - p))
        gradient = np.einsum("qi,qij->ij", (correct - n * p) * weight, slopes)
        information = np.einsum("qi,qij,qik->ijk", n * weight, slopes, slopes)
        # A value on its bound that would leave it stays.
        free = ~((items <= LOW) & (gradient < 0) | (items >= HIGH) & (gradient > 0))
        information *= free[:, :, None] & free[:, None, :]
        information += np.eye(3) * (~free[:, :, None] + 1e-6 * students.sum())
        step = np.linalg.solve(information, (gradient * free)[:, :, None])[:, :, 0]
        before, size = fit(p), np.ones((len(items), 1))
        for _ in range(12):
            moved = np.clip(items + size * step, LOW, HIGH)
            worse = fit(_curve(moved)[1]) < before
            if not worse.any():
                break
            size[worse] /= 2
        items = np.where(worse[:, None], items, moved)
    return items


def fit_items(right: np.ndarray) -> np.ndarray:
    """Rows a, b, c for the columns of a table of right answers, all of its students in memory."""
    share = np.clip(right.mean(0), 0.01, 0.99)
    easy = np.clip((share - 0.1) / 0.9, 0.02, 0.98)
    items = np.column_stack([np.ones(len(share)), np.log(1 / easy - 1), np.full(len(share), 0.1)])
    before = -np.inf
    while True:
        known, students, correct = expected_levels(right, items)
        if known - before < LEAST_GAIN * len(right):
            return items
        before, items = known, better_items(items, students, correct)


def _unpacked(blocks: pd.Series, n_items: int) -> np.ndarray:
    width = -(-n_items // 8)
    return np.unpackbits(np.frombuffer(b"".join(blocks), np.uint8).reshape(-1, width), axis=1, count=n_items)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, answers in batch.groupby("key")["answers"]:
            marks = answers.to_numpy(f"U{len(key)}").view(np.uint32).reshape(len(answers), -1)
            right = (marks == np.array([key]).view(np.uint32))[:, _scored(key)]
            rows.append((key, len(right), np.packbits(right, axis=1).tobytes()))
        yield pd.DataFrame(rows, columns=["key", "n", "right"])


def _fit_key(blocks: pd.DataFrame) -> pd.DataFrame:
    key = blocks["key"].iloc[0]
    items = fit_items(_unpacked(blocks["right"], len(_scored(key))))
    return pd.DataFrame({"key": [key], "items": [items.ravel()], "known": [-np.inf], "gain": [np.inf]})


def _sum_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, list] = {}
    for batch in batches:
        for key, blocks in batch.groupby("key"):
            items = np.array(blocks["items"].iloc[0])
            right = _unpacked(blocks["right"], len(items) // 3)
            found = [len(right), *expected_levels(right, items.reshape(-1, 3))]
            if key in sums:
                found = [a + b for a, b in zip(sums[key][2:], found)]
            sums[key] = [items, blocks["known"].iloc[0], *found]
    rows = [(k, items, before, n, known, s, c.ravel()) for k, (items, before, n, known, s, c) in sums.items()]
    yield pd.DataFrame(rows, columns=["key", "items", "before", "n", "known", "students", "correct"])


def _improve_key(sums: pd.DataFrame) -> pd.DataFrame:
    items = np.array(sums["items"].iloc[0]).reshape(-1, 3)
    known, students, correct = sums["known"].sum(), sums["students"].sum(), sums["correct"].sum()
    better = better_items(items, students, correct.reshape(len(LEVELS), -1))
    return pd.DataFrame({
        "key": [sums["key"].iloc[0]], "items": [better.ravel()], "known": [known],
        "gain": [(known - sums["before"].iloc[0]) / sums["n"].sum()],
    })


def _written(df: DataFrame, label: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def calibrate_items(
    df: DataFrame, key: str = KEY, answers: str = ANSWERS, least_students: int = 500, task_students: int = 50_000
) -> DataFrame:
    """Discrimination, difficulty and guessing of every item that is not cancelled, per answer key.

    Takes rows whose answers are as long as their key. Returns the key, ``item_pos`` (from 1),
    ``n_answered`` (the key's students), ``param_a``, ``param_b`` and ``param_c``; the three are
    null for keys with fewer than ``least_students``. A key with more than ``task_students``
    starts from a fit on about so many of them and is then fitted on all.
    """
    fitted = "key string, items array<double>, known double, gain double"
    rows = well_formed(df, key, answers).where(scored_items(key) > 0)
    blocks = _written(
        rows.select(F.col(key).alias("key"), F.col(answers).alias("answers")).mapInPandas(
            _pack, "key string, n bigint, right binary"), "answer-blocks",
    )
    sizes = _written(blocks.groupBy("key").agg(F.sum("n").alias("n_answered")), "answer-keys")

    taken = F.floor(F.col("n") * F.least(F.lit(1.0), task_students / F.col("n_answered")) + F.rand(1))
    first = blocks.join(sizes.where(F.col("n_answered") >= least_students), "key").withColumn("taken", taken)
    first = first.where("taken > 0").select(
        "key", F.col("right").substr(F.lit(1), (F.col("taken") * F.length("right") / F.col("n")).cast("int")).alias("right"))
    # Packed answers are small but slow to fit: a stated number of partitions keeps adaptive execution from merging them.
    first = first.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
    fits = _written(first.groupBy("key").applyInPandas(_fit_key, fitted), "item-fits")

    large = fits.join(sizes.where(F.col("n_answered") > task_students), "key", "left_semi")
    small = fits.join(sizes.where(F.col("n_answered") <= task_students), "key", "left_semi")
    while large.where(F.col("gain") >= LEAST_GAIN).limit(1).count():
        sums = blocks.join(large.drop("gain"), "key").mapInPandas(
            _sum_blocks,
            "key string, items array<double>, before double, n bigint, known double, students array<double>, correct array<double>",
        )
        large = _written(sums.groupBy("key").applyInPandas(_improve_key, fitted), "item-fits")

    positions = F.filter(F.sequence(F.lit(1), F.length("key")), lambda i: F.col("key").substr(i, F.lit(1)) != CANCELLED)
    items = sizes.join(small.union(large), "key", "left").select("*", F.posexplode(positions).alias("at", "item_pos"))
    return items.select(
        F.col("key").alias(key), "item_pos", "n_answered",
        *[F.get("items", F.col("at") * 3 + i).alias(f"param_{name}") for i, name in enumerate("abc")],
    )
