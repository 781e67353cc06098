"""Hard negatives by threshold joins: rows of another label that score just below an anchor's positives.

Anchors meet the rows block by block. A block's inverted index holds only what a threshold asks for: a row's last
dimensions stay out as long as their norm, times the anchors' norm there, can't reach the threshold. An anchor adds up
its postings, and rows whose partial score and remaining norm fall short are dropped; the others are scored exactly.
The threshold starts high and is lowered until every window that an anchor fills has enough rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.session import stored

#: Rows and anchors of a block; they bound a task's memory.
ROW_BLOCK, ANCHOR_BLOCK = 4096, 1024
#: A negative scores at least this share of its positive, in hundredths.
LEAST = 80
#: The first lowering of a threshold; each further one is the square of the one before.
STEP = 0.85


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, weights)`` with each component x as floor(scale * x), x taken as a double.

    Rows with a null id, label, vector or component or with a component that isn't finite are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    some = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    return some.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("weights"))


def _matrix(weights: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; components that it lacks are 0."""
    lists = weights.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector from every dimension on, rounded up."""
    squares = np.cumsum(vectors[:, ::-1].astype(float) ** 2, axis=1)[:, ::-1]
    return np.pad(np.sqrt(squares) * (1 + 1e-9), ((0, 0), (0, 1)))


class ThresholdIndex:
    """Postings of a block that suffice to find all rows with a score of ``threshold`` or more."""

    def __init__(self, rows: np.ndarray, rest: np.ndarray, reach: np.ndarray, threshold: float):
        indexed = (rest[:, :-1] * reach[:-1] >= threshold).sum(1)
        self.order = np.argsort(-indexed, kind="stable")
        self.ends = np.searchsorted(-indexed[self.order], -np.arange(rows.shape[1]), "left").tolist()
        self.rows, self.cut = rows, indexed[self.order]
        self.postings = np.ascontiguousarray(rows[self.order].T, float)
        self.left_out = rest[self.order, self.cut]

    def reaching(self, anchor: np.ndarray, anchor_rest: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows that score ``threshold`` or more, and their exact scores."""
        partial = np.zeros(len(self.order))
        for term, (end, weight) in enumerate(zip(self.ends, anchor.tolist())):
            if end and weight:
                partial[:end] += weight * self.postings[term, :end]
        bound = partial + self.left_out * anchor_rest[self.cut]
        near = self.order[bound >= threshold - 1e-9 * abs(threshold) - 0.5]
        scores = self.rows[near] @ anchor
        return near[scores >= threshold], scores[scores >= threshold]


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:most]


def fill_windows(anchors: pa.Table, rows: pa.Table, most: int, same_label: bool) -> pa.Table:
    """For each anchor and each of its ``windows {low, high}``, the ``most`` best rows that score between both.

    ``same_label`` tells whether rows of the anchor's label count, or all others. The anchor's own row never counts."""
    width = max(1, *(len(v) for t in (anchors, rows) for v in t["weights"]))
    asked, given = _matrix(anchors["weights"], width), _matrix(rows["weights"], width)
    order = np.argsort(-(given.astype(float) ** 2).sum(0), kind="stable")
    asked, given = asked[:, order], np.ascontiguousarray(given[:, order])
    asked_rest, given_rest = _rest_norms(asked), _rest_norms(given)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    windows = [[(w["low"], w["high"]) for w in listed] for listed in anchors["windows"].to_pylist()]
    lowest = np.array([min(low for low, _ in w) for w in windows], float)
    highest = np.array([max(high for _, high in w) for w in windows], float)
    threshold = np.minimum(highest, asked_rest[:, 0] * given_rest[:, 0].max(initial=0))
    found = []
    waiting, step = np.arange(len(asked)), STEP
    while len(waiting):
        threshold[waiting] = np.where(threshold[waiting] > 1, threshold[waiting] * step, -np.inf)
        step *= step
        threshold[waiting] = np.maximum(threshold[waiting], lowest[waiting])
        index = ThresholdIndex(given, given_rest, asked_rest[waiting].max(0), threshold[waiting].min())
        still = []
        for one in waiting.tolist():
            near, scores = index.reaching(asked[one], asked_rest[one], threshold[one])
            fits = ((labels[near] == own_labels[one]) == same_label) & (ids[near] != own_ids[one])
            near, scores = near[fits], scores[fits]
            inside = [np.flatnonzero((low <= scores) & (scores <= high)) for low, high in windows[one]]
            if threshold[one] > lowest[one] and any(
                len(i) < most and low < threshold[one] for i, (low, _) in zip(inside, windows[one])
            ):
                still.append(one)
                continue
            picked = np.unique(np.concatenate([i[_best(ids[near[i]], scores[i], most)] for i in inside]))
            found.append((np.full(len(picked), own_ids[one]), ids[near[picked]], scores[picked]))
        waiting = np.array(still, np.int64)
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("anchor_id", "vec_id", "score"), columns)))


def threshold_join(anchors: DataFrame, rows: DataFrame, most: int, same_label: bool) -> DataFrame:
    """``(anchor_id, vec_id, score)``: what :func:`fill_windows` finds in every block of rows.

    Both sides are dealt into blocks by a hash of the id, so a rerun of a lost task deals them alike."""
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    row_blocks = max(1, -(-rows.count() // ROW_BLOCK))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return side.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ["anchor_block", "row_block"]
    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)

    def meet(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not len(asked) or not len(given):
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "vec_id", "score")})
        return fill_windows(asked, given, most, same_label)

    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(meet, "anchor_id long, vec_id long, score long")


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5) -> DataFrame:
    """For each anchor's best ``positives`` of its own label, the best ``negatives`` of other labels close below them.

    Both inputs are ``(vec_id, label, weights)`` with whole numbers, as :func:`whole_vectors` gives them. Scores are
    inner products, a component that one side lacks counts as 0, and ties go to the smaller vec_id. A negative scores
    from LEAST hundredths of its positive up to the positive itself, so a positive below 0 has none. An anchor with fewer
    rows gives all it has. Of anchors that repeat an id the one with the smallest label and weights is used; the rows'
    ids are unique. Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``."""
    one = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "weights")).alias("one")).select("vec_id", "one.*")
    asked, given = stored(one, "anchors"), stored(rows.select("vec_id", "label", "weights"), "scored-rows")
    lowest, highest = F.lit(-(2**63)).cast("long"), F.lit(2**63 - 1)
    anywhere = F.array(F.struct(lowest.alias("low"), highest.alias("high")))
    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "vec_id")
    liked = threshold_join(asked.withColumn("windows", anywhere), given, positives, True)
    liked = liked.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= positives)
    liked = stored(liked.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low = F.ceil(F.col("positive_score") * LEAST / F.lit(100).cast("decimal(3,0)")).cast("long")
    window = F.struct(low.alias("low"), F.col("positive_score").alias("high"))
    windows = liked.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set(window).alias("windows"))
    others = threshold_join(asked.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), given, negatives, False)
    pairs = liked.join(others.select("anchor_id", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")), "anchor_id")
    close = pairs.where(f"{LEAST} * positive_score <= 100 * negative_score and negative_score <= positive_score")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return (
        close.withColumn("rank", F.row_number().over(hardest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
