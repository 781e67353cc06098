"""Remove long byte strings that occur more than once in a corpus, found with suffix arrays.

A string is judged by its windows of WINDOW bytes. Each window is keyed by the least hash of the short grams inside it,
so equal windows have equal keys wherever they are, and neighbouring windows mostly share theirs: a text falls into a
few pieces. Most keys are unique and drop out. Pieces that are equal as a whole repeat as a whole. Only the different
pieces of one key, where shared text begins or ends, are fetched and dealt into shards. Each shard gets a suffix array
by Larsson-Sadakane refinement and common prefixes by Kasai's rule, and a key that runs over the end of a shard is
merged with the next by binary search. A key with very many different pieces is cut again by longer grams instead,
until its pieces are equal or unique, so that no shard has to hold a passage that much of the corpus quotes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.session import stored

#: Length of the strings in bytes.
WINDOW = 400
#: Length of the grams that key the windows, and of those for keys that are still crowded.
GRAM = 32
LONGER_GRAMS = (200, 340, 385, 400)
#: A key with more different pieces than this is crowded.
CROWDED = 256
#: A shard ends with the first key after so many bytes, or in the middle of a key after four times as many.
SHARD_BYTES = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every string of ``size`` bytes, built by doubling."""
    hashes, length = data.astype(np.uint64) + np.uint64(1), 1
    while length < size:
        step = min(length, size - length)
        left, right = hashes[:-step], hashes[step:]
        hashes = (left ^ left >> np.uint64(29)) * MIX + (right ^ right >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
        length += step
    return (hashes ^ hashes >> np.uint64(31)) * MIX


def cut(data: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(key, start, windows, again)`` of the pieces of a text: runs of windows with the same least gram hash.

    ``again`` tells that the gram occurs more than once in the piece, without which no window can repeat inside it."""
    hashes, width, wanted = gram_hashes(data, gram), 1, WINDOW - gram + 1
    least = hashes
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    key, windows = least[start], np.diff(np.r_[start, len(least)])
    grams = zip(key, start.tolist(), (start + windows + WINDOW - gram).tolist())
    again = np.array([np.count_nonzero(hashes[a:b] == k) > 1 for k, a, b in grams])
    return key.view(np.int64), start, windows, again


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in order. Suffixes are grouped by their first eight bytes; groups are then refined by the rank of
    what follows, twice as far each time, and a suffix that is alone in its group is never touched again."""
    n, depth = len(data), 8
    padded = np.r_[data, np.zeros(8, np.uint8)]
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | padded[i : i + n]
    order = np.argsort(first, kind="stable")
    new = np.r_[True, first[order[1:]] != first[order[:-1]]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    open_ = np.flatnonzero(~(new & np.r_[new[1:], True]))
    while len(open_):
        at = order[open_]
        after = at + depth
        follows = np.where(after < n, rank[np.minimum(after, n - 1)], n - 1 - after)  # the shorter suffix comes first
        both = (rank[at] << 32) + follows
        sorting = np.argsort(both, kind="stable")
        at, both = at[sorting], both[sorting]
        order[open_] = at
        new = np.r_[True, both[1:] != both[:-1]]
        rank[at] = np.maximum.accumulate(np.where(new, open_, 0))
        open_ = open_[~(new & np.r_[new[1:], True])]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix in order shares with the one before it.

    By Kasai's rule the length falls by one from a suffix to the next in the text as long as the byte before each
    equals the byte before its neighbour, so only suffixes where it doesn't are compared."""
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    compared = np.r_[True, data[:-1] != data[before[1:] - 1]] | (before <= 0)
    length = np.zeros(n, np.int64)
    at = np.flatnonzero(compared & (before >= 0))
    padded = np.r_[data, np.zeros(8, np.uint8)]
    step = 64
    lanes = np.lib.stride_tricks.sliding_window_view(np.r_[padded, np.zeros(step, np.uint8)], step)
    while len(at):
        a, b = at + length[at], before[at] + length[at]
        same = np.empty(len(at), np.int64)
        for i in range(0, len(at), 100_000):
            differ = lanes[a[i : i + 100_000]] != lanes[b[i : i + 100_000]]
            same[i : i + 100_000] = np.where(differ.any(1), differ.argmax(1), step)
        same = np.minimum(same, n - np.maximum(a, b))
        length[at] += same
        at = at[same == step]
    source = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return np.maximum(length[source] - (np.arange(n) - source), 0)[order]


class Shard:
    """Pieces joined into one text with its suffix array; ``repeats`` marks the windows found more than once."""

    def __init__(self, pieces: list[bytes]):
        self.sizes = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.order = suffix_array(self.data)
        group = np.cumsum(common_prefixes(self.data, self.order) < WINDOW)
        left = np.repeat(self.starts + self.sizes, self.sizes) - np.arange(len(self.data))
        self.inside = left >= WINDOW  # other windows would run into the next piece
        real = self.inside[self.order]
        counts = np.bincount(group[real], minlength=len(self.data) + 1)
        self.repeats = np.zeros(len(self.data), bool)
        self.repeats[self.order[real]] = counts[group[real]] > 1

    def windows(self, first: int, last: int) -> np.ndarray:
        """Starts of the windows of some pieces, in suffix order."""
        begin, end = self.starts[first], self.starts[last - 1] + self.sizes[last - 1]
        return self.order[(self.order >= begin) & (self.order < end) & self.inside[self.order]]

    def search(self, at: np.ndarray, other: Shard, queries: np.ndarray, block: int = 20_000) -> None:
        """Binary search for windows of another shard among the sorted windows ``at``; marks both where they meet."""
        view = np.lib.stride_tricks.sliding_window_view
        for i in range(0, len(at), block):
            own = view(self.data, WINDOW)[at[i : i + block]]
            ordered = np.ascontiguousarray(own).view(f"S{WINDOW}").ravel()
            for j in range(0, len(queries), block):
                asked = view(other.data, WINDOW)[queries[j : j + block]]
                place = np.searchsorted(ordered, np.ascontiguousarray(asked).view(f"S{WINDOW}").ravel())
                found = np.flatnonzero(place < len(ordered))
                found = found[(own[place[found]] == asked[found]).all(1)]
                other.repeats[queries[j + found]] = True
                self.repeats[at[i + place[found]]] = True

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(piece, start, end)`` of the repeated runs, counted from the start of each piece."""
        piece = np.repeat(np.arange(len(self.sizes)), self.sizes)
        at = np.flatnonzero(self.repeats)
        new = np.r_[True, (np.diff(at) > 1) | (np.diff(piece[at]) > 0)][: len(at)]
        first, last = at[new], at[np.r_[new[1:], True][: len(at)]]
        return piece[first], first - self.starts[piece[first]], last - self.starts[piece[first]] + WINDOW


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of whole texts, with a digest in place of their bytes."""
    for batch in batches:
        for i in range(0, batch.num_rows, 100):
            part = batch.slice(i, 100)
            rows, columns = [], []
            for row, text in enumerate(part["text"].to_pylist()):
                data = (text or "").encode()
                if len(data) >= WINDOW:
                    key, start, windows, again = cut(np.frombuffer(data, np.uint8), GRAM)
                    spans = zip(start.tolist(), (start + windows + WINDOW - 1).tolist())
                    content = np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in spans], np.uint64)
                    rows.append(np.full(len(key), row))
                    columns.append((key, content.view(np.int64), start, windows, again))
            if rows:
                owner = part.select(["doc_id", "print"]).take(pa.array(np.concatenate(rows)))
                made = [pa.array(np.concatenate(c)) for c in zip(*columns)]
                names = ["doc_id", "print", "key", "content", "start", "windows", "again"]
                yield pa.RecordBatch.from_arrays([*owner.columns, *made], names)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed pieces of each text."""
    for batch in batches:
        for i in range(0, batch.num_rows, 100):
            part = batch.slice(i, 100)
            lists = part["pieces"]
            rows = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            flat = lists.flatten()
            starts, windows = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
            texts = [text.encode() for text in part["text"].to_pylist()]
            data = [texts[r][s : s + w + WINDOW - 1] for r, s, w in zip(rows.tolist(), starts.tolist(), windows.tolist())]
            owner = part.select(["doc_id", "print"]).take(pa.array(rows))
            columns = [*owner.columns, flat.field("start"), flat.field("key"), flat.field("crowded"), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "start", "key", "crowded", "data"])


def _cut_pieces(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    """Smaller pieces of pieces, by longer grams, each different one once.

    Runs of smaller pieces that occur more than once in their piece are known to repeat and come as rows without data.
    So a long ruler like ``=-=-=-`` gives a few rows, not one for each of its windows."""
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            rows, columns, data = [], [], []
            for row, piece in enumerate(part["data"].to_pylist()):
                key, start, windows, again = cut(np.frombuffer(piece, np.uint8), gram)
                end = start + windows + WINDOW - 1
                seen: dict[bytes, int] = {}
                same = np.array([seen.setdefault(piece[a:b], n) for n, (a, b) in enumerate(zip(start.tolist(), end.tolist()))])
                first = np.unique(same)
                several = np.bincount(same)[same] > 1
                edges = np.flatnonzero(np.diff(np.r_[False, several, False]))
                begins, ends = edges[::2], edges[1::2] - 1
                listed = np.r_[first, begins]
                rows.append(np.full(len(listed), row))
                columns.append((start[listed], np.r_[end[first], end[ends]], key[listed], again[listed]))
                data += [*seen, *[None] * len(begins)]
            if rows:
                rows = np.concatenate(rows)
                start, end, key, again = map(np.concatenate, zip(*columns))
                offset = part["start"].to_numpy()[rows]
                owner = part.select(["doc_id", "print"]).take(pa.array(rows))
                made = [pa.array(c) for c in (offset + start, offset + end, key, again)]
                names = ["doc_id", "print", "start", "end", "key", "again", "data"]
                yield pa.RecordBatch.from_arrays([*owner.columns, *made, pa.array(data, pa.binary())], names)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[pa.RecordBatch, Shard]]]:
    """Group pieces, which come in order of their key, into shards. A list holds shards that share a key between them."""
    together: list[tuple[pa.RecordBatch, Shard]] = []
    waiting: list[pa.RecordBatch] = []
    size, last = 0, None

    def close() -> None:
        table = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        together.append((table, Shard(table["data"].to_pylist())))
        waiting.clear()

    for batch in batches:
        start = 0
        for i, (key, length) in enumerate(zip(batch["key"].to_pylist(), pc.binary_length(batch["data"]).to_pylist())):
            if size >= 4 * SHARD_BYTES or (size >= SHARD_BYTES and key != last):
                waiting.append(batch.slice(start, i - start))
                close()
                start, size = i, 0
                if key != last:
                    yield together
                    together = []
            size, last = size + length, key
        waiting.append(batch.slice(start))
    if size:
        close()
    if together:
        yield together


def _merge(together: list[tuple[pa.RecordBatch, Shard]]) -> None:
    """Find the windows that shards share where a key runs from one into the next ones."""
    for i, (table, shard) in enumerate(together):
        keys = table["key"].to_numpy()
        first = int(np.flatnonzero(keys == keys[-1])[0])
        tail = shard.windows(first, len(keys)) if i + 1 < len(together) else None
        for later, other in together[i + 1 :]:
            same = np.count_nonzero(later["key"].to_numpy() == keys[-1])
            if not same:
                break
            shard.search(tail, other, other.windows(0, same))


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for together in shards(batches):
        _merge(together)
        for table, shard in together:
            piece, start, end = shard.spans()
            owner = table.select(["doc_id", "print", "start"]).take(pa.array(piece))
            offset = owner["start"].to_numpy()
            columns = [owner["doc_id"], owner["print"], pa.array(offset + start), pa.array(offset + end)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "start", "end"])


def _classes(pieces: DataFrame) -> DataFrame:
    """Pieces that are equal as a whole, with the place of one of them."""
    return pieces.groupBy("key", "content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("windows").alias("windows"),
        F.max("again").alias("again"),
        F.min(F.struct("doc_id", "print", "start")).alias("place"),
    )


def _busy_keys(classes: DataFrame) -> DataFrame:
    """Keys whose pieces must be compared: several different ones, or one that may repeat within itself."""
    sizes = classes.groupBy("key").agg(F.count(F.lit(1)).alias("contents"), F.max("again").alias("again"))
    busy = sizes.where((F.col("contents") > 1) | F.col("again"))
    return busy.select("key", (F.col("contents") > CROWDED).alias("crowded"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, print, start, end)``: byte ranges of ``docs (doc_id, text, print)`` that repeat; they may overlap.

    ``print`` is a hash of the text, so that rows are told apart even if ids are null or repeat."""
    owner = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long"
    span = F.col("start") + F.col("windows") + (WINDOW - 1)
    pieces = stored(
        docs.mapInArrow(_cut_texts, f"{owner}, key long, content long, start long, windows long, again boolean"), "pieces"
    )
    classes = stored(_classes(pieces), "piece-classes")
    copied = stored(classes.where("copies > 1").select("key", "content"), "copied-pieces")
    found = [pieces.join(copied, ["key", "content"], "left_semi").select("doc_id", "print", "start", span.alias("end"))]

    wanted = classes.join(stored(_busy_keys(classes), "busy-keys"), "key").select("place.*", "windows", "key", "crowded")
    listed = wanted.groupBy("doc_id", "print").agg(
        F.collect_list(F.struct("start", "windows", "key", "crowded")).alias("pieces")
    )
    texts = docs.withColumnsRenamed({"doc_id": "of", "print": "of_print"})
    same = (F.col("print") == F.col("of_print")) & F.col("doc_id").eqNullSafe(F.col("of"))
    # A repeated row is fetched twice, which is right: all of its text does occur elsewhere.
    fetched = texts.join(listed, same).select("doc_id", "print", "text", "pieces")
    fetched = stored(
        fetched.mapInArrow(_fetch, f"{owner}, start long, key long, crowded boolean, data binary"), "compared-pieces"
    )
    calm = [fetched.where("not crowded").drop("crowded")]
    crowded = fetched.where("crowded")
    for gram in LONGER_GRAMS:
        if crowded.isEmpty():
            break
        cut_again = stored(
            crowded.mapInArrow(
                lambda b, gram=gram: _cut_pieces(b, gram),
                f"{owner}, start long, end long, key long, again boolean, data binary",
            ),
            "smaller-pieces",
        )
        found.append(cut_again.where("data is null").select("doc_id", "print", "start", "end"))
        smaller = cut_again.where("data is not null").withColumns(
            {"content": F.xxhash64("data"), "windows": F.octet_length("data") - (WINDOW - 1)}
        )
        classes = stored(_classes(smaller), "piece-classes")
        copied = stored(classes.where("copies > 1").select("key", "content"), "copied-pieces")
        found.append(smaller.join(copied, ["key", "content"], "left_semi").select("doc_id", "print", "start", "end"))
        busy = classes.join(stored(_busy_keys(classes), "busy-keys"), "key")
        busy = stored(busy.select("key", "content", "place", "crowded"), "busy-pieces")
        left = smaller.join(busy, ["key", "content"]).where(
            F.struct("doc_id", "print", "start").eqNullSafe(F.col("place"))
        )
        left = stored(left.select("doc_id", "print", "start", "key", "data", "crowded"), "compared-pieces")
        calm.append(left.where("not crowded").drop("crowded"))
        crowded = left.where("crowded")
    calm.append(crowded.drop("crowded"))  # after the longest grams only runs of one repeated byte are left
    for compared in calm:
        dealt = compared.repartition("key").sortWithinPartitions("key")
        found.append(dealt.mapInArrow(_find_repeats, f"{owner}, start long, end long"))
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the bytes in any span, and the number of separate runs removed."""
    kept, end, runs = [], 0, 0
    for start, stop in sorted(spans):
        if start > end or not runs:
            kept.append(data[end:start])
            runs += 1
        end = max(end, stop)
    return b"".join(kept) + data[end:], runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_runs, kept)`` for every row of ``docs (doc_id, text)``.

    ``kept`` holds the bytes outside every string of WINDOW bytes that starts anywhere else too, in this or another
    text. It may cut a character in two. Null is empty; texts shorter than WINDOW are kept whole; all copies of a
    repeated row are removed alike."""
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("print"))
    # Texts that occur several times go as a whole. One copy of each is searched, for what others share with it.
    long = docs.where(F.octet_length("text") >= WINDOW).select("doc_id", "print", F.monotonically_increasing_id().alias("row"))
    groups = long.groupBy("print").agg(F.count(F.lit(1)).alias("copies"), F.min_by("doc_id", "row").alias("searched"))
    copied = stored(groups.where("copies > 1").select(F.col("print").alias("copied"), "searched"), "copied-texts")
    marked = docs.join(copied, F.col("print") == F.col("copied"), "left")
    once = marked.where(F.col("copied").isNull() | F.col("doc_id").eqNullSafe(F.col("searched"))).select("doc_id", "text", "print")
    spans = repeated_spans(once).groupBy("doc_id", "print").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = stored(spans, "repeated-spans").withColumnsRenamed({"doc_id": "of", "print": "of_print"})
    same = (F.col("print") == F.col("of_print")) & F.col("doc_id").eqNullSafe(F.col("of"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode() for text in batch["text"].to_pylist()]
            rows = zip(texts, batch["whole"].to_pylist(), batch["spans"].to_pylist())
            lists = [[(0, len(text))] if whole else [(s["start"], s["end"]) for s in spans or ()] for text, whole, spans in rows]
            kept, runs = zip(*map(remove_spans, texts, lists)) if texts else ((), ())
            columns = [pa.array([len(t) for t in texts], pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_runs", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = marked.join(spans, same, "left").select("doc_id", "text", "spans", F.col("copied").isNotNull().alias("whole"))
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_runs long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the long strings that occur elsewhere, with counts and a digest.

    A character that was cut in two stands as replacement marks in ``kept_text``, but not in the digest."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.col("n_runs").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )
