"""Encode texts with a SentencePiece BPE model, and decode them, by a table of last tokens.

Merging leaves every prefix of a text with one possible last token, whatever follows. An automaton lists the pieces
that end at a place; the right one is the piece that merging would leave standing beside the last token before it.
Filling the table takes one pass however long the text, and the ids are then read off from its end.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Remembered words, parts and pairs of each worker, and as many again that were in use before.
REMEMBERED = 250_000
#: Below the score of every piece.
NEVER = float("-inf")
#: Where no piece crosses the border: before spaces, and there or between letters and other characters.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
PARTS = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:(?!{SPACE})[\W\d_¹²³])+)|{SPACE}+")

#: Bytes that form no character become one replacement mark each.
codecs.register_error("mark_each", lambda fault: ("\ufffd" * (fault.end - fault.start), fault.end))


class Memory(dict):
    """Results of a function by its argument. A full memory starts anew but takes over what is asked for again."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function
        self.before: dict = {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        value = self.before.get(key)
        if value is None:
            value = self.function(key)
        self[key] = value
        return value


class PieceTable:
    """The pieces of a model and the table method over them."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(len(library))
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.pieces = {i: library.id_to_piece(i) for i in plain}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        known = "".join(re.escape(p) for p in self.pieces.values() if len(p) == 1)
        self.runs = re.compile(f"[{known}]+|.", re.S)
        #: A text is cut only where no piece of this model could join the two sides.
        cuts = (p for p in (PARTS, WORDS) if all(p.fullmatch(piece) for piece in self.ids))
        self.parts = next(cuts, re.compile(".+", re.S))
        self.words = WORDS if all(WORDS.fullmatch(piece) for piece in self.ids) else self.parts
        #: The bytes of all ids' texts in a row, with where each begins and its length.
        texts = [b""] * len(library)
        for i, piece in self.pieces.items():
            texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            texts[i] = bytes([byte])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.borders = Memory(self._borders)
        self.neighbours = Memory(self._neighbours)
        self.part_ids = Memory(self._part_ids)
        self.word_ids = Memory(lambda word: b"".join(map(self.part_ids.__getitem__, self.parts.findall(word))))

    def _merges(self, symbols: list[str]) -> Iterator[tuple[int, float]]:
        """Merge ``symbols`` in place, best score first, then leftmost; gives each merge's place and score."""
        while len(symbols) > 1:
            joined = [self.scores.get(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
            best = max(joined)
            if best == NEVER:
                return
            at = joined.index(best)
            yield at, best
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def _borders(self, token: int) -> tuple[list, list] | None:
        """The first and the last symbols of a token while it is merged, each with the score of the merge that ends it.

        None if the scores rise on the way, or merging doesn't end in this token."""
        symbols, firsts, lasts, before = list(self.pieces[token]), [], [], float("inf")
        for at, score in self._merges(symbols):
            if score > before:
                return None
            before = score
            if at == 0:
                firsts.append((symbols[0], score))
            if at == len(symbols) - 2:
                lasts.append((symbols[-1], score))
        whole = [(symbols[0], NEVER)]
        return (firsts + whole, lasts + whole) if len(symbols) == 1 else None

    def _neighbours(self, pair: tuple[int, int]) -> bool:
        """Whether merging the text of the two tokens ends in just these two.

        It does unless two symbols that meet at the border join before a merge on their own side takes one of them."""
        one, other = (self.borders[token] for token in pair)
        if not one or not other:
            want = [self.pieces[token] for token in pair]
            symbols = list("".join(want))
            for _ in self._merges(symbols):
                pass
            return symbols == want
        lefts, rights = iter(one[1]), iter(other[0])
        (left, left_ends), (right, right_ends) = next(lefts), next(rights)
        while True:
            joined = self.scores.get(left + right, NEVER)
            if joined > left_ends and joined >= right_ends:
                return False
            if left_ends == right_ends == NEVER:
                return True
            if left_ends >= right_ends:
                left, left_ends = next(lefts)
            else:
                right, right_ends = next(rights)

    def _part_ids(self, part: str) -> bytes:
        """The ids as packed 32-bit numbers, which join fast and leave the garbage collector nothing to follow."""
        found: list[int] = []
        for run in self.runs.findall(part):
            if len(run) == 1:
                one = self.ids.get(run)
                found += [one] if one is not None else [self.bytes[b] for b in run.encode()]
            else:
                found += self._run_ids(run)
        return array("i", found).tobytes()

    def _run_ids(self, run: str) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(run) + 1)
        neighbours, settled = self.neighbours, -1
        for end, token in self.automaton.iter(run):
            if end != settled:
                start = end + 1 - token[1]
                if not start or neighbours[last[start][0], token[0]]:
                    last[end + 1], settled = token, end
        found, end = [], len(run)
        while end:
            token, length = last[end]
            found.append(token)
            end -= length
        return found[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text without begin and end marks."""
        if not text:
            return np.zeros(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.word_ids.__getitem__, self.words.findall(marked))), np.int32)

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts first. Null counts as no ids."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        data = self.text[np.arange(lengths.sum()) + np.repeat(self.starts[ids] - ends + lengths, lengths)]
        borders = np.r_[0, ends][np.r_[0, np.cumsum(counts)]]
        firsts = borders[:-1][borders[1:] > borders[:-1]]
        spaces = firsts[data[firsts] == ord(" ")]
        data, borders = np.delete(data, spaces), borders - np.searchsorted(spaces, borders)
        found = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that form no character
            return pa.array([text.decode("utf-8", "mark_each") for text in found.to_pylist()], pa.string())

    def decode(self, ids: list[int]) -> str:
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


def _mapped(rows: DataFrame, name: str, source: str, kind: str, function: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``rows`` with the column ``name`` made from ``source`` by a function of a whole array."""
    others = [F.col(f"`{c}`") for c in rows.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                yield pa.RecordBatch.from_arrays([part["row"], function(part["from"])], ["row", "made"])

    packed = rows.select(F.struct(*others).alias("row"), F.col(f"`{source}`").alias("from"))
    schema = packed.select("row").withColumn("made", F.lit(None).cast(kind)).schema
    return packed.mapInArrow(run, schema).select("row.*", F.col("made").alias(name))


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with an array column ``tokens`` (replacing one of that name): the ids of the whole text.

    ``model`` is the content of a SentencePiece BPE model file with byte fallback. A null or empty text has no ids;
    characters outside the vocabulary become their UTF-8 bytes."""

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([piece_table(model).encode(x.as_py() or "") for x in texts], pa.list_(pa.int32()))

    return _mapped(docs, tokens, text, "array<int>", encode)


def decode_pieces(docs: DataFrame, model: bytes, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``docs`` with a column ``text`` (replacing one of that name): the text of the ids. Null counts as no ids."""
    return _mapped(docs, text, tokens, "string", lambda ids: piece_table(model).decode_lists(ids))


def model_file(folder: str | None = None) -> bytes:
    """The 32,000-piece BPE model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of ids and text show whether anything changed."""
    model = model_file()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_pieces(docs, model).select("doc_id", "tokens")
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
