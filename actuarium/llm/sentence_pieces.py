"""SentencePiece encoding and decoding of whole tables by suffix arrays.

Text is encoded word by word, each distinct word of a batch once. The new words stand
one after another in a single string, whose suffix array is searched for every piece of
the vocabulary at once; the ranges found are the places where pieces occur. These edges,
in order of position, are relaxed from left to right: each position keeps the one piece
that ends there in the encoding of the text so far. A piece may follow another exactly
when merging the letters of both gives these two again, so the result is that of
byte-pair merging in order of score, at a cost that grows with the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 400_000
GROUP = 500            # texts whose words are held at once
LEARNED = 20_000       # words that are encoded at once
PAIR_BITS = 20         # of the number of pairs remembered
SIDE_BY_SIDE = 60      # letters of each word that are relaxed with those of others
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions ordered by their next ``depth`` characters, at least."""
    used = np.zeros(int(codes.max()) + 1, np.int64)
    used[codes] = 1
    small = np.cumsum(used)[codes]          # from 1; 0 stands for the end
    bits = int(small.max()).bit_length()
    step = min(63 // bits, len(codes))
    key = np.zeros(len(codes), np.int64)    # the first letters of each suffix as one number
    for i in range(step):
        key <<= bits
        key[:len(codes) - i] |= small[i:]
    while True:
        order = np.argsort(key, kind="stable")
        if step >= min(depth, len(codes)):
            return order
        ordered = key[order]
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        key = rank * (int(rank.max()) + 2)
        key[:-step] += rank[step:] + 1
        step *= 2


class PieceCodec:
    """Encoder and decoder for a byte-pair SentencePiece model with byte fallback.

    The model's normaliser must leave text as it is, apart from a leading space.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        self.bytes = {i: int(model.id_to_piece(i)[3:5], 16) for i in every if model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = [model.id_to_piece(i) if i not in special else "" for i in every]
        self.ids = {p: i for i, p in enumerate(self.pieces) if p}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("pieces that reach across words are not supported")
        halves = {p: self.merged(p, 2) for p in self.ids}  # what each piece is merged from last
        self.sorted = sorted(p for p, parts in halves.items() if len(parts) <= 2)
        self.halves = {self.ids[p]: tuple(self.ids[h] for h in halves[p]) for p in self.sorted
                       if len(halves[p]) == 2 and all(h in self.ids for h in halves[p])}
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)  # pairs looked up last, with the answer as lowest bit
        self.depth = max(map(len, self.sorted))
        padded = "".join(p.ljust(self.depth, "\0") for p in self.sorted)
        self.letters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(-1, self.depth).astype(np.int64)
        self.lengths = np.array([len(p) for p in self.sorted])
        self.sorted_ids = np.array([self.ids[p] for p in self.sorted])
        self.known: dict[str, bytes] = {}

    def merged(self, text: str, down_to: int = 1) -> list[str]:
        """Byte-pair merging of a few letters: best score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > down_to:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def follows(self, before: int, piece: int) -> bool:
        """Whether merging the letters of both pieces gives these two again.

        The merges are undone from the last to the first. The two fail if at some moment
        the parts that touch would have merged before the merge undone just now.
        """
        undone, ties = -np.inf, True
        while True:
            score = self.scores.get(self.pieces[before] + self.pieces[piece])
            if score is not None and (score > undone or (ties and score == undone)):
                return False
            left, right = self.halves.get(before), self.halves.get(piece)
            if right and (not left or self.scores[self.pieces[piece]] <= self.scores[self.pieces[before]]):
                undone, ties, piece = self.scores[self.pieces[piece]], True, right[0]
            elif left:
                undone, ties, before = self.scores[self.pieces[before]], False, left[1]
            else:
                return True

    def all_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """:meth:`follows` for many pairs."""
        pair = before.astype(np.int64) << 32 | piece
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        found = self.pairs[slot]
        new = np.flatnonzero(found >> 1 != pair)
        if len(new):
            distinct, where = np.unique(pair[new], return_inverse=True)
            fits = [self.follows(p >> 32, p & 0xFFFFFFFF) for p in distinct.tolist()]
            found[new] = pair[new] << 1 | np.array(fits)[where]
            self.pairs[slot[new]] = found[new]
        return (found & 1).astype(bool)

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of a piece in the text as (end, start, id)."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        order = suffix_array(codes, self.depth)
        padded = np.r_[codes, np.full(self.depth, -1)]
        low = np.zeros(len(self.sorted), np.int64)
        high = np.full(len(self.sorted), len(codes))
        for depth in range(self.depth):
            here = np.flatnonzero((self.lengths > depth) & (low < high))
            wanted = self.letters[here, depth]
            column = padded[order + depth]
            for bound, above in ((low, 0), (high, 1)):
                left, right = low[here].copy(), high[here].copy()
                if above:
                    left = first
                while (left < right).any():
                    middle = (left + right) // 2
                    go = (left < right) & (column[np.minimum(middle, len(codes) - 1)] < wanted + above)
                    right = np.where(go | (left >= right), right, middle)
                    left = np.where(go, middle + 1, left)
                if above:
                    bound[here], low[here] = left, first
                else:
                    first = left
        count = np.maximum(high - low, 0)
        piece = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + low[piece]
        start = order[place]
        return start + self.lengths[piece], start, self.sorted_ids[piece]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet.

        All words are relaxed side by side, letter by letter; the rest of long ones alone.
        """
        if not words:
            return
        text = "\0".join(words) + "\0"
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        begins = np.cumsum(sizes) - sizes
        letter = np.arange(len(text)) - np.repeat(begins, sizes)     # place in its word
        last = np.full(len(text) + 1, -1)   # the piece that ends here; -1: none, -2: a word's start or a letter without piece
        back = np.arange(-1, len(text))
        last[begins] = -2
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        last[1:][np.isin(codes, [ord(c) for c in set(text) - self.ids.keys()])] = -2

        end, start, piece = self.edges(text)
        step = np.minimum(letter[end], SIDE_BY_SIDE + 1).astype(np.uint8)
        order = np.argsort(step, kind="stable")
        bounds = np.searchsorted(step[order], np.arange(1, SIDE_BY_SIDE + 2))
        for low, high in zip(bounds, bounds[1:], strict=False):
            edge = order[low:high]
            before = last[start[edge]]
            fits = before == -2
            asked = np.flatnonzero(before >= 0)
            fits[asked] = self.all_follow(before[asked], piece[edge[asked]])
            edge = edge[fits]
            last[end[edge]], back[end[edge]] = piece[edge], start[edge]
        edge = order[bounds[-1]:]
        edge = edge[np.argsort(end[edge], kind="stable")]
        for e, s, p in zip(end[edge].tolist(), start[edge].tolist(), piece[edge].tolist(), strict=True):
            before = int(last[s])
            if before == -2 or (before >= 0 and self.follows(before, p)):
                last[e], back[e] = p, s

        used = np.zeros(len(text) + 1, bool)    # where the pieces of the encoding end
        at = begins + sizes - 1
        at = at[letter[at] > 0]
        while len(at) > 50:
            used[at] = True
            at = back[at]
            at = at[letter[at] > 0]
        for place in at.tolist():
            while letter[place]:
                used[place] = True
                place = int(back[place])
        places = np.flatnonzero(used)
        found = last[places]
        spelled = {int(i): [self.byte_ids[b] for b in text[places[i] - 1].encode("utf-8")] for i in np.flatnonzero(found == -2)}
        width = np.ones(len(found), np.int64)
        width[list(spelled)] = [len(ids) for ids in spelled.values()]
        ids, first = np.repeat(found, width).astype("<i4"), np.r_[0, np.cumsum(width)]
        for i, spelling in spelled.items():
            ids[first[i]:first[i + 1]] = spelling
        cuts = (4 * first[np.searchsorted(places, np.r_[begins, len(text)])]).tolist()
        stored = ids.tobytes()
        self.known.update((word, stored[a:b]) for word, a, b in zip(words, cuts, cuts[1:], strict=False))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for null and empty texts."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = sorted(set().union(*split) - self.known.keys())
        for at in range(0, len(new), LEARNED):
            self.learn(new[at:at + LEARNED])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some piece ids; bytes that are no character become U+FFFD."""
        out, run = [], bytearray()
        for i in ids.tolist():
            if i in self.bytes:
                run.append(self.bytes[i])
                continue
            if run:
                out.append(run.decode("utf-8", "replace"))
                run.clear()
            out.append(self.pieces[i])
        out.append(run.decode("utf-8", "replace"))
        return "".join(out).replace(SPACE, " ")[1:]


@lru_cache(maxsize=1)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once per worker."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """(doc_id, pieces): the piece ids of every whole text.

    With ``decoded`` also ``text``, decoded from the pieces in the same pass. Null and
    empty texts have no pieces. Repeated rows are kept; other columns are ignored.
    Time and memory grow evenly with the length of a text. ``model_file`` must be
    readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = codec(model_file)
        for batch in batches:
            for at in range(0, len(batch), GROUP):
                part = batch.slice(at, GROUP)
                ids = both.encode(part["text"].to_pylist())
                offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
                values = np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32)
                columns = {"doc_id": part["doc_id"], "pieces": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))}
                if decoded:
                    columns["text"] = pa.array(map(both.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, pieces array<int>" + (", text string" if decoded else ""))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``pieces``; null pieces give null. A column ``text`` is replaced."""
    @F.pandas_udf("string")
    def decode(pieces):
        return pieces.map(lambda ids: None if ids is None else codec(model_file).decode(np.asarray(ids)))

    return encoded.withColumn("text", decode("pieces"))
