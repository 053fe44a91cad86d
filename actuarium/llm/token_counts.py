"""Token counts of documents that change, kept up to date without encoding them anew.

A tokenizer first splits text into small parts (a word with its space, a number, a run of
marks) and encodes each by itself. A document's parts stand in blocks under a segment
tree whose nodes hold sums of characters and of tokens. An edit walks down the tree to its
place, splits again from the last part that it cannot have changed, stops as soon as old
and new parts meet, encodes only what lies between, and renews the sums above it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuarium.llm.packing import SPLIT, encoder

BLOCK = 128            # parts in a block; blocks of twice as many are split
CACHED_PARTS = 1_000_000
_PART = regex.compile(SPLIT)


class TokenTree:
    """A text, its parts in blocks, and the sums over them."""

    def __init__(self, text: str, count):
        self.text, self.count, self.encoded = text, count, 0
        parts = _PART.findall(text)
        self.blocks = [self._block(parts[i:i + BLOCK]) for i in range(0, len(parts), BLOCK)] or [([], [])]
        self._build()

    def _block(self, parts: list[str]) -> tuple[list[int], list[int]]:
        self.encoded += len(parts)
        return list(map(len, parts)), list(map(self.count, parts))

    def _build(self) -> None:
        self.leaves = 1 << (len(self.blocks) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.leaves)
        for i, (chars, tokens) in enumerate(self.blocks):
            self.sums[self.leaves + i] = (sum(chars), sum(tokens))
        for node in range(self.leaves - 1, 0, -1):
            self._add(node)

    def _add(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = (a + c, b + d)

    def _find(self, at: int) -> tuple[int, int]:
        """The block that holds a character, and how many characters stand before it."""
        node, before = 1, 0
        while node < self.leaves:
            node *= 2
            if before + self.sums[node][0] <= at:
                before += self.sums[node][0]
                node += 1
        return min(node - self.leaves, len(self.blocks) - 1), before

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on by ``inserted``."""
        start = max(0, min(start, len(self.text)))
        removed = max(0, min(removed, len(self.text) - start))
        self.text = self.text[:start] + inserted + self.text[start + removed:]
        shift = len(inserted) - removed
        # splitting looks two characters ahead at most, so earlier parts stay as they are
        first, begin = self._find(max(0, start - 2))
        chars, tokens = self.blocks[first]
        ends = list(accumulate(chars, initial=begin))
        keep = max(0, bisect_right(ends, max(begin, start - 2)) - 1)
        at, last, old_end = ends[keep], first, ends[-1]
        old = set(ends)
        fresh: list[str] = []
        for part in _PART.finditer(self.text, at):
            if part.start() - shift >= start + removed and part.start() >= start + len(inserted):
                while old_end < part.start() - shift and last + 1 < len(self.blocks):
                    last += 1
                    more = list(accumulate(self.blocks[last][0], initial=old_end))
                    old.update(more)
                    old_end = more[-1]
                if part.start() - shift in old:
                    at = part.start() - shift
                    break
            fresh.append(part.group())
        else:
            last, at = len(self.blocks) - 1, self.sums[1][0]
            old_end = at
        rest_chars, rest_tokens = self.blocks[last]
        position, rest = old_end, len(rest_chars)
        while rest and position > at:
            rest -= 1
            position -= rest_chars[rest]
        new_chars, new_tokens = self._block(fresh)
        block = (chars[:keep] + new_chars + rest_chars[rest:], tokens[:keep] + new_tokens + rest_tokens[rest:])
        size = len(block[0])
        if last == first and size <= 2 * BLOCK:
            self.blocks[first] = block
            node = self.leaves + first
            self.sums[node] = (sum(block[0]), sum(block[1]))
            while node > 1:
                node //= 2
                self._add(node)
            return
        self.blocks[first:last + 1] = [(block[0][i:i + BLOCK], block[1][i:i + BLOCK]) for i in range(0, max(size, 1), BLOCK)]
        self._build()


def recount(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``docs`` has doc_id, text and edits: an array of (start, removed, inserted) in the
    order they are made. Positions count code points of the text as it is at that moment
    and are clipped to it. One row per row of ``docs``: doc_id, n_tokens,
    n_tokens_after, n_parts (parts of the first text) and n_encoded (parts that the edits
    made it encode). Null texts count as empty, null inserts as nothing, null edits as
    none. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = encoder(vocabulary), {}

        def tokens(part: str) -> int:
            n = known.get(part)
            if n is None:
                n = known[part] = len(tokenizer.encode_ordinary(part))
            return n

        for batch in batches:
            if len(known) > CACHED_PARTS:
                known.clear()
            rows = []
            for text, changes in zip(batch["text"].to_pylist(), batch["edits"].to_pylist(), strict=True):
                tree = TokenTree(text or "", tokens)
                before, parts = tree.tokens, tree.encoded
                for e in changes or []:
                    tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((before, tree.tokens, parts, tree.encoded - parts))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["doc_id", "n_tokens", "n_tokens_after", "n_parts", "n_encoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "edits").mapInArrow(
        count, "doc_id long, n_tokens long, n_tokens_after long, n_parts long, n_encoded long")
