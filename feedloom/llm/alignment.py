"""Which tokens of two tokenizers cover the same bytes of a text, and which pairs do so most often.

Both tokenizers read a text with one space before it. Neither lets a token reach across a single space
between two other characters, so a text is taken apart there; each distinct part is tokenized and
aligned once in a task, however often it occurs. Tokens are grouped by pointer jumping: every token
points to the token reaching farthest to the right among those that overlap it, and following these
pointers in doubling steps leads all tokens of a group to the one that ends it.

How often a pair of ids is linked is counted over all documents. A chunk of documents sends each of its
distinct pairs once and gets the corpus-wide figures back, so a pair in every text costs one row a chunk.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.packing import SPLIT
from feedloom.session import stash

# Documents are taken in chunks of about this many characters.
CHUNK_CHARS = 2 << 20
# A worker forgets its aligned parts once they have so many characters in all.
REMEMBERED_CHARS = 2 << 20
_UNEVEN_SPACES = re.compile(r"\s\s|\A\s|\s\Z")
_BETWEEN_PARTS = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Tokenizers:
    """The two vocabularies: ids of texts, and the bytes that each id stands for."""

    def __init__(self, ranks_path: str, pieces_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._ranked = tiktoken.Encoding("alignment", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.bytes_a = dict(zip(ranks.values(), ranks))
        self.bytes_b = [self._piece_bytes(self._pieces.id_to_piece(i)) for i in range(self._pieces.get_piece_size())]
        self.size_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.size_a[list(self.bytes_a)] = [len(token) for token in self.bytes_a.values()]
        self.size_b = np.array([len(piece) for piece in self.bytes_b])
        if any(b" " in piece.lstrip(b" ") for piece in self.bytes_b):
            raise ValueError("the piece model has pieces that reach across a space")

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def encode(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each part with a space before it. A part that either tokenizer alters has none."""
        all_a = [self._ranked.encode_ordinary(" " + part) for part in parts]
        all_b = self._pieces.encode(parts, num_threads=1)
        for i, (part, a, b) in enumerate(zip(parts, all_a, all_b)):
            content = (" " + part).encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) != content or b"".join(map(self.bytes_b.__getitem__, b)) != content:
                all_a[i], all_b[i] = [], []
        return all_a, all_b


# What begins with an overlap of two tokens, going from left to right.
NEW_A, NEW_B, NEW_GROUP = 1, 2, 4


def overlaps(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlapping pairs of two rows of tokens that cover the same bytes, given each token's size in bytes.

    Returns the positions of both tokens of every pair, from left to right, and what begins with the pair as a sum
    of ``NEW_A``, ``NEW_B`` and ``NEW_GROUP``.
    """
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    n_bytes = int(end_a[-1]) if len(end_a) else 0
    ends = np.zeros((2, n_bytes + 1), np.int32)
    ends[0, end_a], ends[1, end_b] = 1, 1
    link_end = np.flatnonzero(ends[0] | ends[1])
    # The token of either row that holds each byte.
    at_a, at_b = np.cumsum(ends, axis=1)
    # Tokens of the second row are numbered after those of the first. Where both rows end, the second's ends the group.
    own_b = np.arange(len(end_b)) + len(end_a)
    last_a = at_a[end_b - 1]
    next_token = np.concatenate([at_b[end_a - 1] + len(end_a), np.where(end_a[last_a] > end_b, last_a, own_b)])
    while (next_token != (farther := next_token[next_token])).any():
        next_token = farther
    link_a, link_b = at_a[link_end - 1], at_b[link_end - 1]
    begins = [np.diff(column, prepend=-1) != 0 for column in (link_a, link_b, next_token[link_a])]
    return link_a, link_b, begins[0] * NEW_A + begins[1] * NEW_B + begins[2] * NEW_GROUP


def _printed(pairs: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> list[str]:
    """The groups of each part as ``a1,a2|b1;a3|b2,b3``, from its overlapping pairs; ``sizes`` has their number."""
    opens_part = np.zeros(len(pairs), bool)
    opens_part[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    group = np.cumsum(begins & NEW_GROUP > 0)
    new_a, new_b = begins & NEW_A > 0, begins & NEW_B > 0
    # Of each group, first all tokens a and then all tokens b.
    order = np.argsort(np.concatenate([2 * group[new_a], 2 * group[new_b] + 1]), kind="stable")
    before_a = np.where(opens_part, "\n", np.where(begins & NEW_GROUP, ";", ","))[new_a]
    before_b = np.where(begins & NEW_GROUP, "|", ",")[new_b]
    marks = np.concatenate([before_a, before_b])[order].tolist()
    ids = np.concatenate([pairs[new_a] & 0xFFFFFFFF, pairs[new_b] >> 32])[order].tolist()
    return "".join(chain.from_iterable(zip(marks, map(str, ids)))).split("\n")[1:]


class _Parts(dict):
    """Number of each known part of a text, and the overlapping pairs of ids of all parts, one part after the other."""

    def __init__(self, tokenizers: Tokenizers):
        super().__init__()
        self.tokenizers, self.new, self.chars = tokenizers, [], 0
        self.n_links, self.pairs, self.begins = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        self.chars += len(part)
        self[part] = len(self)
        return len(self) - 1

    def align_new(self) -> None:
        """Align all parts that were asked for and aren't known yet, in one go."""
        if not self.new:
            return
        all_a, all_b = self.tokenizers.encode(self.new)
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (all_a, all_b))
        link_a, link_b, begins = overlaps(self.tokenizers.size_a[ids_a], self.tokenizers.size_b[ids_b])
        part_a = np.repeat(np.arange(len(all_a)), np.fromiter(map(len, all_a), np.int64, len(all_a)))
        self.n_links = np.concatenate([self.n_links, np.bincount(part_a[link_a], minlength=len(all_a))])
        self.pairs = np.concatenate([self.pairs, (ids_b[link_b] << 32) + ids_a[link_a]])
        self.begins = np.concatenate([self.begins, begins.astype(np.uint8)])
        self.new = []

    def links_of(self, parts: np.ndarray) -> np.ndarray:
        """Where the pairs of ``parts`` stand, one part after the other."""
        first, size = (np.cumsum(self.n_links) - self.n_links)[parts], self.n_links[parts]
        return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


@lru_cache(maxsize=1)
def _tokenizers(ranks_path: str, pieces_path: str) -> Tokenizers:
    return Tokenizers(ranks_path, pieces_path)


def _split(text: str | None) -> list[str]:
    if not text:
        return []
    return _BETWEEN_PARTS.split(text) if _UNEVEN_SPACES.search(text) else text.split(" ")


# One row a chunk: its documents, its distinct pairs with the number of their links, and all else packed.
_CHUNK = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("pairs", pa.list_(pa.int64())),
                    ("times", pa.list_(pa.int64())), ("packed", pa.list_(pa.binary()))])
_CHUNK_SQL = "chunk long, doc_ids array<long>, pairs array<long>, times array<long>, packed array<binary>"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed; their first bytes come before all second ones, as those hardly vary."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpacked(content: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _chunk(number: int, doc_ids: list, texts: list[str | None], known: _Parts) -> pa.RecordBatch:
    docs = [np.fromiter(map(known.__getitem__, _split(text)), np.int64) for text in texts]
    known.align_new()
    # A text with a part that either tokenizer alters has no tokens.
    docs = [parts if known.n_links[parts].all() else parts[:0] for parts in docs]
    parts, place, times = np.unique(np.concatenate(docs), return_inverse=True, return_counts=True)
    links, n_links = known.links_of(parts), known.n_links[parts]
    pairs, link = np.unique(known.pairs[links], return_inverse=True)
    pair_times = np.bincount(link, np.repeat(times, n_links), len(pairs)).astype(np.int64)
    packed = [_packed(x) for x in (np.array([len(parts) for parts in docs]), place, n_links, link, known.begins[links])]
    row = [number, doc_ids, pairs, pair_times, packed]
    return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _CHUNK)], schema=_CHUNK)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``, given the sizes of the runs."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _finished(chunk: pa.Table, found: pa.Table, result: pa.Schema) -> pa.Table:
    """The documents of a chunk, given the corpus-wide count of its pairs and whether it is their b's highest."""
    pairs = chunk["pairs"].combine_chunks().flatten().to_numpy()
    n_parts, part, n_links, link, begins = map(_unpacked, chunk["packed"][0].as_py())
    place = found["place"].to_numpy()
    best, count = np.zeros((2, len(pairs)), np.int64)
    best[place], count[place] = found["best"].to_numpy(), found["count"].to_numpy()
    of_links = [begins & NEW_A > 0, begins & NEW_B > 0, begins & NEW_GROUP > 0, np.ones(len(link), np.int64), best[link], count[link]]
    figures = [_sums(_sums(figure, n_links)[part], n_parts) for figure in of_links]
    groups, ends = _printed(pairs[link], begins, n_links), np.cumsum(n_parts).tolist()
    printed = [";".join(map(groups.__getitem__, part[a:b].tolist())) for a, b in zip([0, *ends], ends)]
    return pa.table([chunk["doc_ids"].combine_chunks().flatten(), *figures, pa.array(printed, pa.string())], schema=result)


def align(docs: DataFrame, ranks_path: str, pieces_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """How the tokens of each document under two tokenizers lie over each other.

    ``ranks_path`` names a tiktoken rank file (tokenizer a), ``pieces_path`` a sentencepiece model that puts a
    space before a text (tokenizer b); all executors must be able to read both. Returns, for each row of
    ``docs``: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``, the smallest runs of bytes at whose end
    both tokenizers end a token; ``n_links`` overlapping pairs of tokens; ``n_best``, those links whose pair
    of ids is linked as often in all documents as any pair with that b; ``count_sum``, over all links the
    number of links that the pair has in all documents; and ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have no tokens:
    zeros and an empty ``groups``. Repeated rows count each time. Other columns are ignored.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(ranks_path, pieces_path)
        known, number = _Parts(tokenizers), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(text or "") for text in batch["text"].to_pylist()])
            at = 0
            while at < len(batch):
                seen = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, seen + chunk_chars, "right")))
                if known.chars > REMEMBERED_CHARS:
                    known = _Parts(tokenizers)
                part = batch.slice(at, to - at)
                yield _chunk(number, part["doc_id"].to_pylist(), part["text"].to_pylist(), known)
                at, number = to, number + 1

    made = stash(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(chunks, _CHUNK_SQL), "alignment")
    links = made.select("chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "own")).select("chunk", "place", "own.*")
    counts = links.groupBy("pairs").agg(F.sum("times").alias("count"))
    # One b overlaps at most as many ids as tokenizer a has.
    of_b = Window.partitionBy(F.shiftright("pairs", 32))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(of_b)).cast("long"))
    found = links.drop("times").join(counts, "pairs").select(F.col("chunk").alias("of_chunk"), "place", "count", "best")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    result = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in numbers), ("groups", pa.string())])
    return made.drop("times").groupBy("chunk").cogroup(found.groupBy("of_chunk")).applyInArrow(
        lambda chunk, own: _finished(chunk, own, result), f"doc_id long, {', '.join(n + ' long' for n in numbers)}, groups string")
