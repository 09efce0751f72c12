"""Byte-level BPE encoding and decoding of whole documents.

Each task splits its documents into pieces, gathers the distinct pieces it has
not met yet, and replays the merges over that small corpus at once: an inverted
index leads from each mergeable token pair to the positions where it stands,
merges are applied in rank order, and a merge touches only its two neighbours.
Documents are then put together from the encoded pieces.  Nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import broadcast_value, slices, texts
from eventflow.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"""

# Letters and numbers that Unicode assigned after version 16.  The tokenizer's
# split pattern predates them, so there they are neither letters nor numbers.
NEWER_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3"
    r"\U00016FF2-\U00016FF3\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20"
    r"\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168"
    r"\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED"
    r"\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
NEWER_NUMBERS = (
    r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"
)

#: Encoded pieces a worker remembers; beyond it the memory starts anew.
REMEMBERED_PIECES = 600_000


@cache
def _patterns():
    usual = regex.compile(SPLIT.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}"))
    letters, numbers = rf"[\p{{L}}--[{NEWER_LETTERS}]]", rf"[\p{{N}}--[{NEWER_NUMBERS}]]"
    careful = regex.compile(SPLIT.replace("{L}", letters).replace("{N}", numbers), regex.V1)
    return usual, careful, regex.compile(f"[{NEWER_LETTERS}{NEWER_NUMBERS}]"), regex.compile(r"[^\x00-\U00000557]")


def split_text(text: str) -> list[str]:
    """The pieces of ``text`` within which merges may happen."""
    usual, careful, newer, beyond = _patterns()
    if text.isascii() or not beyond.search(text) or not newer.search(text):
        return usual.findall(text)
    return careful.findall(text)


class MergeRules:
    """Tokens by id, and for each pair of neighbours the token they merge into."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.none = max(self.tokens) + 1
        pairs = []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left * (self.none + 1) + right, rank, max(left, right)))
        keys, merged, latest = np.array(sorted(pairs)).T
        self.keys, self.merged = np.append(keys, -1), np.append(merged, self.none)
        # Tokens that can form a pair of a lower rank than their own.
        self.early = set(latest[merged < latest].tolist())
        self.pieces: dict[str, bytes] = {}

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or ``none``."""
        keys = left * (self.none + 1) + right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.merged[at], self.none)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to a corpus of words, lowest rank first.

        Returns the token ids of all words in one array, and where each word
        ends in it.  Equal ranks merge from left to right.  Where a merge makes
        a pair of a lower rank than its own, that pair goes first in its word.
        """
        lengths = np.array([len(word) for word in words])
        end = int(lengths.sum())
        symbols = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], self.none)
        word = np.repeat(np.arange(len(words)), lengths)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        ends = np.cumsum(lengths)
        after[ends - 1], before[ends - lengths] = end, end
        positions: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(ranks, places):
            real = ranks < self.none
            if not real.any():
                return
            ranks, places = ranks[real], places[real]
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, start, stop in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(ranks)],
                                         strict=True):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(waiting, rank)
                positions[rank].append(places[start:stop])

        index(self.merge_of(symbols[:-1], symbols[after[:-1]]), np.arange(end))
        while waiting:
            rank = heapq.heappop(waiting)
            found = positions.pop(rank)
            left = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            left = left[self.merge_of(symbols[left], symbols[after[left]]) == rank]
            if rank in self.early and len(left) > 1:  # one merge a word, as a lower rank may come up
                first = np.diff(word[left], prepend=-1) > 0
                index(np.full(len(left) - first.sum(), rank), left[~first])
                left = left[first]
            elif len(left) > 1 and (shared := after[left[:-1]] == left[1:]).any():  # of overlapping pairs, every other
                number = np.arange(len(left))
                run = np.maximum.accumulate(np.where(np.append(True, ~shared), number, 0))
                left = left[(number - run) % 2 == 0]
            if not len(left):
                continue
            right = after[left]
            symbols[left], symbols[right] = rank, self.none
            after[left] = after[right]
            before[after[left]] = left
            previous = before[left]
            index(np.concatenate([self.merge_of(symbols[left], symbols[after[left]]),
                                  self.merge_of(symbols[previous], symbols[left])]), np.concatenate([left, previous]))
        live = symbols[:-1] < self.none
        return symbols[:-1][live], np.cumsum(np.bincount(word[live], minlength=len(words)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        split = [split_text(text) for text in texts]
        new = list(set().union(*split) - self.pieces.keys())
        raw = [piece.encode("utf-8", "surrogatepass") for piece in new]
        whole = [self.ranks.get(word) for word in raw]
        self.pieces.update((piece, np.uint32(rank).astype("<u4").tobytes())
                           for piece, rank in zip(new, whole, strict=True) if rank is not None)
        rest = [n for n, rank in enumerate(whole) if rank is None]
        if rest:
            ids, ends = self.replay([raw[n] for n in rest])
            packed, start = ids.astype("<u4").tobytes(), 0
            for n, stop in zip(rest, (4 * ends).tolist(), strict=True):
                self.pieces[new[n]], start = packed[start:stop], stop
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_rules: dict[int, MergeRules] = {}


def _rules_of(shared) -> MergeRules:
    """The merge rules, built once in a worker process."""
    key = hash(shared.value)
    if key not in _rules:
        _rules.clear()
        _rules[key] = MergeRules(shared.value)
    return _rules[key]


def read_ranks(rank_file: str | None = None) -> bytes:
    """The tokenizer's rank file, by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, the form of
    token files.  A null or empty text has no tokens; repeated rows and ids are
    encoded each; columns other than ``doc_id`` and ``text`` are left out.
    """
    shared = broadcast_value(docs.sparkSession, read_ranks(rank_file))

    def encode(batches):
        rules = _rules_of(shared)
        for part in slices(batches):
            ids = rules.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "token_ids"])

    rows = texts(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, token_ids binary")


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``token_ids`` stand for; null ids decode to no bytes."""
    shared = broadcast_value(encoded.sparkSession, read_ranks(rank_file))

    def decode(batches):
        rules = _rules_of(shared)
        for part in slices(batches):
            found = [rules.decode(x or b"") for x in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())],
                                             [*part.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit(b"")).schema)


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode ``docs``; return token counts and digests of the ids and the decoded bytes."""
    rows = decode_documents(encode_documents(docs, rank_file), rank_file)
    return rows.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents under ``root``."""
    return token_digests(read_table(spark, root, "documents"))
