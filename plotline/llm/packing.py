"""Packing of tokenised documents into training sequences of fixed length.

A packing only depends on how many pieces there are of each length, so it is worked out on that
short table and then applied to the pieces where they lie. First, sets that can't be bettered are
fixed (Martello and Toth's dominance): a piece that nothing fits beside stays alone; two pieces that
fill a sequence go together; and where only one more piece fits, it is the longest that does. The
pieces that remain are packed from the longest down, each into the fullest sequence with room.

A document is its token ids followed by an end id. Only documents longer than a sequence are cut.
A null text is the empty text, which still has its end id. Repeated rows are packed as often as
they occur.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotline.llm.words import as_bytes, map_texts
from plotline.session import read_table, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces of one length that are numbered in one group.
ROWS_PER_GROUP = 1000
# Bits of a slot's key that hold a piece's number among those of its length.
RANK_BITS = 48
# Words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000
# Parts the words that are encoded together; white space around it keeps it a token of its own.
MARK = b"\x01"
# Marks that end a word and are split from a letter before them.
ENDINGS = b".,;:!?*#$%&"
# Combining marks that may join an ASCII letter start with this byte.
COMBINING = b"\xCC"


class WordEncoder:
    """Token ids of texts, word by word, for tokenizers that split at white space and drop it.

    Words recur, so most of them are looked up. New ones are encoded many at a time, or by the
    tokenizer's model alone where it would get them unchanged.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.mark = self._ids(MARK)[0]
        self.known: dict[bytes, bytes] = {}
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normal is not None and normal.normalize_str(ascii_uppercase) == ascii_lowercase
        whole = self.ignores_case and split is not None and [x for x, _ in split.pre_tokenize_str(ascii_lowercase)] == [ascii_lowercase]
        self.added = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model if whole and not any(x.isalpha() for x in self.added) else None

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, "<u4")

    def _folded(self, text: bytes) -> bytes:
        """`text` with A-Z in lower case, unless that could change its ids.

        A small letter may form one character with a mark where the capital does not, and a token that
        was added to the tokenizer is only found as it is written.
        """
        lower = text.lower()
        return text if COMBINING in text or any(x in lower for x in self.added) else lower

    def _keep(self, words: list[bytes], ids: np.ndarray, starts: Iterable[int], ends: Iterable[int]) -> None:
        found = ids.tobytes()
        self.known.update((w, found[4 * a:4 * b]) for w, a, b in zip(words, starts, ends))

    def _learn(self, words: Iterable[bytes]) -> None:
        new = [w for w in words if w not in self.known]
        if self.model:
            letters = [w for w in new if w.isalpha() and w.islower()]
            ids, ends = [], [0]
            for tokens in map(self.model.tokenize, map(bytes.decode, letters)):
                ids += [x.id for x in tokens]
                ends.append(len(ids))
            self._keep(letters, np.array(ids, "<u4"), ends, ends[1:])
            new = [w for w in new if w not in self.known]
        plain = [w for w in new if MARK not in w]
        self.known.update((w, self._ids(w).tobytes()) for w in new if MARK in w)
        for start in range(0, len(plain), 100):
            part = plain[start:start + 100]
            ids = self._ids((b" " + MARK + b" ").join(part))
            ends = np.append(np.nonzero(ids == self.mark)[0], len(ids)).tolist()
            self._keep(part, ids, [0, *(end + 1 for end in ends)], ends)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if self.ignores_case:
            texts = [self._folded(text) for text in texts]
        split = [text.split() for text in texts]
        missing = set(chain.from_iterable(split)).difference(self.known)
        # the ids of a word and of the marks after its last letter are joined
        heads = {w: w.rstrip(ENDINGS) for w in missing if w[-1] in ENDINGS}
        heads = {w: head for w, head in heads.items() if head[-1:].isalpha()}
        self._learn({w[len(head):] for w, head in heads.items()}.union(missing.difference(heads), heads.values()))
        self.known.update((w, self.known[head] + self.known[w[len(head):]]) for w, head in heads.items())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, with_tokens: bool) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and, if wanted, token_ids of every piece."""
    encoders: list[WordEncoder] = []
    end = np.array([END_ID], "<u4").tobytes()

    def make(batch: pa.RecordBatch) -> dict:
        if not encoders:
            encoders.append(WordEncoder(tokenizer_file))
        row, piece, start, ids = [], [], [], []
        for i, text_ids in enumerate(encoders[0](as_bytes(batch["text"]))):
            text_ids += end
            for n, at in enumerate(range(0, len(text_ids), 4 * size)):
                row.append(i)
                piece.append(n)
                start.append(at // 4)
                ids.append(text_ids[at:at + 4 * size])
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        columns = {"doc_id": batch["doc_id"].take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                   "start": pa.array(start, pa.int64()), "length": lengths, "ids_crc32": pa.array(map(crc32, ids), pa.int64())}
        if with_tokens:
            columns["token_ids"] = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))
        return columns
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_texts(docs.select("doc_id", "text"), make, schema + ", token_ids array<int>" * with_tokens)


class _Lengths:
    """Numbers of pieces by length, with a search for the longest that fits."""

    def __init__(self, counts: dict[int, int]):
        self.counts = counts
        self.order = np.array(sorted(counts))

    def fitting(self, room: int) -> int:
        """The longest length up to `room` that still has pieces, or 0."""
        at = int(np.searchsorted(self.order, room, "right")) - 1
        while at >= 0 and not self.counts[int(self.order[at])]:
            at -= 1
        return int(self.order[at]) if at >= 0 else 0

    def two_shortest(self) -> int:
        """Summed length of the two shortest pieces."""
        found: list[int] = []
        for length in self.order:
            found += [int(length)] * min(self.counts[int(length)], 2 - len(found))
            if len(found) == 2:
                break
        return sum(found) if len(found) == 2 else 1 << 60


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal sequences: how many, and the (length, number) of the pieces in each.

    `counts` has the number of pieces of each length, none of which exceeds `size`.
    """
    left = _Lengths({k: v for k, v in counts.items() if v})
    plan: list[tuple[int, list[tuple[int, int]]]] = []
    for length in map(int, left.order[::-1]):
        while n := left.counts[length]:
            left.counts[length] -= 1
            other, shortest = left.fitting(size - length), left.two_shortest()
            left.counts[length] += 1
            if not other:
                plan.append((n, [(length, 1)]))
                left.counts[length] = 0
            elif length + other == size or length + shortest > size:
                times = n // 2 if other == length else min(n, left.counts[other])
                plan.append((times, [(length, 1), (other, 1)]))
                left.counts[length] -= times
                left.counts[other] -= times
            else:
                break
    # sequences with room: free tokens -> groups of equal ones
    free: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for length in map(int, left.order[::-1]):
        n = left.counts[length]
        for room in sorted(r for r in free if r >= length):
            while n and free[room]:
                many, inside = free[room].pop()
                each = min(room // length, n)
                used = min(many, n // each)
                if used < many:
                    free[room].append((many - used, inside))
                free.setdefault(room - each * length, []).append((used, [*inside, (length, each)]))
                n -= used * each
            if not n:
                break
        each = size // length
        for used, inside in ((n // each, each), (1, n % each)):
            if used and inside:
                free.setdefault(size - inside * length, []).append((used, [(length, inside)]))
    return plan + [group for groups in free.values() for group in groups]


def _slots(plan: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Where pieces go: sorted rows of key, sequence, offset and number in each sequence.

    The key holds a length and the first of the pieces of that length that the row is for.
    """
    rows, given, first = [], {}, 0
    for many, inside in plan:
        offset = 0
        for length, each in inside:
            rows.append(((length << RANK_BITS) + given.get(length, 0), first, offset, each))
            given[length] = given.get(length, 0) + many * each
            offset += length * each
        first += many
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _placed(slots: np.ndarray, length, rank):
    """Column (sequence_id, offset) of pieces by their length and their number within it."""
    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        wanted = (lengths.to_numpy(np.int64) << RANK_BITS) + ranks.to_numpy(np.int64)
        key, sequence, offset, each = slots[np.searchsorted(slots[:, 0], wanted, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (wanted - key) // each,
                             "offset": offset + (wanted - key) % each * lengths.to_numpy(np.int64)})
    return place(length, rank)


def packed_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, with_tokens: bool = False) -> DataFrame:
    """Every piece of `docs` (doc_id, text) with its sequence_id and its offset there.

    `with_tokens` adds the ids themselves. Sequences are gapless from offset 0. The tokenizer file
    must be readable under the same path on every worker.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, size, with_tokens), "token-pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(packing_plan(counts, size))
    groups = docs.sparkSession.createDataFrame(pa.table({
        "length": pa.array(counts, pa.int64()), "n_groups": pa.array([-(-v // ROWS_PER_GROUP) for v in counts.values()], pa.int64())}))
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "n_groups")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "group").agg(F.count("*").alias("n")).select(
        "length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("own", own - 1).join(starts, ["length", "group"])
    placed = ranked.withColumn("place", _placed(slots, F.col("length"), F.col("first") + F.col("own")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 4096 tokens, with a checksum of their ids."""
    return packed_pieces(read_table(spark, folder, "documents"), default_tokenizer())


def pack_with_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of `docs`: the token ids of every piece with its sequence and offset."""
    return packed_pieces(docs, default_tokenizer(), with_tokens=True)


def default_tokenizer() -> str:
    """The word-splitting tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
