r"""Ranked search: the best documents for each of many queries, by whole-number term weights.

Terms and documents are both parted. Every query term has an owner, the rarest terms the first one,
and documents form shards. In each shard a bundle of queries visits the owners in turn and carries the
scores that its documents have so far: a stage is a cogroup of the bundles with an owner's postings and
adds their contributions. The last stage keeps the best documents of its shard; the best of those of all
shards are the result. A score leaves its bundle early only if the terms of later owners can't lift it
to the shard's best `TOP` any more.

A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))), N being the documents with terms and df those
that hold the term. A document where it occurs tf times gets weight * (10^9 tf div (1000 tf + 8 m)), m
being 10 and 90 times the document's length as a part of the mean length. Equal scores are ranked by
ascending doc_id.

Terms are runs of letters, digits and all characters beyond ASCII; only A-Z are lower-cased. A null text
has no terms, like an empty one, and is never found; a query without terms finds nothing. Repeated rows
of documents are found as often as they occur, those without doc_id last among equals. Query rows with
equal ids make one query of all their terms. Other columns are not read. A very long text gives one count
for each query term at most.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import plotline
from plotline.llm.words import as_bytes, slices
from plotline.session import read_table, ship_package, stored

# Bytes that part terms become blanks, and A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
TOP = 10
OWNERS = 3
# Documents and counts of a shard, queries of a bundle, and bytes of query texts in one pass over the documents.
SHARD = 1 << 14
SHARD_COUNTS = 1 << 22
BUNDLE = 256
PASS_BYTES = 8 << 20

INDEX = "shard long, term int, places binary, times binary, doc_ids array<long>, sizes binary"
CARRIED = "shard long, bundle int, query int, places binary, scores binary, doc_ids array<long>, sizes binary"
FOUND = "query int, doc_id long, score long"


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


@dataclass
class Shard:
    """Counts of query terms in successive documents."""

    doc_ids: list
    sizes: list[int]
    places: list[int]
    terms: list[int]
    times: list[int]

    def add(self, doc_id: int | None, words: list[bytes], numbers: dict[bytes, int]) -> None:
        counts = Counter(map(numbers.get, words))
        counts.pop(None, None)
        self.places += [len(self.doc_ids)] * len(counts)
        self.terms += counts.keys()
        self.times += counts.values()
        self.doc_ids.append(doc_id)
        self.sizes.append(len(words))

    def rows(self, shard: int) -> pa.RecordBatch:
        """A row for each term with its documents in order, and one with all documents, ordered by id."""
        order = sorted(range(len(self.doc_ids)), key=lambda i: (self.doc_ids[i] is None, self.doc_ids[i] or 0))
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        places, terms, times = rank[np.array(self.places, np.int64)], np.array(self.terms, np.int32), np.array(self.times, np.int32)
        by_term = np.lexsort((places, terms))
        places, terms, times = places[by_term], terms[by_term], times[by_term]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        rows = [(shard, int(terms[a]), places[a:b].tobytes(), times[a:b].tobytes(), None, None)
                for a, b in zip(starts, np.append(starts[1:], len(terms)))]
        return _batch(INDEX, [*rows, (shard, None, None, None, [self.doc_ids[i] for i in order], np.array(self.sizes, np.int64)[order].tobytes())])


def index_documents(docs: DataFrame, numbers: dict[bytes, int], size: int = SHARD) -> DataFrame:
    """Postings of the numbered terms by shard, and the ids and lengths of each shard's documents."""
    ship_package(docs.sparkSession, plotline)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, Shard([], [], [], [], [])
        for batch in batches:
            for part in slices(batch):
                for doc_id, text in zip(part["doc_id"].to_pylist(), as_bytes(part["text"])):
                    words = split_terms(text)
                    if words:
                        held.add(doc_id, words, numbers)
                    if len(held.doc_ids) == size or len(held.terms) > SHARD_COUNTS:
                        yield held.rows(number)
                        number, held = number + 1, Shard([], [], [], [], [])
        if held.doc_ids:
            yield held.rows(number)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


@dataclass
class Stage:
    """One owner's terms, and what a bundle's queries may still gain from later owners."""

    weights: dict[int, int]
    queries: list[np.ndarray]  # of each query, its terms
    later: np.ndarray  # of each query, the weights that are still to come
    documents: int
    length: int
    top: int
    last: bool

    def function(self) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda bundle, postings: self.add(bundle, postings)

    def add(self, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundle.num_rows:
            return pa.Table.from_batches([_batch(FOUND if self.last else CARRIED, [])])
        rows = bundle.to_pylist()
        documents = next(row for row in rows if row["query"] is None)
        sizes = np.frombuffer(documents["sizes"], np.int64)
        norms = 8 * (10 + 90 * sizes * self.documents // self.length)
        first = documents["bundle"] * BUNDLE
        members = range(first, min(first + BUNDLE, len(self.queries)))
        scores = np.zeros((len(members), len(sizes)), np.int64)
        for row in rows:
            if row["query"] is not None:
                scores[row["query"] - first, np.frombuffer(row["places"], np.int32)] = np.frombuffer(row["scores"], np.int64)
        asking: dict[int, list[int]] = {}
        for query in members:
            for term in self.queries[query].tolist():
                asking.setdefault(term, []).append(query - first)
        for term, places, times in zip(*(postings[c].to_pylist() for c in ("term", "places", "times"))):
            places, times = np.frombuffer(places, np.int32), np.frombuffer(times, np.int32).astype(np.int64)
            gains = self.weights[term] * (10**9 * times // (1000 * times + norms[places]))
            for query in asking[term]:
                scores[query, places] += gains
        found = []
        for query, own in zip(members, scores):
            least = np.partition(own, -self.top)[-self.top] if len(own) > self.top else 0
            keep = np.flatnonzero((own > 0) & (own + 10**6 * self.later[query] >= least))
            if not self.last:
                found.append((documents["shard"], documents["bundle"], query, keep.astype(np.int32).tobytes(), own[keep].tobytes(), None, None))
                continue
            # places are in the order of ids, so a stable sort puts the lower id first among equals
            best = keep[np.argsort(-own[keep], kind="stable")[:self.top]]
            found += [(query, documents["doc_ids"][i], int(own[i])) for i in best]
        if not self.last:
            found.append(tuple(documents.values()))
        return pa.Table.from_batches([_batch(FOUND if self.last else CARRIED, found)])


def _search(docs: DataFrame, texts: list[bytes], top: int, owners: int, shard: int) -> DataFrame:
    """(query, doc_id, score) of the best documents of each shard for `texts`, numbered from 0."""
    numbers: dict[bytes, int] = {}
    queries = [np.array(sorted({numbers.setdefault(t, len(numbers)) for t in split_terms(text)}), np.int64) for text in texts]
    index = stored(index_documents(docs, numbers, shard), "term-index")
    held = index.where("term is null")
    # the numbers of terms and of documents: one row for each query term of this pass
    sums = held.select(F.size("doc_ids").alias("n"), "sizes").mapInArrow(
        lambda batches: (_batch("n long, length long", [(r["n"], int(np.frombuffer(r["sizes"], np.int64).sum())) for r in b.to_pylist()])
                         for b in batches), "n long, length long").agg(F.sum("n"), F.sum("length")).first()
    documents, length = sums[0] or 0, sums[1] or 1
    df = dict(index.where("term is not null").groupBy("term").agg(F.sum(F.octet_length("places") / 4).cast("long")).collect())
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
    rarest = sorted(weights, key=lambda t: (df[t], t))
    # each owner has as many postings, so the first one has most of the terms
    reach = np.cumsum([df[t] for t in rarest])
    owner = dict(zip(rarest, np.minimum(reach * owners // (reach[-1] + 1), owners - 1).tolist())) if rarest else {}
    spark = docs.sparkSession
    bundles = sorted({(t, owner[t], q // BUNDLE) for q, terms in enumerate(queries) for t in terms.tolist() if t in owner})
    visits = F.broadcast(spark.createDataFrame(bundles, "term int, owner int, bundle int"))
    postings = index.where("term is not null").join(visits, "term")
    n_bundles = math.ceil(len(queries) / BUNDLE)
    carried = held.select("shard", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))).alias("bundle"), F.lit(None).cast("int").alias("query"),
                          "places", F.lit(None).cast("binary").alias("scores"), "doc_ids", "sizes")
    for stage in range(owners):
        later = np.array([sum(weights[t] for t in terms.tolist() if owner.get(t, -1) > stage) for terms in queries], np.int64)
        own = {t: w for t, w in weights.items() if owner[t] == stage}
        asked = [terms[np.isin(terms, list(own))] for terms in queries]
        last = stage == owners - 1
        add = Stage(own, asked, later, documents, length, top, last)
        lists = postings.where(F.col("owner") == stage).select("shard", "bundle", "term", "places", "times").toDF(
            "shard", "bundle", "term", "places", "times")
        carried = carried.groupBy("shard", "bundle").cogroup(lists.groupBy("shard", "bundle")).applyInArrow(add.function(), FOUND if last else CARRIED)
    return carried


def best_documents(docs: DataFrame, queries: DataFrame, query_id: str, top: int = TOP, owners: int = OWNERS,
                   shard: int = SHARD, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """(query_id, rank, doc_id, score): the `top` best documents of `docs` for the texts of `queries`.

    Queries are held by the driver and by every task while the documents are read. More than
    `pass_bytes` of them are searched in several passes.
    """
    queries = queries.select(query_id, F.coalesce("text", F.lit("")).alias("text")).distinct()
    passes = math.ceil((queries.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1) / pass_bytes)
    results = []
    for number in range(passes):
        texts: dict = {}
        for query, text in queries.where(F.pmod(F.xxhash64(query_id), F.lit(passes)) == number).collect():
            texts[query] = texts.get(query, "") + " " + text
        ids = docs.sparkSession.createDataFrame(list(enumerate(texts)), f"query int, {query_id} {dict(queries.dtypes)[query_id]}")
        found = _search(docs, [t.encode() for t in texts.values()], top, owners, shard) if texts else docs.sparkSession.createDataFrame([], FOUND)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        results.append(found.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(ids), "query")
                       .select(query_id, "rank", "doc_id", "score"))
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), "item_id")
