"""Groups of near-duplicate documents, found with bottom-k sketches and confirmed exactly.

One hash function orders all shingles; a document's sketch is its lowest `SKETCH` hashes. Equal
sets of shingles are one class from the start, whatever their number. Inverted lists map runs of
four successive retained hashes to the classes that hold them: single hashes of a passage that
many documents share would make long lists of unlike documents, while documents that are alike
share whole runs. Short sets are listed by shorter runs too, so that two sets that are retained
whole always share a run at a similarity of 0.8. Two longer ones lack it about once in a billion
pairs.

Thousands of copies never become all their pairs. First every list has one leader,
which meets the other members; links that hold merge groups. Lists carry a short
signature of each class, and sets whose signatures differ too much don't meet. Then members of
still different groups that share a list meet, so nothing is left out. A large group has many members
that nearly reach the wanted similarity, and each of them must be held against all others: sets are
dealt into blocks of some megabytes, and two blocks meet where a list has members in both.

A task holds the sets of a meeting and counts shared values by inverted lists of its own, first those
of the sketches. They bound what the sketch of the union can estimate, which filters; the full sets
confirm. Only links leave a task, never candidates.

Null, empty and blank texts have no shingles and are linked with nothing. Rows that share an id are
told apart by their text. Repeated rows are in one group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import plotline
from plotline.llm.components import components
from plotline.llm.words import (
    as_bytes,
    few_keys,
    map_texts,
    mixed,
    release_memory,
    row_key,
    shingle_hashes,
    split_words,
    text_key,
    word_hashes,
)
from plotline.session import read_table, ship_package, stored

SKETCH = 96
RUN = 4
# Shorter runs, and the most shingles of the sets that need them: if one in five of all shingles of
# two sets differs, the others still hold a run of four among 16 or more, of three among 6 to 15, and
# of two among 5.
SHORT_RUNS = {3: 15, 2: 5}
# Bits of a signature: each tells of the least shingle hash among those with the same last bits.
SIGNATURE = 256
# Standard errors by which two signatures may differ more than expected.
SIGNATURE_SLACK = 6
# An estimate so far below the wanted similarity lies five standard errors off.
ESTIMATE_SLACK = 0.3
# Bytes of shingle hashes in a block of sets.
BLOCK_BYTES = 8 << 20
# Bytes of shingle hashes that stay together in a block.
FAMILY_BYTES = BLOCK_BYTES // 4
# Blocks of one list that are held in one row.
BLOCKS_PER_ROW = 256
# Fills the sketches of short texts.
NONE = np.uint64(2**64 - 1)


def shingles(text: bytes, size: int) -> np.ndarray:
    return shingle_hashes(word_hashes(split_words(text)), size)


def _set_id(values: np.ndarray) -> bytes | None:
    """128 bits that identify a set: two sums over differently mixed members."""
    if not len(values):
        return None
    return np.array([values.sum(), (values * (values >> np.uint64(7))).sum()], np.uint64).tobytes()


def _sketch(values: np.ndarray) -> bytes:
    return np.append(values[:SKETCH], np.full(max(SKETCH - len(values), 0), NONE)).tobytes()


def _signature(values: np.ndarray) -> np.ndarray:
    """`SIGNATURE` bits as whole numbers. A bit differs in half of all cases if its least hash does."""
    least = np.zeros(SIGNATURE, np.uint64)
    # the last of repeated places stays, which is the least hash
    least[values[::-1] % np.uint64(SIGNATURE)] = values[::-1]
    return np.packbits((least >> np.uint64(40) & np.uint64(1)).astype(bool)).view(np.int64)


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sets with the signatures `a` and `b` may have a similarity of `percent`."""
    apart = sum(F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SIGNATURE // 64))
    share = (1 - percent / 100) / 2
    return apart <= SIGNATURE * share + SIGNATURE_SLACK * (SIGNATURE * share * (1 - share)) ** 0.5


def _matrix(column: pa.Array) -> np.ndarray:
    """Sketches of a binary column, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH)


def document_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_id (null without shingles), sketch, signature."""
    numbers = [f"s{i}" for i in range(SIGNATURE // 64)]

    def make(batch: pa.RecordBatch) -> dict:
        sets = [shingles(text, shingle_words) for text in as_bytes(batch["text"])]
        return {
            "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([_set_id(s) for s in sets], pa.binary()),
            "sketch": pa.array([_sketch(s) for s in sets], pa.binary()),
            "signature": pa.StructArray.from_arrays([pa.array(x) for x in np.array([_signature(s) for s in sets]).T], numbers),
        }
    rows = docs.select("doc_id", text_key().alias("text_hash"), "text")
    return map_texts(rows, make, f"doc_id long, text_hash long, n_shingles long, set_id binary, sketch binary, signature struct<{', '.join(f'{x}: bigint' for x in numbers)}>")


def _runs(sketches: np.ndarray, size: int) -> np.ndarray:
    """Hashes of `size` successive retained values; 0 where the sketch has ended."""
    width = SKETCH - size + 1
    out = np.full((len(sketches), width), np.uint64(size))
    for i in range(size):
        out = mixed(out + sketches[:, i:i + width])
    out[sketches[:, size - 1:] == NONE] = 0
    return out


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(run, number) of every run that more than one class holds.

    Most runs have one holder. Their rows are short, as all of them are sent once to find the others.
    """
    def make(batch: pa.RecordBatch) -> dict:
        sketches = _matrix(batch["sketch"])
        runs = [_runs(sketches, RUN)]
        for size, most in SHORT_RUNS.items():
            runs.append(_runs(sketches, size))
            runs[-1][sketches[:, most] != NONE] = 0
        runs = np.concatenate(runs, axis=1)
        row, place = np.nonzero(runs)
        return {"run": runs[row, place].view(np.int64), "number": batch["number"].take(pa.array(row))}
    listed = map_texts(classes.select("number", "sketch"), make, "run long, number long")
    shared = listed.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    return listed.join(shared.select("run"), "run")


def shingle_sets(docs: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """set_id and its shingles for each of `classes`, read from the document that stands for it."""
    wanted = few_keys(classes.select("set_id", row_key("doc_id", "text_hash").alias("key")))
    rows = docs.select(row_key("doc_id", text_key()).alias("key"), "text").join(wanted, "key").select("set_id", "text")

    def make(batch: pa.RecordBatch) -> dict:
        return {"set_id": batch["set_id"], "shingles": pa.array(
            [shingles(text, shingle_words).tobytes() for text in as_bytes(batch["text"])], pa.binary())}
    # repeated rows give the same class more than once
    return map_texts(rows, make, "set_id binary, shingles binary").groupBy("set_id").agg(
        F.any_value("shingles").alias("shingles"))


def _overlaps(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """A function of i that counts the values which set i shares with every set."""
    first = np.append(0, np.cumsum([len(s) for s in sets]))
    _, listed, sizes = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), np.diff(first))[np.argsort(listed, kind="stable")]
    ends = np.cumsum(sizes)
    starts = ends - sizes

    def count(i: int) -> np.ndarray:
        own = listed[first[i]:first[i + 1]]
        return np.bincount(np.concatenate([holders[a:b] for a, b in zip(starts[own], ends[own])]), minlength=len(sets))
    return count


def _links_within(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places (i, j) of alike sets in different groups; each link merges two groups, so later ones skip their pairs."""
    # members of the largest group are only ever the second of a pair
    order = np.argsort(groups == np.bincount(groups).argmax(), kind="stable")
    sets, groups = [sets[i] for i in order], groups[order]
    sizes = np.array([len(s) for s in sets])
    retained, shared = _overlaps([s[:SKETCH] for s in sets]), _overlaps(sets)
    links = []
    for i in range(len(sets)):
        likely = groups != groups[i]
        likely[:i] = False
        if likely.any():
            # the union's sketch holds no more shared values than both sketches do
            likely &= retained(i) >= (percent / 100 - ESTIMATE_SLACK) * np.minimum(SKETCH, np.maximum(sizes, sizes[i]))
        if likely.any():
            both = shared(i)
            alike = np.flatnonzero(likely & (100 * both >= percent * (sizes + sizes[i] - both)))
            merged, places = np.unique(groups[alike], return_index=True)
            links += [(order[i], order[j]) for j in alike[places]]
            groups[np.isin(groups, merged)] = groups[i]
    return links


def _blocks(rows: DataFrame) -> int:
    """Number of blocks that the shingles of `rows` fill."""
    return 8 * (rows.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_BYTES + 1


def meetings_with_leaders(lists: DataFrame, percent: int) -> DataFrame:
    """Each list's leader and the members that may be like it; (x, y) names a meeting.

    `lists` has run, set_id, root, n_shingles and signature. A leader with many members meets them in
    several parts.
    """
    order = F.xxhash64("set_id")
    leaders = lists.groupBy("run").agg(F.min(order).alias("order"))
    pairs = lists.select("run", "set_id").join(leaders, "run").select("set_id", "order").distinct()
    members = lists.select("set_id", "root", "n_shingles", "signature").distinct()
    led = pairs.join(members, "set_id").join(members.select(order.alias("order"), F.struct("*").alias("lead")), "order").where(
        (F.col("set_id") != F.col("lead.set_id")) & _alike("signature", "lead.signature", percent)
        & (100 * F.least("n_shingles", "lead.n_shingles") >= percent * F.greatest("n_shingles", "lead.n_shingles")))
    led = stored(led.select("set_id", "root", "n_shingles", "order", F.struct(
        "lead.set_id", "lead.root", "lead.n_shingles").alias("lead")).distinct(), "led-members")
    large = led.groupBy("order").agg(F.floor(8 * F.sum("n_shingles") / BLOCK_BYTES + 1).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("set_id"), F.coalesce("parts", F.lit(1)))
    dealt = led.join(large, "order", "left").select(F.col("order").alias("x"), part.alias("y"), "set_id", "root", "n_shingles", "lead")
    return dealt.drop("lead").unionAll(dealt.select("x", "y", "lead.*").distinct())


def dealt_by_family(lists: DataFrame) -> DataFrame:
    """(set_id, block) of the sets in `lists`. Sets that share a list mostly have one block, so few of them meet in others.

    A family is the sets that share a list with the same least set. Large ones are dealt in parts.
    """
    least = lists.groupBy("run").agg(F.min(F.xxhash64("set_id")).alias("family"))
    sets = stored(lists.join(least, "run").groupBy("set_id").agg(
        F.min("family").alias("family"), F.max("n_shingles").alias("n_shingles")), "families")
    parts = sets.groupBy("family").agg(F.floor(8 * F.sum("n_shingles") / FAMILY_BYTES + 1).alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    return sets.join(parts, "family").select("set_id", F.pmod(F.xxhash64("family", part), F.lit(_blocks(sets))).alias("block"))


def meetings_of_all(lists: DataFrame, percent: int) -> DataFrame:
    """Members of lists that may be like one of another group; blocks (x, y) meet if a list has members in both."""
    several = lists.groupBy("run").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
    mixed_lists = lists.join(several.select("run"), "run")
    other = mixed_lists.select(*[F.col(c).alias(f"{c}_2") for c in ("run", "root", "n_shingles", "signature")])
    # members without anyone like them in a list, such as texts that only share a passage, don't meet there
    alike = (F.col("run") == F.col("run_2")) & (F.col("root") != F.col("root_2")) & _alike("signature", "signature_2", percent)
    alike &= 100 * F.least("n_shingles", "n_shingles_2") >= percent * F.greatest("n_shingles", "n_shingles_2")
    rest = stored(mixed_lists.join(other, alike, "left_semi").select("run", "set_id", "root", "n_shingles"), "mixed-lists")
    rest = rest.join(dealt_by_family(rest), "set_id")
    others = rest.select("run", "block").distinct().groupBy("run", F.floor(F.col("block") / BLOCKS_PER_ROW).alias("part")).agg(
        F.sort_array(F.collect_list("block")).alias("others"))
    # lists of one large group have members in the same blocks, so few different rows remain
    met = rest.join(others, "run").select("set_id", "root", "n_shingles", "block", "others").distinct()
    met = met.withColumn("other", F.explode("others"))
    return met.select(F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "set_id", "root", "n_shingles").distinct()


def confirmed_links(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of different groups that meet, enough to merge all groups that are linked."""
    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["set_id"].combine_chunks()
        found = _links_within([np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()],
                              np.unique(rows["root"].to_pylist(), return_inverse=True)[1], percent)
        release_memory()
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    ship_package(meetings.sparkSession, plotline)
    meetings = stored(meetings, "meetings")
    task = F.pmod(F.xxhash64("x", "y"), F.lit(_blocks(meetings))).alias("task")
    return meetings.select(task, "set_id", "root").distinct().join(sets, "set_id").groupBy("task").applyInArrow(
        compare, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document of `docs` (doc_id, text): its group and whether it leads the group.

    `percent` is the least similarity of a link, 80 or more. Returns doc_id, text_hash, n_shingles,
    component_id (the least doc_id of the group; the own one for a document linked with nothing)
    and lead_hash (the least text_hash among the group's rows of that doc_id). Nulls order last
    among ids. Other columns of `docs` are not read.
    """
    sketches = stored(document_sketches(docs, shingle_words), "sketches")
    member = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    leads = sketches.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "n_shingles", "sketch", "signature")).alias("x"))
    classes = stored(leads.select("set_id", "x.*", F.monotonically_increasing_id().alias("number")), "classes")
    lists = stored(inverted_lists(classes).join(classes.select("number", "set_id", "n_shingles", "signature"), "number").drop("number"), "inverted-lists")
    listed = stored(classes.select("set_id", "doc_id", "text_hash").join(lists.select("set_id").distinct(), "set_id"), "listed-classes")
    sets = stored(shingle_sets(docs, listed, shingle_words), "shingle-sets")

    links, groups, placed = None, None, lists.withColumn("root", F.col("set_id"))
    for meetings in (meetings_with_leaders, meetings_of_all):
        found = stored(confirmed_links(meetings(placed, percent), sets, percent), "links")
        if groups is not None and found.isEmpty():
            continue
        links = found if links is None else links.unionAll(found)
        groups = stored(components(links), "groups")
        placed = lists.join(groups, F.col("set_id") == F.col("node"), "left").select(
            "run", "set_id", "n_shingles", "signature", F.coalesce("root", "set_id").alias("root"))

    rows = sketches.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    least = rows.where("root is not null").groupBy("root").agg(F.min(member).alias("lead"))
    return rows.join(least, "root", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("component_id"),
        F.coalesce("lead.text_hash", "text_hash").alias("lead_hash"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of near-duplicates; its columns stay as they are."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    leads = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("lead_hash"))
    kept = few_keys(stored(groups.where(leads).select(
        row_key("doc_id", "text_hash").alias("wanted")).distinct(), "kept-documents"))
    key = row_key("doc_id", text_key())
    found = docs.select(F.struct("*").alias("row"), key.alias("key")).join(kept, F.col("key") == F.col("wanted"))
    return found.dropDuplicates(["key"]).select("row.*")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each that is kept."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; `folder` is not read."""
    return without_near_duplicates(docs)
