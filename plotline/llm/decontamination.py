r"""Benchmark texts that reappear in training documents, found with a positional inverted index.

The index stores where each word of the benchmark stands in the documents. For every window of
`WINDOW` successive words of an item, the postings of its two rarest words are shifted by their
places in the item; where they meet, the item may lie in the document. Those few places are then
compared word by word. A match is exact if a whole window is found; otherwise it is a near match,
which reports how many of the item's words stand in their place.

Only DataFrame functions are used. Words are runs of letters a-z (A-Z in lower case), digits and
characters above 127. An item of fewer words than a window is one window; null, empty and wordless
texts have none and match nothing. Repeated items count once, repeated documents are each judged.
A very long text costs memory in proportion to its words and to the places where an item may lie.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotline.llm.words import few_keys, row_key, text_key
from plotline.session import read_table, stored

WINDOW = 13
# A document is contaminated if one in so many of its words lies in a benchmark window.
SHARE = 20
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RAREST = 2


def words_of(text: str) -> Column:
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """key, doc_id, word, position of each word of `docs` that is among `terms`.

    The empty word stands behind the last word of every document, so its position is the number of
    words.
    """
    placed = docs.select(row_key("doc_id", text_key()).alias("key"), "doc_id",
                         F.posexplode(F.concat(words_of("text"), F.array(F.lit("")))).alias("position", "word"))
    return placed.join(few_keys(terms), "word").select("key", "doc_id", "word", "position")


def anchors(items: DataFrame, frequency: DataFrame) -> DataFrame:
    """item, word, place, least: the places of the rarest words of each window of each item.

    A window can only occur where `least` of its item's anchors stand in line.
    """
    size = F.least(F.size("words"), F.lit(WINDOW))
    terms = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("place", "word")).join(
        frequency, "word", "left").withColumn("n_found", F.coalesce("n_found", F.lit(0)))
    starts = items.select("item", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("start"))
    inside = starts.select("item", "start", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("place"))
    order = Window.partitionBy("item", "start").orderBy("n_found", "place")
    rarest = inside.join(terms, ["item", "place"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RAREST)
    return rarest.select("item", "word", "place", F.least("n", F.lit(RAREST)).alias("least")).distinct()


def benchmark_matches(docs: DataFrame, index: DataFrame, items: DataFrame) -> DataFrame:
    """key, item_id, positions, n_in_place and n_item_words for places where an item may lie in a document.

    `positions` are those of the document's words inside exact windows; it is empty for near matches.
    """
    frequency = index.groupBy("word").agg(F.count("*").alias("n_found"))
    rare = few_keys(stored(anchors(items, frequency), "anchors"))
    aligned = index.join(rare, "word").groupBy("key", "item", (F.col("position") - F.col("place")).alias("shift")).agg(
        F.count("*").alias("n"), F.max("least").alias("least")).where("n >= least")
    places = stored(aligned.select("key", "item", "shift"), "aligned-places")
    chosen = docs.select(row_key("doc_id", text_key()).alias("key"), "text").join(
        few_keys(places.select("key").distinct()), "key").dropDuplicates(["key"])
    # all places of a document stand in one row, so its words are read once however often an item may lie in it
    placed = places.join(items, "item").groupBy("key").agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("places"))

    def compared(place: Column) -> Column:
        same = F.transform(place.words, lambda word, i: F.when(F.get("doc_words", place["shift"] + i) == word, "1").otherwise("0"))
        return F.struct(place.item_id.alias("item_id"), place["shift"].alias("shift"), F.array_join(same, "").alias("same"))
    found = chosen.select("key", words_of("text").alias("doc_words")).join(placed, "key").select(
        "key", F.inline(F.transform("places", compared))).withColumn("n_item_words", F.length("same"))
    size = F.least("n_item_words", F.lit(WINDOW))
    whole = F.filter(F.sequence(F.lit(0), F.col("n_item_words") - size),
                     lambda start: F.substring("same", start + 1, size) == F.repeat(F.lit("1"), size))
    inside = F.flatten(F.transform(whole, lambda start: F.sequence(
        F.col("shift") + start, F.col("shift") + start + size - 1)))
    return found.select("key", "item_id", F.array_distinct(inside).alias("positions"),
                        F.length(F.replace("same", F.lit("0"), F.lit(""))).alias("n_in_place"), "n_item_words")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words and items in every document of `docs` (doc_id, text).

    Returns key (of the row, by id and text), doc_id, n_words, n_hit, items (sorted ids), n_near
    (items of which most words, but no whole window, stand in place) and contaminated.
    """
    items = stored(benchmark.select("item_id", words_of("text").alias("words")).where("size(words) > 0").distinct().select(
        F.xxhash64("item_id", "words").alias("item"), "item_id", "words"), "benchmark-items")
    terms = items.select(F.explode("words").alias("word")).union(items.sparkSession.range(1).select(F.lit("")))
    index = stored(postings(docs, stored(terms.distinct(), "benchmark-words")), "postings")
    matches = stored(benchmark_matches(docs, index, items), "benchmark-matches")
    hits = matches.select("key", F.explode("positions").alias("position")).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    exact, near = F.size("positions") > 0, F.col("n_in_place") * 4 >= F.col("n_item_words") * 3
    items_of = matches.where(exact | near).groupBy("key").agg(
        F.array_sort(F.collect_set(F.when(exact, F.coalesce(F.col("item_id").cast("string"), F.lit(""))))).alias("items"),
        F.count_distinct(F.when(~exact, F.col("item_id"))).alias("n_near"))
    lengths = index.where("word = ''").select("key", "doc_id", F.col("position").cast("long").alias("n_words"))
    found = lengths.join(items_of.join(hits, "key", "left"), "key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return found.select(
        "key", "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"), ((n_hit > 0) & (SHARE * n_hit >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without contaminated documents; their columns stay as they are."""
    bad = stored(contamination(docs, benchmark).where("contaminated").select(F.col("key").alias("bad_key")).distinct(), "contaminated")
    packed = docs.select(F.struct("*").alias("row"), row_key("doc_id", text_key()).alias("key"))
    return packed.join(few_keys(bad), F.col("key") == F.col("bad_key"), "left_anti").select("row.*")


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every document, and whether they make up a twentieth of it."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def remove_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without those that hold too much of the folder's benchmark."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))
