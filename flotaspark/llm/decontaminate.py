"""Benchmark passages in training documents, found with SQL functions only.

A window of a document as long as a benchmark item is compared with the item in
two steps. Its SimHash is looked up by blocks of bits: fingerprints that differ
in at most ``RADIUS`` bits agree in one of ``RADIUS + 1`` blocks, so the look-up
finds them all. What it finds is verified by the exact similarity of the two
bags of word shingles.

A window starts at every word and ends with the document at the latest. Only
windows that can reach the similarity are fingerprinted. The threshold leaves
room for few missing shingles, so of one more of an item's shingles than that,
one must stand somewhere in the window. These anchors are the shingles around an
item's longest words, which are rare, and every window that holds such a word
within such a shingle is fingerprinted, wherever in the window it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
# Blocks of three bits in a fingerprint of 63.
RADIUS = 20
BITS = 63
# Up to so many anchors are sent to every executor; more are joined by a shuffle.
BROADCAST_ANCHORS = 100_000
# Anchor words are marked in a bitmap of so many 64-bit words before any join.
BITMAP = 1024


def _words(text: Column) -> Column:
    """Words as they stand; none for null texts and texts without words."""
    for space in "\t\n\x0b\f\r":  # faster than to split by a pattern
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.coalesce(F.array_remove(F.split(text, " "), ""), F.array().cast("array<string>"))


def _shingle(words: Column, first: Column, width: Column) -> Column:
    """Hash of ``width`` lower-cased words from the index ``first``."""
    return F.xxhash64(F.lower(F.concat_ws(" ", F.slice(words, first + 1, width))))


def _shingles(words: Column, width: Column) -> Column:
    """Hashes of all shingles, in order."""
    last = F.greatest(F.size(words) - width, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: _shingle(words, i, width))


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit as in most shingles, every occurrence counted."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(2 * ones > F.size(shingles), F.lit("1")).otherwise(F.lit("0"))

    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit), "")
    # Never null, or the planner would test that first and work everything out again for it.
    return F.coalesce(F.conv(text, 2, 10).cast("long"), F.lit(0))


def _blocks(fingerprint: Column) -> Column:
    """The block number and its bits, as one number per block."""
    width = BITS // (RADIUS + 1)
    return F.array(*[F.shiftright(fingerprint, width * b).bitwiseAND(F.lit(2**width - 1))
                     + F.lit(b << width) for b in range(RADIUS + 1)])


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two bags; a shingle weighs as often as it occurs."""
    def times(bag: Column, s: Column) -> Column:
        return F.size(F.filter(bag, lambda x: x == s))

    both = F.array_union(a, b)
    return (F.aggregate(both, F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s)))
            / F.aggregate(both, F.lit(0), lambda n, s: n + F.greatest(times(a, s), times(b, s))))


def benchmark_matches(docs: DataFrame, id_col: str, text_col: str, items: DataFrame,
                      item_id_col: str, item_text_col: str,
                      similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and item it holds: ids, ``similarity`` and ``start``.

    ``start`` counts the words before the best match, the first of equal ones.
    Case and the kind of white space don't matter. Items and documents that are
    null or without words match nothing; an item of fewer than five words
    matches only as a whole. Rows with the same id are reported as one, and
    rows without an id under null.
    """
    # An item of fewer words than a shingle is one shingle.
    width = F.least(F.col("length"), F.lit(SHINGLE))
    item = (items.select(F.col(item_id_col).alias("item"), _words(F.col(item_text_col)).alias("w"))
            .where(F.size("w") > 0)
            .withColumn("length", F.size("w"))
            .withColumn("shingles", _shingles(F.col("w"), width))
            .withColumn("own", F.xxhash64("item", "w")))

    def longest(shingle: Column, i: Column) -> Column:
        words = F.transform(F.slice("w", i + 1, width), lambda w, place: F.struct(
            (-F.length(w)).alias("rank"), (i + place).alias("at"), place.alias("place"),
            F.lower(w).alias("word")))
        return F.struct(F.array_min(words).alias("longest"), shingle.alias("shingle"))

    # Of n shingles n * similarity must be in the window; rounding may only add an anchor.
    room = F.floor(F.size("shingles") * (1 - similarity) + 1e-6).cast("int")
    anchors = (item.select("length", "own", F.explode(F.slice(
                   F.array_sort(F.transform("shingles", longest)), F.lit(1), room + 1)).alias("a"))
               .groupBy("length", F.col("a.longest.word").alias("word"))
               .agg(F.collect_set(F.struct("a.longest.place", "a.shingle", "own")).alias("anchors")))
    size = anchors.agg(F.count("*"), F.max("length")).first()
    reach = size[1] or 1
    if size[0] <= BROADCAST_ANCHORS:
        anchors = F.broadcast(anchors)

    # A bitmap of fixed size skips most words; a full one would only cost time.
    place = F.pmod(F.xxhash64("word"), F.lit(64 * BITMAP))
    bitmap = [0] * BITMAP
    for (p,) in anchors.select(place).distinct().collect():
        bitmap[p >> 6] |= 1 << (p & 63)
    marks = F.lit([b - 2**64 if b >= 2**63 else b for b in bitmap]).cast("array<long>")

    def marked(word: Column) -> Column:
        p = F.pmod(F.xxhash64(F.lower(word)), F.lit(64 * BITMAP))
        return F.getbit(F.get(marks, F.shiftright(p, 6).cast("int")),
                        p.bitwiseAND(F.lit(63)).cast("int")) == 1

    def around(p: Column) -> Column:
        first = F.greatest(p - reach, F.lit(0))
        return F.struct(p.alias("at"), first.alias("first"),
                        F.slice(F.col("w"), first + 1, F.lit(2 * reach + 1)).alias("near"))

    hits = (docs.select(F.col(id_col).alias("doc"), _words(F.col(text_col)).alias("w"))
            .select("doc", "w", F.array_compact(F.transform(
                "w", lambda w, i: F.when(marked(w), i))).alias("hits"))
            .select("doc", F.explode(F.transform("hits", around)).alias("hit"))
            .select("doc", "hit.*")
            .withColumn("word", F.lower(F.get("near", F.col("at") - F.col("first")))))
    at = F.col("at") - F.col("first")

    def window(start: Column) -> Column:
        return F.struct((F.col("first") + start).alias("start"), F.slice(
            "around", start + 1, F.col("length") - width + 1).alias("found"))

    # A window is compared with the items that have an anchor in it, no others.
    anchored = F.filter("anchors", lambda a: (a["place"] <= at) & (
        _shingle(F.col("near"), F.greatest(at - a["place"], F.lit(0)), width) == a["shingle"]))
    windows = (hits.join(anchors, "word")
               .withColumn("owns", F.array_distinct(F.transform(anchored, lambda a: a["own"])))
               .where(F.size("owns") > 0)
               .withColumn("around", _shingles(F.col("near"), width))
               .select("doc", "length", "owns", F.explode(F.transform(F.sequence(
                   F.greatest(at - F.col("length") + 1, F.lit(0)), at), window)).alias("window"))
               .select("doc", "owns", "window.*")
               .withColumn("print", _fingerprint(F.col("found")))
               .withColumn("own", F.explode("owns")).drop("owns")
               .withColumn("block", F.explode(_blocks(F.col("print")))))
    wanted = (item.select("item", "shingles", "own",
                          _fingerprint(F.col("shingles")).alias("item_print"))
              .withColumn("block", F.explode(_blocks(F.col("item_print")))))
    if size[0] <= BROADCAST_ANCHORS:
        wanted = F.broadcast(wanted)
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    # Fingerprints that agree in several blocks are found as often.
    found = (windows.join(wanted, ["own", "block"]).where(near)
             .groupBy("doc", "item", "start")
             .agg(F.first("found").alias("found"), F.first("shingles").alias("shingles")))
    return (found.withColumn("similarity", _similarity(F.col("found"), F.col("shingles")))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc", "item")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col),
                    "best.similarity", (-F.col("best.start")).alias("start")))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how alike they are."""
    return benchmark_matches(spark.read.parquet(f"{base}/documents.parquet"), "doc_id", "text",
                             spark.read.parquet(f"{base}/benchmark.parquet"), "item_id", "text")
