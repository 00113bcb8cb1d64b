"""Near-duplicate documents by one-permutation MinHash, banding and star-shaped candidates."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, frees_shuffles
from .textarrays import (
    LOWER,
    Texts,
    find_words,
    lists_of,
    mix,
    run_hashes,
    sets_of,
    span_hashes,
    text_function,
    when_small,
    windows,
)

BINS = 128
ROWS = 4  # bins per band: a pair of similarity 0.75 misses all 32 bands once in 190,000 times
PROFILE_BITS = 2_048
EMPTY = np.iinfo(np.uint64).max
SMALL = 500_000  # narrow rows that are broadcast instead of shuffled
LINKS_PER_TASK = 50_000  # at least so many links are read by one task


def shingle_sets(texts: Texts, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the bounds of the texts.

    A shingle is a run of ``length`` lower-cased words; a text with fewer
    words has its whole word sequence as its only shingle, one without words
    has none.
    """
    lowered = LOWER[texts.data]
    words = find_words(Texts(texts.first, lowered, texts.offsets))
    hashes = span_hashes(lowered, words.starts, words.ends)
    values, at = windows(hashes, words.bounds, length)
    owner = np.searchsorted(words.bounds, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    whole = run_hashes(hashes, words.bounds[short], words.bounds[short + 1])
    owner = np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    values = np.concatenate([values, whole])[order]
    return sets_of(values, np.searchsorted(owner[order], np.arange(len(texts) + 1)))


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: a row of ``BINS`` minima per non-empty set.

    The top bits of a value choose its bin.  An empty bin copies the bin that
    a hash of (bin, attempt) names, trying attempts until one is filled, so
    two sets fill their gaps alike exactly as often as their bins agree.
    """
    n = len(bounds) - 1
    out = np.full(n * BINS, EMPTY, dtype=np.uint64)
    bins = (values >> np.uint64(64 - 7)).astype(np.int64)
    cell = np.repeat(np.arange(n), np.diff(bounds)) * BINS + bins
    first = np.ones(len(cell), dtype=bool)
    first[1:] = cell[1:] != cell[:-1]  # values ascend, so the first of a cell is its minimum
    out[cell[first]] = values[first]
    out = out.reshape(n, BINS)
    filled = out != EMPTY
    rows, gaps = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix((gaps + BINS * attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[rows, source]
        out[rows[hit], gaps[hit]] = out[rows[hit], source[hit]]
        rows, gaps = rows[~hit], gaps[~hit]
    return out


def _describe(texts: Texts, shingle_words: int):
    """Size, identity and band keys of each text's shingle set."""
    values, bounds = shingle_sets(texts, shingle_words)
    sizes = np.diff(bounds)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    keys = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ sizes.astype(np.uint64))
    minima = signatures(values, bounds)
    starts = np.arange(0, minima.size, ROWS)
    band = np.tile(np.arange(BINS // ROWS, dtype=np.uint64), len(sizes))
    bands = mix(run_hashes(minima.ravel(), starts, starts + ROWS) + band)
    filled = np.where(sizes > 0, BINS // ROWS, 0)
    bands = bands[np.repeat(sizes > 0, BINS // ROWS)]
    return [
        sizes,
        keys.view(np.int64),
        lists_of(bands, np.concatenate([[0], np.cumsum(filled)])),
    ]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each vertex of ``links(a, b)`` to the smallest vertex it can reach.

    Alternates large-star and small-star steps, which replace links by links
    to ever smaller neighbours until every component is a star.  Returns
    ``vertex, root`` for all vertices but the roots.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        # A few links in hundreds of partitions would cost more tasks than work.
        edges = edges.coalesce(state[0] // LINKS_PER_TASK + 1)
        if state == seen:
            return edges.toDF("vertex", "root")
        seen = state
        shared = F.broadcast if state[0] <= SMALL else lambda table: table
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(shared(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(shared(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.toDF("a", "b")).where("a != b").distinct().checkpoint()


def _sets_with_profiles(texts: Texts, shingle_words: int) -> list:
    """The shingle set of each text, and a bitmap of the hash ranges that its shingles fall in."""
    values, bounds = shingle_sets(texts, shingle_words)
    n = len(bounds) - 1
    bits = np.zeros((n, PROFILE_BITS), dtype=bool)
    bits[np.repeat(np.arange(n), np.diff(bounds)), (mix(values) % np.uint64(PROFILE_BITS)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1).view(np.int64).ravel()
    return [lists_of(values, bounds), lists_of(packed, np.arange(n + 1) * (PROFILE_BITS // 64))]


def _may_link(a: str, b: str, similarity_percent: int) -> F.Column:
    """Whether the sizes and bitmaps of two sets allow enough common shingles; never false for a similar pair.

    Each bit that only one bitmap has stands for a shingle that the other set lacks.
    """

    def kept(one: str, other: str) -> F.Column:
        bits = [F.bit_count(F.expr(f"{one}.profile[{i}] & ~{other}.profile[{i}]")) for i in range(PROFILE_BITS // 64)]
        return F.col(f"{one}.n_shingles") - reduce(add, bits)

    least = (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * similarity_percent / (100 + similarity_percent)
    return (kept(a, b) >= least) & (kept(b, a) >= least)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; bitmaps spare most others the comparison."""
    bitmaps = sets.select("set_key", "n_shingles", "profile")
    close = pairs.join(bitmaps.alias("x"), F.col("a") == F.col("x.set_key")).join(bitmaps.alias("y"), F.col("b") == F.col("y.set_key"))
    close = close.where(_may_link("x", "y", similarity_percent)).select("a", "b")
    shingles = sets.select("set_key", "shingles")
    both = close.join(shingles.toDF("a", "set_a"), "a").join(shingles.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(F.col("shared") * 100 >= similarity_percent * (F.col("total") - F.col("shared"))).select("a", "b")


@frees_shuffles
def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity_percent: int = 75,
) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their shingle sets.

    Returns ``doc_id, text_key`` (a hash of the text), ``n_shingles`` and
    ``component_id`` for every input row;
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Documents with equal sets form one class, and only classes are
    compared.  In each band bucket one hub is compared with the other members
    (a star), which settles most buckets.  A bucket whose members still lie
    in several components takes further hubs, eight times as many each
    round, against members of other components only, until each of its
    members has been a hub or all are connected; so no link is lost.

    A null or wordless text has no shingles and links with nothing.  A row
    without an id takes the smallest id of its component, or null if it has
    none.  Rows that repeat an id are each compared by their own text.
    """
    checkpoint_root(docs.sparkSession)
    describe = text_function(
        lambda texts: _describe(texts, shingle_words),
        "n_shingles bigint, set_key bigint, bands array<bigint>",
    )
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), describe(text).alias("s"))
    rows = rows.select("doc_id", "text_key", "s.*").checkpoint()
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(first, F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("n"))

    buckets = rows.where("n_shingles > 0").select("set_key", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    order = Window.partitionBy("bucket").orderBy("set_key")
    members = buckets.join(shared, "bucket").withColumn("rank", F.row_number().over(order) - 1)
    members = members.drop("members").checkpoint()

    shingles = text_function(lambda texts: _sets_with_profiles(texts, shingle_words), "shingles array<bigint>, profile array<bigint>")
    wanted = members.select("set_key").distinct().join(classes, "set_key").select("set_key", "first.*")
    same = F.col("w.doc_id").eqNullSafe(F.col(f"d.{id_col}")) & (F.col("w.text_key") == F.xxhash64(F.col(f"d.{text_col}").cast("string")))
    found = docs.select(id_col, text_col).alias("d").join(wanted.alias("w"), same)
    found = found.select("set_key", F.col(f"d.{text_col}").cast("string").alias("text")).dropDuplicates(["set_key"])
    sets = found.select("set_key", shingles("text").alias("s")).select("set_key", F.size("s.shingles").alias("n_shingles"), "s.*").checkpoint()
    bands = members.groupBy("set_key").agg(F.sort_array(F.collect_list("bucket")).alias("buckets"))
    outlines = sets.select("set_key", "profile").join(bands, "set_key").checkpoint()

    spark = docs.sparkSession
    roots = spark.createDataFrame([], "vertex bigint, root bigint")
    tested = spark.createDataFrame([], "a bigint, b bigint")
    low, high = 0, 1
    while True:
        labelled = members.join(when_small(roots.withColumnRenamed("vertex", "set_key"), SMALL), "set_key", "left")
        labelled = labelled.withColumn("root", F.coalesce("root", "set_key"))
        open_buckets = labelled.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.max("rank").alias("last"))
        open_buckets = open_buckets.where((F.col("r") < F.col("s")) & (F.col("last") > low)).select("bucket").checkpoint()
        left = labelled.join(when_small(open_buckets, SMALL), "bucket", "left_semi").checkpoint()
        if left.isEmpty():
            break
        others = left
        if low:
            # Rules out nearly all pairs of a large group of loosely edited copies, and no similar pair.
            others = left.join(outlines, "set_key")
        hubs = others.where((F.col("rank") >= low) & (F.col("rank") < high)).alias("h")
        least = (F.col("h.n_shingles") + F.col("m.n_shingles")) * similarity_percent / (100 + similarity_percent)
        near = F.least("h.n_shingles", "m.n_shingles") >= least
        if low:
            # A pair that shares several buckets is taken from the first of them only.
            first_shared = F.get(F.array_intersect("h.buckets", "m.buckets"), 0)
            near = near & _may_link("h", "m", similarity_percent) & (first_shared == F.col("h.bucket"))
        star = (F.col("h.bucket") == F.col("m.bucket")) & (F.col("h.rank") < F.col("m.rank")) & (F.col("h.root") != F.col("m.root"))
        pairs = hubs.join(others.alias("m"), star & near).select(F.col("h.set_key").alias("a"), F.col("m.set_key").alias("b"))
        pairs = pairs.distinct().join(when_small(tested, SMALL), ["a", "b"], "left_anti").checkpoint()
        tested = tested.union(pairs)
        links = _confirmed(pairs, sets, similarity_percent).checkpoint()
        if not links.isEmpty():
            known = roots.toDF("a", "b")
            roots = connected_components(known.union(links))
        low, high = high, high * 8

    classes = classes.join(roots.withColumnRenamed("vertex", "set_key"), "set_key", "left")
    classes = classes.select("set_key", F.coalesce("root", "set_key").alias("root"), "least_id")
    smallest = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = classes.join(smallest, "root").select("set_key", "component_id")
    result = rows.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return result.join(classes, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def remove_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of equal rows one stays.  Rows without an id stay if nothing in their
    group has one.
    """
    groups = near_duplicates(docs, id_col, text_col, **options).checkpoint()
    extra = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    extra = when_small(extra.select(F.col("doc_id").alias("extra_id"), F.col("text_key").alias("extra_key")).distinct())
    key = F.xxhash64(F.col(text_col).cast("string"))
    kept = docs.join(extra, F.col(id_col).eqNullSafe(F.col("extra_id")) & (key == F.col("extra_key")), "left_anti")
    repeated = groups.groupBy("doc_id", "text_key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates()
