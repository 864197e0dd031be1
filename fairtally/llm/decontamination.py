"""Benchmark decontamination: find test passages inside training documents.

The windows of 13 consecutive words of every test item become a small table
keyed by hash. Training texts are scanned once: each word position looks its
window up in that table through a broadcast join, a hit is verified word by
word, and the hits of a document are merged into the words it shares with the
benchmark. Texts are never shuffled. A benchmark too large to broadcast is
taken in parts, each with a scan of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairtally.llm.texts import lower_ascii

WINDOW = 13

# Test windows broadcast at once; at about 200 bytes each this is 200 MB.
BROADCAST_WINDOWS = 1_000_000

# What separates words: ASCII characters other than digits and letters.
_SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _hash_at(words: str, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, at + j) for j in range(length)])


def _hashes(length: int) -> Column:
    """The hash of every window of ``length`` words, by position."""
    return F.slice(F.transform("words", lambda word, i: _hash_at("words", i, length)),
                   1, F.greatest(F.size("words") - length + 1, F.lit(0)))


def test_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """Distinct windows of the test items: hash, length, text and their items.

    An item of fewer words than ``window`` is one shorter window; one without
    words has none. Rows that repeat an item id are the same item. A window
    of an item without id still counts as a hit but names nothing.
    """
    words = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             _words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (words.select("item", "words", length.alias("length"), F.explode(starts).alias("at"))
            .groupBy("length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ")
                     .alias("window"))
            .agg(F.collect_set("item").alias("items")))


def _hashed(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The window table with the hash that the scan computes, and a row of
    length zero that matches one extra entry of every document."""
    parts = F.split("window", " ")
    key = F.lit(None).cast("long")
    split = windows.withColumn("parts", parts)
    for length in lengths:
        key = F.when(F.col("length") == length, _hash_at("parts", F.lit(0), length)).otherwise(key)
    return split.select(key.alias("key"), "length", "window", "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id",
                   window: int = WINDOW, broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Words of every document that lie in a passage of a test item.

    Returns ``id``, ``text_key`` (a hash of the text that tells apart rows of
    one id), ``copies`` (equal rows), ``n_words``, ``spans`` (start and length
    of every matched window, by start), ``n_hit`` and ``items`` (sorted ids as
    strings). Equal rows are merged into one and counted in ``copies``. A null
    or wordless text has no hits.
    """
    windows = test_windows(benchmark, item_col, text_col, window)
    sizes = {row["length"]: row["n"] for row in  # at most one row per window length
             windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lengths = sorted(sizes)
    parts = max(1, -(-sum(sizes.values()) // broadcast_windows))
    table = _hashed(windows, lengths)

    scanned = docs.select(F.col(id_col).alias("id"),
                          F.xxhash64(text_col).alias("text_key"),
                          _words(F.col(text_col)).alias("words"))
    every = [_hashes(length) for length in lengths]
    # The entry 0 of a document stands for the document itself.
    scanned = scanned.select("id", "text_key", "words", F.size("words").alias("n_words"),
                             F.concat(F.array(F.lit(0).cast("long")), *every).alias("hashes"))
    # Where each length's hashes begin in the array.
    start, at = F.lit(1), F.lit(0)
    for length in lengths:
        at = F.when(F.col("length") == length, F.col("place") - start).otherwise(at)
        start = start + F.greatest(F.col("n_words") - length + 1, F.lit(0))
    # The array is never empty. The outer form keeps Spark from adding a filter
    # on its size, which would compute every hash a second time.
    entries = scanned.select("id", "text_key", "words", "n_words",
                             F.posexplode_outer("hashes").alias("place", "key"))
    itself = docs.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("key"), F.lit(0).alias("length"), F.lit("").alias("window"),
        F.array().cast("array<string>").alias("items"))
    found = []
    for part in range(parts):
        own = table if parts == 1 else table.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        own = own.unionByName(itself) if part == 0 else own
        hits = entries.join(F.broadcast(own), "key").withColumn("at", at)
        found.append(hits.where(
            F.when(F.col("length") == 0, F.col("place") == 0).otherwise(
                F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ")
                == F.col("window")))
            .select("id", "text_key", "n_words", "at", "length", "items"))
    merged = (reduce(DataFrame.unionByName, found)
              .groupBy("id", "text_key", "n_words")
              .agg(F.count(F.when(F.col("length") == 0, 1)).alias("copies"),
                   F.sort_array(F.collect_set(F.when(F.col("length") > 0, F.struct("at", "length"))))
                   .alias("spans"),
                   F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    n_hit = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), s["at"] + s["length"]
                                    - F.greatest(s["at"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], s["at"] + s["length"]).alias("end")),
        lambda seen: seen["n"])
    return merged.withColumn("n_hit", n_hit)


def contaminated(share: int = 20) -> Column:
    """True where at least one word in ``share`` of a document is a hit."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per row of ``docs``: words, hit words, items and the verdict.

    ``items_sha256`` is the digest of the item ids, sorted as strings and
    joined by commas. Repeated rows and null ids each get their row.
    """
    hits = benchmark_hits(docs, benchmark, id_col, text_col, item_col)
    return hits.select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id") -> DataFrame:
    """``docs`` without contaminated documents, or without the shared passages.

    ``remove="documents"`` drops every document whose hit words reach the
    share of ``contaminated``. ``remove="spans"`` keeps every document and
    cuts the hit words, with what separates them from the next word, out of
    its text. All columns are returned; null texts stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    hits = benchmark_hits(docs, benchmark, id_col, text_col, item_col)
    hits = hits.where(contaminated() if remove == "documents" else F.col("n_hit") > 0)
    row = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                      F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key"))
    if remove == "documents":
        return row.join(hits.select("id", "text_key"), same, "left_anti").select("row.*")
    text = F.col("row").getField(text_col)
    pieces = F.regexp_extract_all(
        text, F.lit("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*"), 0)
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    lead = F.regexp_extract(text, "^[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*", 0)
    joined = (row.join(hits.select("id", "text_key", "spans"), same, "left")
              .select("row", lead.alias("lead"), F.when(F.col("spans").isNotNull(), pieces).alias("pieces"),
                      covered.alias("covered"), text.alias("whole")))
    left = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), F.col("covered"))
    cut = F.when(F.col("pieces").isNull(), F.col("whole")).otherwise(
        F.concat("lead", F.array_join(F.transform(left, lambda i: F.get("pieces", i)), "")))
    columns = [cut.alias(c) if c == text_col else F.col("row").getField(c).alias(c)
               for c in docs.columns]
    return joined.select(*columns)
