"""Near-duplicate documents by 64-bit SimHash fingerprints and an inverted index of their bytes."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.scratch import Scratch
from tessera.session import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints link at this many differing bits or fewer.
MAX_DISTANCE = 2
BYTES = 8
#: Two linked fingerprints differ in at most MAX_DISTANCE bytes, so they share at least this many.
LEAST_SHARED = BYTES - MAX_DISTANCE
#: Posting lists up to this length are joined with themselves; fingerprints of longer ones
#: are linked through their one-bit neighbours, which costs the same for each fingerprint.
LONG_LIST = 200

_LANE = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None, None]


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number.

    Words are separated by ASCII white space and lower-cased in A-Z only.  Every
    shingle counts, repeats included; a text with fewer words is one shingle, and
    a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    reach = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, reach)], dtype=np.uint64)
    # Count each bit over the hashes: eight byte-wide counters to a word, emptied every 255 rows.
    blocks = np.zeros((-(-len(hashes) // 255), 255), dtype=np.uint64)
    blocks.reshape(-1)[: len(hashes)] = hashes
    lanes = ((blocks >> _SHIFTS) & _LANE).sum(axis=2, dtype=np.uint64)
    counts = lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    majority = counts.T * 2 > len(hashes)
    return int(np.packbits(majority, axis=1, bitorder="little").reshape(-1).view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a bigint."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _posting_keys(value: Column) -> Column:
    """Index entries of a fingerprint: the bytes at four of its eight positions, six choices.

    The positions form four pairs.  Differing bytes touch at most two pairs, so two
    linked fingerprints share all bytes of the other two and meet in a posting list.
    Four bytes to a key keep the lists short where a single byte's would hold 1/256
    of the corpus.
    """
    pairs = [0xFFFF << (16 * i) for i in range(4)]
    masks = [a | b for a, b in combinations(pairs, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("positions"), value.bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)))


def _shared_bytes(a: Column, b: Column) -> Column:
    """Number of byte positions at which two fingerprints agree."""
    differing = a.bitwiseXOR(b)
    return sum(
        (F.when(F.shiftright(differing, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0) for i in range(BYTES)),
        F.lit(0),
    )


def linked_fingerprints(fingerprints: DataFrame, scratch: Scratch) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within MAX_DISTANCE bits.

    Each pair that meets in a posting list has its shared positional bytes tallied,
    is retained from LEAST_SHARED up, and is then verified by its differing bits.
    Long posting lists are not paired: each of their fingerprints is sent to itself
    and its 64 one-bit neighbours, and those that meet there, never more than 65,
    differ by two bits at most.  That gives the same components at a linear cost.
    """
    entries = fingerprints.select("fingerprint", F.explode(_posting_keys(F.col("fingerprint"))).alias("entry")).select(
        "fingerprint", "entry.*"
    )
    key = ["positions", "shared"]
    lists = scratch.keep(entries.groupBy(*key).agg(F.count("*").alias("length")).where("length > 1"), "lists")
    posted = entries.join(lists, key)
    short = posted.where(F.col("length") <= LONG_LIST).select("fingerprint", *key)
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    pairs = (
        short.alias("a")
        .join(short.alias("b"), key)
        .where(a < b)
        .where(_shared_bytes(a, b) >= LEAST_SHARED)
        .where(F.bit_count(a.bitwiseXOR(b)) <= MAX_DISTANCE)
        .select(a.alias("a"), b.alias("b"))
    )
    crowded = posted.where(F.col("length") > LONG_LIST).select("fingerprint").distinct()
    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    meeting = (
        crowded.select("fingerprint", F.explode(F.array(*(F.lit(x).cast("bigint") for x in flips))).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"))
        .agg(F.collect_list("fingerprint").alias("met"))
        .where(F.size("met") > 1)
        .select(F.explode("met").alias("a"), F.array_min("met").alias("b"))
        .where("a > b")
    )
    return pairs.union(meeting)


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``fingerprint`` is a string of 16 hexadecimal digits; ``component_id`` is the
    smallest ``doc_id`` that can be reached over links of MAX_DISTANCE bits or fewer.
    Null and wordless texts have fingerprint 0 and form one group.  Repeated rows
    come out as often as they came in.  A null ``doc_id`` takes part but is never a
    component's id, which is null where a component has no other.  Other columns
    are ignored; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marks = scratch.keep(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "marks")
    distinct = scratch.keep(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(linked_fingerprints(distinct, scratch), scratch)
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(members, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each SimHash group: the one with the smallest ``doc_id``.

    All columns are kept.  Rows that repeat a kept ``doc_id`` are kept once.  Rows
    without a ``doc_id`` stay, since no group can be represented by them.
    """
    groups = simhash_groups(docs, shingle_words)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies"))
    kept = Scratch(docs.sparkSession, "simhash-kept").keep(kept, "kept")
    # Sorted and merged at any size: the ids that stay grow with the corpus.
    ids = kept.withColumnRenamed("doc_id", "kept_id").hint("merge")
    single = docs.join(ids.where("copies = 1"), docs["doc_id"] == ids["kept_id"], "left_semi")
    result = single.union(docs.where(F.col("doc_id").isNull()))
    if kept.where("copies > 1").isEmpty():
        return result
    repeated = docs.join(ids.where("copies > 1"), docs["doc_id"] == ids["kept_id"], "left_semi")
    return result.union(repeated.dropDuplicates(["doc_id"]))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
