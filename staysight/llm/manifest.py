"""A Merkle manifest of a data set: one digest for all of it, and a proof for each document.

Every document is a leaf of its source's tree, in the order of ``doc_id``, and the sources'
roots are the leaves of one more tree. Whoever holds the root can check a single document
with its siblings alone.

No leaf is sorted to find its place. The ids of a source form a bitmap, kept as its 64-bit
words that aren't empty. Directories hold how many ids come before each word, so an id's place
is a lookup and a count of bits. Every level then gathers the nodes of a run in numbered
slots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.session import cut_lineage

#: Nodes that share a parent.
FAN_OUT = 16
#: Bits of an id within a word of the bitmap, and of a word's number within each directory.
WORD, DIRECTORIES = 6, (20, 20)

PROOF = "array<struct<left string, right string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    """Lower-case SHA-256 of a text."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields, each with its length in bytes before it, or ``-`` if null.

    A field given by name takes the place of the column.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _counted(entries: DataFrame, widths: tuple[int, ...] = DIRECTORIES) -> DataFrame:
    """Add how many ids lie ``before`` each entry of a tree's bitmap, and the tree's ``total``.

    Entries are counted within directories of bounded size, whose own places follow from the
    directories above them.
    """
    above = F.shiftright("entry", widths[0]) if widths else F.lit(0)
    every = Window.partitionBy("tree", "above")
    earlier = every.orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumn("above", above).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if not widths:
        return entries.withColumn("total", F.sum("n").over(every)).drop("above")
    upper = _counted(entries.groupBy("tree", F.col("above").alias("entry")).agg(F.sum("n").alias("n")), widths[1:])
    upper = upper.select("tree", F.col("entry").alias("above"), F.col("before").alias("further"), "total")
    return entries.join(upper, ["tree", "above"]).withColumn("before", F.col("before") + F.col("further")).drop("above", "further")


def with_places(nodes: DataFrame) -> DataFrame:
    """Add the ``place`` (from 0) of each ``id`` among the different ids of its ``tree``, and their ``total``."""
    bit = f"cast(id & {(1 << WORD) - 1} AS int)"
    words = nodes.groupBy("tree", F.shiftright("id", WORD).alias("entry")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("bits"))
    words = _counted(words.withColumn("n", F.bit_count("bits").cast("long"))).drop("n")
    lower = F.expr(f"shiftrightunsigned({(1 << 63) - 1}L, 63 - {bit})")  # the bits of all smaller ids of the word
    place = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))
    found = nodes.withColumn("entry", F.shiftright("id", WORD)).join(words, ["tree", "entry"])
    return found.withColumn("place", place).drop("entry", "bits", "before")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The runs of every level of all trees, lowest first, from ``tree``, ``place``, ``total`` and ``digest``.

    A run has its ``place``, the digests in its ``slots``, its own ``digest``, and the
    ``total`` of nodes on the slots' level. Of several digests at one place the least counts.
    """
    largest, nodes, levels = leaves.agg(F.max("total")).first()[0] or 0, leaves, []
    while largest:
        slots = [F.min(F.when(F.col("place") % FAN_OUT == k, F.col("digest"))) for k in range(FAN_OUT)]
        run = F.floor(F.col("place") / FAN_OUT).alias("place")
        runs = nodes.groupBy("tree", run).agg(F.min("total").alias("total"), F.array_compact(F.array(*slots)).alias("slots"))
        own = F.when(F.col("total") == 1, F.col("slots")[0]).otherwise(digest(F.array_join("slots", "")))
        levels.append(cut_lineage(runs.withColumn("digest", own)))
        nodes = levels[-1].where(F.col("total") > FAN_OUT).withColumn("total", F.ceil(F.col("total") / FAN_OUT))
        largest = -(-largest // FAN_OUT) if largest > FAN_OUT else 0
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and the ``digest`` of its root."""
    tops = [runs.where(F.col("total") <= FAN_OUT).select("tree", "digest") for runs in levels]
    return reduce(DataFrame.union, tops)


def _with_siblings(slot: Column) -> Column:
    """The proof of the node in a slot: its siblings to the left and right, then the proof of its run."""
    sides = F.array_join(F.slice("slots", F.lit(1), slot), ""), F.array_join(F.slice("slots", slot + 2, F.lit(FAN_OUT)), "")
    return F.when(F.col("total") == 1, F.col("proof")).otherwise(F.concat(F.array(F.struct(sides[0].alias("left"), sides[1].alias("right"))), F.col("proof")))


def prove(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add to each leaf its ``proof`` and the other columns of ``tops``, which has a row with the ``proof`` of each tree's root."""
    kept = [c for c in tops.columns if c not in ("tree", "proof")]
    known = None
    for runs in reversed(levels):
        placed = runs.where(F.col("total") <= FAN_OUT).join(tops, "tree")
        if known is not None:
            placed = placed.unionByName(runs.where(F.col("total") > FAN_OUT).join(known, ["tree", "place"]))
        if runs is not levels[0]:
            nodes = placed.select("*", F.posexplode("slots").alias("slot", "node"))
            known = nodes.select("tree", (F.col("place") * FAN_OUT + F.col("slot")).alias("place"), _with_siblings(F.col("slot")).alias("proof"), *kept)
    placed = placed.select("tree", F.col("place").alias("run"), "slots", "proof", *kept)
    found = leaves.withColumn("run", F.floor(F.col("place") / FAN_OUT)).join(placed, ["tree", "run"])
    return found.withColumn("proof", _with_siblings((F.col("place") % FAN_OUT).cast("int"))).drop("run", "slots")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, sides: digest(F.concat(sides["left"], node, sides["right"])))


def build(leaves: DataFrame) -> DataFrame:
    """Build the manifest of rows with ``doc_id``, ``source`` and ``leaf``; their other columns are kept.

    Adds ``subroot`` (of the source), ``root`` and ``proof``, a list of the siblings' digests
    ``left`` and ``right`` of each node on the way to the root. Sources are ordered by their
    bytes, null first. Rows that repeat an id of their source share its place: the least leaf
    stands there, and another one doesn't lead to the root. A row without an id has no place,
    and its new columns are null.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # null comes first
    rows = cut_lineage(leaves.select(F.struct(*leaves.columns).alias("row"), tree.alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("digest")))
    documents = cut_lineage(with_places(rows.where(F.col("id").isNotNull())))
    levels = grow(documents)
    if not levels:
        return leaves.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in (("subroot", "string"), ("root", "string"), ("proof", PROOF))])
    # The order of a sort gives the sources ids, whose places are found like those of documents.
    subroots = roots(levels).orderBy("tree").withColumn("id", F.monotonically_increasing_id())
    subroots = cut_lineage(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "id", "digest"))
    sources = cut_lineage(with_places(subroots))
    upper = grow(sources)
    top = roots(upper).select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    proven = prove(sources, upper, top).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    found = prove(documents, levels, cut_lineage(proven)).select("row.*", "subroot", "root", "proof")
    return found.unionByName(rows.where(F.col("id").isNull()).select("row.*"), allowMissingColumns=True)


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of a corpus folder and check every document against it.

    As a drill, a fifth of the documents arrive with their capital letters lost.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"), F.when(hit, leaf_digest(text=small)).alias("received"))
    built = build(leaves)
    siblings = F.array_join(F.transform("proof", lambda sides: F.concat(sides["left"], sides["right"])), "")
    folded = fold(F.coalesce("received", "leaf"), F.col("proof"))
    checked = built.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
