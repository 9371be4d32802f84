"""Finding equal texts by naming their blocks, pairs of blocks, and so on.

Each text is cut into blocks of a fixed number of bytes.  Distinct blocks are
sorted and numbered, so a block becomes one integer.  Neighbouring integers
are then paired and the distinct pairs numbered in turn, until one integer is
left of each text.  Two texts are equal exactly if they have the same length
and the same last integer.

Documents are represented by 128-bit hashes of their blocks.  Blocks whose hash
occurs more than once are themselves shuffled, each distinct one once per task,
to prove that different blocks have different hashes; should two ever agree, all
blocks are hashed anew with another seed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.texts import free_name, staged, where_among

BLOCK_BYTES = 4096
#: Bits that mark repeated hashes (4 MB); hashes may share one, which only adds blocks to compare.
HASH_BITS = 1 << 25


def two_hashes(block: Column, seed: int) -> Column:
    """128 bits of hash of a block; another seed gives other hashes."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _repeated_blocks(blocks: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows ``(block, hash)`` whose hash occurs more than once in ``hashes``, and a few others."""
    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(HASH_BITS)).alias("at")

    repeated = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(bit("hash"))
    return where_among(blocks.select("block", "hash", bit("hash")), "at", repeated).select("block", "hash")


def _numbered(keys: DataFrame) -> DataFrame:
    """Distinct rows of ``keys`` in sorted order, each with a unique integer ``name``."""
    ordered = keys.distinct().repartitionByRange(*keys.columns).sortWithinPartitions(*keys.columns)
    return staged(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def name_texts(docs: DataFrame, text: str = "text", carry: dict[str, Column] | None = None,
               block_bytes: int = BLOCK_BYTES, hashed: Callable[[Column, int], Column] = two_hashes) -> DataFrame:
    """One row per document: the ``carry`` columns, ``row``, ``n_bytes`` and ``name``.

    Texts are equal exactly where both ``n_bytes`` and ``name`` are.  ``row``
    numbers the documents; ``carry`` maps names to expressions over ``docs``.
    Nulls count as empty texts; repeated rows keep a row each.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    last_block = F.greatest(F.lit(0), F.ceil(F.length(whole) / block_bytes) - 1).cast("int")

    def block(whole: Column, i: Column) -> Column:
        return F.substring(whole, i * block_bytes + 1, F.lit(block_bytes))

    for seed in itertools.count():
        texts = staged(docs.select(
            F.monotonically_increasing_id().alias("row"), F.length(whole).cast("long").alias("n_bytes"),
            F.transform(F.sequence(F.lit(0), last_block), lambda i: hashed(block(whole, i), seed)).alias("blocks"),
            *(value.alias(name) for name, value in (carry or {}).items())), "hashed-texts")
        blocks = (docs.select(whole.alias("whole"), F.explode(F.sequence(F.lit(0), last_block)).alias("i"))
                  .select(block(F.col("whole"), F.col("i")).alias("block"))
                  .select("block", hashed(F.col("block"), seed).alias("hash")))
        agreeing = (_repeated_blocks(blocks, texts.select(F.explode("blocks").alias("hash"))).distinct()
                    .groupBy("hash").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1"))
        if agreeing.isEmpty():
            break

    level = texts.select("row", "n_bytes", F.posexplode("blocks").alias("place", "hash"))
    keys, span, finished = ["hash"], block_bytes, []
    while True:
        names = _numbered(level.select(*keys))
        named = staged(level.join(names, keys).select("row", "n_bytes", "place", "name"), "named-blocks")
        finished.append(named.where(F.col("n_bytes") <= span).select("row", "name"))
        longer = named.where(F.col("n_bytes") > span)
        if longer.isEmpty():
            break
        # pair each block with its right neighbour; a last one without any is paired with -1
        at_left = F.col("place") % 2 == 0
        level = (longer.groupBy("row", "n_bytes", F.expr("place div 2").alias("half"))
                 .agg(F.max(F.when(at_left, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(~at_left, F.col("name"))), F.lit(-1)).alias("right"))
                 .withColumnRenamed("half", "place"))
        keys, span = ["left", "right"], 2 * span
    names = finished[0]
    for part in finished[1:]:
        names = names.unionByName(part)
    return texts.drop("blocks").join(names, "row")


def mark_copies(named: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``named`` with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays, one row only if ids
    repeat; a null id comes before all others.
    """
    groups = named.groupBy("n_bytes", "name").agg(
        F.max(F.struct(F.col(doc_id).alias("id"), "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return (named.join(groups, ["n_bytes", "name"])
            .withColumn("keep_id", F.col("keep.id")).withColumn("kept", F.col("keep.row") == F.col("row"))
            .drop("keep"))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose text a kept row has too; columns stay as they are."""
    number = free_name(docs, "row_number")
    numbered = staged(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-texts")
    named = name_texts(numbered, text, {doc_id: F.col(doc_id), number: F.col(number)})
    dropped = staged(mark_copies(named, doc_id).where("not kept").select(number), "dropped-texts")
    return where_among(numbered, number, dropped, among=False).drop(number)
