"""Packing tokenized documents into sequences of fixed length.

Documents are tokenized once and cut only where they exceed a sequence.  What
is packed is the histogram of piece lengths: from the longest down, all pieces
of one length are put into the fullest sequences that still have room, many at
a time.  The plan has a row per such step, whatever the number of documents.
Pieces then take the planned places by their rank within their length.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from array import array

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.llm.texts import staged, text_measure
from tagatlas.llm.wordwise import WordMemo

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Characters whose words are looked up together.
SLICE_CHARS = 1_000_000
PLAN_SCHEMA = "length long, first long, pieces long, sequence long, offset long"
#: How texts are split before byte pairs are merged, and the token outside the merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


def _rank_file(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def token_bytes(rank_file: bytes):
    """A function from texts to their token ids, as little-endian 32-bit integers.

    A space before a visible character always starts a new token, so texts are
    cut at spaces and each distinct part is encoded once.  A text with other
    white space after a space is encoded whole.
    """
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})

    def encoded(text: str) -> bytes:
        return array("I", encoding.encode(text, allowed_special="all", disallowed_special=())).tobytes()

    def after_space(part: str) -> bytes | None:
        return None if not part or part[0].isspace() else array("I", encoding.encode_ordinary(" " + part)).tobytes()

    memo = WordMemo(lambda parts: list(map(after_space, parts)))

    def run(texts: list[str | None]) -> list[bytes]:
        cut = [[] if not text or SPECIAL in text else text.split(" ") for text in texts]
        found = memo.of_texts([parts[1:] for parts in cut])
        return [encoded(text or "") if not parts or None in rest else b"".join([encoded(parts[0]), *rest])
                for text, parts, rest in zip(texts, cut, found, strict=True)]
    return run


def tokenized_pieces(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",),
                     sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                     rank_path: str | None = None) -> DataFrame:
    """One row per piece: the ``carry`` columns, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its text's ids and then ``end_id``; a null text has the end
    id alone.  Only documents longer than a sequence are cut, into full
    sequences after a first piece that may be shorter.
    """
    model = docs.sparkSession.sparkContext.broadcast(_rank_file(rank_path))
    size = 4 * sequence_tokens

    def start():
        tokens = token_bytes(model.value)
        end = end_id.to_bytes(4, "little")

        def cut(texts):
            rows = []
            for ids in tokens(texts):
                ids += end
                first = len(ids) % size or size
                bounds = [0, *range(first, len(ids) + 1, size)]
                rows.append(([b - a >> 2 for a, b in zip(bounds, bounds[1:], strict=False)],
                             [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]))
            return rows
        return cut

    measure = text_measure({"lengths": "array<long>", "checksums": "array<long>"}, start, SLICE_CHARS)(text)
    pieces = docs.select(*carry, measure.alias("_pieces")).select(
        *carry, F.col("_pieces.lengths").alias("_lengths"),
        F.posexplode(F.arrays_zip("_pieces.lengths", "_pieces.checksums")).alias("piece", "_one"))
    first = F.element_at("_lengths", 1)
    return pieces.select(
        *carry, "piece",
        F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * sequence_tokens).cast("long").alias("start"),
        F.col("_one.lengths").alias("length"), F.col("_one.checksums").alias("ids_crc32"))


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, as rows of ``PLAN_SCHEMA``.

    Pieces ``first`` to ``first + pieces - 1`` (by rank) of a length go to as
    many sequences from ``sequence`` on, each at ``offset``.  Sequences with
    equal room are kept as ranges; a step uses up a range or finishes a
    length, so the number of steps is bounded by ``capacity``, not by the
    number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges of sequences (first, how many)
    sizes: list[int] = []  # keys of room, ascending
    plan, opened = [], 0

    def give(free: int, sequences: tuple[int, int]) -> None:
        if free and free not in room:
            bisect.insort(sizes, free)
        if free:
            room.setdefault(free, []).append(sequences)

    for length in sorted(histogram, reverse=True):
        placed, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, many = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
            else:  # open sequences, each taking as many pieces of this length as fit
                free, first = capacity, opened
                many = -(-left // (capacity // length))
                opened += many
            used = min(many, left)
            plan.append((length, placed, used, first, capacity - free))
            give(free - length, (first, used))
            if used < many:
                give(free, (first + used, many - used))
            placed, left = placed + used, left - used
    return plan


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place, without gaps from 0.

    The driver sees one count per length.  Ranks within a length come from
    counts per length and bucket, so a length that most pieces have is ranked
    by many tasks.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = staged(pieces.withColumn("_bucket", F.spark_partition_id() % buckets), "pieces")
    counts = staged(pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_best_fit(histogram, sequence_tokens), PLAN_SCHEMA)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("length", "_bucket").orderBy(*(c for c in ("ids_crc32", "start") if c in pieces.columns))
    ranked = (pieces.withColumn("_place", F.row_number().over(within) - 1)
              .join(earlier, ["length", "_bucket"]).withColumn("_rank", F.col("_earlier") + F.col("_place")))
    # a length's steps as one sorted array: the step of a piece is the last one starting at or before its rank
    steps = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "sequence", "offset"))).alias("_steps"))
    step = F.element_at(F.filter("_steps", lambda s: s["first"] <= F.col("_rank")), -1)
    return (ranked.join(F.broadcast(steps), "length").withColumn("_step", step)
            .withColumn("sequence_id", F.col("_step.sequence") + F.col("_rank") - F.col("_step.first"))
            .withColumn("offset", F.col("_step.offset"))
            .drop("_bucket", "_place", "_earlier", "_rank", "_steps", "_step"))
