"""Packing of tokenised documents into training sequences of one length with little padding.

Documents are cut into pieces of at most a sequence. A histogram of the pieces' lengths, which has the same size for any
corpus, is solved as a cutting-stock problem on the driver; its patterns are then handed out to the pieces by their rank
among those of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.cutting import cutting_patterns
from strata.llm.tables import bound_batches, read_table
from strata.llm.vocabularies import byte_level_encoding, encode
from strata.session import cut_lineage

#: Lengths are rounded up to this many tokens for the patterns.
STEP = 8
#: Ranks are counted in this many parts at least, and in parts of about so many pieces.
PARTS, PART_ROWS = 64, 1_000_000

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def document_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Token counts and checksums of documents cut into pieces of ``length`` tokens and a rest.

    ``tokenizer`` is the path of a byte-level BPE file (JSON), readable on every executor; ``end_id`` follows each text.
    """
    bound_batches(docs)
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(encoding, text.as_py() or "").astype("<u4")
                data = ids.tobytes() + end_id.to_bytes(4, "little")
                for start in range(0, len(ids) + 1, length):
                    piece = data[4 * start:4 * (start + length)]
                    found.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids) + 1))
            columns = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every token of every document in one sequence of at most ``length`` tokens.

    Returns a row per piece of a document: doc_id, start (tokens of its document before it), length, ids_crc32 (checksum
    of its ids as little-endian 32-bit values), doc_tokens (with the end id), sequence_id and offset in the sequence.
    Null texts count as empty and have the end id only. Every row is packed, also where a doc_id is null or repeated.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(document_pieces(docs, tokenizer, length, end_id).withColumn("width", F.ceil(F.col("length") / STEP)))
    demand = {r["width"]: r["count"] for r in pieces.groupBy("width").count().collect()}

    slots, sequences, ranks = [], 0, dict.fromkeys(demand, 0)
    for counts, times in cutting_patterns(demand, length // STEP):
        for width, copies in counts.items():
            slots.append((width, ranks[width], ranks[width] + copies * times, sequences, copies))
            ranks[width] += copies * times
        sequences += times
    slots = F.broadcast(spark.createDataFrame(slots, "width long, from_rank long, to_rank long, first_sequence long, copies long"))

    parts = max(PARTS, sum(demand.values()) // PART_ROWS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("width").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("width", "part").count().select(
        "width", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("width", "part").orderBy("doc_id", "start", "ids_crc32"))
    ranked = dealt.withColumn("in_part", in_part).join(offsets, ["width", "part"]).withColumn("rank", F.col("before") + F.col("in_part") - 1)

    placed = ranked.join(slots, "width").where("rank >= from_rank and rank < to_rank").withColumn(
        "sequence_id", F.expr("first_sequence + (rank - from_rank) div copies"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the vocabulary's folder is in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
