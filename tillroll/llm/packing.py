"""Packs documents into training sequences by powers of two.

A document's tokens, with an end token, are cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then the binary digits of what is left.  Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding.  Pieces of equal length form a bucket, from which batches
of one shape are drawn.

Nulls: a null text has the end token alone.  Repeated rows are packed each for themselves.  An empty table
gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table

#: How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file of ranks; the id after the last rank is the end-of-text mark."""
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def power_of_two_pieces(n: int, longest: int) -> list[int]:
    """Lengths that add up to n: the longest as often as it fits, then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, ranks_file: str, longest: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per sequence: id, start (the document's tokens before it), length (its bucket), tokens (unsigned
    32-bit little-endian ids), doc_tokens (all tokens of the document) and sequence_id.

    Documents are tokenized where they are read; nothing is shuffled.  longest must be a power of two."""
    if longest & (longest - 1):
        raise ValueError(f"{longest} is no power of two")
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_file).encode_to_numpy
        for b in batches:
            for at in range(0, b.num_rows, 256):
                rows, starts, lengths, tokens, totals = [], [], [], [], []
                for row, text in enumerate(b.column(1).slice(at, 256).to_pylist(), at):
                    ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                    start, data = 0, ids.tobytes()
                    for n in power_of_two_pieces(len(ids), longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(n)
                        tokens.append(data[4 * start:4 * (start + n)])
                        totals.append(len(ids))
                        start += n
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(rows)), pa.array(starts), pa.array(lengths), pa.array(tokens, pa.binary()),
                     pa.array(totals)], ["id", "start", "length", "tokens", "doc_tokens"])

    schema = f"id {dict(chosen.dtypes)['id']}, start long, length long, tokens binary, doc_tokens long"
    return chosen.mapInArrow(run, schema).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length."""
    sequences.write.partitionBy("length").parquet(path)


def default_ranks_file() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names; every machine must have it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its tokens."""
    return pack(read_table(spark, tables_dir, "documents"), default_ranks_file()).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
