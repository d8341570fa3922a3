"""Pack documents into sequences whose lengths are powers of two.

A document of ``n`` tokens is cut by the binary form of ``n``: as many
longest pieces as fit, then one piece for each remaining bit. Every piece is
a sequence of its own, so no sequence crosses documents and none is padded.
Training reads one length at a time, with more sequences to a batch the
shorter they are (``write_buckets``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.common import documents
from wayline.llm.tokens import WordTokenizer, tokenizer_path
from wayline.llm.words import slices

MAX_LENGTH = 2048
END_ID = 1
FIELDS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cuts(tokens: np.ndarray, longest: int = MAX_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents with these token counts: document, start, length."""
    whole = tokens // longest
    lengths = [(np.repeat(np.arange(len(tokens)), whole), np.full(whole.sum(), longest))]
    for bit in range(longest.bit_length() - 2, -1, -1):
        having = np.flatnonzero(tokens >> bit & 1)
        lengths.append((having, np.full(len(having), 1 << bit)))
    document, length = (np.concatenate(part) for part in zip(*lengths))
    order = np.argsort(document, kind="stable")
    document, length = document[order], length[order]
    before = np.cumsum(length) - length
    first = np.concatenate([[0], np.cumsum(tokens)])[document]
    return document, before - first, length


def packed(docs: DataFrame, tokenizer: str | None = None, longest: int = MAX_LENGTH, with_ids: bool = True) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, ``with_ids``, the sequence's ``input_ids``.

    ``longest`` is a power of two. A null text is empty: its one token is the
    end. Repeated rows are packed once each, and a null id stays null.
    ``sequence_id`` is unique within a result, and ``offset`` is always 0.
    """
    path = tokenizer or tokenizer_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(path)
        for rows in slices(batches):
            ids, offsets = encoder.encode(rows.column("text"), END_ID)
            tokens = np.diff(offsets)
            document, start, length = cuts(tokens, longest)
            begin = offsets[document] + start
            ids = ids.astype("<u4")
            pieces = [ids[a:b] for a, b in zip(begin, begin + length)]
            columns = {
                "doc_id": rows.column("doc_id").take(pa.array(document)),
                "start": start,
                "length": length,
                "ids_crc32": np.fromiter((zlib.crc32(p) for p in pieces), np.int64, len(pieces)),
                "doc_tokens": tokens[document],
            }
            if with_ids:
                # pieces follow each other in document order, as the ids do
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns["input_ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    cut = docs.select("doc_id", "text").mapInArrow(pack, FIELDS + ", input_ids array<int>" * with_ids)
    return cut.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to one folder per length under ``path``."""
    sequences.write.partitionBy("length").parquet(path)


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed(documents(spark, folder), with_ids=False)
