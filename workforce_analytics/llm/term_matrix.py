"""Sparse document-term matrix of a corpus, in shards of compressed sparse rows.

1. Tasks cut their documents into shards of about ``SHARD_BYTES`` of text and
   code each shard's words by a dictionary of its own.
2. The words of these dictionaries are dealt by hash, as one string for each
   shard and part, parted by spaces.  Each part numbers its words, which makes the corpus
   dictionary.
3. The numbers go back to the shards, whose codes become rows of (word id, count).

A word travels once per shard that holds it, not once per occurrence, so no
key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.session import fresh_work_dir

SHARD_BYTES = 4 << 20
# Shards of one task are numbered from a multiple of this.
SHARDS_PER_TASK = 1 << 32
# Stored shards and words are needed until the matrix is read, and stay small in this form.
COMPRESSION = "zstd"
# Parquet readers hold a whole row group of arrays in memory, so stored row groups have few shards.
SHARDS_PER_ROW_GROUP = 4
# Words are numbered in this many parts, one after another in each task, which holds the words of one part only.
WORD_PARTS = 1024


def _list_of(values: pa.Array) -> pa.Array:
    """One list that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _shard(number: int, texts: pa.Array, rows: pa.Array, parts: int) -> list[pa.Array]:
    """Words are parted by ASCII white space; splitting leaves empty strings at the ends of a text, which are no words."""
    pieces = pc.ascii_split_whitespace(texts)
    words, sizes = pieces.flatten(), pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(words), 0)
    document = np.repeat(np.arange(len(texts)), sizes)[filled.to_numpy(zero_copy_only=False)]
    lengths = np.bincount(document, minlength=len(texts)).astype(np.int32)
    coded = words.filter(filled).dictionary_encode()
    # The shard's dictionary is put in the order of the parts that its words are dealt to.
    part = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    ends = np.append(0, np.cumsum(np.bincount(part.astype(np.int64), minlength=parts)))
    dealt = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), coded.dictionary.take(pa.array(order))), " ")
    codes = place[coded.indices.to_numpy()]
    return [pa.array([number], pa.int64()), *map(_list_of, (rows, pa.array(lengths), pa.array(codes), dealt))]


def coded_shards(docs: DataFrame, parts: int) -> DataFrame:
    """``(shard, rows, lengths, codes, words)`` from ``(text, row)``.

    ``codes`` are the words of all the shard's documents one after another,
    as places in its dictionary; ``lengths`` are the documents' word counts.
    ``words`` is that dictionary, as one string for each of ``parts``.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * SHARDS_PER_TASK
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // SHARD_BYTES)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
                if end > start:
                    size = end - start
                    arrays = _shard(number, texts.slice(start, size), batch.column(1).slice(start, size), parts)
                    yield pa.RecordBatch.from_arrays(arrays, ["shard", "rows", "lengths", "codes", "words"])
                    number += 1

    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("rows", T.ArrayType(docs.schema["row"].dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())), T.StructField("codes", T.ArrayType(T.IntegerType())),
        T.StructField("words", T.ArrayType(T.StringType())),
    ])
    return docs.select("text", "row").mapInArrow(split, schema)


def numbered_words(dealt: DataFrame) -> DataFrame:
    """``(holder, part, numbers, first, added)`` from ``(holder, part, words)``.

    ``words`` and ``added`` are words parted by spaces, or empty.  Words of one part are numbered as they come.  ``added`` holds the words
    that had no number before this row, whose numbers count up from
    ``first``.  A task takes its parts one by one and keeps the distinct
    words of the present one only.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, seen = -1, {}
        for batch in batches:
            numbers, firsts, added = [], [], []
            for part, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if part != present:
                    present, seen = part, {}
                firsts.append(len(seen))
                words = text.split(" ") if text else []
                numbers.append([seen.setdefault(word, len(seen)) for word in words])
                added.append(" ".join([word for word, n in zip(words, numbers[-1]) if n >= firsts[-1]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(numbers, pa.list_(pa.int32())), pa.array(firsts, pa.int32()),
                 pa.array(added, pa.string())], ["holder", "part", "numbers", "first", "added"])

    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(
        number, "holder long, part int, numbers array<int>, first int, added string")


def _compressed_rows(parts: int, shard: pa.Table, columns: pa.Table) -> pa.Table:
    """Looks up the word ids, sorts those of each document and counts equal ones."""
    columns = columns.sort_by("part")
    numbers = columns["numbers"].combine_chunks()
    part = np.repeat(columns["part"].to_numpy(), pc.list_value_length(numbers).to_numpy())
    ids = (numbers.flatten().to_numpy() * np.int64(parts) + part)[shard["codes"].combine_chunks().flatten().to_numpy()]
    lengths = shard["lengths"].combine_chunks().flatten().to_numpy()
    document = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((ids, document))
    ids, document = ids[order], document[order]
    first = np.ones(len(ids), bool)
    first[1:] = (ids[1:] != ids[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(first)
    starts = np.append(0, np.cumsum(np.bincount(document[at], minlength=len(lengths)))).astype(np.int32)
    counts = np.diff(np.append(at, len(ids))).astype(np.int32)
    lists = map(_list_of, (pa.array(starts), pa.array(ids[at]), pa.array(counts)))
    return pa.table([shard["shard"], shard["rows"], *lists], ["shard", "rows", "starts", "word_ids", "counts"])


def document_terms(docs: DataFrame, row: Column) -> tuple[DataFrame, DataFrame]:
    """The matrix ``(shard, rows, starts, word_ids, counts)`` and its dictionary ``(word, word_id)``.

    ``row`` is kept for each document: ``rows[i]`` belongs to the matrix row
    whose entries are ``word_ids`` and ``counts`` from ``starts[i]`` up to
    ``starts[i + 1]``.  Documents need no unique ids.  NULL and blank texts
    have empty rows.  Word ids are unique, but not consecutive.  Shards and
    dictionary are stored in the work folder: texts are read once, and a
    repeated task cannot number words anew.
    """
    spark = docs.sparkSession
    work, parts = fresh_work_dir(spark, "document-terms"), WORD_PARTS
    coded_shards(docs.select("text", row.alias("row")), parts).write.option(
        "parquet.block.row.count.limit", SHARDS_PER_ROW_GROUP).parquet(f"{work}/shards", compression=COMPRESSION)
    shards = spark.read.parquet(f"{work}/shards")
    dealt = shards.select(F.col("shard").alias("holder"), F.posexplode("words").alias("part", "words"))
    numbered_words(dealt).write.parquet(f"{work}/words", compression=COMPRESSION)
    words = spark.read.parquet(f"{work}/words")
    added = words.where("added != ''").select("part", "first", F.posexplode(F.split("added", " ")).alias("place", "word"))
    dictionary = added.select(
        "word", ((F.col("first") + F.col("place")).cast("long") * parts + F.col("part")).alias("word_id"))
    coded = shards.select("shard", "rows", "lengths", "codes")
    long_list, int_list = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
    schema = T.StructType([
        coded.schema["shard"], coded.schema["rows"], T.StructField("starts", int_list),
        T.StructField("word_ids", long_list), T.StructField("counts", int_list),
    ])

    def compressed(shard: pa.Table, columns: pa.Table) -> pa.Table:
        return _compressed_rows(parts, shard, columns)

    columns = words.select("holder", "part", "numbers")
    matrix = coded.groupBy("shard").cogroup(columns.groupBy("holder")).applyInArrow(compressed, schema)
    return matrix, dictionary


def row_sums(matrix: DataFrame) -> DataFrame:
    """``(row, words, distinct_words)``: the sum and the number of the entries of every matrix row."""
    def entries(i: Column) -> Column:
        start, size = F.get("starts", i), F.get("starts", i + 1) - F.get("starts", i)
        total = F.aggregate(F.slice("counts", start + 1, size), F.lit(0).cast("long"), lambda a, b: a + b)
        return F.struct(F.get("rows", i).alias("row"), total.alias("words"), size.cast("long").alias("distinct_words"))

    numbers = F.sequence(F.lit(0), F.size("rows") - 1)
    return matrix.select(F.explode(F.transform(numbers, entries)).alias("entry")).select("entry.*")
