"""Removing lines that many documents share.

Every line is hashed under its key: the line without white space at its ends,
A-Z in lower case.  Counting the documents of each hash finds the common lines;
their places go back to the documents, which are put together again without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pairtrend.llm.storage import broadcast_up_to, id_and_text, stored
from pairtrend.llm.words import slices

_WHITE = b" \t\n\x0b\x0c\r"
_PLACES, _TEXT_KEY = "_dropped_places", "_text_key"


def line_keys(documents: DataFrame, least_chars: int = 20) -> DataFrame:
    """``doc_id``, ``text_key``, ``place``, 128-bit ``high``/``low`` hash and ``first`` of
    the lines whose keys have at least ``least_chars`` code points.

    ``text_key`` tells texts of one id apart.  ``first`` is 1 where a key occurs for the
    first time in its document, else 0.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, places, highs, lows, firsts = [], [], [], [], []
            for row, text in enumerate(
                    batch.column("text").cast(pa.binary()).to_pylist()):
                seen = set()
                for place, line in enumerate((text or b"").split(b"\n")):
                    line = line.strip(_WHITE)
                    if len(line) < least_chars or (
                            not line.isascii() and len(line.decode("utf-8", "replace")) < least_chars):
                        continue
                    value = xxhash.xxh3_128_intdigest(line.lower())
                    rows.append(row)
                    places.append(place)
                    highs.append((value >> 64) - (1 << 63))
                    lows.append((value & ((1 << 64) - 1)) - (1 << 63))
                    firsts.append(int(value not in seen))
                    seen.add(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int32())),
                 batch.column("text_key").take(pa.array(rows, pa.int32())), pa.array(places, pa.int32()), pa.array(highs, pa.int64()),
                 pa.array(lows, pa.int64()), pa.array(firsts, pa.int32())],
                ["doc_id", "text_key", "place", "high", "low", "first"])

    return (id_and_text(documents).withColumn("text_key", F.xxhash64("text"))
            .mapInArrow(hashed, "doc_id long, text_key long, place int, high long, low long, first int"))


def without_common_lines(documents: DataFrame, least_documents: int = 3, least_chars: int = 20) -> DataFrame:
    """``documents`` without the lines that at least ``least_documents`` of them hold.

    The document with the largest id that holds such a line keeps it.  All other
    lines stay, joined by line feeds; other columns stay as they are, but for
    ``n_chars``, which follows the text.  Adds ``n_lines`` (before) and
    ``n_dropped``.  A null or empty text is one empty line.  Rows without an id
    are left out; rows that repeat an id count as documents of their own.
    """
    keys = stored(line_keys(documents, least_chars), "line-keys")
    common = (keys.groupBy("high", "low").agg(F.sum("first").alias("documents"), F.max("doc_id").alias("last_id"))
              .where(F.col("documents") >= least_documents).drop("documents"))
    common = broadcast_up_to(stored(common, "common-lines"))
    dropped = (keys.join(common, ["high", "low"]).where("doc_id < last_id")
               .groupBy("doc_id", F.col("text_key").alias(_TEXT_KEY)).agg(F.collect_set("place").alias(_PLACES)))
    kept = documents.where("doc_id IS NOT NULL").drop("n_lines", "n_dropped")
    schema = StructType([StructField(f.name, StringType() if f.name == "text" else f.dataType)
                         for f in kept.schema] + [StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, before, after = [], [], []
            for text, places in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    batch.column(_PLACES).to_pylist()):
                lines = (text or b"").split(b"\n")
                before.append(len(lines))
                if places:
                    gone = set(places)
                    lines = [line for place, line in enumerate(lines) if place not in gone]
                    text = b"\n".join(lines)
                after.append(len(lines))
                texts.append(text or b"")
            columns = dict(zip(batch.schema.names, batch.columns))
            del columns[_PLACES]
            columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pc.utf8_length(columns["text"]).cast(columns["n_chars"].type)
            columns["n_lines"] = pa.array(before, pa.int64())
            columns["n_dropped"] = pc.subtract(columns["n_lines"], pa.array(after, pa.int64()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return (kept.withColumn("text", F.col("text").cast("string"))
            .withColumn(_TEXT_KEY, F.xxhash64("text"))
            .join(dropped, ["doc_id", _TEXT_KEY], "left").select(*kept.columns, _PLACES).mapInArrow(put_together, schema))
