"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words.  Its documents stand in a random order that
depends on their ids alone; the mix repeats the whole source while the budget
allows and then takes documents in that order up to the exact word.  Where the
last pass ends is found from sums over ranges of the order, so only one range per
source is ever sorted, however large the source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.llm.storage import broadcast_up_to, stored
from pairtrend.llm.words import WORD

_RANGES = 4096
_SEED = 20240304


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order_key(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit(_SEED))


def _join_by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins tables that share only ``source``, in which nulls are equal."""
    right = right.withColumnRenamed("source", "right_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("right_source")), how).drop("right_source")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The budget of each source: ``source``, ``source_size`` and ``target``.

    ``share`` times all words are dealt out by ``weights``, which repeat over the
    sources in code point order, null last.  No target exceeds ``most`` times its
    source's size; the excess goes to the other sources by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows see one row per source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = (sources.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(most)))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level)
            # Words per unit of weight: the first level that its own source can hold.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target")))


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's last pass ends, next to its targets.

    Adds ``passes`` over the whole source, ``cut_key`` and ``cut_id`` of the
    document that the budget ends in, the ``cut_words`` it takes of that one, and its
    size, ``cut_size``.  Documents of one id count as one here.
    """
    budget = targets.withColumn(
        "passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")).withColumn(
        "rest", F.floor(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    part = F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * _RANGES).cast("int")
    rows = sizes.withColumn("part", part)
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
              .withColumn("part_start", F.coalesce(F.sum("part_size").over(running), F.lit(0))))
    ending = (_join_by_source(ranges, budget.select("source", "rest"))
              .where("part_start <= rest AND rest < part_start + part_size")
              .select("source", F.col("part").alias("end_part"), "part_start", "rest"))
    inside = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (_join_by_source(rows, ending).where("part = end_part")
            .groupBy("source", "key", "doc_id", "part_start", "rest").agg(F.sum("size").alias("size"))
            .withColumn("start", F.col("part_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .where("start <= rest AND rest < start + size")
            .select("source", F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"),
                    (F.col("rest") - F.col("start")).alias("cut_words"), F.col("size").alias("cut_size")))
    return (_join_by_source(budget, cuts, "left")
            .select("source", "source_size", "target", "passes", "cut_key", "cut_id", "cut_words", "cut_size"))


def _sized(documents: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    return documents.where("doc_id IS NOT NULL").select(
        doc_id.alias("doc_id"), F.col("source").cast("string").alias("source"),
        _words(F.col("text")).alias("size"), _order_key(doc_id).alias("key"))


def _cuts(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")
    return broadcast_up_to(stored(source_cuts(sizes, targets), "mix-cuts"), 100_000)


def _portions(cut: Callable[[str], Column], key: Column, doc_id: Column, size: Column) -> tuple[Column, Column]:
    """Whole copies of a document in the mix, and words of one more copy.

    Documents that share the id in which the budget ends take equal shares of the rest.
    """
    ahead = (key < cut("cut_key")) | ((key == cut("cut_key")) & (doc_id < cut("cut_id")))
    at_cut = (key == cut("cut_key")) & (doc_id == cut("cut_id"))
    words = F.floor(size.cast("decimal(19,0)") * cut("cut_words") / cut("cut_size")).cast("long")
    return cut("passes") + F.when(ahead, 1).otherwise(0), F.when(at_cut, words).otherwise(0)


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0) -> DataFrame:
    """How much of every document the mix takes, in the words of ``words.WORD``.

    Needs ``doc_id``, ``source`` and ``text``; null texts have no words, rows
    without an id are left out, and rows that repeat an id are separate documents.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of the
    source), ``taken`` (words, repeats counted), ``copies`` (of the whole text)
    and ``part_words`` (taken from the start of one more copy).
    """
    sizes = stored(_sized(documents), "mix-sizes")
    copies, part_words = _portions(F.col, F.col("key"), F.col("doc_id"), F.col("size"))
    return (_join_by_source(sizes, _cuts(sizes, weights, share, most))
            .withColumn("copies", copies).withColumn("part_words", part_words)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken"),
                    "copies", "part_words"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                    most: float = 2.0) -> DataFrame:
    """The documents of the mix, in the columns given: repeated, cut or left out.

    A text that the budget ends in keeps its first words, one space between them;
    ``n_chars``, where present, follows the text.  Each row is judged by itself, so rows
    that repeat an id stay separate; see ``mix`` for nulls.
    """
    cuts = _cuts(stored(_sized(documents), "mix-sizes"), weights, share, most)
    cuts = cuts.select(F.struct("*").alias("_mix_cut"))
    text, doc_id = F.col("text"), F.col("doc_id").cast("long")
    copies, part_words = _portions(lambda name: F.col("_mix_cut")[name], _order_key(doc_id), doc_id, _words(text))
    first = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), part_words.cast("int")), " ")
    texts = F.concat(F.array_repeat(text, copies.cast("int")),
                     F.when(part_words > 0, F.array(first)).otherwise(F.array().cast("array<string>")))
    out = (documents.where("doc_id IS NOT NULL")
           .join(cuts, F.col("source").cast("string").eqNullSafe(F.col("_mix_cut.source")))
           .withColumn("text", F.explode(texts)))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{name}`") for name in documents.columns])
