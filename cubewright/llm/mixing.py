"""Mixing document sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Documents are drawn in the order of
exponential keys, -ln(u) / weight with u a hash of the id, so heavier documents
tend to come first and a rerun draws the same ones. A source whose budget
exceeds its size is taken whole as often as it fits; the order then decides what
fills the rest.

All of it is DataFrame work. Running totals come from rows sorted over the
cluster: each range of the order adds up its own rows, and only one total per
range passes through a single task, so a source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2


def running_totals(rows: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add columns holding the sum of each expression over all rows that come earlier in `order`."""
    placed = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    ranges = placed.groupBy("_range").agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_range", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}")
                                       for name in totals])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.select("*", *[F.coalesce(F.sum(value).over(within), F.lit(0)).alias(name)
                                  for name, value in totals.items()])
    out = summed.join(F.broadcast(starts), "_range")  # one row per range
    return out.select(*rows.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals])


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST) -> DataFrame:
    """Words to take from each source of (source, source_size): adds `target` and `start`.

    The sources, in code point order with null last, weigh `weights` in turn
    and divide `share` times all words. No target exceeds `most` times its
    source's size; what that leaves over goes to the others by weight. `start`
    is the size of all sources that come earlier.
    """
    ranked = running_totals(sizes, [F.col("source").asc_nulls_last()],
                            {"start": F.col("source_size"), "place": F.lit(1)})
    cycle = F.array(*[F.lit(w) for w in weights])
    weighed = ranked.withColumn("weight", F.get(cycle, (F.col("place") % len(weights)).cast("int")))
    limit = F.col("source_size") * most
    # Sources reach their limit in the order of limit over weight.
    filled = stored(running_totals(weighed.drop("place"), [limit / F.col("weight"), F.col("source").asc_nulls_last()],
                                   {"limits": limit, "weights": F.col("weight")}))
    words, weight = filled.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    full = F.col("weight") * (F.lit(share * words) - F.col("limits")) >= limit * (F.lit(weight) - F.col("weights"))
    held, held_weight = filled.where(full).agg(F.coalesce(F.sum(limit), F.lit(0)),
                                               F.coalesce(F.sum("weight"), F.lit(0))).first()
    each = (share * words - held) / max(weight - held_weight, 1)
    return filled.select("source", "source_size", "start",
                         F.when(full, limit.cast("double")).otherwise(F.col("weight") * F.lit(each)).alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST, seed: int = 7) -> DataFrame:
    """How many words to take from each document so that the sources meet their targets.

    `quality` holds one positive weight per id, (id, weight); documents without
    one weigh 1. Returns one row per document: the id, `source`, `size` (its
    words), `source_size`, `target` (of its source) and `taken`: its size once
    per whole round over the source, and once more while the rest of the target
    lasts. The document at which it runs out is taken up to that word.

    A null or empty text has size 0 and nothing is taken of it. Documents
    without a source form a source of their own; one without an id is drawn
    like any other. Rows that repeat an id are separate documents. Other
    columns are not read, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        given = quality.toDF("id", "weight").where("weight > 0").groupBy("id").agg(F.max("weight").alias("weight"))
        rows = rows.join(given, "id", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    # 53 bits of the hash, moved off both ends of (0, 1).
    u = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(2**53)
    keyed = rows.withColumn("key", -F.log(u) / F.col("weight")).drop("weight")
    drawn = running_totals(keyed, [F.col("source").asc_nulls_last(), F.col("key"), F.col("id"), F.col("size")],
                           {"before": F.col("size")})
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "its_source")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - rounds * F.col("source_size")).cast("long") - (F.col("before") - F.col("start"))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return (drawn.join(targets, F.col("source").eqNullSafe(F.col("its_source")))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus itself: (id, copy, text), each text as often as `mix` takes it.

    `copy` counts from 1. The last copy of a document that is taken in part
    ends after its last word taken. Needs ids that do not repeat.
    """
    plan = mix.where("taken > 0").select(
        F.col(id_col).alias("id"), F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy"),
        "size", "taken")
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.ltrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    left_over = F.element_at(F.split(text, r"[\x20\x09-\x0D]+", words + 1), -1)
    cut = F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(left_over)), F.lit(" \t\n\x0b\f\r"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(plan, "id").select(
        F.col("id").alias(id_col), "copy", F.when(words < F.col("size"), cut).otherwise(F.col("text")).alias(text_col))
