"""Document fingerprints by consistent weighted sampling, in DataFrame operations only.

A document is a bag of terms, here each word with the word after it, weighted by
how often it occurs.  Each of ``SAMPLES`` samples picks one term with a weight
level, by gamma-distributed draws that depend on the term alone, so two
documents pick the same with a probability equal to their generalised Jaccard
similarity: the sum of smaller weights over the sum of larger ones.

The draws come from a fixed table, looked up by the term's hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.landed import table_path

SAMPLES = 64

#: Rows of the table of draws.  It is the same size whatever the corpus, about 8 MB, and broadcast.
DRAWS = 4096

#: Documents are laid out in cells of this many consecutive ids.
CELL_IDS = 1024

#: Most partitions asked for, however many cells there are.
MOST_PARTITIONS = 20_000


def _uniform(*key: Column) -> Column:
    """A number strictly between 0 and 1 that depends on ``key`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def _gamma(slot: Column, sample: Column, name: str) -> Column:
    """A draw from the gamma distribution with shape 2 and scale 1."""
    return -F.log(_uniform(slot, sample, F.lit(name), F.lit(1)) * _uniform(slot, sample, F.lit(name), F.lit(2)))


def _order(step: Column, draw: Column, shift: Column, level: Column) -> Column:
    """The rank of a term at its level, between -64 and 63, in the upper half of a number."""
    rank = draw - step * (level - shift + 1)
    return F.shiftleft(((rank + 64) * float(1 << 24)).cast("long"), 32)


def draws(spark: SparkSession) -> DataFrame:
    """``(slot, steps, levels, shifts, singles)``: for each slot an array of ``SAMPLES`` draws of each kind.

    ``singles`` are the ranks of terms that occur once.  Their level is 0, so they depend on the draws alone.
    """
    slot, samples = F.col("id"), F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    single = F.transform(samples, lambda k: _order(F.get("steps", k), F.get("levels", k), F.get("shifts", k), F.lit(0).cast("long")))
    return spark.range(DRAWS).select(
        slot.alias("slot"),
        F.transform(samples, lambda k: _gamma(slot, k, "step")).alias("steps"),
        F.transform(samples, lambda k: F.log(_gamma(slot, k, "level"))).alias("levels"),
        F.transform(samples, lambda k: _uniform(slot, k, F.lit("shift"))).alias("shifts"),
    ).withColumn("singles", single)


def _terms(text: Column) -> Column:
    """Hashes of each word with the word after it; the last word stands alone."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` and ``samples``, an array of ``SAMPLES`` 16-bit values, for each text with a word.

    ``keys`` identify a row.  Rows should be partitioned by a subset of them
    beforehand; then nothing is shuffled here.
    """
    counted = texts.select(*keys, F.explode(_terms(F.col(text_column))).alias("term")).groupBy(*keys, "term")
    counted = counted.agg(F.log(F.count("*")).alias("log_weight"))
    drawn = counted.select("*", F.pmod("term", F.lit(DRAWS)).alias("slot"), F.shiftrightunsigned("term", 32).alias("name")).join(F.broadcast(draws(texts.sparkSession)), "slot")

    def pick(k: int) -> Column:
        step, shift = F.get("steps", F.lit(k)), F.get("shifts", F.lit(k))
        level = F.floor(F.col("log_weight") / step + shift)
        # The rank in the upper half and the picked term and level in the lower one: the minimum brings both.
        # The odd factor keeps the levels of one term apart in the 16 bits that are used.
        several = _order(step, F.get("levels", F.lit(k)), shift, level).bitwiseOR(F.col("name").bitwiseXOR(level * 40503))
        single = F.get("singles", F.lit(k)).bitwiseOR(F.col("name"))
        return F.min(F.when(F.col("log_weight") == 0, single).otherwise(several))

    picked = drawn.groupBy(*keys).agg(*[pick(k).alias(f"s{k}") for k in range(SAMPLES)])
    return picked.select(*keys, F.array(*[F.col(f"s{k}").bitwiseAND(F.lit(0xFFFF)) for k in range(SAMPLES)]).alias("samples"))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, four a sample; that of a text without words is all dashes."""
    digits = F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 4, "0")), "")
    return F.coalesce(digits, F.lit("-" * 4 * SAMPLES))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal samples; texts without words equal each other and nothing else."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same))
    return F.when(left.isNull() & right.isNull(), 1.0).when(left.isNull() | right.isNull(), 0.0).otherwise(equal / F.lit(SAMPLES))


def _cell_starts(docs: DataFrame) -> DataFrame:
    """``(doc_id, before)``: the first document of each cell, and the last cell that has documents before it.

    The first document of all follows the last cell.  Stored, so that Spark knows its size when it joins.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "cell-starts")
    cells = docs.groupBy("cell").agg(F.min("doc_id").alias("doc_id"))
    cells.repartitionByRange("cell").withColumn("part", F.spark_partition_id()).write.mode("overwrite").parquet(f"{path}/ranges")
    ranges = spark.read.parquet(f"{path}/ranges")
    # One row per range; the only window over all of them.
    parts = ranges.groupBy("part").agg(F.max("cell").alias("end"))
    all_parts = Window.orderBy("part")
    last = F.max("end").over(Window.partitionBy())
    parts = parts.select("part", F.coalesce(F.lag("end").over(all_parts), last).alias("end_before"))
    before = F.coalesce(F.lag("cell").over(Window.partitionBy("part").orderBy("cell")), F.col("end_before"))
    ranges.join(parts, "part").select("doc_id", before.alias("before")).write.mode("overwrite").parquet(f"{path}/starts")
    return spark.read.parquet(f"{path}/starts")


def with_next(docs: DataFrame) -> DataFrame:
    """``(cell, guest, doc_id, text, next_text)`` in partitions of whole cells.

    Each cell also holds the document after its last one, as a guest, so that
    the next text is found without sorting the whole table in one place.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    docs = docs.withColumn("cell", F.floor(F.col("doc_id") / CELL_IDS))
    starts = _cell_starts(docs.select("doc_id", "cell"))
    settings = docs.sparkSession.conf
    partitions = max(int(settings.get("spark.sql.shuffle.partitions")), min(starts.count(), MOST_PARTITIONS))
    own, guest = F.struct("cell", F.lit(False).alias("guest")), F.struct(F.col("before").alias("cell"), F.lit(True).alias("guest"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, guest))
    placed = docs.join(starts, "doc_id", "left").select("doc_id", "text", F.explode(places).alias("place"))
    # Without null keys both uses of these rows have the same plan, so Spark shuffles the texts once for both.
    placed = placed.select("place.cell", "place.guest", "doc_id", "text").filter("cell is not null and guest is not null").repartition(partitions, "cell")
    in_order = Window.partitionBy("cell").orderBy("guest", "doc_id")
    return placed.withColumn("next_text", F.lead("text").over(in_order))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it and its neighbour, and compare them.

    The edited text ends in the beginning of the next document's text instead of
    its own last quarter.  A null text counts as empty.  Document ids must be unique;
    rows without one are left out.
    """
    rows = with_next(docs)
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    rows = rows.select("cell", "guest", "doc_id", "text", edited.alias("edited"))
    versions = rows.select(
        "cell", "guest", "doc_id", F.posexplode(F.when(F.col("guest"), F.array("text")).otherwise(F.array("text", "edited"))).alias("version", "text")
    )
    keys = ["cell", "guest", "doc_id"]
    prints = fingerprints(versions, [*keys, "version"])
    both = prints.groupBy(*keys).agg(*[F.max(F.when(F.col("version") == v, F.col("samples"))).alias(name) for v, name in enumerate(("own", "other"))])
    facts = rows.select(*keys, F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    following = F.lead("own").over(Window.partitionBy("cell").orderBy("guest", "doc_id"))
    return (
        facts.join(both, keys, "left")
        .withColumn("following", following)
        .filter(~F.col("guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("own")).alias("fingerprint"),
            as_text(F.col("other")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("other")).alias("near_edited"),
            likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how near each is to an edit of it and to the next one."""
    return compare_with_edits(spark.read.parquet(table_path(data_dir, "documents")))
