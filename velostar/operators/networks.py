"""The network catalogue: one JSON document listing every bike-share network.

Operators here parse the fetched documents, build the network dimension
for the countries the jobs serve, and track how the catalogue changes from
one fetch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.payload import parsed_once
from .common import latest_per_key

# Countries whose networks are polled (ISO codes, compared case-sensitively).
SERVED_COUNTRIES = ("US", "GB", "CA")

DESCRIPTION = ["network_name", "latitude", "longitude", "city", "country", "company"]


def successful_documents(catalog: DataFrame) -> DataFrame:
    """Fetches with status 200 whose body is an object holding a ``networks`` array."""
    parsed = parsed_once(catalog.where(F.col("status") == 200), ["doc_id", "fetched_at"],
                         F.col("body"), schemas.CATALOG_SCHEMA, "doc")
    return parsed.where(F.col("doc.networks").isNotNull())


def _network_columns(n: str = "n") -> list:
    company = F.col(f"{n}.company")
    return [
        F.col(f"{n}.id").alias("network_id"),
        F.col(f"{n}.name").alias("network_name"),
        F.col(f"{n}.location.latitude").alias("latitude"),
        F.col(f"{n}.location.longitude").alias("longitude"),
        F.col(f"{n}.location.city").alias("city"),
        F.col(f"{n}.location.country").alias("country"),
        F.get(company, 0).alias("company"),
    ]


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One typed row per listed network of every successful fetch, all countries kept."""
    docs = successful_documents(catalog)
    exploded = docs.select("doc_id", "fetched_at",
                           F.posexplode("doc.networks").alias("pos", "n"))
    company = F.col("n.company")
    return exploded.select(
        "doc_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        *_network_columns(),
        F.when(company.isNotNull(), F.size(company)).cast("int").alias("company_count"),
    )


def latest_document(catalog: DataFrame) -> DataFrame:
    """The successful fetch with the greatest ``fetched_at`` (then ``doc_id``)."""
    docs = successful_documents(catalog)
    best = docs.agg(F.max_by(F.struct("doc_id", "fetched_at", "doc"),
                             F.struct("fetched_at", "doc_id")).alias("d"))
    return best.select("d.doc_id", "d.fetched_at", "d.doc").where(F.col("doc_id").isNotNull())


def network_dimension(catalog: DataFrame, countries=SERVED_COUNTRIES) -> DataFrame:
    """``dim_bike_networks``: served networks of the latest catalogue, one row per id.

    An entry without location or id is dropped, never an error; when an id
    is listed twice its first occurrence in the array wins.
    """
    doc = latest_document(catalog)
    entries = doc.select(F.posexplode("doc.networks").alias("pos", "n"))
    served = entries.where(F.col("n.location").isNotNull() & F.col("n.id").isNotNull()
                           & F.col("n.location.country").isin(*countries))
    rows = served.select("pos", *_network_columns())
    return latest_per_key(rows, ["network_id"], [F.col("pos")],
                          schemas.columns(schemas.DIM_BIKE_NETWORKS), latest=False)


def network_ids(dim_networks: DataFrame) -> DataFrame:
    return dim_networks.where(F.col("network_id").isNotNull()).select("network_id").distinct()


def _document_sequence(catalog: DataFrame) -> DataFrame:
    """Successful documents numbered in fetch order, with their predecessor.

    The catalogue is fetched about once a day, so the sequence is small; the
    un-partitioned window over it touches one row per document.
    """
    docs = successful_documents(catalog).select("doc_id", "fetched_at")
    w = Window.orderBy("fetched_at", "doc_id")
    return (docs.withColumn("doc_index", F.row_number().over(w))
            .withColumn("prev_doc_id", F.lag("doc_id").over(w)))


def _listed_networks(catalog: DataFrame) -> DataFrame:
    """Per (document, network id) its first listing; null ids ignored."""
    flat = flatten_catalog(catalog).where(F.col("network_id").isNotNull())
    return latest_per_key(flat, ["doc_id", "network_id"], [F.col("pos")],
                          ["doc_id", "fetched_at", "network_id", *DESCRIPTION], latest=False)


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Networks added, removed, renamed, relocated or with changed operator between fetches."""
    seq = _document_sequence(catalog)
    listed = _listed_networks(catalog)
    pairs = seq.where(F.col("prev_doc_id").isNotNull()).select("doc_id", "prev_doc_id")
    cur = listed.join(pairs, "doc_id").select(
        "doc_id", "prev_doc_id", "network_id", *[F.col(c).alias(f"c_{c}") for c in DESCRIPTION],
        F.lit(True).alias("in_cur"))
    prev = (listed.withColumnRenamed("doc_id", "prev_doc_id")
            .join(pairs, "prev_doc_id")
            .select("doc_id", "prev_doc_id", "network_id",
                    *[F.col(c).alias(f"p_{c}") for c in DESCRIPTION], F.lit(True).alias("in_prev")))
    both = cur.join(prev, ["doc_id", "prev_doc_id", "network_id"], "full_outer")

    def differs(*cols: str):
        cond = F.lit(False)
        for c in cols:
            cond = cond | ~F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}"))
        return cond

    present = F.col("in_cur").isNotNull() & F.col("in_prev").isNotNull()
    changes = F.array_compact(F.array(
        F.when(F.col("in_prev").isNull(), F.lit("added")),
        F.when(F.col("in_cur").isNull(), F.lit("removed")),
        F.when(present & differs("network_name"), F.lit("renamed")),
        F.when(present & differs("latitude", "longitude", "city", "country"), F.lit("relocated")),
        F.when(present & differs("company"), F.lit("company_changed")),
    ))
    return both.select("doc_id", "prev_doc_id", "network_id",
                       F.explode(changes).alias("change"))


def network_history(catalog: DataFrame) -> DataFrame:
    """Slowly changing (type 2) history of each network's description.

    A version is a maximal run of consecutive documents listing the network
    with the same description; it is valid until the first later document
    in which the network differs or is absent.
    """
    seq = _document_sequence(catalog)
    listed = _listed_networks(catalog).join(seq.select("doc_id", "doc_index"), "doc_id")
    w = Window.partitionBy("network_id").orderBy("doc_index")
    desc = F.struct(*DESCRIPTION)
    prev_desc = F.lag(desc).over(w)
    prev_index = F.lag("doc_index").over(w)
    starts = (listed.withColumn("new_version",
                                (prev_index.isNull() | (prev_index != F.col("doc_index") - 1)
                                 | ~prev_desc.eqNullSafe(desc)).cast("int"))
              .withColumn("version", F.sum("new_version").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    versions = starts.groupBy("network_id", "version").agg(
        F.min_by(desc, F.col("doc_index")).alias("d"),
        F.min("fetched_at").alias("valid_from"),
        F.max("doc_index").alias("last_index"))
    following = seq.select((F.col("doc_index") - 1).alias("last_index"),
                           F.col("fetched_at").alias("valid_to"))
    out = versions.join(following, "last_index", "left")
    return out.select("network_id", *[F.col(f"d.{c}").alias(c) for c in DESCRIPTION],
                      "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
