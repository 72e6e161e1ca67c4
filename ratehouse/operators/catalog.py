"""Currency catalogs: conform landed catalog documents and merge them into the dimension.

A catalog body is a JSON object whose ``response`` list holds currency
records.  Records are conformed to the ten dimension columns with a declared
schema (missing keys and JSON nulls become NULL, other keys are dropped, text
is kept exactly).  The dimension is replaced per id by the newest usable
catalog, after checking that the catalog repeats no id and no non-null short
code; the merged dimension is staged before it overwrites the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.functions.json import catalog_records as records_of
from ratehouse.functions.json import is_json_object
from ratehouse.sources.warehouse import Warehouse

DIM_COLUMNS = [f.name for f in schemas.DIM_CURRENCY.fields]


class CatalogError(ValueError):
    """Raised when a catalog would break the dimension's keys; nothing is written."""


def catalog_records(catalogs: DataFrame) -> DataFrame:
    """One conformed record per element of each catalog's ``response`` list."""
    return (catalogs.select("fetch_id", F.posexplode(records_of(F.col("body"))).alias("ord", "r"))
            .select("fetch_id", F.col("ord").cast("int").alias("ord"),
                    F.col("r.id").alias("currency_id"),
                    *[F.col(f"r.{c}").alias(c) for c in DIM_COLUMNS[1:]]))


def unparseable_catalogs(catalogs: DataFrame) -> DataFrame:
    """Catalog rows whose body is not a JSON object (for counting and alerting)."""
    return catalogs.where(~is_json_object(F.col("body")))


def usable_catalogs(catalogs: DataFrame) -> DataFrame:
    """Catalogs whose body is an object holding a non-empty ``response`` list."""
    return catalogs.where(F.coalesce(F.size(records_of(F.col("body"))), F.lit(0)) > 0)


def newest_usable_records(catalogs: DataFrame) -> DataFrame:
    """Conformed records of the newest usable catalog (greatest fetched_at, then fetch_id)."""
    newest = (usable_catalogs(catalogs)
              .select("fetch_id", "fetched_at")
              .orderBy(F.desc("fetched_at"), F.desc("fetch_id")).limit(1)
              .select("fetch_id"))
    return catalog_records(catalogs.join(F.broadcast(newest), "fetch_id", "left_semi"))


def catalog_validation(catalogs: DataFrame) -> DataFrame:
    """Per catalog, what would stop it loading: bad JSON, no records, repeated ids or codes."""
    size = F.coalesce(F.size(records_of(F.col("body"))), F.lit(0))
    whole = (catalogs.select("fetch_id",
                             F.when(~is_json_object(F.col("body")), F.lit("bad_json"))
                             .when(size == 0, F.lit("no_records")).alias("rule"))
             .where(F.col("rule").isNotNull())
             .select("fetch_id", "rule", F.lit(None).cast("string").alias("value"),
                     F.lit(1).cast("long").alias("count")))
    records = catalog_records(catalogs)
    ids = (records.where(F.col("currency_id").isNotNull())
           .groupBy("fetch_id", F.col("currency_id").cast("string").alias("value"))
           .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
           .select("fetch_id", F.lit("repeated_id").alias("rule"), "value", "count"))
    codes = (records.where(F.col("short_code").isNotNull())
             .groupBy("fetch_id", F.col("short_code").alias("value"))
             .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
             .select("fetch_id", F.lit("repeated_short_code").alias("rule"), "value", "count"))
    return whole.unionByName(ids).unionByName(codes)


def catalog_changes(catalogs: DataFrame) -> DataFrame:
    """Currencies added, removed or changed between consecutive usable catalogs.

    Catalogs are few (about one a year), so consecutive pairs come from a
    window over one row per catalog; the record comparison is a full outer
    join on ``(catalog, currency_id)``.
    """
    order = Window.orderBy("fetched_at", "fetch_id")
    usable = usable_catalogs(catalogs).select("fetch_id", "fetched_at") \
        .withColumn("prev_fetch_id", F.lag("fetch_id").over(order))
    last_of_id = Window.partitionBy("fetch_id", "currency_id").orderBy(F.desc("ord"))
    records = (catalog_records(catalogs.join(usable.select("fetch_id"), "fetch_id", "left_semi"))
               .withColumn("k", F.row_number().over(last_of_id)).where("k = 1").drop("k", "ord"))
    pairs = usable.where(F.col("prev_fetch_id").isNotNull()).select("fetch_id", "prev_fetch_id")
    newer = records.join(pairs, "fetch_id")
    older = records.withColumnRenamed("fetch_id", "prev_fetch_id").join(pairs, "prev_fetch_id")
    others = [c for c in DIM_COLUMNS if c != "currency_id"]
    n = newer.select("fetch_id", "currency_id", *[F.col(c).alias(f"n_{c}") for c in others],
                     F.lit(True).alias("n_present"))
    o = older.select("fetch_id", "currency_id", *[F.col(c).alias(f"o_{c}") for c in others],
                     F.lit(True).alias("o_present"))
    differs = F.lit(False)
    for c in others:
        differs = differs | ~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    change = (F.when(F.col("o_present").isNull(), F.lit("added"))
              .when(F.col("n_present").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")))
    return (n.join(o, ["fetch_id", "currency_id"], "full_outer")
            .withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select("fetch_id", "currency_id", "change",
                    F.when(F.col("change") == "removed", F.col("o_short_code"))
                    .otherwise(F.col("n_short_code")).alias("short_code")))


def repeated_keys(records: DataFrame, *within: str) -> DataFrame:
    """The ids and non-null short codes that records repeat, among those alike in the columns ``within``."""
    ids = records.groupBy(*within, "currency_id").count().where("count > 1")
    codes = records.where(F.col("short_code").isNotNull()).groupBy(*within, "short_code").count().where("count > 1")
    return (ids.select(*within, F.lit("currency_id").alias("what"), F.col("currency_id").cast("string").alias("value"))
            .unionByName(codes.select(*within, F.lit("short_code").alias("what"), F.col("short_code").alias("value"))))


def validate_incoming(incoming: DataFrame) -> None:
    """Raise ``CatalogError`` if incoming records repeat an id or a non-null short code."""
    problems = repeated_keys(incoming).limit(20).collect()
    if problems:
        raise CatalogError("catalog repeats keys: "
                           + ", ".join(f"{p.what}={p.value}" for p in problems))


def catalog_upsert(dim_currency: DataFrame, incoming: DataFrame, validate: bool = True) -> DataFrame:
    """Incoming ids replace whole rows; other rows stay.  Empty incoming changes nothing."""
    incoming = incoming.select(*DIM_COLUMNS)
    if validate:
        validate_incoming(incoming)
    kept = dim_currency.join(incoming.select("currency_id").distinct(), "currency_id", "left_anti")
    return kept.select(*DIM_COLUMNS).unionByName(incoming)


def catalog_load(dim_currency: DataFrame, catalogs: DataFrame, refresh: bool = False) -> DataFrame:
    """The dimension after loading the newest usable catalog (see ``catalog_load_into``)."""
    if not refresh and dim_currency.limit(1).count() > 0:
        return dim_currency.select(*DIM_COLUMNS)
    return catalog_upsert(dim_currency, newest_usable_records(catalogs))


def catalog_load_into(warehouse: Warehouse, catalogs: DataFrame, refresh: bool = False) -> bool:
    """Load the catalog into a warehouse; returns whether the dimension was rewritten.

    Skips when the dimension has rows and no refresh is asked, or when no
    catalog is usable.  Otherwise validates, stages the merged dimension and
    overwrites the stored one from the staged copy.  Every load that reads
    catalogs adds a row to ``catalog_loads``: how many it read, how many of them did
    not parse, and which one it took (null: none).
    """
    warehouse.create_if_absent()
    dim_currency = warehouse.table("dim_currency").select(*DIM_COLUMNS)
    if not refresh and dim_currency.limit(1).count() > 0:
        return False
    incoming = newest_usable_records(catalogs)
    usable = F.when(F.size(records_of(F.col("body"))) > 0, F.struct("fetched_at", "fetch_id"))
    warehouse.append("catalog_loads", catalogs.agg(
        F.current_timestamp().alias("read_at"), F.count("*").alias("catalogs"),
        F.count_if(~is_json_object(F.col("body"))).alias("unparseable"), F.max(usable)["fetch_id"].alias("taken_fetch_id")))
    if incoming.limit(1).count() == 0:
        return False
    merged = catalog_upsert(dim_currency, incoming)
    warehouse.replace("dim_currency", merged)
    return True


def catalog_digest(catalogs: DataFrame) -> DataFrame:
    """One row per catalog: when it was fetched (microseconds), whether it parses and is usable, and a key it repeats."""
    repeats = (repeated_keys(catalog_records(catalogs), "fetch_id").groupBy("fetch_id")
               .agg(F.min(F.concat_ws("=", "what", "value")).alias("repeats")))
    return (catalogs.select("fetch_id", F.unix_micros("fetched_at").alias("fetched"), is_json_object(F.col("body")).alias("parses"),
                            (F.coalesce(F.size(records_of(F.col("body"))), F.lit(0)) > 0).alias("usable"))
            .join(repeats, "fetch_id", "left"))


def merge_in_turn(dim_currency: DataFrame, catalogs: DataFrame, epochs: dict[int, int]) -> DataFrame:
    """All rows that the dimension has while catalogs are merged into it one after another.

    ``epochs`` numbers the states that the merged catalogs (by ``fetch_id``) lead to; the
    given rows are there from 0 on.  A row holds from its state ``since`` up to the one
    before ``until``, in which a later catalog replaces its id (null: it stays).
    """
    order = dim_currency.sparkSession.createDataFrame(list(epochs.items()), "fetch_id long, since int")
    rows = (catalog_records(catalogs).join(F.broadcast(order), "fetch_id").select("since", *DIM_COLUMNS)
            .unionByName(dim_currency.select(F.lit(0).alias("since"), *DIM_COLUMNS)))
    later = Window.partitionBy("currency_id").orderBy("since").rangeBetween(1, Window.unboundedFollowing)
    return rows.withColumn("until", F.when(F.col("currency_id").isNotNull(), F.min("since").over(later)))


def catalog_record_keys(catalogs: DataFrame) -> DataFrame:
    """Distinct keys of every record in every catalog, lower-cased, with first sighting."""
    records = (catalogs.select("fetch_id", "fetched_at",
                               F.posexplode(F.from_json("body", "response array<map<string,string>>")
                                            ["response"]).alias("ord", "r"))
               .select("fetch_id", "fetched_at", "ord", F.posexplode(F.map_keys("r")).alias("kpos", "key")))
    return (records.groupBy(F.lower("key").alias("key"))
            .agg(F.min(F.struct("fetched_at", "fetch_id", "ord", "kpos")).alias("first_seen")))


def new_catalog_columns(dim_currency: DataFrame, catalogs: DataFrame) -> list[str]:
    """Record keys the dimension lacks, compared without case; ``id`` is ``currency_id``."""
    have = {c.lower() for c in dim_currency.columns} | {"id"}
    rows = catalog_record_keys(catalogs).orderBy("first_seen").collect()
    return [r.key for r in rows if r.key not in have]


def catalog_add_columns(dim_currency: DataFrame, catalogs: DataFrame) -> DataFrame:
    """The dimension with each missing record key added as an all-NULL string column."""
    out = dim_currency
    for name in new_catalog_columns(dim_currency, catalogs):
        out = out.withColumn(name, F.lit(None).cast("string"))
    return out


def catalog_add_columns_into(warehouse: Warehouse, catalogs: DataFrame) -> list[str]:
    """Add the missing columns to the stored dimension's schema (staged rewrite)."""
    dim_currency = warehouse.table("dim_currency")
    added = new_catalog_columns(dim_currency, catalogs)
    if added:
        warehouse.replace("dim_currency", catalog_add_columns(dim_currency, catalogs))
    return added
