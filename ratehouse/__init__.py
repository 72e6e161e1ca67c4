"""ratehouse: a Spark warehouse for daily currency exchange rates.

Landed JSON currency catalogs and daily rate snapshots are parsed, judged and
loaded into a three-table star schema (``dim_currency``, ``dim_date``,
``fact_exchange_rate``) stored as Parquet, with dense surrogate keys, resumable
and gap-filling incremental loads, a Structured Streaming loader, integrity
checks and analytic queries over the stored rates.

Subpackages:

* ``sources``   -- reading landed and warehouse tables; the Parquet warehouse sink.
* ``functions`` -- column expressions (JSON envelope parsing, strict dates,
  guarded division, month buckets) and join helpers.
* ``operators`` -- DataFrame -> DataFrame building blocks: snapshot judging and
  unpivoting, catalog conforming, keys, integrity, analytics, time series,
  approximations, conversion graphs and models.
* ``plans``     -- whole jobs: backfill, incremental, gap-fill and scheduled
  loads, plus one ``(spark, tables_dir)`` entry point per query.
* ``streaming`` -- Structured Streaming jobs over landed snapshots.
"""

__version__ = "0.1.0"
