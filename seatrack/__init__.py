"""seatrack: turn raw AIS ship-position reports into analysis-ready tables on Spark.

The package reads report feeds (zipped or plain CSV archives, or Parquet), cleans them,
keeps three name dictionaries, a country table, a vessel registry, a message fact table and
one time-stamped measured line per vessel, and loads them either in bulk, archive by archive,
or as a Structured Streaming job.

Layout:

* ``seatrack.schema`` -- column names, types and the feed's missing-value tokens.
* ``seatrack.functions`` -- column expressions (token nulling, strict day-first time parsing,
  MMSI prefixes, plain-decimal and WKT formatting).
* ``seatrack.sources`` -- readers for Parquet tables, ZIP archives and plain CSV files.
* ``seatrack.operators`` -- DataFrame -> DataFrame steps: cleaning, dictionaries, countries,
  vessels, messages and trajectories.
* ``seatrack.plans`` -- the table store, the batch loaders and the named jobs.
* ``seatrack.streaming`` -- the streaming loader.
"""

__version__ = "0.1.0"
