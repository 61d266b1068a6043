"""dohyo: Spark-native analytics for a two-sided contest results site.

The library turns raw tournament, athlete, bout, vote and forum tables into
the cleaned lake tables, statistics, pages, predictions and live counters a
results site needs. Every job is a DataFrame plan over whole tables; nothing
is collected to the Spark driver.

Layout:
  sources/    table readers and writers, webhook decoding
  functions/  Column-level expressions (dates, keys, classes, ratios)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs taking (spark, base_dir)
  streaming/  Structured Streaming jobs (votes, webhooks)
  models/     win-probability model (features, training, scoring)
"""

__all__ = ["session"]
