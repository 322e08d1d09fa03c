"""storepulse: retail and footfall analytics on Spark.

The library turns visitor-counter readings, receipts, weekly product sheets,
daily stock movements, wide sector sheets and an app-usage feed into
dashboards, conversion rates, market-basket rules, promotion and category
shares, wastage against baseline, stationarity tests and per-store forecasts.

Layout:

* ``sources``   declared schemas, table readers and table writers (sinks)
* ``functions`` column-level helpers: cleaning, ratios, calendar parts
* ``operators`` reusable DataFrame -> DataFrame building blocks
  (receipts, baskets, series, models, reshape, joins)
* ``plans``     the jobs: one function per report, each reading its tables
* ``streaming`` Structured Streaming versions of the footfall totals
"""

__version__ = "0.1.0"
