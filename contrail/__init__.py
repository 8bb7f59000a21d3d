"""contrail: airline-analytics jobs on Apache Spark.

Three pipelines, each a chain of ``DataFrame -> DataFrame`` operators:

* bookings  - two delimited feeds and one nested JSON feed unified into one
  passenger-by-flight table, a booking dimension and route summaries;
* revenue   - subscription renewal events, client settings and FX quotes turned
  into monthly recurring revenue (MRR) in native currency, EUR and the client's
  reporting currency;
* catalog   - versioned product-catalog snapshots turned into versions, items,
  prices, the current version and price differences.

``contrail.plans`` wires the operators to stored tables; ``contrail.quality``
evaluates the declared data checks; ``contrail.streaming`` keeps the staged
tables up to date as new files arrive.
"""

__version__ = "0.1.0"
