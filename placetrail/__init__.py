"""placetrail: location analytics for social event feeds, built on Spark DataFrames.

The library reads a raw, nested feed of messages, reactions and subscriptions,
tags every event with its nearest city, and derives per-user, per-zone and
per-pair tables from it: current and home cities, travel routes, weekly and
monthly zone activity, and friend suggestions for nearby users who share a
channel but have never talked.

Layout:

* ``placetrail.sources``   -- declared schemas, readers, validation and table writers
* ``placetrail.functions`` -- column expressions (great-circle distance, time parsing)
* ``placetrail.operators`` -- DataFrame -> DataFrame building blocks
* ``placetrail.plans``     -- end-to-end marts, store maintenance and job entry points
* ``placetrail.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
