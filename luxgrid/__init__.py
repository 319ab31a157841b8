"""luxgrid: light-sensor telemetry analytics on Spark.

Device bodies (JSON arrays of readings and status records) are validated,
unnested into typed readings, downsampled to one value per sensor-minute,
rolled up to 15-minute series and served by document id.  The same raw
messages feed per-sensor latest state, status routing, liveness metrics and
outage detection.  Weather-service responses are unzipped into daily and
hourly tables and joined to the light series by each site's local day for
charts, heat maps and reports.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
built-ins, so Catalyst plans it and the work is distributed.  Whole jobs live
in :mod:`luxgrid.plans`, Structured Streaming jobs in :mod:`luxgrid.streaming`.
"""

__version__ = "0.1.0"
