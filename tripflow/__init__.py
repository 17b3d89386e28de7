"""tripflow: layered loads and analytics for metered taxi trips on Spark.

Raw trip uploads are cleaned into a bronze table, enriched into silver
(clock times, duration, metric distance, speed, price per km, time slot) and
joined to the zone lookup for gold.  Reports, the airport study, zone
geometry, data-quality checks, models and streaming loads are built on top of
those layers as plain DataFrame transformations.
"""

__version__ = "0.1.0"
