"""ticketyard: a star-schema warehouse and reports over a city's parking-ticket feed, on Spark.

Raw weekly ticket files are cleaned and de-duplicated, enriched with the published fine schedule, shaped into
four dimensions with stable surrogate keys and a fact table partitioned by year and month, merged batch by
batch without losing or repeating tickets, and reported on by time, officer, vehicle type and agency.
Everything runs as DataFrame plans; no Python runs per row.
"""

__version__ = "0.1.0"
