"""aurum: a Spark-native golden copy of end-of-day market data.

Landed vendor responses are parsed into append-only raw tables, the best
vendor row per instrument and day survives into a price fact, dividends and
splits are classified into an actions table, and quality checks report on
the published result.  Everything runs as DataFrame plans; see README.md.
"""

DEFAULT_PRIORITY = ("alphavantage", "stooq", "yahoo")
