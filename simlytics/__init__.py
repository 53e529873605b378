"""simlytics: Spark jobs for a business that resells mobile data on SIM cards.

The package turns usage records (CDRs) and SIM billing cycles into month-to-date
utilization and cost, applies tiered pooled tariffs, consolidates vendor rate
sheets with exact and fuzzy carrier matching, forecasts daily demand for every
country at once and checks purchase plans against stock and forecasts.

Every operator takes and returns lazy DataFrames; nothing reads the clock or
collects rows.  Jobs in ``simlytics.plans`` wire operators to tables on disk.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
