"""loomstar: a fashion-retail sales warehouse and its reports, built on Spark DataFrames.

The package reads raw article, customer and sales files, cleans and validates them,
builds a day-grain star schema (three dimensions and one sales fact), takes in later
deliveries of new data (as batch jobs or streams), and computes six business reports
with exact decimal money.

Subpackages:
  functions  -- Column expressions: null tokens, lenient parsing, padding, calendar, money.
  sources    -- Readers for raw tables and CSV files, report sinks, the warehouse store.
  operators  -- DataFrame -> DataFrame steps: cleaning, dimensions, fact, checks, deliveries.
  plans      -- Reports and whole jobs composed from the operators, one function per job.
  streaming  -- Structured Streaming ingestion of deliveries and reports kept current.
"""

__version__ = "0.1.0"
