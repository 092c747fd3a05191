"""ovenbook: retail sales jobs for a chain of bakery tills, written as Spark DataFrame plans.

The package turns till click logs into priced, taxed orders and receipts, keeps the product,
staff and category tables up to date from back-office form saves, and reports sales by product,
category and period, in batch or continuously with Structured Streaming.

Layers:
  sources    read tables under declared schemas; write snapshots and partitioned facts
  functions  column expressions shared by the operators (text keys, money, periods)
  operators  pure DataFrame -> DataFrame functions, one per business operation
  plans      jobs of (spark, source_dir, ...) that read the tables and run an operator
  streaming  the same jobs run continuously over file streams
"""

__version__ = "0.1.0"
