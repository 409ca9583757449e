"""lapak: seller analytics on Spark.

Two families of jobs, each a plain function from DataFrames to a DataFrame:

* profit: match completed order lines to their first settlement, cost them from
  a product catalog and report profit by product, SKU and day, with rankings,
  Pareto curves, quadrants and portfolio statistics;
* live selling: clean live-broadcast exports, score sessions, rank and segment
  creators and model revenue.

Sub-packages: ``sources`` (readers and writers), ``functions`` (column
expressions and ordering helpers), ``operators`` (table-level jobs),
``plans`` (whole jobs over a folder of tables) and ``streaming``
(incremental versions of the profit and live jobs).
"""

__version__ = "0.1.0"
