"""stockwright: equity analytics on Spark.

Loads vendor tables of listed companies (statements, daily prices, screener
snapshots, sector P/E, vendor ratios, share counts, ratings and holdings),
derives per-symbol growth, price, valuation, cost-of-capital and DCF facts for
every exchange in one pass, and turns them into labels, scores, stock screens
and portfolio reports. Every operator is a DataFrame-to-DataFrame function
with an explicit as-of date.
"""

__version__ = "0.1.0"
