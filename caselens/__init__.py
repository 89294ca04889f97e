"""caselens: Spark jobs that monitor support cases and the regulator complaints behind them.

The package builds a case fact (each case with the seller's latest earlier
restriction, the seller's contacts since then and the regulator's complaint
records) and derives monthly report datasets, KPIs and year-over-year
comparisons from it, all as DataFrame transformations.
"""

__version__ = "0.1.0"
