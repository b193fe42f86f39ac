"""plotline: Spark jobs for Taiwan's quarterly real-price property-transaction releases.

The package loads raw release rows (CSV files, ZIP archives or a staged table of text rows),
cleans them into one typed transaction table partitioned by kind and quarter, and computes
market-segment summaries, column profiles, outlier-trimmed district trends and histograms.
Every step is a DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
