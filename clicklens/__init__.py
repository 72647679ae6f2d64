"""clicklens: click-log analytics for content sites, on Spark.

The library loads article and click logs into typed DataFrames, enriches every
click with its absolute time, UTC calendar fields, part of day and traffic
channel, runs traffic, quality and session reports, and maps reader behaviour
by standardizing per-session channel profiles and projecting them onto their
principal components.

Every operator is a function from DataFrames to a lazy DataFrame built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and picks the join strategy.  Only model-sized values (a 5 x 5
covariance matrix, fitted means and loadings) ever reach the Spark driver.
"""

__version__ = "0.1.0"
