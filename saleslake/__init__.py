"""Sales analytics on Spark: landed sales feeds to priced lines, revenue tables,
data checks, a one-feature revenue model, and incremental work ledgers.

Everything is expressed with the DataFrame API so that Catalyst plans it and the
work is spread over the cluster. The caller owns the SparkSession; nothing in this
package stops it or changes its settings.
"""

__version__ = "0.1.0"
