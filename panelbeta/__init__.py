"""panelbeta: cross-sectional factor regression on Spark.

Monthly panels of security exposures go in; per-month factor returns (weighted
least-squares betas), fit statistics, residual returns, summaries and trailing
means come out. Regressions run as distributed, mergeable aggregates, so a fit
never needs a whole month in one place and many models share one scan.
"""

from pyspark import cloudpickle as _cloudpickle

import panelbeta as _self

# Ship this package's functions to Python workers by value, so executors need no
# separate installation of it.
_cloudpickle.register_pickle_by_value(_self)

__version__ = "0.1.0"
