"""tabwash: profiling, cleaning, classification and retrieval over Spark DataFrames.

Operators are plain functions ``DataFrame -> DataFrame`` (chain them with
``df.transform``). Statistics stay inside the Spark plan as small one-row
frames joined back to the data, so nothing row-sized travels through the
driver. Whole jobs that read a folder of Parquet tables live in
``tabwash.plans``; streaming variants live in ``tabwash.streaming``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (mapInPandas, pandas UDFs) travel with
# their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
