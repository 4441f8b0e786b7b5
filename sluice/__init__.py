"""sluice: composable PySpark ETL operators.

Every operator is a plain function from DataFrames (plus Python arguments) to
DataFrames, so jobs compose through ``df.transform`` and Catalyst sees the
whole plan.  Operators that can reject rows return ``(ok, rejects)``.
"""

import sys

from pyspark import cloudpickle

# Python functions shipped to executors (UDF bodies and their helpers) are
# serialised by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from sluice.session import build_session, load_table, scratch_path

__all__ = ["build_session", "load_table", "scratch_path"]
