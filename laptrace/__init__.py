"""Racing telemetry lakehouse jobs on Apache Spark.

The package turns rig page dumps, broker topic dumps, consumer window files and
the account service's request log into typed, partitioned tables and reports.
Every job is a DataFrame-to-DataFrame function; ``laptrace.plans`` wires them
to table folders as ``(spark, root) -> DataFrame`` queries.
"""

import sys

from pyspark import cloudpickle

from laptrace.session import build_session, scratch_dir

# Python stages carry this package's functions by value: executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "scratch_dir"]
