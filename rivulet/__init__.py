"""rivulet: streaming analytics on Spark Structured Streaming.

The package turns event streams (rate ticks, employee and department events, message-topic
records, keyed histories and streaming-query listener logs) into tables with Spark's own
DataFrame, SQL and Structured Streaming APIs:

* ``sources``   -- tables, bounded replays of stored tables as streams, topic and CSV readers
* ``functions`` -- column expressions (text forms, id parsing, contact-line splitting)
* ``operators`` -- DataFrame -> DataFrame transforms, joins, aggregates, keyed state,
                   data-quality checks and listener-log telemetry
* ``streaming`` -- starting named, checkpointed queries, sinks, triggers, fan-out and the
                   end-of-input flush of bounded replays
* ``plans``     -- the named jobs that wire the pieces together over a folder of tables
"""

__all__ = ["sources", "functions", "operators", "streaming", "plans"]

# Functions and classes of this package that run inside Spark tasks (pandas folds, the
# changelog writer) are shipped to the executors with the task itself, so the executors
# need no installed copy of the package.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
