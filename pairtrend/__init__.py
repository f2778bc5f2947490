"""pairtrend: trade-signal analytics on Apache Spark.

The library turns market trades into BUY/SELL signals by comparing the moving
average price of a target symbol with an equally weighted basket of its peers,
window by window, each against its own previous value.  Every job is a plain
DataFrame transformation, so the same code runs over stored history in batch
and over landed feeds in Structured Streaming.

Subpackages:

* ``sources``    -- reading trade tables, CSV trade lines and JSON feed messages
* ``functions``  -- column expressions: exact decimal means, time parsing, text
* ``operators``  -- filters, window assignment, aggregates, previous values,
                    joins, signal classification, approximate statistics
* ``plans``      -- end-to-end batch jobs (the signal job and its variants)
* ``streaming``  -- Structured Streaming jobs with checkpointed state
"""

from pairtrend.config import Defaults, DEFAULTS

__all__ = ["Defaults", "DEFAULTS"]
