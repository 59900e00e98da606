"""ledgerlake: a PySpark library for digital-asset market data.

Landed aggregator asset lists, exchange 24-hour tickers and global market
documents become date-partitioned bronze, cleaned (silver) and analytic (gold)
tables.  Every transformation is a ``DataFrame -> DataFrame`` function built
from Spark's own operators, so Catalyst plans, prunes and distributes it.

Sub-packages:

* ``functions`` - column expressions (parsing, symbols, percentages, text).
* ``sources``   - table readers, landed-page parsing, table writers.
* ``operators`` - cleaning, de-duplication, reconciliation, ranking,
                  metrics, history analytics and report datasets.
* ``plans``     - whole jobs: one function per job, taking a session and a
                  directory of landed tables.
* ``streaming`` - Structured Streaming versions of the ingest and cleaning
                  jobs.
"""

__version__ = "0.1.0"
