"""Card-transaction screening on Spark.

Three rules flag suspicious card use:

* ``LOCKED_CARD``: a transaction on a card that was locked at or before it;
* ``EXCESSIVE_TRANSACTIONS``: a customer reaching a count threshold inside one
  epoch-aligned tumbling window of event time;
* ``SCAM``: a tiny transaction directly followed, within a time limit, by a large
  one from the same customer.

Every rule exists as a batch operator over history tables (``cardsentry.operators``)
and as a Structured Streaming job (``cardsentry.streaming``).  Readers for raw
stream messages and delimited log files live in ``cardsentry.sources``; column
expressions such as alert texts and sink keys in ``cardsentry.functions``; whole
jobs that read a folder of tables in ``cardsentry.plans``.
"""

from cardsentry.settings import DEFAULT, DEPLOYED, TESTDATA, RuleSettings

__all__ = ["DEFAULT", "DEPLOYED", "TESTDATA", "RuleSettings"]
