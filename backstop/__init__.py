"""Guarantor exposure analytics on Spark.

For a report date ``D`` the library answers: how many euros of open transactions
does each guarantor back, per country and transaction class?  Every stage is a
``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst can
push filters into the scans, prune columns and plan the joins; the I/O sits at
the edges (``backstop.sources``) and the end-to-end jobs in ``backstop.plans``.
"""

__version__ = "0.1.0"
