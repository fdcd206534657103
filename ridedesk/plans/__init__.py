"""Batch jobs, organized by domain.

Every job is a function ``(spark, source)`` that returns a DataFrame; ``source`` is anything that
:func:`ridedesk.open_tables` accepts. Jobs that also write tables take an ``output``. Each domain's
``sql/`` directory holds the reference queries that the tests compare job results against.
"""
