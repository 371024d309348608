"""The audit's business logic, implemented as DataFrame transformations.

Operators never read the system clock, read sources or write outputs. Some trigger Spark jobs eagerly,
to count hot keys or to materialize an intermediate result in the shared folder.

Unless stated otherwise, ``apps`` is the cleaned inventory including duplicates, ``connections`` is the cleaned log
with review ages, and anything named ``current_...`` has one row per id.
"""
