"""Jobs that turn a raw text corpus into LLM training data. The rest of the library does not depend on them.

Each module provides one DataFrame operator and a predefined query that applies it to the tables in a data directory.
Operators select only the columns they name, so extra input columns cannot cause name collisions. The exception,
``decontaminate``, passes extra columns through and documents the column name it reserves. Several operators scan their
input more than once, so the input must be deterministic (a stored table, for example).
"""
