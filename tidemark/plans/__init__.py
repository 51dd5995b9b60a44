"""Jobs: each loads its tables from a folder and composes operators.

Every job has the signature ``(spark, folder, **parameters) -> DataFrame``.
Jobs that write (appends, snapshots, replaced tables) keep their tables in a
:class:`~tidemark.sources.tables.TableStore` layered over ``folder``; by default
that store is a fresh folder under the session's checkpoint directory, and a
``store`` argument lets a deployment point it at its own warehouse.  Every job
also takes a store in place of ``folder`` and then works on the tables as
earlier jobs left them.
"""

# The reporting instant used when a job is not given one.  Production runs
# pass their logical time; this default is the reporting date of the data the
# examples are run on.
DEFAULT_AS_OF = "2024-03-29 00:00:00"
