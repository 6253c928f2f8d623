"""Migration plans and jobs, with one package per subject area.

A *plan* takes a ``Snapshot`` and returns a DataFrame. A *job* takes ``(spark, source_dir, options)``, runs
plans, writes their tables, load files and reports, and returns its main result.
"""
