"""Job entry points: functions that take ``(spark, tables)`` and return a DataFrame.

``tables`` is the folder of the landing tables (see ``sources.tables``). Jobs that write files
also take an ``output`` folder, which defaults to a new one in the cluster's shared work folder.
When rerun with the same ``output``, a job resumes, reuses or replaces the existing output.
"""
