"""The named sales jobs.  Each is a function of ``(spark, source_dir, ...)`` that reads the
stored tables of ``source_dir`` and returns the job's result as a DataFrame.  Jobs that
publish data write under the session's shared workspace (see ``shelfline.workspace``)
unless a target is passed."""
