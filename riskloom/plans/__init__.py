"""Named analyses run over the raw tables of one folder.

Each job takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir`` and returns a
lazy DataFrame; jobs that must persist results write them under the session's shared folder.
"""
