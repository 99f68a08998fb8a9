"""Jobs: operators wired over the tables of an extract folder.

Every job is a function of a Spark session and the folder holding the
extract's tables (one ``<table>.parquet`` per table) and returns a lazy
DataFrame. Modules group the jobs by the data they serve: ``schedules``,
``accounts``, ``hierarchies``, ``ledger``, ``statements``, ``checks``,
``loads`` (jobs that write tables) and ``streams``.
"""
