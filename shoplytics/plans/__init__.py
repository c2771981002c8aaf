"""Complete jobs: each reads the shop tables from a folder and returns its result.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the standard
values as defaults, so it can be scheduled as is or called with other settings.
"""
