"""Predefined jobs and reports over the standard tables, each a function of (spark, data_dir).

Plans never modify the data directory. Plans that write use copies in a new scratch directory.
Most plans have a `.sql` file of the same name alongside them with the equivalent DuckDB query.
"""
