"""DataFrame -> DataFrame operators over marketplace tables.

Every operator takes its inputs as DataFrames and its parameters as plain
values, reads no clock and collects no fact rows to the driver.  Operators that
can refuse a row return it with ``accepted`` and ``reason`` columns.
"""
