"""timepay: attendance and payroll analytics as Spark DataFrame jobs.

Biometric daily-time-record (DTR) exports are validated, cleaned and reduced
to first-in / last-out attendance; attendance is measured against schedules;
pay lines, statutory deductions, loans and year-end pay are computed from it.
Every operator is a pure function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per job.
"""

__version__ = "0.1.0"
