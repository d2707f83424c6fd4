"""wavelore: Spark jobs for coded survey microdata delivered in yearly waves.

Respondent files arrive once a year, each with its own variable set, and their
codebooks arrive as SAS programs and HTML layout pages.  The package parses the
codebooks as Spark jobs, adds a readable ``<VAR>_lbl`` companion beside every
coded column, stores each year as Parquet, stacks the years into one table and
answers the usual questions (frequencies, prevalences, weighted estimates,
dictionaries) as ordinary DataFrame plans.
"""

from wavelore.survey import Survey, SurveyTables

__all__ = ["Survey", "SurveyTables"]
