"""civicpanel: regional population statistics as Spark DataFrame jobs.

The library turns irregular statistical reports into tidy tables, rolls
small-area counts up into rates and indicators, joins them into reporting
marts and model tables, and trains, evaluates and explains models on them
with Spark MLlib. Every function takes and returns DataFrames; paths come
from the caller or from the session's configuration.
"""

__version__ = "0.1.0"
