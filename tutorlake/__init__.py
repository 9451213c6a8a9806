"""tutorlake: the analytics back end of an online-course site, written as Spark jobs.

Raw JSON logs are cleansed into typed detail tables, joined into member, quiz and
sales marts, and summarised into reports; three Structured Streaming jobs keep
live registration counts, knowledge-point mastery and page-funnel figures.

Every job is a function from DataFrames to a DataFrame; reading and writing
happen only at the edges (``tutorlake.sources`` and ``tutorlake.operators.sinks``).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
