"""furrow: Spark jobs for harvest batches followed from farm to consumer.

The library computes stage-by-stage KPIs, farm scores and leaderboards, rule-based findings,
monthly crop-price series and forecasts, crop profitability and one-to-one crop allocation,
and batch text jobs over chat questions and replies. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job and any number of farms, crops
and batches can be processed on a cluster.
"""

__version__ = "0.1.0"
