"""tutorlake: a Spark-native learning-analytics lakehouse.

Raw learner events, quiz answers and self-reports are landed into Bronze
tables, cleansed into Silver tables, modelled into a Gold star schema and
daily marts, turned into point-in-time features for a struggle-risk model,
and summarised into report datasets.  Every step is a DataFrame plan that
Spark optimises and runs across the cluster.
"""

__version__ = "0.2.0"
