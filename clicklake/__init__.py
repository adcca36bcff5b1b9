"""clicklake: e-commerce clickstream analytics on Spark.

Raw view, cart and purchase logs become a small lake of product, event and
user-session tables; daily brand summaries, category reports, data-quality
checks, behaviour analytics, graph and sketch operators and streaming jobs
are built on it. Every operator is a DataFrame transformation; jobs in
:mod:`clicklake.plans` take a session and a data folder.
"""
