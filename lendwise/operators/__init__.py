"""DataFrame-in, DataFrame-out building blocks of the circulation reports.

* ``loans``        - de-duplication, policy lookup, overdue and lost rules.
* ``catalog``      - catalog entries, enrichment, backfill, issues, capacity.
* ``series``       - daily and monthly series with gap filling and availability.
* ``usage``        - hourly usage, title counts, top-k lists.
* ``split``        - seeded stratified train/test split.
* ``linear``       - least squares for many series at once.
* ``holt_winters`` - additive Holt-Winters per series.
* ``forecast``     - back-tests of demand and availability forecasters.
* ``classifier``   - late-return model: encoding, fitting, scoring.
* ``metrics``      - hold-out error metrics and the model scoreboard.
* ``approx``       - approximate quantiles, distinct counts and top titles.
* ``changes``      - current state of loans from a change feed.
"""
