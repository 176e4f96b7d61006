"""Named jobs: each reads a folder of lending tables and returns a DataFrame.

* ``circulation`` - loans, lost loans, catalog, usage and series reports.
* ``forecasting`` - demand and availability back-tests and their metrics.
* ``risk``        - stratified split, late-return model, scores and risk lists.
* ``feeds``       - raw-feed ingestion and quarantine, CSV export, appends.
* ``summaries``   - approximate summaries for very large tables.
* ``report``      - the snapshot report run and the dashboard data.
* ``streams``     - Structured Streaming jobs over the loan feeds.

Modules that state a job's result in SQL keep the statement beside the job
as a constant named after it (``LOST_LOANS_SQL`` for ``lost_loans``).
"""
