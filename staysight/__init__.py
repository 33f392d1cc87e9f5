"""staysight: rank repeated-entity records by the risk of a rare outcome, on Spark.

The library is organised by layer:

* ``sources``   typed reads of the encounter export, score tables, the trial ledger
                and arriving records, plus the sinks that persist results;
* ``functions`` pure ``Column`` expressions for the clinical rule tables
                (diagnosis codes, admin ids, age, drugs, labs, utilisation);
* ``operators`` DataFrame-in / DataFrame-out building blocks: cohorts, per-patient
                history, exact distributed ranking, metrics, profiling, splits,
                samplers, fitted encoders and blends;
* ``plans``     the named jobs: each takes ``(spark, data_dir)`` and returns a
                DataFrame built from the tables in ``data_dir``;
* ``streaming`` Structured Streaming ingestion and scoring of arriving records.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
