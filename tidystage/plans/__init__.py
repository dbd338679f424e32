"""End-to-end jobs. Each module holds the ``DataFrame``-level steps of one dataset and the
functions of ``(spark, root)`` that read the raw tables under ``root`` and run a job."""
