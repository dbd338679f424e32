"""tidystage: Spark jobs that turn messy public data into clean, analysis-ready tables.

The package is organised by what each part does:

* ``functions`` - column expressions (text clean-up, date parsing, title parsing, seeded hashing);
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (roll-ups, enrichment joins,
  profiles, seeded draws, histogram correction and expansion, quality gates);
* ``sources`` and ``sinks`` - readers and writers (Parquet tables, CSV, landed JSON payloads,
  workbooks and dBASE files decoded on the executors);
* ``plans`` - the end-to-end jobs for the county, panel, canopy, payroll and land-grant data;
* ``streaming`` - Structured Streaming versions of the jobs that keep tables current.
"""

__version__ = "0.1.0"
