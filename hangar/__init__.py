"""hangar: fleet maintenance-liability analytics on Spark.

Ingests published flight records (ZIP archives of headed CSV files),
standardises aircraft registrations, prices each flight's maintenance
reserve liability and delay cost, publishes a Parquet star schema,
reconciles the flown fleet against the aircraft registry and computes
parameterised fleet, carrier, aircraft and time measures.

Subpackages: ``functions`` (column expressions), ``sources`` (file and
table readers and writers), ``operators`` (DataFrame-to-DataFrame
measures), ``plans`` (the end-to-end batch) and ``streaming`` (incremental
ingestion and continuously maintained tables). ``hangar.jobs`` runs each
measure over a folder of input tables.
"""

__version__ = "0.1.0"
