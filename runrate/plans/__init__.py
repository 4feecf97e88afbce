"""End-to-end jobs, grouped by domain. Each takes a SparkSession and the input directory or `named_tables`.

Jobs that write also take an output directory, which defaults to a new one under `spark.checkpoint.dir`. The `.sql`
file named after a job defines its expected result independently of the Spark code; see `runrate.crosscheck`.
"""
