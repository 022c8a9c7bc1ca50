"""Jobs: each reads a folder of tables, runs operators and returns (and stores) its result.

Every job has the signature ``job(spark, root)`` where ``root`` is the folder
holding ``<table>.parquet`` inputs. Tables a job publishes go to the warehouse
under the session's shared folder (see ``claimspark.session``).
"""
