"""Jobs: compositions of operators over a folder of landed tables.

Every job is a function ``(spark, data_dir) -> DataFrame``; jobs that write
tables put them under the shared output folder (see ``faunaflow.session``).
"""
