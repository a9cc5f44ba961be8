"""Jobs and named queries over the shop tables.

Every query here is a function of ``(spark, data_dir)``: it reads the tables
it needs from ``data_dir`` (one Parquet file per table) and returns a lazy
DataFrame. Jobs that write (features, ETL tables, models, exports) write under
the session's shared folder (see ``cellforge.session.shared_dir``).
"""
