"""Built-in jobs and reports over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Input tables are never modified:
all writes go to scratch space, and remote services are replaced by the fakes in
`docferry.clients.offline`. A `.sql` file of the same name defines the expected result in
DuckDB SQL, and the tests compare the two.
"""
