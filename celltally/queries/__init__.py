"""Ready-made queries: each takes a session and a folder of `<name>.parquet` tables.

They run the library's jobs and operators with standard parameters. The tables are only read; a job
that writes does so in a new warehouse in the session's checkpoint folder. Beside each module, a
`_sql` module states the same results independently in DuckDB SQL, for the tests.
"""
