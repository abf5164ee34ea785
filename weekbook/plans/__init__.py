"""Reports and analyses, organised by subject area.

In each subject package, the modules define DataFrame transformations and ``queries`` applies them to the
tables in an input directory. The ``.sql`` files are independent reference implementations in DuckDB SQL;
the tests validate the Spark results against them.
"""
