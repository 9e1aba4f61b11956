"""DataFrame-to-DataFrame transformations.

Each subpackage has a ``queries`` module that runs its operators on a folder of input tables, and a ``sql``
folder with the equivalent DuckDB SQL reference queries that the operators are tested against.
"""
