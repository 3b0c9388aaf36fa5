"""Every job, ready to run over a folder of grade tables.

Each function takes a session and that folder, and returns the job's result. The folder is only read:
a job that stores rows gets tables of its own in scratch space. Beside a function stands the DuckDB SQL
that states the same result, against which the tests compare it.
"""
