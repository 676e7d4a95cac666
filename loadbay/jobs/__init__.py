"""Retail load jobs and reports built on the rest of the library.

Jobs that read the retail tables take the directory containing them as `<name>.parquet`. Jobs that read files,
databases or streams take the corresponding directory, source or stream. Jobs that write use the given
`warehouse`, or a new sandbox if none is provided.
"""
