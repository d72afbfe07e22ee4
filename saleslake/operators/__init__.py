"""DataFrame operators. Each takes and returns DataFrames and composes with
`DataFrame.transform`."""
