"""Column expressions that use only built-in Spark functions, so no Python workers are started."""
